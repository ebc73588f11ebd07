"""Consecutive distinct times per key, and the largest gap between them.

A window over each key would put a busy key's whole history into one task.
Instead the distinct (key, second) values are cut into time buckets: gaps
inside a bucket come from a window over (key, bucket), which holds at most
`bucket_seconds` rows, and gaps across buckets from one summary row per
(key, bucket), whose count is bounded by the time span, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadstar.functions.timecols import DAY_SECONDS, epoch_seconds, floor_seconds


def consecutive_times(df: DataFrame, by: str, time_col: str, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """(by, since, until): each distinct time of a key, `until`, with the one before it, in epoch seconds.

    `since` is null for a key's first time; a time that opens a bucket may have
    a second row with a null `since`. Null keys and times are ignored.
    """
    secs = df.select(by, epoch_seconds(F.col(time_col)).alias("t")) \
        .where(F.col(by).isNotNull() & F.col("t").isNotNull()).distinct() \
        .withColumn("bucket", floor_seconds(F.col("t"), bucket_seconds))
    within_w = Window.partitionBy(by, "bucket").orderBy("t")
    within = secs.select(by, F.lag("t").over(within_w).alias("since"), F.col("t").alias("until"))

    summary = secs.groupBy(by, "bucket").agg(F.min("t").alias("lo"), F.max("t").alias("hi"))
    across_w = Window.partitionBy(by).orderBy("bucket")
    across = summary.select(by, F.lag("hi").over(across_w).alias("since"), F.col("lo").alias("until"))
    return within.unionByName(across)


def max_consecutive_gap(df: DataFrame, by: str, time_col: str,
                        bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """(by, max_gap): the largest gap in seconds between consecutive distinct times of each key.

    Null for a key with a single distinct time. Null keys and times are ignored.
    """
    return consecutive_times(df, by, time_col, bucket_seconds) \
        .groupBy(by).agg(F.max(F.col("until") - F.col("since")).alias("max_gap"))
