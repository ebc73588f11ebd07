"""Consecutive numbers for the rows of a table in a fixed order, without one task that sorts them all."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadstar.session import ensure_checkpoint_dir


def number_rows(df: DataFrame, order: Sequence[str], start: int = 1, name: str = "number") -> DataFrame:
    """`df` with a column `name`: `start` for the first row by `order`, then one more for each row.

    Rows are range-partitioned by the order and counted; the counts give every
    partition its first number. Only one row per partition is ever gathered.
    Numbers depend on the values alone if no two rows are equal in `order`.
    """
    ensure_checkpoint_dir(df.sparkSession)
    placed = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id()).checkpoint())
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows")) \
        .select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return placed.join(F.broadcast(offsets), "_part") \
        .select(*df.columns, (F.col("_before") + place + F.lit(start - 1)).alias(name))
