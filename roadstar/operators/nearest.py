"""Nearest-in-time join: match each left row to the right rows of the same key
that are closest in time, ties kept, with no tolerance unless one is asked for.

Spark has no as-of join, and the direct formulation (pair every left row with
every right row of its key, take the minimum gap, join back) is quadratic per
key. This operator never forms pairs. It works on the distinct (key, second)
values of each side and finds, for every left second, the last right second at
or before it and the first right second after it, in one sorted pass.

To keep every window partition small however skewed the keys are, the windows
are partitioned by (key, time bucket) rather than by key. A bucket holds at most
`bucket_seconds` distinct left seconds and as many distinct right seconds, so a
partition is bounded by the bucket width, not by the data volume. Neighbours
outside a bucket are supplied as two seed rows per bucket: the latest right
second of any earlier bucket and the earliest of any later one. Those seeds come
from a window over one summary row per (key, bucket), which is bounded by the
time span divided by the bucket width.

Shuffles: distinct left keys, one aggregate on (key, bucket), the summary
window on key, the fine windows on (key, bucket), the equi-join of the left rows
with their nearest seconds on (key, second), where AQE can split a hot left key
because the other side holds at most two rows per key, and last the join with
the right rows on the matched second. Many right rows can share a second; no
shuffle carries what they multiply.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadstar.functions.timecols import DAY_SECONDS, epoch_seconds, floor_seconds
from roadstar.operators.dedup import keep_first, nulls_last


def nearest_seconds(left: DataFrame, right: DataFrame, by: str = "key",
                    bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """For each distinct (by, t) of `left`, the nearest right seconds `rt` of the same key.

    `left` has columns (by, t) and `right` (by, rt), both epoch seconds.
    Returns (by, t, match_t, gap): one row per tied nearest right second (at
    most two, one before or at t and one after it). Keys or times that are
    null never match.
    """
    lk = left.select(by, "t").where(F.col(by).isNotNull() & F.col("t").isNotNull()).distinct()
    rk = right.select(by, "rt").where(F.col(by).isNotNull() & F.col("rt").isNotNull()).distinct()
    lk = lk.withColumn("bucket", floor_seconds(F.col("t"), bucket_seconds))
    rk = rk.withColumn("bucket", floor_seconds(F.col("rt"), bucket_seconds))

    # One summary row per (key, bucket): the right seconds it spans, and
    # whether any left second falls in it.
    marks = lk.select(by, "bucket", F.lit(None).cast("long").alias("r"), F.lit(True).alias("has_left")) \
        .unionByName(rk.select(by, "bucket", F.col("rt").alias("r"), F.lit(False).alias("has_left")))
    summary = marks.groupBy(by, "bucket").agg(
        F.min("r").alias("rmin"), F.max("r").alias("rmax"), F.max("has_left").alias("has_left"))
    before = Window.partitionBy(by).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    seeds = summary.select(
        by, "bucket", "has_left",
        F.max("rmax").over(before).alias("prev_seed"),
        _next_value("rmin", by, order="bucket").alias("next_seed"),
    ).where("has_left")
    seed_rows = seeds.select(by, "bucket", F.explode(F.array("prev_seed", "next_seed")).alias("time")) \
        .where(F.col("time").isNotNull())

    # Fine rows: right seconds and seeds (side 0) before left seconds (side 1)
    # at equal times, so an exact match is found looking backwards.
    fine = (
        rk.select(by, "bucket", F.col("rt").alias("time"), F.lit(0).alias("side"))
        .unionByName(seed_rows.withColumn("side", F.lit(0)))
        .unionByName(lk.select(by, "bucket", F.col("t").alias("time"), F.lit(1).alias("side")))
    )
    # Both neighbours are read in one order, so each bucket is sorted once.
    upto = Window.partitionBy(by, "bucket").orderBy("time", "side") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    around = fine.withColumn("right_time", F.when(F.col("side") == 0, F.col("time"))).select(
        by, "time", "side",
        F.last("right_time", ignorenulls=True).over(upto).alias("prev"),
        _next_value("right_time", by, "bucket", order="time, side").alias("next"),
    ).where(F.col("side") == 1)

    t = F.col("time")
    gap = F.least(t - F.col("prev"), F.col("next") - t)
    closest = F.filter(F.array("prev", "next"), lambda x: x.isNotNull() & (F.abs(x - t) == gap))
    return around.select(
        by, t.alias("t"), F.explode(closest).alias("match_t"), gap.alias("gap"),
    )


def _next_value(value: str, *keys: str, order: str) -> Column:
    """The first value after each row that is not null; `lead` in the Python API can't pass over nulls."""
    return F.expr(f"lead({value}) IGNORE NULLS OVER (PARTITION BY {', '.join(f'`{k}`' for k in keys)} ORDER BY {order})")


def seconds_of(df: DataFrame, name: str) -> Column:
    """A time column as epoch seconds; whole numbers are taken as such."""
    return F.col(name) if dict(df.dtypes)[name] == "bigint" else epoch_seconds(F.col(name))


def nearest_join(left: DataFrame, right: DataFrame, by: str, left_time: str, right_time: str,
                 ties: str = "all", tie_order: Sequence[str] | None = None,
                 tolerance: int | None = None, gap_col: str = "gap_seconds",
                 bucket_seconds: int = DAY_SECONDS, asked: DataFrame | None = None) -> DataFrame:
    """Join each left row to the right rows of equal `by` nearest in time.

    Times are TIMESTAMP_NTZ columns, or whole epoch seconds, and are compared
    in whole seconds. All right rows
    at the smallest absolute gap match, including an earlier and a later one
    at equal distance and distinct rows that share a time; `ties="first"`
    keeps only the right row that sorts first by `tie_order` (default: right
    time then the other right columns), nulls last. With `tolerance`, the
    nearest rows are chosen first and then dropped when further apart than
    `tolerance` seconds, so a left row is never matched to a farther one.

    The left rows are read twice: for their distinct (key, second) values, and
    for the join. Where they are costly to compute, `asked` can name a cheaper
    frame that holds at least their values of `by` and `left_time`; more than
    those do no harm.

    Left rows with no candidate are absent (inner join). Right columns other
    than `by` must not clash with left column names.
    """
    if ties not in ("all", "first"):
        raise ValueError("ties must be 'all' or 'first'")
    clash = (set(left.columns) & set(right.columns)) - {by}
    if clash:
        raise ValueError(f"right columns clash with left columns: {sorted(clash)}")

    left_s = left.withColumn("_t", seconds_of(left, left_time))
    right_s = right.withColumn("_rt", seconds_of(right, right_time)).where(F.col(by).isNotNull() & F.col("_rt").isNotNull())
    secs = _asked_seconds(left if asked is None else asked, _counted_seconds(right_s, by), by, left_time, bucket_seconds)
    if tolerance is not None:
        secs = secs.where(F.col("gap") <= F.lit(tolerance))
    found = right_s.withColumnsRenamed({by: "_by", "_rt": "match_t"})
    if ties == "first":
        order_cols = list(tie_order) if tie_order else [right_time] + [
            c for c in right.columns if c not in (by, right_time)]
        order: list[Column] = []
        for c in order_cols:
            order.extend(nulls_last(F.col(c)))
        # The first row of every second, then the first of the seconds that tie.
        found = keep_first(found, ["_by", "match_t"], order)
        tied = secs.join(found, (secs[by] == found["_by"]) & (secs["match_t"] == found["match_t"])).drop("_by", "match_t")
        out = left_s.join(keep_first(tied, [by, "t"], order).withColumnRenamed("t", "_t"), [by, "_t"])
        return out.withColumnRenamed("gap", gap_col).drop("_t")

    # Left rows learn their nearest seconds first and meet the right rows last, so tied rows multiply only the result.
    placed = left_s.join(secs.withColumnsRenamed({"t": "_t", "match_t": "_m"}), [by, "_t"])
    out = placed.join(found, (placed[by] == found["_by"]) & (placed["_m"] == found["match_t"])).drop("_by", "_m", "match_t")
    return out.withColumnRenamed("gap", gap_col).drop("_t")


def count_nearest(left: DataFrame, right: DataFrame, by: str, left_time: str, right_time: str, name: str = "matches",
                  bucket_seconds: int = DAY_SECONDS, asked: DataFrame | None = None) -> DataFrame:
    """Left rows with the number of rows that `nearest_join` would match each to, without making these; none: absent.

    `asked` is as in `nearest_join`.
    """
    right_s = right.select(by, seconds_of(right, right_time).alias("_rt")).where(F.col(by).isNotNull() & F.col("_rt").isNotNull())
    seconds = _counted_seconds(right_s, by)
    secs = _asked_seconds(left if asked is None else asked, seconds, by, left_time, bucket_seconds)
    counts = secs.join(seconds.withColumnRenamed("rt", "match_t"), [by, "match_t"]) \
        .groupBy(by, F.col("t").alias("_t")).agg(F.sum("rows").alias(name))
    return left.withColumn("_t", seconds_of(left, left_time)).join(counts, [by, "_t"]).select(*left.columns, name)


def _counted_seconds(right_s: DataFrame, by: str) -> DataFrame:
    """(by, rt, rows): the distinct seconds of the right rows.

    With a count, Spark doesn't merge this step with a distinct in `right`, so
    that a join with the right rows can read the same shuffle.
    """
    return right_s.groupBy(by, F.col("_rt").alias("rt")).agg(F.count(F.lit(1)).alias("rows")).where("rows > 0")


def _asked_seconds(asked: DataFrame, seconds: DataFrame, by: str, left_time: str, bucket_seconds: int) -> DataFrame:
    return nearest_seconds(asked.select(by, seconds_of(asked, left_time).alias("t")), seconds.select(by, "rt"),
                           by=by, bucket_seconds=bucket_seconds)
