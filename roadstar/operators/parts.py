"""Row generators that turn an accident into time parts.

A part is one (accident, time) row. `explode_slots` splits the span from start
to end into fixed slots; `at_start` makes one part at the start time. Both are
narrow (no shuffle) and stay in whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstar.functions.timecols import SLOT_SECONDS, epoch_seconds, floor_seconds, from_epoch_seconds


def slot_starts(start_col: str, end_col: str, slot_seconds: int = SLOT_SECONDS):
    """Array of slot starts for a span, as epoch seconds.

    With b the start floored to the slot width, slots are b, b + w, ... while
    strictly before the end. The end is compared with the floored start, so an
    empty or inverted span still gets the slot of its start when the end lies
    after that slot's beginning. Null when either time is null.
    """
    s = epoch_seconds(F.col(start_col))
    e = epoch_seconds(F.col(end_col))
    b = floor_seconds(s, slot_seconds)
    return F.when(e > b, F.sequence(b, e - F.lit(1), F.lit(slot_seconds)))


def explode_slots(df: DataFrame, start_col: str = "start_time", end_col: str = "end_time",
                  slot_seconds: int = SLOT_SECONDS, time_col: str = "time",
                  weight_col: str = "weight", drop: tuple[str, ...] = ()) -> DataFrame:
    """One row per slot of each row's span, with `time` the slot start and weight 1/n.

    n is the row's number of slots, so the weights of one row add up to one.
    Rows with no slot (null times, or an end at or before the floored start)
    yield no row.
    """
    # A generator of one row computes the slots once; a filter would copy their expression.
    slots = F.explode(F.array(slot_starts(start_col, end_col, slot_seconds)))
    exploded = df.select("*", slots.alias("_slots")).select(
        "*",
        F.explode("_slots").alias("_slot"),
        (F.lit(1.0) / F.size("_slots")).alias(weight_col),
    )
    out = exploded.withColumn(time_col, from_epoch_seconds(F.col("_slot")))
    return out.drop("_slots", "_slot", *drop)


def at_start(df: DataFrame, start_col: str = "start_time", time_col: str = "time",
             weight_col: str = "weight", drop: tuple[str, ...] = ()) -> DataFrame:
    """One row per row with a start time, at that time, with weight 1."""
    out = df.where(F.col(start_col).isNotNull()).withColumns({
        time_col: F.col(start_col),
        weight_col: F.lit(1.0),
    })
    return out.drop(*drop)
