"""Wall-clock time arithmetic on TIMESTAMP_NTZ columns.

Times carry no zone. Epoch seconds are computed from the date and clock
fields, reading the wall clock as UTC, and converted back by adding an interval
to the NTZ epoch, so no result depends on the session time zone. Everything
stays a built-in expression (codegen, no UDF).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOT_SECONDS = 3 * 3600
DAY_SECONDS = 86400


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds of a wall-clock time, reading it as UTC (fractions dropped).

    `unix_timestamp` never passes a zoneless time through a time zone;
    `timestamp_diff` would convert through the session zone and shift wall
    times that fall into a daylight-saving gap there. It drops fractions
    towards 1970, so seconds before that are built from the date and clock
    fields, which takes several times as long.
    """
    wall = ts.cast("timestamp_ntz")
    seconds = F.unix_timestamp(wall)
    days = F.unix_date(F.to_date(wall)).cast("long")
    fields = days * F.lit(DAY_SECONDS) + F.hour(wall) * F.lit(3600) + F.minute(wall) * F.lit(60) + F.second(wall)
    return F.when(seconds > 0, seconds).otherwise(fields)


def from_epoch_seconds(seconds: Column) -> Column:
    """The wall-clock TIMESTAMP_NTZ of an epoch second."""
    return _epoch() + seconds * F.expr("INTERVAL '1' SECOND")


def cut_to_second(ts: Column) -> Column:
    """Drop fractions of a second from a wall-clock time."""
    return from_epoch_seconds(epoch_seconds(ts))


def floor_seconds(seconds: Column, width: int) -> Column:
    """Floor epoch seconds to a multiple of `width` (days start at multiples of 86400)."""
    return seconds - F.pmod(seconds, F.lit(width))


def calendar_fields(ts: Column) -> list[Column]:
    """hour, day of month, month, quarter and year of a wall-clock time."""
    return [
        F.hour(ts).alias("hour"),
        F.dayofmonth(ts).alias("day"),
        F.month(ts).alias("month"),
        F.quarter(ts).alias("quarter"),
        F.year(ts).alias("year"),
    ]
