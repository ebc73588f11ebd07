"""Under which weather accidents are more frequent than the time it lasts would suggest.

Accidents are compared with the seconds that a condition lasts at the same
station and hour of day, so that neither busy stations nor rush hours count as
weather. Windows cover one station and day, whatever a station reports.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadstar import REGIONS
from roadstar.functions.timecols import DAY_SECONDS, epoch_seconds, floor_seconds
from roadstar.operators.dedup import keep_first, nulls_last
from roadstar.plans.accidents import parts_for
from roadstar.plans.weather import weather_dimension
from roadstar.sources.inputs import read_weather_log

HOUR_SECONDS = 3600


def condition_spans(weather_dim: DataFrame, max_seconds: int) -> DataFrame:
    """(airport, since, until, weather_condition): the seconds during which each observation applies.

    It does until the station's next, for `max_seconds` at most. Of several at
    one time the first by readings counts. Observations are also laid into
    the stretch before their own if they can end one there.
    """
    width = max(DAY_SECONDS, max_seconds)
    first = keep_first(weather_dim, ["airport", "time"],
                       [c for name in ("temperature", "humidity", "weather_condition") for c in nulls_last(F.col(name))])
    timed = first.where(F.col("airport").isNotNull()).select(
        "airport", epoch_seconds(F.col("time")).alias("since"), F.trim(F.lower("weather_condition")).alias("weather_condition"))
    since, longest = F.col("since"), F.col("since") + max_seconds
    own = floor_seconds(since, width)
    laid = timed.withColumn("stretch", F.explode(F.array_distinct(F.array(own, floor_seconds(since - max_seconds, width)))))
    following = F.lead("since").over(Window.partitionBy("airport", "stretch").orderBy("since"))
    return laid.withColumn("until", F.least(longest, following)).where(F.col("stretch") == own) \
        .select("airport", "since", "until", "weather_condition")


def exposure(spans: DataFrame, starts: DataFrame, max_seconds: int) -> DataFrame:
    """(airport, hour, weather_condition, seconds, accidents) of `starts` (airport, t), one row per accident, under `spans`."""
    width = max(DAY_SECONDS, max_seconds)
    t, own = F.col("t"), floor_seconds(F.col("t"), width)
    counted = starts.where(F.col("airport").isNotNull()).groupBy("airport", "t").agg(F.count(F.lit(1)).alias("accidents"))
    rows = spans.withColumnRenamed("since", "t").withColumn(
        "stretch", F.explode(F.array_distinct(F.array(own, floor_seconds(F.col("until") - 1, width))))).unionByName(
        counted.withColumn("stretch", own), allowMissingColumns=True)
    # At equal times an observation comes before the accidents it applies to.
    so_far = Window.partitionBy("airport", "stretch").orderBy("t", F.col("accidents").isNotNull())
    current = F.last(F.when(F.col("accidents").isNull(), F.struct("until", "weather_condition")), ignorenulls=True).over(so_far)

    def piece(hour, seconds, accidents):
        return F.struct(F.pmod(F.floor(hour / HOUR_SECONDS), F.lit(24)).cast("int").alias("hour"),
                        seconds.cast("long").alias("seconds"), accidents.cast("long").alias("accidents"))
    hours = F.sequence(floor_seconds(t, HOUR_SECONDS), floor_seconds(F.col("until") - 1, HOUR_SECONDS), F.lit(HOUR_SECONDS).cast("long"))
    lasted = F.transform(hours, lambda h: piece(h, F.least("until", h + HOUR_SECONDS) - F.greatest(t, h), F.lit(0)))
    pieces = F.when(F.col("accidents").isNull() & (F.col("stretch") == own), lasted) \
        .when(F.col("accidents").isNotNull() & (F.col("current.until") > t), F.array(piece(t, F.lit(0), F.col("accidents"))))
    return rows.withColumn("current", current).select("airport", "current.weather_condition", F.inline(pieces)) \
        .groupBy("airport", "hour", "weather_condition").agg(F.sum("seconds").alias("seconds"), F.sum("accidents").alias("accidents"))


def risk_ratios(exposures: DataFrame) -> DataFrame:
    """Per condition: how long it applies, accidents under it, those expected from its share of the time, and their ratio."""
    alike = Window.partitionBy("airport", "hour")
    expected = F.sum("accidents").over(alike) * F.col("seconds") / F.sum("seconds").over(alike)
    return exposures.withColumn("expected", expected).groupBy("weather_condition").agg(
        F.sum("seconds").alias("exposure_seconds"), F.sum("accidents").alias("accidents"), F.sum("expected").alias("expected_accidents")) \
        .withColumn("ratio", F.when(F.col("expected_accidents") > 0, F.col("accidents") / F.col("expected_accidents")))


def weather_risk_ratio(spark: SparkSession, source_dir: str, regions: Iterable[str] = REGIONS, max_seconds: int = 10800) -> DataFrame:
    """Accidents under each weather condition against those expected from how long it lasts."""
    starts = parts_for(spark, source_dir, "start", regions).select("airport", epoch_seconds(F.col("time")).alias("t"))
    spans = condition_spans(weather_dimension(read_weather_log(spark, source_dir)), max_seconds)
    return risk_ratios(exposure(spans, starts, max_seconds))
