"""Weather over stretches of time: means over an accident's whole span, and frost that follows rain.

Observations make a step function per station. Both jobs cut time into days, so
a busy station is spread over as many tasks as it has days, and meet accidents
with observations of the same station and day only.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadstar import REGIONS
from roadstar.functions.timecols import DAY_SECONDS, epoch_seconds, floor_seconds, from_epoch_seconds
from roadstar.plans.accidents import parts_for, projected_for
from roadstar.plans.weather import weather_dimension
from roadstar.sources.inputs import read_weather_log


def _days(since, until):
    """The days that a stretch of epoch seconds touches, its last second included."""
    day = F.lit(DAY_SECONDS).cast("long")
    return F.sequence(floor_seconds(since, DAY_SECONDS), floor_seconds(until, DAY_SECONDS), day)


def daily_steps(readings: DataFrame, days: DataFrame) -> DataFrame:
    """(airport, day, steps): the readings that apply in each of `days`, with the seconds since and until they do.

    `readings` has one row per (airport, t). The reading that still applies when
    a day begins is its first step, marked `carried`. Only one small row per
    station and day takes part in carrying it over.
    """
    reading = F.struct("t", "temperature", "humidity")
    daily = readings.groupBy("airport", floor_seconds(F.col("t"), DAY_SECONDS).alias("day")).agg(
        F.array_sort(F.collect_list(reading)).alias("own"))
    latest = daily.select("airport", "day", F.element_at("own", -1).alias("latest"), F.lit(False).alias("wanted"))
    wanted = days.select("airport", "day", F.lit(None).cast(latest.schema["latest"].dataType).alias("latest"), F.lit(True).alias("wanted"))
    marks = latest.unionByName(wanted).groupBy("airport", "day").agg(
        F.max("latest").alias("latest"), F.max("wanted").alias("wanted"))
    before = Window.partitionBy("airport").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = marks.withColumn("before", F.last("latest", ignorenulls=True).over(before)).where("wanted").select("airport", "day", "before")
    own = F.coalesce("own", F.array().cast(daily.schema["own"].dataType))
    first = F.when(F.col("before").isNull(), F.slice(own, 1, 0)).otherwise(F.array("before"))
    found = carried.join(daily, ["airport", "day"], "left").select("airport", "day", F.concat(first, own).alias("all"))
    steps = F.transform("all", lambda x, i: F.struct(
        F.greatest(x["t"], F.col("day")).alias("since"),
        F.coalesce(F.get("all", i + 1)["t"], F.col("day") + DAY_SECONDS).alias("until"),
        x["temperature"].alias("temperature"), x["humidity"].alias("humidity"), (x["t"] < F.col("day")).alias("carried")))
    return found.select("airport", "day", steps.alias("steps"))


def span_weather(spans: DataFrame, weather_dim: DataFrame) -> DataFrame:
    """Weather over each span (id, airport, start_time, end_time), every second of it weighing the same.

    An observation applies until the station's next; those of one second count
    as one with their mean. Spans without an observation so far give no row.
    """
    readings = weather_dim.where(F.col("temperature").isNotNull() & F.col("humidity").isNotNull()) \
        .groupBy("airport", epoch_seconds(F.col("time")).alias("t")) \
        .agg(F.avg("temperature").alias("temperature"), F.avg("humidity").alias("humidity"))
    timed = spans.where(F.col("airport").isNotNull()).select(
        "id", "airport", epoch_seconds(F.col("start_time")).alias("s"), epoch_seconds(F.col("end_time")).alias("e")).where("s < e")
    per_day = timed.withColumn("day", F.explode(_days(F.col("s"), F.col("e") - 1)))
    steps = daily_steps(readings, per_day.select("airport", "day").distinct())

    def shared(step):
        return F.least(step["until"], F.col("e")) - F.greatest(step["since"], F.col("s"))
    hit = F.filter("steps", lambda step: shared(step) > 0)

    def total(value):
        return F.aggregate(F.transform("hit", value), F.lit(0.0), lambda done, x: done + x)
    # A carried reading was counted on the day before, unless the span begins on this one.
    fresh = F.filter("hit", lambda step: ~step["carried"] | (F.col("s") >= F.col("day")))
    by_day = per_day.join(steps, ["airport", "day"]).select("id", "s", "day", "e", hit.alias("hit")).where(F.size("hit") > 0).select(
        "id", total(lambda step: shared(step).cast("double")).alias("seconds"),
        total(lambda step: shared(step) * step["temperature"]).alias("heat"),
        total(lambda step: shared(step) * step["humidity"]).alias("damp"),
        F.array_min(F.transform("hit", lambda step: step["temperature"])).alias("lowest"), F.size(fresh).alias("fresh"))
    return by_day.groupBy("id").agg(
        F.sum("seconds").cast("long").alias("covered_seconds"), (F.sum("heat") / F.sum("seconds")).alias("avg_temperature"),
        (F.sum("damp") / F.sum("seconds")).alias("avg_humidity"), F.min("lowest").alias("min_temperature"),
        F.sum("fresh").cast("long").alias("observations"))


def frost_after_rain(starts: DataFrame, weather_dim: DataFrame, window_seconds: int, frost_limit: float) -> DataFrame:
    """(airport, t, wet_t, frost_t) for those of `starts` (airport, t) that rain and then unbroken frost preceded.

    Every observation is laid into its own day and those that its window
    reaches, so a match across midnight is found within one day.
    """
    wet = F.lower("weather_condition").rlike("rain|drizzle")
    times = weather_dim.where(F.col("airport").isNotNull()).groupBy("airport", epoch_seconds(F.col("time")).alias("t")).agg(
        F.coalesce(F.max(wet), F.lit(False)).alias("wet"),
        F.coalesce(F.max(F.col("temperature") <= frost_limit), F.lit(False)).alias("cold"),
        F.coalesce(F.max(F.col("temperature") > frost_limit), F.lit(False)).alias("warm"))
    wanted = starts.where(F.col("airport").isNotNull()).select("airport", "t").distinct()
    rows = times.select("*", F.lit(0).alias("side"), F.explode(_days(F.col("t"), F.col("t") + window_seconds)).alias("day")).unionByName(
        wanted.select("airport", "t", *[F.lit(False).alias(c) for c in ("wet", "cold", "warm")], F.lit(1).alias("side"),
                      floor_seconds(F.col("t"), DAY_SECONDS).alias("day")))

    onward = Window.partitionBy("airport", "day").orderBy("t", "side").rowsBetween(Window.unboundedPreceding, -1)
    back = Window.partitionBy("airport", "day").orderBy(F.desc("t"), F.desc("side")).rowsBetween(Window.unboundedPreceding, -1)
    t = F.col("t")
    # The first cold time after each row, the last wet time before it, and the first cold time since it was last wet or warm.
    ahead = rows.withColumn("next_cold", F.last(F.when(F.col("cold"), t), ignorenulls=True).over(back))
    runs = ahead.select("*", F.last(F.when(F.col("wet"), t), ignorenulls=True).over(onward).alias("wet_t"),
                        F.last(F.when(F.col("wet") | F.col("warm"), F.col("next_cold")), ignorenulls=True).over(onward).alias("frost_t"))
    # Frost ends with any warm observation; until then the latest cold time decides.
    state = F.when(F.col("warm"), F.struct(F.lit(None).cast("long").alias("wet_t"), F.lit(None).cast("long").alias("frost_t"))) \
        .when(F.col("cold"), F.struct("wet_t", "frost_t"))
    found = runs.select("airport", "t", "side", F.last(state, ignorenulls=True).over(onward).alias("state")).where("side = 1")
    return found.where(t - F.col("state.wet_t") <= window_seconds).select("airport", "t", "state.*")


# Jobs over a source folder -------------------------------------------------

def accident_span_weather(spark: SparkSession, source_dir: str, regions: Iterable[str] = REGIONS) -> DataFrame:
    """Mean and lowest readings over the whole time that each accident affected traffic."""
    return span_weather(projected_for(spark, source_dir, regions), weather_dimension(read_weather_log(spark, source_dir)))


def frost_after_rain_accidents(spark: SparkSession, source_dir: str, regions: Iterable[str] = REGIONS,
                               window_seconds: int = DAY_SECONDS, frost_limit: float = 32) -> DataFrame:
    """Accidents on roads that were probably icy: rain, then frost without a thaw until the accident."""
    parts = parts_for(spark, source_dir, "start", regions).select("id", "time", "airport", "severity") \
        .withColumn("t", epoch_seconds(F.col("time")))
    icy = frost_after_rain(parts, weather_dimension(read_weather_log(spark, source_dir)), window_seconds, frost_limit)
    return parts.join(icy, ["airport", "t"]).select(
        "id", "time", "airport", "severity", from_epoch_seconds(F.col("wet_t")).alias("wet_time"),
        from_epoch_seconds(F.col("frost_t")).alias("frost_time"))
