"""Reports on weather stations: silences, the panel of stations by 3-hour slots, a forecast from it, and weather lift.

Rows are counted per station and second, or per station and slot, before they
meet anything else, so a busy station costs no more than the time it spans.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar import REGIONS
from roadstar.functions.timecols import DAY_SECONDS, SLOT_SECONDS, epoch_seconds, floor_seconds, from_epoch_seconds
from roadstar.operators.gaps import consecutive_times
from roadstar.plans.accidents import parts_for
from roadstar.plans.star_jobs import hotspots_slots
from roadstar.plans.weather import weather_dimension
from roadstar.sources.inputs import read_weather_log


def station_silences(weather_dim: DataFrame, parts: DataFrame, limit_seconds: int) -> DataFrame:
    """Pairs of consecutive observation times more than `limit_seconds` apart, with the accidents between them.

    A silence is laid over the days it touches and meets the accidents of the
    same station and day.
    """
    silences = consecutive_times(weather_dim, "airport", "time").where(F.col("until") - F.col("since") > limit_seconds)
    days = F.sequence(floor_seconds(F.col("since"), DAY_SECONDS), floor_seconds(F.col("until"), DAY_SECONDS),
                      F.lit(DAY_SECONDS).cast("long"))
    times = parts.where(F.col("airport").isNotNull()).groupBy("airport", epoch_seconds(F.col("time")).alias("t")) \
        .agg(F.count(F.lit(1)).alias("at_once")).withColumn("day", floor_seconds(F.col("t"), DAY_SECONDS))
    nearer = F.least(F.col("t") - F.col("since"), F.col("until") - F.col("t"))
    inside = silences.withColumn("day", F.explode(days)).join(times, ["airport", "day"]) \
        .where((F.col("t") > F.col("since")) & (F.col("t") < F.col("until"))) \
        .groupBy("airport", "since").agg(F.sum("at_once").alias("parts"), F.max(nearer).alias("max_match_seconds"))
    return silences.join(inside, ["airport", "since"], "left").select(
        "airport", from_epoch_seconds(F.col("since")).alias("silence_start"),
        from_epoch_seconds(F.col("until")).alias("silence_end"), (F.col("until") - F.col("since")).alias("silence_seconds"),
        F.coalesce("parts", F.lit(0)).cast("long").alias("parts"), "max_match_seconds")


def slot_panel(weather_dim: DataFrame, parts: DataFrame) -> DataFrame:
    """One row for every 3-hour slot from a station's first observation to its last, with accidents and mean readings."""
    slot = floor_seconds(epoch_seconds(F.col("time")), SLOT_SECONDS)
    readings = weather_dim.groupBy("airport", slot.alias("slot")).agg(
        F.count(F.lit(1)).alias("observations"), F.avg("temperature").alias("avg_temperature"),
        F.avg("humidity").alias("avg_humidity"))
    accidents = parts.groupBy("airport", slot.alias("slot")).agg(F.count(F.lit(1)).alias("accidents"))
    every_slot = readings.groupBy("airport").agg(F.min("slot").alias("first"), F.max("slot").alias("last")) \
        .select("airport", F.explode(F.sequence("first", "last", F.lit(SLOT_SECONDS).cast("long"))).alias("slot"))
    return every_slot.join(readings, ["airport", "slot"], "left").join(accidents, ["airport", "slot"], "left").select(
        "airport", from_epoch_seconds(F.col("slot")).alias("slot_start"),
        F.coalesce("accidents", F.lit(0)).cast("long").alias("accidents"),
        F.coalesce("observations", F.lit(0)).cast("long").alias("observations"), "avg_temperature", "avg_humidity")


def forecast_slots(panel: DataFrame, cutoff: str) -> DataFrame:
    """Expected accidents for the panel's slots from `cutoff` on, learned from the slots before it.

    A station's mean is scaled by how busy the hour of day is: the accidents of
    all stations in that slot of the day over those expected from the stations'
    means alone. Stations without an earlier slot are left out.
    """
    later = F.col("slot_start") >= F.lit(cutoff).cast("timestamp_ntz")
    by_hour = panel.where(~later).groupBy("airport", F.hour("slot_start").alias("hour")) \
        .agg(F.sum("accidents").alias("accidents"), F.count(F.lit(1)).alias("slots"))
    means = by_hour.groupBy("airport").agg((F.sum("accidents") / F.sum("slots")).alias("mean"))
    busy = by_hour.join(means, "airport").groupBy("hour") \
        .agg(F.sum("accidents").alias("seen"), F.sum(F.col("mean") * F.col("slots")).alias("expected")) \
        .select("hour", F.when(F.col("expected") > 0, F.col("seen") / F.col("expected")).alias("factor"))
    return panel.where(later).withColumn("hour", F.hour("slot_start")).join(means, "airport").join(busy, "hour", "left") \
        .select("airport", "slot_start", "accidents", (F.col("mean") * F.coalesce("factor", F.lit(1.0))).alias("predicted"))


def weather_lift(hotspots: DataFrame, weather_dim: DataFrame) -> DataFrame:
    """Per weather condition its share of hotspot cells over its share of observations."""
    counts = hotspots.select("weather_condition", F.lit(1).alias("hot"), F.lit(0).alias("seen")) \
        .unionByName(weather_dim.select("weather_condition", F.lit(0).alias("hot"), F.lit(1).alias("seen"))) \
        .groupBy("weather_condition").agg(F.sum("hot").alias("hotspot_cells"), F.sum("seen").alias("observations"))
    totals = counts.agg(F.struct(F.sum("hotspot_cells").alias("hot"), F.sum("observations").alias("seen"))).scalar()
    hot_share = F.when(totals["hot"] > 0, F.col("hotspot_cells") / totals["hot"])
    return counts.select("weather_condition", "hotspot_cells", "observations", hot_share.alias("hotspot_share"),
                         (F.col("observations") / totals["seen"]).alias("observation_share")) \
        .withColumn("lift", F.col("hotspot_share") / F.col("observation_share"))


# Jobs over a source folder -------------------------------------------------

def station_silence_alerts(spark: SparkSession, source_dir: str, regions: Iterable[str] = REGIONS,
                           limit_seconds: int = SLOT_SECONDS) -> DataFrame:
    """Stretches without an observation longer than the limit, and how far matches of accidents in them reach."""
    return station_silences(weather_dimension(read_weather_log(spark, source_dir)),
                            parts_for(spark, source_dir, "start", regions), limit_seconds)


def station_slot_panel(spark: SparkSession, source_dir: str, regions: Iterable[str] = REGIONS) -> DataFrame:
    """The complete table of stations by 3-hour slots, so that slots without accidents count too."""
    return slot_panel(weather_dimension(read_weather_log(spark, source_dir)), parts_for(spark, source_dir, "start", regions))


def slot_accident_forecast(spark: SparkSession, source_dir: str, regions: Iterable[str] = REGIONS,
                           cutoff: str = "2020-01-01 00:00:00") -> DataFrame:
    """Accidents expected near each station in each 3-hour slot from the cutoff on, beside those that happened."""
    return forecast_slots(station_slot_panel(spark, source_dir, regions), cutoff)


def hotspot_weather_lift(spark: SparkSession, source_dir: str, regions: Iterable[str] = REGIONS,
                         threshold: int = 3) -> DataFrame:
    """Weather conditions that hotspots have more often than the weather itself does."""
    return weather_lift(hotspots_slots(spark, source_dir, regions, threshold),
                        weather_dimension(read_weather_log(spark, source_dir)))
