"""Combinations of road features, daylight, weather and severity that many accidents share."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar import REGIONS
from roadstar.plans.accidents import accidents_for, make_parts, project_accidents
from roadstar.plans.star import nearest_match
from roadstar.plans.weather import weather_dimension
from roadstar.session import ensure_checkpoint_dir
from roadstar.sources.inputs import read_weather_log

ROAD_FEATURES = ["amenity", "bump", "crossing", "give_way", "junction", "no_exit", "railway", "roundabout", "station", "stop",
                 "traffic_calming", "traffic_signal", "turning_loop"]


def accident_traits(accidents: DataFrame, weather_dim: DataFrame) -> DataFrame:
    """(id, traits) of every accident with a nearest observation: true road features, severity, daylight and weather."""
    matched = nearest_match(make_parts(project_accidents(accidents), "start").select("id", "time", "airport"), weather_dim, ties="first")
    named = [F.when(F.col(c), F.lit(c)) for c in ROAD_FEATURES]
    valued = [F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in ("severity", "sunrise_sunset", "civil_twilight")]
    weather = F.concat(F.lit("weather="), F.trim(F.lower("weather_condition")))
    return accidents.join(matched.select("id", "weather_condition"), "id").select(
        "id", F.array_distinct(F.array_compact(F.array(*named, *valued, weather))).alias("traits"))


def frequent_combinations(rows: DataFrame, items: str, min_percent: float) -> DataFrame:
    """(items, n, share, lift): every combination that at least `min_percent` of the rows hold together.

    Lift is the share over the product of the shares of the single items: how
    much more often they meet than by chance. Rows are grouped by shared
    beginnings of their item lists and mined per item, so none meets all others.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    baskets = rows.select(items).checkpoint()
    total = baskets.count()
    if not total:
        return baskets.select(items, F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("share"), F.lit(0.0).alias("lift"))
    # The miner rounds its least count up from a product of doubles, so it gets half a row less and the exact test follows.
    support = max(0.0, (min_percent * total / 100 - 0.5) / total)
    found = FPGrowth(itemsCol=items, minSupport=support, numPartitions=rows.sparkSession.sparkContext.defaultParallelism) \
        .fit(baskets).freqItemsets.where(F.col("freq") * 100 >= F.lit(float(min_percent)) * total) \
        .select(F.array_sort("items").alias(items), F.col("freq").alias("n")).checkpoint()
    single = found.where(F.size(items) == 1).select(F.col(items)[0].alias("item"), (F.col("n") / total).alias("alone"))
    chance = found.select(items, "n", F.explode(items).alias("item")).join(single, "item").groupBy(items, "n").agg(
        F.aggregate(F.array_sort(F.collect_list("alone")), F.lit(1.0), lambda done, share: done * share).alias("chance"))
    share = F.col("n") / total
    return chance.select(items, "n", share.alias("share"), (share / F.col("chance")).alias("lift"))


def frequent_accident_traits(spark: SparkSession, source_dir: str, regions: Iterable[str] = REGIONS,
                             min_percent: float = 2) -> DataFrame:
    """Trait combinations of at least `min_percent` of the accidents, with their count, share and lift."""
    rows = accident_traits(accidents_for(spark, source_dir, regions), weather_dimension(read_weather_log(spark, source_dir)))
    return frequent_combinations(rows, "traits", min_percent).withColumnRenamed("n", "accidents")
