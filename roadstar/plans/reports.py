"""Analytical reports over the accident facts, parts and matches.

Every report is a plain aggregate over fact cells (a part matched to k tied
observations counts once per tie, as in the facts), optionally enriched with
the geography of its place. Aggregates run partial-then-final, so hot cells
are combined map-side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadstar import REGIONS
from roadstar.operators.gaps import max_consecutive_gap
from roadstar.plans.accidents import GRAINS
from roadstar.plans.star import (
    FACT_COLUMNS,
    MATCH_COLUMNS,
    StarInputs,
    hotspots,
    nearest_match,
    star_inputs,
)
from roadstar.schemas import FACT_KEYS


def with_geography(facts: DataFrame, zips: DataFrame, *keys: str | Column) -> DataFrame:
    """Accidents and affected road length per zip code and `keys`, with the city, county and state of the zip code.

    Facts are summed up before the join, so that it sees few rows. Every fact's
    zip code is in the gazetteer.
    """
    totals = facts.groupBy("zipcode", *keys).agg(F.sum("accidents").alias("accidents"), F.sum("sum_distance").alias("sum_distance"))
    return totals.join(zips.select("zipcode", "city", "county", "state"), "zipcode")


def month_of(time: str) -> Column:
    """The first day of a time's month, under the same name."""
    return F.trunc(F.to_date(time), "month").alias(time)


def by_weather_condition(facts: DataFrame) -> DataFrame:
    """Accidents, severity and mean severity per weather condition (text exact, null a group)."""
    return facts.groupBy("weather_condition").agg(
        F.sum("accidents").alias("accidents"),
        F.sum("sum_severity").cast("long").alias("sum_severity"),
    ).withColumn("avg_severity", F.col("sum_severity") / F.col("accidents"))


def by_hour_daylight(facts: DataFrame) -> DataFrame:
    """Accidents and severity per hour of day and sunrise/sunset label."""
    return facts.groupBy(F.hour("time").alias("hour"), "sunrise_sunset").agg(
        F.sum("accidents").alias("accidents"),
        F.sum("sum_severity").cast("long").alias("sum_severity"),
    )


def monthly_by_state(geo_facts: DataFrame) -> DataFrame:
    """Accidents and affected road length per state, year and month (null state a group)."""
    return geo_facts.groupBy("state", F.year("time").alias("year"), F.month("time").alias("month")).agg(
        F.sum("accidents").alias("accidents"), F.sum("sum_distance").alias("sum_distance"))


def place_rollup(geo_facts: DataFrame) -> DataFrame:
    """Totals per (state, county, city), per (state, county), per state and overall."""
    rolled = geo_facts.rollup("state", "county", "city").agg(
        F.sum("accidents").alias("accidents"),
        F.grouping("state").alias("_gs"), F.grouping("county").alias("_gc"), F.grouping("city").alias("_gt"))
    level = (F.lit(3) - F.col("_gs") - F.col("_gc") - F.col("_gt")).cast("int")
    return rolled.select(level.alias("level"), "state", "county", "city", "accidents")


def flag_cube(facts: DataFrame) -> DataFrame:
    """Totals for every combination of the two road flags, subtotals and grand total."""
    return facts.cube("is_intersection", "is_traffic_signal").agg(
        F.sum("accidents").alias("accidents"),
        (F.sum("sum_severity") / F.sum("accidents")).alias("avg_severity"))


def top_places(geo_facts: DataFrame, k: int = 10) -> DataFrame:
    """The k places with most accidents, ties by street then zip code; rank 1 to k.

    `orderBy(...).limit(k)` plans as a per-partition top-k merged on one task,
    so only k rows per partition ever move.
    """
    per_place = geo_facts.groupBy("street", "zipcode", "city", "state").agg(
        F.sum("accidents").alias("accidents"))
    order = [F.col("accidents").desc(), F.col("street").asc_nulls_last(), F.col("zipcode").asc_nulls_last()]
    top = per_place.orderBy(*order).limit(k).coalesce(1)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "street", "zipcode", "city", "state", "accidents")


def severity_by_temperature_band(facts: DataFrame) -> DataFrame:
    """Accidents and mean severity per 10-degree band of the matched temperature."""
    band = (F.floor(F.col("temperature") / 10) * 10).cast("double")
    return facts.groupBy(band.alias("band_low")).agg(
        F.sum("accidents").alias("accidents"),
        (F.sum("sum_severity") / F.sum("accidents")).alias("avg_severity"))


def quarterly_trend(geo_facts: DataFrame) -> DataFrame:
    """Accidents per state and quarter with the change from the previous calendar quarter."""
    per_q = geo_facts.groupBy("state", F.year("time").alias("year"), F.quarter("time").alias("quarter")) \
        .agg(F.sum("accidents").alias("accidents")) \
        .withColumn("_q", F.col("year") * 4 + F.col("quarter") - 1)
    earlier = Window.partitionBy("state").orderBy("_q").rangeBetween(-1, -1)
    prev_acc = F.coalesce(F.first("accidents").over(earlier), F.lit(0)).cast("long")
    return per_q.select("state", "year", "quarter", "accidents", prev_acc.alias("prev_accidents")) \
        .withColumn("change", F.col("accidents") - F.col("prev_accidents"))


def hotspot_recurrence(hot: DataFrame) -> DataFrame:
    """Places that are hotspots in two or more distinct slots, with their largest count."""
    return hot.groupBy("zipcode", "street").agg(
        F.count_distinct("time").alias("hotspot_slots"), F.max("accidents").alias("max_accidents")
    ).where(F.col("hotspot_slots") >= 2)


def preview(hot: DataFrame, n: int = 20) -> DataFrame:
    """The first n hotspot cells by accidents (descending) then every key ascending, nulls last."""
    order = [F.col("accidents").desc()] + [F.col(c).asc_nulls_last() for c in FACT_KEYS]
    top = hot.orderBy(*order).limit(n).coalesce(1)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *hot.columns)


def condition_temperature(star: DataFrame) -> DataFrame:
    """Lookup rows per weather condition with their mean observation temperature."""
    return star.groupBy("weather_condition").agg(
        F.count(F.lit(1)).alias("accidents"), F.avg("temperature").alias("avg_temperature"))


def tie_inflation(match: DataFrame, grain: str) -> DataFrame:
    """Matched parts, match rows, tied parts and the largest tie of a nearest match."""
    per_part = match.groupBy("id", "time").agg(F.count(F.lit(1)).alias("k"))
    return per_part.agg(
        F.count(F.lit(1)).alias("matched_parts"),
        F.coalesce(F.sum("k"), F.lit(0)).cast("long").alias("match_rows"),
        F.count(F.when(F.col("k") > 1, True)).alias("tied_parts"),
        F.max("k").cast("long").alias("max_ties"),
    ).select(F.lit(grain).alias("grain"), "*")


def weight_conservation(parts: DataFrame, facts: DataFrame, grain: str) -> DataFrame:
    """Accidents with parts, those whose weights miss 1, total part weight and total fact weight."""
    per_acc = parts.groupBy("id").agg(F.sum("weight").alias("w")) \
        .select("w", F.lit(None).cast("double").alias("fw"))
    fact_w = facts.select(F.lit(None).cast("double").alias("w"), F.col("sum_weight").alias("fw"))
    both = per_acc.unionByName(fact_w)
    return both.agg(
        F.count("w").alias("accidents"),
        F.count(F.when(F.abs(F.col("w") - F.lit(1.0)) > F.lit(1e-9), True)).alias("unbalanced"),
        F.coalesce(F.sum("w"), F.lit(0.0)).alias("part_weight"),
        F.coalesce(F.sum("fw"), F.lit(0.0)).alias("fact_weight"),
    ).select(F.lit(grain).alias("grain"), "accidents", "unbalanced", "part_weight", "fact_weight")


def lost_accidents(inputs: StarInputs, grain: str) -> DataFrame:
    """Accidents that contribute to no fact, with the first reason.

    Every part of an accident shares its street, zip, daylight pair and
    airport, and the nearest match has no tolerance, so an accident is lost
    exactly when one of these accident-level tests fails.
    """
    proj = inputs.projected
    with_part = inputs.parts(grain).select("id").distinct().withColumn("_has_part", F.lit(True))
    places = inputs.place_dim().select("street", "zipcode").withColumn("_place", F.lit(True))
    stations = inputs.weather_dim.select("airport").distinct().withColumn("_station", F.lit(True))
    a = proj.select("id", "street", "zipcode", "airport", "sunrise_sunset", "civil_twilight") \
        .join(with_part, "id", "left") \
        .join(places, ["street", "zipcode"], "left") \
        .join(stations, "airport", "left")
    reason = (
        F.when(F.col("_has_part").isNull(), F.lit("no_part"))
        .when(F.col("street").isNull(), F.lit("no_street"))
        .when(F.col("_place").isNull(), F.lit("unknown_zip"))
        .when(F.col("sunrise_sunset").isNull() | F.col("civil_twilight").isNull(), F.lit("no_daylight"))
        .when(F.col("_station").isNull(), F.lit("no_weather"))
    )
    return a.select("id", reason.alias("reason")).where(F.col("reason").isNotNull())


def airport_coverage(weather_dim: DataFrame, match: DataFrame) -> DataFrame:
    """Per station: observations, longest silence, matched parts and farthest match used."""
    obs = weather_dim.groupBy("airport").agg(F.count(F.lit(1)).alias("observations"))
    silence = max_consecutive_gap(weather_dim.select("airport", "time"), "airport", "time") \
        .withColumnRenamed("max_gap", "max_silence_seconds")
    used = match.groupBy("airport").agg(
        F.count_distinct("id", "time").alias("matched_parts"),
        F.max("gap_seconds").alias("max_match_seconds"))
    out = obs.join(silence, "airport", "left").join(used, "airport", "left")
    return out.select("airport", "observations", "max_silence_seconds",
                      F.coalesce("matched_parts", F.lit(0)).cast("long").alias("matched_parts"),
                      "max_match_seconds")


# Jobs over a source folder -------------------------------------------------

def _facts(spark, source_dir, regions, grain="start"):
    si = star_inputs(spark, source_dir, regions)
    return si, si.facts(grain)


def _totals(spark, source_dir, regions, grain="start"):
    si = star_inputs(spark, source_dir, regions)
    return si, si.totals(grain)


def accidents_by_weather_condition(spark: SparkSession, source_dir: str,
                                   regions: Iterable[str] = REGIONS) -> DataFrame:
    """Accidents and severity by weather condition (start grain)."""
    return by_weather_condition(_facts(spark, source_dir, regions)[1])


def accidents_by_hour_daylight(spark: SparkSession, source_dir: str,
                               regions: Iterable[str] = REGIONS) -> DataFrame:
    """Accidents and severity by hour of day and daylight label (start grain)."""
    return by_hour_daylight(_totals(spark, source_dir, regions)[1])


def monthly_accidents_by_state(spark: SparkSession, source_dir: str,
                               regions: Iterable[str] = REGIONS) -> DataFrame:
    """Accidents and road length per state and month (start grain)."""
    si, facts = _totals(spark, source_dir, regions)
    return monthly_by_state(with_geography(facts, si.zips, month_of("time")))


def place_rollup_job(spark: SparkSession, source_dir: str, regions: Iterable[str] = REGIONS) -> DataFrame:
    """Accident totals rolled up over state, county and city."""
    si, facts = _totals(spark, source_dir, regions)
    return place_rollup(with_geography(facts, si.zips))


def flag_cube_job(spark: SparkSession, source_dir: str, regions: Iterable[str] = REGIONS) -> DataFrame:
    """Accident totals over the intersection and traffic-signal flags with subtotals."""
    return flag_cube(_totals(spark, source_dir, regions)[1])


def top_streets(spark: SparkSession, source_dir: str, regions: Iterable[str] = REGIONS,
                k: int = 10) -> DataFrame:
    """The k places with the most accidents (start grain)."""
    si, facts = _totals(spark, source_dir, regions)
    return top_places(with_geography(facts, si.zips, "street"), k)


def severity_by_temperature_band_job(spark: SparkSession, source_dir: str,
                                     regions: Iterable[str] = REGIONS) -> DataFrame:
    """Accidents and mean severity per 10-degree band of the matched temperature."""
    return severity_by_temperature_band(_facts(spark, source_dir, regions)[1])


def quarterly_trend_by_state(spark: SparkSession, source_dir: str,
                             regions: Iterable[str] = REGIONS) -> DataFrame:
    """Accidents per state and quarter with the change from the previous quarter."""
    si, facts = _totals(spark, source_dir, regions)
    return quarterly_trend(with_geography(facts, si.zips, month_of("time")))


def hotspot_recurrence_job(spark: SparkSession, source_dir: str, regions: Iterable[str] = REGIONS,
                           threshold: int = 3) -> DataFrame:
    """Places that are slot-grain hotspots in two or more distinct slots."""
    return hotspot_recurrence(hotspots(_facts(spark, source_dir, regions, "slots")[1], threshold))


def hotspot_preview(spark: SparkSession, source_dir: str, regions: Iterable[str] = REGIONS,
                    n: int = 20) -> DataFrame:
    """The first n slot-grain hotspot cells in a fixed order."""
    return preview(hotspots(_facts(spark, source_dir, regions, "slots")[1].select(*FACT_COLUMNS)), n)


def condition_temperature_facts(spark: SparkSession, source_dir: str,
                                regions: Iterable[str] = REGIONS) -> DataFrame:
    """Slot-grain lookups regrouped by condition with count and mean temperature."""
    return condition_temperature(star_inputs(spark, source_dir, regions).star("slots"))


def tie_inflation_report(spark: SparkSession, source_dir: str, regions: Iterable[str] = REGIONS) -> DataFrame:
    """How much tied nearest observations multiply parts, per grain."""
    si = star_inputs(spark, source_dir, regions)
    rows = [tie_inflation(nearest_match(si.parts(g), si.weather_dim).select(*MATCH_COLUMNS), g)
            for g in GRAINS]
    return rows[0].unionByName(rows[1])


def weight_conservation_check(spark: SparkSession, source_dir: str, regions: Iterable[str] = REGIONS,
                              grain: str = "slots") -> DataFrame:
    """Per grain: accidents with parts, unbalanced ones, total part weight and fact weight."""
    si = star_inputs(spark, source_dir, regions)
    return weight_conservation(si.parts(grain), si.totals(grain), grain)


def lost_accidents_job(spark: SparkSession, source_dir: str, regions: Iterable[str] = REGIONS,
                       grain: str = "start") -> DataFrame:
    """Accidents that contribute to no fact, with the first reason."""
    return lost_accidents(star_inputs(spark, source_dir, regions), grain)


def airport_weather_coverage(spark: SparkSession, source_dir: str,
                             regions: Iterable[str] = REGIONS) -> DataFrame:
    """Per station: observations, longest silence, parts matched and farthest match."""
    si = star_inputs(spark, source_dir, regions)
    match = nearest_match(si.parts("start"), si.weather_dim)
    return airport_coverage(si.weather_dim, match)
