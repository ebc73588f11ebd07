"""Star-schema jobs over a source folder: dimensions, nearest matches, lookups and facts.

Each job reads the raw inputs from `source_dir` and returns a lazy DataFrame.
`regions` picks accident shards (default all four); the gazetteer and the
weather log are always used whole.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar import REGIONS
from roadstar.plans.accidents import accidents_for, parts_for, zips_for
from roadstar.plans.star import (
    FACT_COLUMNS,
    MATCH_COLUMNS,
    hotspots,
    nearest_gaps,
    nearest_match,
    place_dimension,
    star_inputs,
    sun_dimension,
    time_dimension,
)
from roadstar.plans.weather import weather_dimension
from roadstar.sources.inputs import read_weather_log

DEFAULT_TOLERANCE_SECONDS = 3600


def _weather_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    return weather_dimension(read_weather_log(spark, source_dir))


def place_dimension_job(spark: SparkSession, source_dir: str, regions: Iterable[str] = REGIONS) -> DataFrame:
    """Distinct (street, zip) places of deduplicated accidents with their geography and id."""
    return place_dimension(accidents_for(spark, source_dir, regions), zips_for(spark, source_dir))


def time_dimension_start(spark: SparkSession, source_dir: str, regions: Iterable[str] = REGIONS) -> DataFrame:
    """Observed accident start seconds with calendar fields, keyed by epoch second."""
    return time_dimension(parts_for(spark, source_dir, "start", regions))


def time_dimension_slots(spark: SparkSession, source_dir: str, regions: Iterable[str] = REGIONS) -> DataFrame:
    """Observed 3-hour slot starts with calendar fields, keyed by epoch second."""
    return time_dimension(parts_for(spark, source_dir, "slots", regions))


def sun_dimension_job(spark: SparkSession, source_dir: str, regions: Iterable[str] = REGIONS,
                      grain: str = "start") -> DataFrame:
    """Observed daylight label pairs among parts, with ids."""
    return sun_dimension(parts_for(spark, source_dir, grain, regions))


def nearest_weather_gap(spark: SparkSession, source_dir: str, regions: Iterable[str] = REGIONS,
                        grain: str = "slots") -> DataFrame:
    """Each part's smallest gap to a complete observation at its airport."""
    return nearest_gaps(parts_for(spark, source_dir, grain, regions), _weather_dim(spark, source_dir))


def nearest_weather_match(spark: SparkSession, source_dir: str, regions: Iterable[str] = REGIONS,
                          grain: str = "start", ties: str = "all",
                          tolerance: int | None = None) -> DataFrame:
    """Each part with its nearest complete observations at its airport."""
    parts = parts_for(spark, source_dir, grain, regions)
    return nearest_match(parts, _weather_dim(spark, source_dir), ties=ties,
                         tolerance=tolerance).select(*MATCH_COLUMNS)


def nearest_weather_match_start(spark: SparkSession, source_dir: str,
                                regions: Iterable[str] = REGIONS) -> DataFrame:
    """Nearest match at start grain, ties kept."""
    return nearest_weather_match(spark, source_dir, regions, "start")


def nearest_weather_match_slots(spark: SparkSession, source_dir: str,
                                regions: Iterable[str] = REGIONS) -> DataFrame:
    """Nearest match at slot grain, ties kept."""
    return nearest_weather_match(spark, source_dir, regions, "slots")


def nearest_weather_first_tie(spark: SparkSession, source_dir: str, regions: Iterable[str] = REGIONS,
                              grain: str = "slots") -> DataFrame:
    """Nearest match keeping one observation per part, the first by time and readings."""
    return nearest_weather_match(spark, source_dir, regions, grain, ties="first")


def nearest_weather_within_tolerance(spark: SparkSession, source_dir: str,
                                     regions: Iterable[str] = REGIONS, grain: str = "start",
                                     tolerance: int = DEFAULT_TOLERANCE_SECONDS) -> DataFrame:
    """Nearest match, dropping parts whose nearest observation is further than the tolerance."""
    return nearest_weather_match(spark, source_dir, regions, grain, tolerance=tolerance)


def star_key_lookup(spark: SparkSession, source_dir: str, regions: Iterable[str] = REGIONS,
                    grain: str = "start") -> DataFrame:
    """Parts surviving the place, daylight and weather lookups, with their observation."""
    return star_inputs(spark, source_dir, regions).star(grain)


def facts_start(spark: SparkSession, source_dir: str, regions: Iterable[str] = REGIONS) -> DataFrame:
    """Fact cells at start grain."""
    return star_inputs(spark, source_dir, regions).facts("start").select(*FACT_COLUMNS)


def facts_slots(spark: SparkSession, source_dir: str, regions: Iterable[str] = REGIONS) -> DataFrame:
    """Fact cells at 3-hour slot grain."""
    return star_inputs(spark, source_dir, regions).facts("slots").select(*FACT_COLUMNS)


def hotspots_slots(spark: SparkSession, source_dir: str, regions: Iterable[str] = REGIONS,
                   threshold: int = 3) -> DataFrame:
    """Slot-grain fact cells with more than `threshold` accidents: the hotspot question."""
    return hotspots(facts_slots(spark, source_dir, regions), threshold)


def hotspots_start(spark: SparkSession, source_dir: str, regions: Iterable[str] = REGIONS,
                   threshold: int = 3) -> DataFrame:
    """Start-grain fact cells with more than `threshold` accidents."""
    return hotspots(facts_start(spark, source_dir, regions), threshold)


def accidents_per_hour_facts(spark: SparkSession, source_dir: str,
                             regions: Iterable[str] = REGIONS) -> DataFrame:
    """Slot-grain facts with accidents per hour, the slot count divided by three."""
    facts = facts_slots(spark, source_dir, regions)
    keys = [c for c in FACT_COLUMNS if c not in ("accidents", "sum_severity", "sum_distance", "sum_weight")]
    return facts.select(*keys, "accidents", (F.col("accidents") / F.lit(3.0)).alias("accidents_per_hour"))
