"""Slot facts appended region by region, with distinct accidents that add up across regions.

An accident can be in several cells, in the shards of two regions, or in a shard
that is loaded again, so counts of cells can't be added. Every stored cell
therefore holds a sketch of its accident ids next to its sums. Sketches of any
cells merge into the sketch of all their accidents, and one that is merged twice
changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar import REGIONS
from roadstar.plans.accidents import dedup_accidents, make_parts, project_accidents, zips_for
from roadstar.plans.approx import HLL_LG_CONFIG_K
from roadstar.plans.star import matched_facts, place_dimension, surviving_parts
from roadstar.plans.warehouse import append_table, overwrite_table
from roadstar.plans.weather import weather_dimension
from roadstar.session import ensure_checkpoint_dir
from roadstar.sources.inputs import read_accident_reports, read_weather_log

REGIONAL_DATABASE = "roadstar_regional"
REGIONAL_FACTS = "regional_facts"
REGIONAL_FACTS_DDL = (
    "region STRING, state STRING, time TIMESTAMP_NTZ, zipcode STRING, street STRING, sunrise_sunset STRING, "
    "civil_twilight STRING, airport STRING, weather_time TIMESTAMP_NTZ, temperature DOUBLE, humidity DOUBLE, "
    "weather_condition STRING, is_intersection BOOLEAN, is_traffic_signal BOOLEAN, accidents BIGINT, sum_severity BIGINT, "
    "sum_distance DOUBLE, sum_weight DOUBLE, accident_ids BINARY")


def region_cells(reports: DataFrame, zips: DataFrame, weather_dim: DataFrame, region: str) -> DataFrame:
    """The slot-grain fact cells of one region's reports, with their state and a sketch of their accident ids."""
    projected = project_accidents(dedup_accidents(reports))
    asked = make_parts(project_accidents(reports), "slots").select("airport", "time")
    known = surviving_parts(make_parts(projected, "slots"), place_dimension(projected, zips))
    cells = matched_facts(known, weather_dim, asked, F.hll_sketch_agg("id", HLL_LG_CONFIG_K).alias("accident_ids"))
    return cells.join(zips.select("zipcode", "state"), "zipcode").withColumn("region", F.lit(region))


def append_region(cells: DataFrame, database: str = REGIONAL_DATABASE) -> str:
    """Append cells to the stored facts, columns matched by name; returns the table's name."""
    return append_table(cells, database, REGIONAL_FACTS, REGIONAL_FACTS_DDL)


def monthly_distinct_accidents(stored: DataFrame) -> DataFrame:
    """(state, year, month, distinct_accidents_est) from stored cells; an accident counts once in each row."""
    return stored.groupBy("state", F.year("time").alias("year"), F.month("time").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_union_agg("accident_ids")).cast("double").alias("distinct_accidents_est"))


def regional_append_distinct_counts(spark: SparkSession, source_dir: str, database: str = REGIONAL_DATABASE,
                                    regions: Iterable[str] = REGIONS) -> DataFrame:
    """Start an empty fact table, append each region by itself, and answer from the table: accidents by state and month."""
    table = overwrite_table(spark.createDataFrame([], REGIONAL_FACTS_DDL), database, REGIONAL_FACTS, REGIONAL_FACTS_DDL)
    ensure_checkpoint_dir(spark)
    zips = zips_for(spark, source_dir)
    weather_dim = weather_dimension(read_weather_log(spark, source_dir)).checkpoint()  # every region reads it
    for region in regions:
        append_region(region_cells(read_accident_reports(spark, source_dir, [region]), zips, weather_dim, region), database)
    return monthly_distinct_accidents(spark.table(table))
