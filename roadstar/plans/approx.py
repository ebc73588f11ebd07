"""Approximate distinct counts and quantiles with mergeable sketches.

Distinct accidents per fact cell are held as HyperLogLog sketches
(`hll_sketch_agg`). Sketches merge (`hll_union_agg`), so a daily or per-place
figure is rolled up from the slot cells without rereading the parts, and an
accident that spans several slots is counted once, which a sum of cell counts
cannot do. Small groups stay in the sketch's exact mode.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar import REGIONS
from roadstar.plans.star import StarInputs, nearest_gaps, star_inputs
from roadstar.schemas import FACT_KEYS

HLL_LG_CONFIG_K = 14
QUANTILE_ACCURACY = 10_000


def cell_sketches(inputs: StarInputs, lg_config_k: int = HLL_LG_CONFIG_K, ties: str = "all") -> DataFrame:
    """One HLL sketch of accident ids per slot-grain fact cell."""
    return inputs.facts("slots", F.hll_sketch_agg("id", lg_config_k).alias("id_sketch"), ties=ties)


def distinct_per_cell(inputs: StarInputs, lg_config_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    return cell_sketches(inputs, lg_config_k).select(
        *FACT_KEYS, F.hll_sketch_estimate("id_sketch").cast("double").alias("distinct_accidents_est"))


def daily_rollup(inputs: StarInputs, lg_config_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """Distinct accidents per (zip, street, day), merged from the slot-cell sketches.

    Cells that differ only in tied observations hold the same accidents, so
    one of them is merged.
    """
    cells = cell_sketches(inputs, lg_config_k, ties="first")
    return cells.groupBy("zipcode", "street", F.to_date("time").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_union_agg("id_sketch")).cast("double").alias("distinct_accidents_est"))


def gap_quantiles(gaps: DataFrame, parts: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per airport: parts with a gap and the approximate 50th, 90th and 99th percentile gap."""
    with_airport = gaps.join(parts.select("id", "time", "airport"), ["id", "time"])
    q = F.percentile_approx("gap_seconds", [0.5, 0.9, 0.99], accuracy)
    return with_airport.groupBy("airport").agg(F.count(F.lit(1)).alias("parts"), q.alias("_q")).select(
        "airport", "parts", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


# Jobs over a source folder -------------------------------------------------

def distinct_accidents_per_cell_approx(spark: SparkSession, source_dir: str,
                                       regions: Iterable[str] = REGIONS) -> DataFrame:
    """Approximate distinct accidents per slot-grain fact cell."""
    return distinct_per_cell(star_inputs(spark, source_dir, regions))


def distinct_accidents_daily_rollup_approx(spark: SparkSession, source_dir: str,
                                           regions: Iterable[str] = REGIONS) -> DataFrame:
    """Approximate distinct accidents per place and day, rolled up from slot-cell sketches."""
    return daily_rollup(star_inputs(spark, source_dir, regions))


def nearest_gap_quantiles_approx(spark: SparkSession, source_dir: str,
                                 regions: Iterable[str] = REGIONS) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the start-grain nearest gap per station."""
    si = star_inputs(spark, source_dir, regions)
    parts = si.parts("start")
    return gap_quantiles(nearest_gaps(parts, si.weather_dim), parts)
