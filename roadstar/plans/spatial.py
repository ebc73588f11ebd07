"""Hot map cells: the spatial form of the hotspot question.

Deduplicated accidents are binned into cells of 0.01 degree by start position;
cells with at least `min_accidents` are dense, and touching dense cells
(8-neighbourhood) are grouped into regions by connected components.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar import REGIONS
from roadstar.operators.components import grid_components
from roadstar.plans.accidents import accidents_for

CELLS_PER_DEGREE = 100


def dense_cells(accidents: DataFrame, min_accidents: int = 5) -> DataFrame:
    """(cell_lat, cell_lng, accidents) of cells holding at least `min_accidents` accidents."""
    located = accidents.where(F.col("start_lat").isNotNull() & F.col("start_lng").isNotNull())
    cells = located.select(
        F.floor(F.col("start_lat") * CELLS_PER_DEGREE).cast("int").alias("cell_lat"),
        F.floor(F.col("start_lng") * CELLS_PER_DEGREE).cast("int").alias("cell_lng"))
    return cells.groupBy("cell_lat", "cell_lng").agg(F.count(F.lit(1)).alias("accidents")) \
        .where(F.col("accidents") >= F.lit(min_accidents))


def cell_regions(dense: DataFrame) -> DataFrame:
    """Dense cells with their region (its smallest cell) and the region's size."""
    comps = grid_components(dense.select("cell_lat", "cell_lng"))
    sized = comps.groupBy("label_x", "label_y").agg(F.count(F.lit(1)).alias("region_cells"))
    return dense.join(comps, ["cell_lat", "cell_lng"]).join(sized, ["label_x", "label_y"]).select(
        "cell_lat", "cell_lng", "accidents", F.col("label_x").alias("region_lat"),
        F.col("label_y").alias("region_lng"), "region_cells")


def hot_cell_regions(spark: SparkSession, source_dir: str, regions: Iterable[str] = REGIONS,
                     min_accidents: int = 5) -> DataFrame:
    """Dense map cells of accident start positions grouped into connected regions."""
    return cell_regions(dense_cells(accidents_for(spark, source_dir, regions), min_accidents))
