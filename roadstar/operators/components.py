"""Connected components of grid cells that touch (8-neighbourhood).

Minimum-label propagation with pointer jumping, entirely in DataFrames: each
round, a cell takes the smallest label among itself and its neighbours, then
the label of its label. Edges are found with an equi-join on neighbour
coordinates (nine offsets per cell), never by pairing all cells. Each round's
labels are checkpointed to the session's reliable checkpoint folder, which
cuts the lineage that would otherwise grow with every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstar.session import ensure_checkpoint_dir

OFFSETS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]


def touching_pairs(cells: DataFrame, x: str = "cell_lat", y: str = "cell_lng") -> DataFrame:
    """(x, y, nx, ny) for every pair of cells whose indices differ by at most 1 (self included)."""
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in OFFSETS])
    probes = cells.select(x, y, F.explode(offsets).alias("o")).select(
        x, y, (F.col(x) + F.col("o.dx")).alias("nx"), (F.col(y) + F.col("o.dy")).alias("ny"))
    targets = cells.select(F.col(x).alias("nx"), F.col(y).alias("ny"))
    return probes.join(targets, ["nx", "ny"])


def grid_components(cells: DataFrame, x: str = "cell_lat", y: str = "cell_lng") -> DataFrame:
    """(x, y, label_x, label_y): each cell with the smallest (x, y) cell of its component."""
    spark = cells.sparkSession
    ensure_checkpoint_dir(spark)
    edges = touching_pairs(cells.select(x, y).distinct(), x, y).checkpoint()
    labels = edges.select(x, y).distinct().select(x, y, F.struct(F.col(x).alias("lx"), F.col(y).alias("ly"))
                                                  .alias("label"))
    labels = labels.checkpoint()
    while True:
        neighbour = edges.join(labels.select(F.col(x).alias("nx"), F.col(y).alias("ny"), "label"), ["nx", "ny"])
        step = neighbour.groupBy(x, y).agg(F.min("label").alias("label"))
        jump = step.alias("a").join(
            step.select(F.col(x).alias("jx"), F.col(y).alias("jy"), F.col("label").alias("label2")),
            (F.col("a.label.lx") == F.col("jx")) & (F.col("a.label.ly") == F.col("jy")), "left")
        nxt = jump.select(x, y, F.least("label", F.coalesce("label2", "label")).alias("label")).checkpoint()
        changed = nxt.join(labels.withColumnRenamed("label", "old"), [x, y]) \
            .where(F.col("label") != F.col("old")).limit(1).count()
        labels = nxt
        if changed == 0:
            return labels.select(x, y, F.col("label.lx").alias("label_x"), F.col("label.ly").alias("label_y"))
