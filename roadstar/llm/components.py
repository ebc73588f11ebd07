"""Connected components of a graph given as a table of links, by alternating large and small stars.

In a large-star step every node ties its larger neighbours to its smallest
neighbour; in a small-star step it ties its smaller neighbours to the smallest
of them. Both keep the components and flatten them, until each component is a
star around its smallest node. A step is a grouped minimum, which is reduced
before the shuffle, and a join on the node, so no task gathers the neighbours
of a hub. Each round is checkpointed to the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstar.session import ensure_checkpoint_dir


def _star(links: DataFrame, larger_only: bool) -> DataFrame:
    """Tie neighbours of each node `a` to the smallest node around it; `links` holds (a, b)."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    tied = links.where("b > a") if larger_only else links
    return tied.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(id, component_id): each node that can reach a smaller one, with the smallest it can reach.

    A node without a row here is the smallest of its component. Null ends and
    links of a node to itself are ignored; repeated links count once. Without
    links the result is empty.
    """
    ensure_checkpoint_dir(links.sparkSession)
    low, high = F.least(a, b), F.greatest(a, b)
    stars = (links.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
             .select(high.alias("a"), low.alias("b")).distinct().checkpoint())
    seen = None
    while True:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _star(both, larger_only=True).distinct()
        small = _star(large, larger_only=False).union(
            large.groupBy("a").agg(F.min("b").alias("b"))).distinct()
        stars = small.checkpoint()
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return stars.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
        seen = state
