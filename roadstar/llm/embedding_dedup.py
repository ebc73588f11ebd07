"""Near-duplicate embeddings: random-hyperplane hashing in several tables, exact cosines, connected components.

The sides of random hyperplanes that a vector lies on form its signature in a
table; vectors with the same signature and label share a bucket and are
compared exactly. The number of planes follows the number of distinct vectors,
so buckets stay small, and the number of tables follows from it, so that a pair
at the threshold is missed with at most a given chance at every size. Exact
copies are compared once, through one of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.llm.components import connected_components
from roadstar.llm.grouped import deal_blocks, spanning_labels, whole_groups
from roadstar.llm.inputs import read_table
from roadstar.session import ensure_checkpoint_dir

#: Vectors that a bucket should hold on average.
BUCKET_ROWS = 256


def plan_tables(vectors: int, min_cosine: float, miss: float) -> tuple[int, int]:
    """(planes per table, tables) so that a pair at `min_cosine` meets in some table with chance 1 - `miss`."""
    planes = min(31, max(4, round(math.log2(max(vectors, 1) / BUCKET_ROWS))))
    same_side = 1 - math.acos(min_cosine) / math.pi
    return planes, math.ceil(math.log(miss) / math.log(1 - same_side ** planes))


def _units(vectors: pa.ListArray) -> np.ndarray:
    """Rows of unit length in double precision; all lists must have one length."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def signatures(planes: int, tables: int, seed: int):
    """A UDF giving each vector's signature in every table."""
    @F.arrow_udf("array<int>")
    def of(vectors: pa.Array) -> pa.Array:
        out: list = [None] * len(vectors)
        sizes = np.array([len(v) for v in vectors.to_pylist()])
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            normals = np.random.default_rng([seed, int(size)]).standard_normal((int(size), planes * tables))
            sides = (_units(vectors.take(pa.array(at))) @ normals > 0).reshape(len(at), tables, planes)
            for row, signature in zip(at, sides @ (1 << np.arange(planes))):
                out[row] = signature.tolist()
        return pa.array(out, pa.list_(pa.int32()))
    return of


def _compare(min_cosine: float):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["bucket", "lo", "hi"]):
            for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                rows = table.slice(begin, end - begin).combine_chunks()
                units = _units(rows["embedding"].combine_chunks())
                linked = units @ units.T >= min_cosine
                np.fill_diagonal(linked, False)
                label = rows["label"].to_numpy()
                linked &= label[:, None] == label
                if rows["lo"][0] != rows["hi"][0]:
                    mine = rows["mine"].to_numpy()
                    linked &= mine[:, None] != mine
                left, right = np.nonzero(linked)
                if not len(left):
                    continue
                # A pair counts in the first table in which it meets, and only there.
                signed = np.array(rows["signature"].to_pylist(), dtype=np.int32)[:, :rows["in_table"][0].as_py()]
                first = ~(signed[left] == signed[right]).any(axis=1)
                copies = rows["copies"].to_numpy()
                links = np.bincount(left[first], weights=copies[right[first]], minlength=len(rows)).astype(np.int64)
                root = spanning_labels(len(rows), left, right)
                ids = rows["node"].to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[root]), pa.array(links)],
                                                 ["node", "tied_to", "links"])
    return of


def embedding_groups(vectors: DataFrame, min_cosine: float = 0.93, miss: float = 1e-3, seed: int = 7,
                     block_rows: int = 2048) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every vector.

    Vectors are linked if their labels are equal and not null and their cosine
    is at least `min_cosine`; `n_links` counts the other vectors linked
    directly, `component_id` is the smallest vec_id reachable. A vector that
    is null, empty or zero, or holds a null or non-finite component, is linked
    with nothing, and neither are vectors of different lengths. Rows that
    repeat a vec_id count as vectors of their own, each with its own links, and
    so do rows without one, whose group is named by the ids of the others. An
    empty table gives an empty result.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", "label", "embedding")
    # Different vectors may share a vec_id, so they are linked by numbers of their own, which the checkpoint fixes.
    distinct = (rows.where(usable).groupBy("label", "embedding")
                .agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
                .withColumn("node", F.monotonically_increasing_id()).checkpoint())
    planes, tables = plan_tables(distinct.count(), min_cosine, miss)
    signed = distinct.drop("first_id").withColumn("signature", signatures(planes, tables, seed)("embedding")).checkpoint()

    buckets = signed.select("node", "label", F.size("embedding").alias("length"), F.posexplode("signature").alias("in_table", "side")) \
        .select("node", "in_table", F.xxhash64("label", "length", "in_table", "side").alias("bucket"))
    keys = ["bucket", "lo", "hi"]
    dealt = deal_blocks(buckets, "bucket", "node", block_rows)
    found = (dealt.join(signed, "node").repartition(*keys).sortWithinPartitions(*keys)
             .mapInArrow(_compare(min_cosine), "node bigint, tied_to bigint, links bigint").checkpoint())
    groups = connected_components(found, "node", "tied_to").withColumnRenamed("id", "node")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    grouped = distinct.join(links, "node", "left").join(groups, "node", "left") \
        .withColumn("group", F.coalesce("component_id", "node")).drop("component_id")
    names = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    of_vector = grouped.join(names, "group").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    joined = rows.where(usable).join(of_vector, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                       F.col("vec_id").alias("component_id"))
    return joined.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.93 or more within a label."""
    return embedding_groups(read_table(spark, source_dir, "embeddings"), min_cosine=0.93)
