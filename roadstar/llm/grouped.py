"""Compare rows that share a bucket, in blocks of bounded size, and emit few links.

Candidate searches put rows into buckets and compare the rows of each bucket
with each other. One bucket may hold a third of all rows, so a bucket is cut
into blocks and every pair of blocks is its own group: no task ever holds more
than two blocks, and no pair is lost. Inside a group the links found are
reduced to a spanning forest, so the output grows with the rows, not with the
pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deal_blocks(rows: DataFrame, bucket: str, member: str, block_rows: int) -> DataFrame:
    """Rows of buckets with two members or more, with the block pairs they take part in.

    Adds `mine` (the row's block), `lo` and `hi` (the pair of blocks). A bucket
    of up to `block_rows` rows has the one pair (0, 0); a larger one repeats
    each row once for every block.
    """
    counts = rows.groupBy(bucket).agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    blocks = F.ceil(F.col("members") / F.lit(block_rows)).cast("long")
    return (rows.join(counts, bucket)
            .withColumn("mine", F.pmod(F.xxhash64(F.col(member), F.lit("block")), blocks))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
            .withColumn("lo", F.least("mine", "other")).withColumn("hi", F.greatest("mine", "other"))
            .drop("members", "other"))


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete groups from batches sorted by `keys`, each with the offsets where its groups begin and end.

    A group that continues in the next batch is carried over, so memory holds
    one batch and one group.
    """
    held: list[pa.Table] = []

    def starts(table: pa.Table) -> np.ndarray:
        new = np.zeros(table.num_rows, dtype=bool)
        new[:1] = True
        for key in keys:
            values = table[key].to_numpy()
            new[1:] |= values[1:] != values[:-1]
        return np.flatnonzero(new)

    def group(table: pa.Table) -> tuple:
        return tuple(table[key][0].as_py() for key in keys)

    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        begins = starts(table)
        if held and group(table) == group(held[0]):
            if len(begins) == 1:
                held.append(table)
                continue
            held.append(table.slice(0, begins[1]))
            table, begins = table.slice(begins[1]), begins[1:] - begins[1]
        if held:
            whole = pa.concat_tables(held)
            yield whole, np.array([0, whole.num_rows])
        if len(begins) > 1:
            yield table.slice(0, begins[-1]), begins
        held = [table.slice(begins[-1])]
    if held:
        whole = pa.concat_tables(held)
        yield whole, np.array([0, whole.num_rows])


def spanning_labels(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For `count` nodes joined by the links left[i]-right[i], the smallest node of each node's component."""
    label = np.arange(count)
    while True:
        low = np.minimum(label[left], label[right])
        step = label.copy()
        np.minimum.at(step, label[left], low)
        np.minimum.at(step, label[right], low)
        step = step[step]
        if np.array_equal(step, label):
            return label
        label = step
