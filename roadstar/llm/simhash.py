"""Near-duplicate documents by 64-bit similarity fingerprints, linked at a small bit distance.

Two fingerprints at most d bits apart meet in the middle: each can reach a
common value by flipping at most d/2 of its bits. Fingerprints are cut into two
32-bit halves first. Of two fingerprints at most 4 bits apart, one half differs
in at most 2 bits, so it is enough that every half emits all values within one
flipped bit: 33 values a half in place of 2,081 for the whole fingerprint. Rows
that share a value are compared in full, so the links are exactly the pairs
within the distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.llm.components import connected_components
from roadstar.llm.grouped import deal_blocks, spanning_labels, whole_groups
from roadstar.llm.inputs import read_table, text_bytes
from roadstar.session import ensure_checkpoint_dir

BITS = 64
HALF = 32


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The bits set in more than half of the hashes of a text's word shingles; 0 without words.

    A-Z are lower-cased and runs of white space count as one space. A text of
    fewer words than a shingle has its whole word sequence as the only one.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle_words, len(words))
    hashes = np.fromiter((xxhash.xxh64_intdigest(line[a:b], 42)
                          for a, b in zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())),
                         dtype=np.uint64, count=len(words) - size + 1)
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 65536):
        part = hashes[at:at + 65536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle_words: int) -> Column:
    """The fingerprint of each text as a signed long."""
    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        found = [fingerprint(text, shingle_words) for text in text_bytes(texts)]
        return pa.array(np.array(found, dtype=np.uint64).view(np.int64))
    return of(text)


def half_variants(fp: Column, flips: int) -> Column:
    """Every value of either half of `fp` with at most `flips` flipped bits, marked with its half."""
    masks = [sum(1 << bit for bit in bits) for n in range(flips + 1) for bits in combinations(range(HALF), n)]
    low, high = fp.bitwiseAND(F.lit((1 << HALF) - 1)), F.shiftrightunsigned(fp, HALF)
    all_masks = F.array(*[F.lit(mask).cast("long") for mask in masks])
    return F.concat(F.transform(all_masks, lambda mask: low.bitwiseXOR(mask)),
                    F.transform(all_masks, lambda mask: high.bitwiseXOR(mask).bitwiseOR(F.lit(1 << HALF))))


def _close_pairs(max_distance: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["bucket", "lo", "hi"]):
            fps = table["fp"].to_numpy().view(np.uint64)
            mine, across = table["mine"].to_numpy(), (table["lo"].to_numpy() != table["hi"].to_numpy())
            group = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            left, right = [], []
            for apart in range(1, int(np.diff(bounds).max())):
                close = ((group[apart:] == group[:-apart])
                         & (np.bitwise_count(fps[apart:] ^ fps[:-apart]) <= max_distance)
                         & ~(across[apart:] & (mine[apart:] == mine[:-apart])))
                at = np.flatnonzero(close)
                left.append(at)
                right.append(at + apart)
            if not left:
                continue
            root = spanning_labels(len(fps), np.concatenate(left), np.concatenate(right))
            tied = np.flatnonzero(root != np.arange(len(fps)))
            if len(tied):
                signed = fps.view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(signed[tied]), pa.array(signed[root[tied]])], ["a", "b"])
    return of


def link_fingerprints(distinct: DataFrame, max_distance: int, block_rows: int = 2048) -> DataFrame:
    """(a, b): links that connect exactly the fingerprints `fp` within `max_distance` bits of a common chain."""
    rows = distinct.select("fp", F.explode(half_variants(F.col("fp"), (max_distance // 2 + 1) // 2)).alias("bucket"))
    dealt = deal_blocks(rows, "bucket", "fp", block_rows)
    keys = ["bucket", "lo", "hi"]
    return (dealt.select("bucket", "lo", "hi", "mine", "fp").repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(_close_pairs(max_distance), "a bigint, b bigint").distinct())


def _linked_prints(docs: DataFrame, shingle_words: int, max_distance: int, *columns: Column) -> tuple[DataFrame, ...]:
    """Each document's fingerprint `fp` with `columns`, the smallest doc_id of every fingerprint, and their links."""
    ensure_checkpoint_dir(docs.sparkSession)
    printed = docs.select("doc_id", fingerprints(F.col("text"), shingle_words).alias("fp"), *columns).checkpoint()
    distinct = printed.groupBy("fp").agg(F.min("doc_id").alias("first_id")).checkpoint()
    return printed, distinct, link_fingerprints(distinct.select("fp"), max_distance)


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """(doc_id, fp, component_id): each document, its fingerprint and the smallest doc_id it is linked to, itself included.

    Links chain: documents are in one group when each is within `max_distance`
    bits of the next. Null and empty texts have fingerprint 0 and are linked
    like any other. Only doc_id and text are read, so other columns may have
    any name. Rows that repeat a doc_id with another text give one row each.
    """
    printed, distinct, links = _linked_prints(docs, shingle_words, max_distance)
    # Fingerprints that can reach another one, by the smallest document of each.
    firsts = distinct.select(F.col("fp").alias("b"), F.col("first_id").alias("b_id"))
    by_id = (links.join(distinct.select(F.col("fp").alias("a"), F.col("first_id").alias("a_id")), "a")
             .join(firsts, "b").select("a_id", "b_id"))
    groups = connected_components(by_id, "a_id", "b_id").withColumnRenamed("id", "first_id")
    of_print = (distinct.join(groups, "first_id", "left")
                .select("fp", F.coalesce("component_id", "first_id").alias("component_id")))
    return printed.join(of_print, "fp").select("doc_id", "fp", "component_id")


def keep_first_of_groups(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """One document of each group, with all its columns: the one with the smallest doc_id, null last.

    Documents are told apart by doc_id and text, so of texts that share a
    doc_id only the duplicates go, and of repeated rows one stays.
    """
    place = F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("dedup_id")
    content = F.xxhash64("text").alias("dedup_content")
    printed, _, links = _linked_prints(docs, shingle_words, max_distance, place, content)
    # Fingerprints are linked here and not ids, which different texts may share.
    groups = connected_components(links, "a", "b").withColumnRenamed("id", "fp")
    first = (printed.join(groups, "fp", "left").groupBy(F.coalesce("component_id", "fp").alias("group"))
             .agg(F.min(F.struct("dedup_id", "dedup_content")).alias("first")).select("first.*"))
    # The join has brought equal keys together, so the text does not move again to leave one row of each.
    # Whole rows travel as one column, so theirs may have any name.
    return (docs.select(F.struct("*").alias("row"), place, content).join(first, ["dedup_id", "dedup_content"], "left_semi")
            .dropDuplicates(["dedup_id", "dedup_content"]).select("row.*"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document: 4-word shingles, 4 bits."""
    groups = near_duplicate_groups(read_table(spark, source_dir, "documents"), shingle_words=4, max_distance=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
