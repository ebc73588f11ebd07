"""Balanced contiguous shards from byte sizes.

Documents are put in doc_id order over Spark's partitions. The totals of the
partitions give every partition its offset, the running sum inside a partition
gives every document its place in the whole, and equal cuts of the total give
contiguous shards of nearly equal size. Only one row per partition and per
shard is ever gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadstar.llm.inputs import read_table
from roadstar.session import ensure_checkpoint_dir


def shard_at(start: Column, size: Column, total: Column, shards: int) -> Column:
    """The shard, from 0, that holds the middle byte of a document; whole numbers keep it exact up to 1e17 bytes."""
    middle = F.call_function("div", (2 * start + size) * F.lit(shards).cast("long"), F.greatest(2 * total, F.lit(1)))
    # A document without any size may stand at the very end.
    return F.least(middle, F.lit(shards - 1)).cast("int")


def balanced_shards(docs: DataFrame, shards: int, overhead: int = 16) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot): contiguous shards in doc_id order with nearly equal bytes.

    A document's size is the bytes of its UTF-8 text, none for null, plus
    `overhead`. It goes to the shard that holds its middle byte, so a shard
    differs from the others by at most half of the documents at its two ends.
    Slots count from 0 without gaps. Rows that repeat a doc_id follow each
    other by checksum. Columns other than doc_id and text are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    order = ["doc_id", "text_crc32", "size"]
    # Sizes are stored first: range partitioning samples its input, which would read every text twice.
    sized = docs.select("doc_id", (F.octet_length(text) + overhead).cast("long").alias("size"),
                        F.crc32(text).alias("text_crc32")).checkpoint()
    placed = (sized.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("part", F.spark_partition_id()).checkpoint())

    totals = placed.groupBy("part").agg(F.sum("size").alias("part_size"), F.count(F.lit(1)).alias("part_rows"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("part_size").over(before), F.lit(0)).alias("bytes_before"),
                            F.coalesce(F.sum("part_rows").over(before), F.lit(0)).alias("rows_before"),
                            F.sum("part_size").over(Window.partitionBy()).alias("total"))

    inside = Window.partitionBy("part").orderBy(*order)
    start = F.col("bytes_before") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    ranked = (placed.join(offsets, "part")
              .select(*order, "total", start.alias("start"), (F.col("rows_before") + F.row_number().over(inside)).alias("rank")))
    cut = ranked.withColumn("shard", shard_at(F.col("start"), F.col("size"), F.col("total"), shards))
    firsts = cut.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    return cut.join(firsts, "shard").select("doc_id", "size", "text_crc32", "shard",
                                            (F.col("rank") - F.col("first_rank")).alias("slot"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    return balanced_shards(read_table(spark, source_dir, "documents"), shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
