"""Lines that several documents share, kept only in the first of them.

Only hashes of lines are moved and sorted, with their document and position;
texts stay where they are. The hashes are range-partitioned in the order of
hash, document and position, so one pass over a partition meets the first
occurrence of every line before the others, and a line that fills many
partitions is dealt over all of them. What such a line needs from earlier
partitions is in one small table of the partitions' edges. The result is one
bitmap of lines for each document that loses any, compressed to the positions
at which it changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadstar.llm.inputs import read_table
from roadstar.session import ensure_checkpoint_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WHITE_SPACE = " \t\n\v\f\r"


def lines_of(text: Column) -> Column:
    """The lines of a text; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """The line without white space at its ends, A-Z in lower case."""
    inner = F.btrim(line, F.lit(WHITE_SPACE))
    plain = F.octet_length(inner) == F.length(inner)  # no letters besides A-Z and a-z
    return F.when(plain, F.lower(inner)).otherwise(F.translate(inner, UPPER, LOWER))


def text_hash(text: Column) -> Column:
    """Tells apart the texts of rows that share a doc_id."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def hashed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """(h1, h2, no_id, doc_id, version, line): 128 bits for every line that is long enough, and where it stands."""
    line = docs.select("doc_id", text_hash(F.col("text")).alias("version"), F.posexplode(lines_of(F.col("text"))).alias("line", "text"))
    keyed = line.select("doc_id", "version", "line", line_key(F.col("text")).alias("key")).where(F.length("key") >= min_chars)
    return keyed.select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"),
                        F.col("doc_id").isNull().alias("no_id"), "doc_id", "version", "line")


def repeated_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """(doc_id, version, line): every line that a document with a smaller doc_id has too."""
    ensure_checkpoint_dir(docs.sparkSession)
    order = ["h1", "h2", "no_id", "doc_id", "version", "line"]
    # Stored first: range partitioning samples its input, which would read every text twice.
    placed = (hashed_lines(docs, min_chars).checkpoint().repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("part", F.spark_partition_id()).checkpoint())
    at = F.struct("no_id", "doc_id")
    # A line can only have begun in an earlier partition if it is the first of its own: one row for each partition.
    edge = placed.groupBy("part").agg(F.min(F.struct("h1", "h2")).alias("edge")).select("edge.*").distinct()
    begun = placed.join(F.broadcast(edge), ["h1", "h2"]).groupBy("h1", "h2").agg(F.min(at).alias("begun"))
    inside = Window.partitionBy("part", "h1", "h2").orderBy("no_id", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    firsts = placed.withColumn("first", F.min(at).over(inside)).join(F.broadcast(begun), ["h1", "h2"], "left")
    return firsts.where(F.coalesce("begun", "first") < at).select("doc_id", "version", "line")


def line_bitmaps(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """(doc_id, version, changes): which lines stay, for every document that loses any.

    A line goes if its key has at least `min_chars` code points and a document
    with a smaller doc_id holds it too; rows without a doc_id come after all
    others. Lines before changes[0] stay, those before changes[1] go, and so on
    in turn; the last stretch ends with the text. Rows that share a doc_id are
    one document, so they take no lines from each other, but each of their
    texts, told apart by `version`, has a bitmap of its own. Only doc_id and
    text are read; repeated rows share a bitmap.
    """
    lost = repeated_lines(docs, min_chars).groupBy("doc_id", "version").agg(F.array_sort(F.collect_set("line")).alias("lost"))
    starts = F.filter("lost", lambda line, i: F.coalesce(F.get("lost", i - 1) != line - 1, F.lit(True)))
    ends = F.filter("lost", lambda line, i: F.coalesce(F.get("lost", i + 1) != line + 1, F.lit(True)))
    changes = F.flatten(F.zip_with(starts, ends, lambda start, end: F.array(start, end + 1)))
    return lost.select("doc_id", "version", changes.alias("changes"))


def kept_lines(lines: Column, changes: Column) -> Column:
    """The lines that a bitmap keeps."""
    bounds = F.concat(F.array(F.lit(0)), changes, F.array(F.size(lines)))
    kept = F.transform(F.sequence(F.lit(0), F.shiftright(F.size(changes), 1)),
                       lambda i: F.slice(lines, F.get(bounds, 2 * i) + 1, F.get(bounds, 2 * i + 1) - F.get(bounds, 2 * i)))
    return F.flatten(kept)


def with_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """(doc_id, text, changes) of all documents; changes is null where every line stays."""
    rows = docs.select("doc_id", "text", text_hash(F.col("text")).alias("version"))
    found = bitmaps.select(F.col("doc_id").alias("of_id"), F.col("version").alias("of_version"), "changes")
    same = F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("version") == F.col("of_version"))
    return rows.join(found, same, "left").select("doc_id", "text", "changes")


def document_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of every document, how many of them an earlier document has too, and a digest of the text without those."""
    docs = read_table(spark, source_dir, "documents")
    lines = lines_of(F.col("text"))
    kept = F.when(F.col("changes").isNull(), lines).otherwise(kept_lines(lines, F.col("changes")))
    return with_bitmaps(docs, line_bitmaps(docs, min_chars=10)).select(
        "doc_id", F.size(lines).cast("long").alias("n_lines"), (F.size(lines) - F.size(kept)).cast("long").alias("n_dropped"),
        F.sha2(F.array_join(kept, "\n"), 256).alias("kept_sha256"))
