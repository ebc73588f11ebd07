"""Phrases whose words stand together more often than apart, with exact counts.

A phrase can only be frequent if its words and its pairs of neighbours are. So
words are counted first and then pairs, by 64-bit codes, and filters of fixed
size carry the frequent ones to every task; a code that two words share can only
let more through. Each task then turns a chunk of text into windows of up to four
words that frequent pairs link, and combines equal ones. Sorted, they are the paths
of an acyclic automaton: its states are the beginnings that windows share, and
the weight of a state, the sum over the windows below it, is the number of times
that the beginning occurs as a phrase. The windows of all tasks are merged by
ranges of their order. One pass over a range adds the weights of its states; a
state that a cut between ranges splits is put together afterwards. Parts of a
phrase are phrases themselves, so their counts are states too.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadstar.llm.inputs import read_table, text_bytes
from roadstar.session import durable_dir, ensure_checkpoint_dir

MAX_WORDS = 4
UNKNOWN_LANG = "und"
COUNTED = "lang string, phrase binary, n bigint"

#: What a byte of a text does: 0 belongs to a word, 1 ends a word, 2 ends a word and its piece.
BYTE_ROLES = np.zeros(256, dtype=np.uint8)
BYTE_ROLES[list(b" \t")] = 1
BYTE_ROLES[list(b".,;:!?\n\v\f\r")] = 2

FILTER_BITS = 27
BITMAP_BITS = 8 * 4096


def split_words(text: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of a lower-cased text, and for every word in order its number among them and its piece."""
    roles = BYTE_ROLES[np.frombuffer(text, dtype=np.uint8)]
    edges = np.flatnonzero(np.diff(roles == 0, prepend=False, append=False))
    if not len(edges):
        return pa.array([], pa.binary()), np.empty(0, np.int64), np.empty(0, np.int64)
    coded = _between(text, edges).dictionary_encode()
    pieces = np.searchsorted(np.flatnonzero(roles == 2), edges[::2])
    return coded.dictionary, coded.indices.to_numpy()[::2], pieces


def _between(text: bytes | pa.Buffer, edges: np.ndarray) -> pa.Array:
    """The stretches of `text` between neighbouring edges, without a copy."""
    return pa.BinaryArray.from_buffers(pa.binary(), len(edges) - 1,
                                       [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(text)])


def _by_lang(batches: Iterator[pa.RecordBatch], chunk_bytes: int) -> Iterator[tuple[str, pa.Array, np.ndarray, np.ndarray]]:
    """(lang, distinct words, words, pieces) of chunks of text in one language."""
    held: dict[str, list[bytes]] = defaultdict(list)
    size: dict[str, int] = defaultdict(int)

    def chunk(lang: str) -> tuple[str, pa.Array, np.ndarray, np.ndarray]:
        size.pop(lang)
        return lang, *split_words(b"\n".join(held.pop(lang)).lower())

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), text_bytes(batch["text"])):
            held[lang].append(text or b"")
            size[lang] += len(text or b"") + 1
            if size[lang] >= chunk_bytes or len(held) > 64:
                yield chunk(max(size, key=size.__getitem__))
    for lang in list(held):
        yield chunk(lang)


def _rows(lang: str, phrases: pa.Array, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(phrases), 100_000):
        some = phrases.slice(at, 100_000)
        yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(some)), some, pa.array(counts[at:at + 100_000], pa.int64())],
                                         ["lang", "phrase", "n"])


def word_codes(lang: str, words: pa.Array) -> np.ndarray:
    """A 64-bit code for every word of a language."""
    seed = xxhash.xxh64_intdigest(lang.encode(), 42)
    return np.fromiter((xxhash.xxh64_intdigest(word, seed) for word in words.to_pylist()), np.uint64, len(words))


def count_words(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """(lang, code, n): how often each word occurs in the texts of each language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, distinct, words, _ in _by_lang(batches, chunk_bytes):
            counts = np.bincount(words, minlength=len(distinct))
            used = counts > 0
            codes = word_codes(lang, distinct)[used].view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(codes)), pa.array(codes), pa.array(counts[used])],
                                             ["lang", "code", "n"])
    return texts.mapInArrow(run, "lang string, code bigint, n bigint").groupBy("lang", "code").agg(F.sum("n").alias("n"))


def code_filter(codes: DataFrame) -> np.ndarray:
    """A Bloom filter of the column `code`: 2 ** FILTER_BITS bits, two for each code, packed from the lowest bit of a byte."""
    code, mask = F.col("code"), F.lit((1 << FILTER_BITS) - 1)
    bits = codes.select(F.explode(F.array(code.bitwiseAND(mask), F.shiftright(code, FILTER_BITS).bitwiseAND(mask))).alias("bit"))
    # Brought together first: a bitmap begun in every task would be moved whole from each.
    parts = bits.select("bit", F.call_function("div", "bit", F.lit(BITMAP_BITS)).alias("part")).repartition("part").groupBy("part").agg(
        F.bitmap_construct_agg(F.pmod("bit", F.lit(BITMAP_BITS))).alias("bitmap"))
    out = np.zeros((1 << FILTER_BITS) // 8, dtype=np.uint8)
    for row in parts.collect():
        out[row.part * BITMAP_BITS // 8:][:BITMAP_BITS // 8] = np.frombuffer(row.bitmap, dtype=np.uint8)
    return out


def holds(bits: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Which codes a filter holds: all that were put in, and few others while it is not full."""
    held = np.ones(len(codes), dtype=bool)
    for shift in (0, FILTER_BITS):
        at = (codes >> np.uint64(shift)) & np.uint64((1 << FILTER_BITS) - 1)
        held &= (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
    return held


def linked_pairs(codes: np.ndarray, usable: np.ndarray, words: np.ndarray, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places where a usable word is followed by another in its piece, and the codes of these pairs."""
    fit = usable[words]
    at = np.flatnonzero(fit[:-1] & fit[1:] & (pieces[:-1] == pieces[1:]))
    return at, codes[words[at]] * np.uint64(0x9E3779B97F4A7C15) + codes[words[at + 1]]


def windows(distinct: pa.Array, words: np.ndarray, usable: np.ndarray, links: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The distinct windows that start at each usable word, with counts: up to MAX_WORDS words, each linked to the next.

    `links` are the places of words that the next one is linked to. Every word of a window ends with a space, so windows
    that begin with the same words stand together in byte order.
    """
    linked = np.zeros(len(words) + 2, dtype=bool)
    linked[links] = True
    alone = np.bincount(words[~linked[:-2]], minlength=len(distinct)) * usable
    number = np.r_[words.astype(np.int64) + 1, 0, 0]  # 0: no word
    third = linked[links + 1]
    fourth = third & linked[np.minimum(links + 2, len(words))]
    first = number[links] << 32 | number[links + 1]
    last = np.where(third, number[links + 2], 0) << 32 | np.where(fourth, number[np.minimum(links + 3, len(words))], 0)
    order = np.lexsort((last, first))
    first, last = first[order], last[order]
    starts = np.flatnonzero(np.r_[True, (first[1:] != first[:-1]) | (last[1:] != last[:-1])][:len(first)])
    texts = pa.concat_arrays([pa.array([b""], pa.binary()),
                              pc.binary_join_element_wise(distinct, pa.scalar(b""), pa.scalar(b" "))])
    low = (1 << 32) - 1
    parts = [texts.take(pa.array(part[starts])) for part in (first >> 32, first & low, last >> 32, last & low)]
    single = np.flatnonzero(alone)
    return (pa.concat_arrays([pc.binary_join_element_wise(*parts, pa.scalar(b"")), texts.take(pa.array(single + 1))]),
            np.r_[np.diff(np.r_[starts, len(first)]), alone[single]])


def _states(batch: pa.RecordBatch, depth: int) -> tuple[list[tuple[str, bytes]], np.ndarray]:
    """The beginnings of `depth` words in sorted windows, in order, and the sum of the windows' counts below each."""
    phrases, counts = batch["phrase"], batch["n"].to_numpy()
    offsets = np.frombuffer(phrases.buffers()[1], np.int32)[phrases.offset:][:len(phrases) + 1].astype(np.int64)
    data = phrases.buffers()[2]
    spaces = np.flatnonzero(np.frombuffer(data, np.uint8)[:offsets[-1]] == ord(" "))
    first = np.searchsorted(spaces, offsets)
    rows = np.flatnonzero(np.diff(first) >= depth)
    if not len(rows):
        return [], np.empty(0, np.int64)
    edges = np.stack([offsets[rows], spaces[first[rows] + depth - 1] + 1], axis=1).ravel()
    begins = _between(data, edges)
    code = begins.dictionary_encode().indices.to_numpy()[::2]
    lang = batch["lang"].dictionary_encode().indices.to_numpy()[rows]
    starts = np.flatnonzero(np.r_[True, (code[1:] != code[:-1]) | (lang[1:] != lang[:-1])])
    keys = zip(batch["lang"].take(pa.array(rows[starts])).to_pylist(), begins.take(pa.array(2 * starts)).to_pylist())
    return list(keys), np.add.reduceat(counts[rows], starts)


def weigh_states(batches: Iterator[pa.RecordBatch], min_count: int) -> Iterator[pa.RecordBatch]:
    """(lang, phrase, n): the states of one range of sorted windows that reach `min_count`.

    The first and last state of each depth may go on in the next range, so they are passed on whatever their weight.
    """
    open_states: dict[int, tuple[tuple[str, bytes], int]] = {}
    begun: set[int] = set()
    for batch in batches:
        found: list[tuple[str, bytes, int]] = []
        for depth in range(1, MAX_WORDS + 1):
            keys, weights = _states(batch, depth)
            if not keys:
                continue
            if depth in open_states:
                key, weight = open_states[depth]
                if key == keys[0]:
                    weights[0] += weight
                elif weight >= min_count or depth not in begun:
                    found.append((*key, weight))
                    begun.add(depth)
            keep = weights >= min_count
            keep[0] |= depth not in begun
            keep[-1] = False
            found += [(*keys[at], int(weights[at])) for at in np.flatnonzero(keep)]
            if len(keys) > 1:
                begun.add(depth)
            open_states[depth] = keys[-1], int(weights[-1])
        if found:
            yield pa.RecordBatch.from_pylist([dict(zip(("lang", "phrase", "n"), row)) for row in found],
                                             pa.schema([("lang", pa.string()), ("phrase", pa.binary()), ("n", pa.int64())]))
    for (lang, phrase), weight in open_states.values():
        yield from _rows(lang, pa.array([phrase], pa.binary()), np.array([weight]))


def count_phrases(texts: DataFrame, words: DataFrame, min_count: int, chunk_bytes: int) -> DataFrame:
    """(lang, phrase, n): all phrases of up to four words that occur at least `min_count` times within pieces."""
    spark = texts.sparkSession
    enough = F.col("n") >= min_count
    word_bits = spark.sparkContext.broadcast(code_filter(words.where(enough)))

    def usable_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for lang, distinct, found, pieces in _by_lang(batches, chunk_bytes):
            codes = word_codes(lang, distinct)
            usable = holds(word_bits.value, codes)
            yield lang, distinct, found, usable, *linked_pairs(codes, usable, found, pieces)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *_, codes in usable_words(batches):
            distinct, counts = np.unique(codes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(counts)], ["code", "n"])

    counted = texts.mapInArrow(pairs, "code bigint, n bigint").groupBy("code").agg(F.sum("n").alias("n"))
    pair_bits = spark.sparkContext.broadcast(code_filter(counted.where(enough)))

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, distinct, found, usable, at, codes in usable_words(batches):
            yield from _rows(lang, *windows(distinct, found, usable, at[holds(pair_bits.value, codes)]))

    # Stored first: range partitioning samples its input, which would read every text again.
    stored = durable_dir(spark, f"phrase-windows-{uuid.uuid4().hex}")
    texts.mapInArrow(paths, COUNTED).write.option("compression", "zstd").parquet(stored)
    merged = spark.read.schema(COUNTED).parquet(stored).repartitionByRange("lang", "phrase").sortWithinPartitions("lang", "phrase")
    return (merged.mapInArrow(lambda batches: weigh_states(batches, min_count), COUNTED)
            .groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(enough)
            .select("lang", F.rtrim(F.col("phrase").cast("string")).alias("phrase"), "n"))


def _words_between(words: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def score_phrases(counts: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, score) of every phrase of two words or more in `counts`, which holds all parts of its phrases.

    Cut into two parts that occur l and r times, a phrase that occurs a times
    scores 2,000,000 a / (l + r), rounded down. Its lowest-scoring cut counts,
    of equal ones the first.
    """
    words = F.split("phrase", " ")
    phrases = counts.select("lang", "phrase", F.col("n").alias("a"), words.alias("words")).where(F.size("words") > 1)
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", _words_between(F.col("words"), 1, F.col("cut")).alias("first"),
        _words_between(F.col("words"), F.col("cut") + 1, F.size("words")).alias("rest"))
    weighed = (cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
               .join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"]))
    wide = F.col("a").cast("decimal(20,0)") * F.lit(2_000_000).cast("decimal(7,0)")
    score = F.call_function("div", wide, (F.col("l") + F.col("r")).cast("decimal(20,0)"))
    return (weighed.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
            .select("lang", "phrase", "a", "best.l", "best.r", "best.score"))


def drop_covered(scored: DataFrame, percent: int) -> DataFrame:
    """Phrases that do not lie inside a longer one which has at least `percent` of their occurrences."""
    words = F.split("phrase", " ")
    inner = scored.select("lang", F.col("a").alias("longer"), words.alias("words")).where(F.size("words") > 2)
    parts = inner.select("lang", "longer", "words", F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("length")) \
        .select("lang", "longer", "words", "length", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)).alias("at"))
    covers = parts.groupBy("lang", _words_between(F.col("words"), F.col("at"), F.col("length")).alias("phrase")) \
        .agg(F.max("longer").alias("longer"))
    return (scored.join(covers, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * percent)).drop("longer"))


def collocations(docs: DataFrame, min_count: int = 30, cover_percent: int = 80, top: int = 2000,
                 chunk_bytes: int = 1 << 24) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the best-scoring phrases of two to four words in each language.

    A-Z are lower-cased; words end at spaces and tabs, and phrases never cross
    a line end or one of .,;:!? . n counts all words of the language. Equal
    scores are ordered by count and then by phrase. Null texts count as empty
    and a null lang as "und". Only lang and text are read, so other columns may
    have any name, and repeated rows count each time.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANG)).alias("lang"), "text")
    words = count_words(texts, chunk_bytes).checkpoint()
    counts = count_phrases(texts, words, min_count, chunk_bytes).checkpoint()
    kept = drop_covered(score_phrases(counts), cover_percent)
    order = [F.col("score").desc(), F.col("a").desc(), "phrase"]
    # The best of every part of a language first, so that no task sorts a whole language.
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    best = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")) \
        .where(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 best collocations of each language in all documents, of phrases that occur 30 times or more."""
    return collocations(read_table(spark, source_dir, "documents"), min_count=30, cover_percent=80, top=2000)
