"""Byte-level BPE as relational queries that run inside every partition.

A word is a set of rows, one for each token position. A recursive DuckDB query
joins neighbouring positions with the table of merges and contracts, in every
word at once, the leftmost pair of the lowest rank, until no pair has a rank.
Decoding joins token ids with their bytes and puts them together in order.
Spark deals the documents to the partitions; each keeps the words it has met,
so a word is contracted once and not for each occurrence.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from roadstar.llm.inputs import read_table
from roadstar.llm.tokens import SPLIT_PATTERN, PieceCache, in_slices, rank_file, read_ranks

# A position is one number: word, offset in the word, token, from the highest bits to the lowest.
CONTRACT = """
WITH RECURSIVE tokens(x, live) AS (
    SELECT (word << 40) | (pos << 20) | token, true FROM word_bytes
  UNION ALL
    (WITH pairs AS MATERIALIZED (
        SELECT here.x, here.next, merges.rank
        FROM (SELECT x, lead(x) OVER (ORDER BY x) AS next FROM tokens WHERE live) AS here
        LEFT JOIN merges ON here.next >> 40 = here.x >> 40
                        AND merges.pair = ((here.x & 1048575) << 20 | (here.next & 1048575))),
      best AS (
        SELECT x >> 40 AS word, min((rank << 20) | ((x >> 20) & 1048575)) AS lowest,
               arg_min(next, (rank << 20) | ((x >> 20) & 1048575)) AS absorbed
        FROM pairs WHERE rank IS NOT NULL GROUP BY word)
    SELECT CASE WHEN lowest & 1048575 = (x >> 20) & 1048575 THEN ((x >> 20) << 20) | (lowest >> 20) ELSE x END,
           lowest IS NOT NULL
    FROM pairs LEFT JOIN best ON best.word = pairs.x >> 40
    WHERE absorbed IS DISTINCT FROM x))
SELECT x >> 40 AS word, x & 1048575 AS token FROM tokens WHERE NOT live ORDER BY x
"""

# For long words: if no merge with the lowest token has a lower rank (`steady`), all its pairs are contracted in one
# step. Of pairs that overlap in a row, every second one counts, from the left. Here the offset has 32 bits, more than
# any text needs, and the word 11.
CONTRACT_LONG = """
WITH RECURSIVE tokens(x, live) AS (
    SELECT (word << 52) | (pos << 20) | token, true FROM word_bytes
  UNION ALL
    (WITH pairs AS MATERIALIZED (
        SELECT here.x, here.place, merges.rank, merges.steady,
               min(merges.rank) OVER (PARTITION BY here.x >> 52) AS lowest
        FROM (SELECT x, lead(x) OVER (ORDER BY x) AS next, row_number() OVER (ORDER BY x) AS place
              FROM tokens WHERE live) AS here
        LEFT JOIN merges ON here.next >> 52 = here.x >> 52
                        AND merges.pair = ((here.x & 1048575) << 20 | (here.next & 1048575))),
      runs AS MATERIALIZED (
        SELECT *, place - coalesce(max(CASE WHEN rank = lowest THEN NULL ELSE place END) OVER upto, 0) AS in_run,
               count(CASE WHEN rank = lowest THEN 1 END) OVER (PARTITION BY x >> 52 ORDER BY x) AS nth
        FROM pairs WINDOW upto AS (ORDER BY x)),
      chosen AS MATERIALIZED (
        SELECT *, coalesce(rank = lowest AND (nth = 1 OR steady AND in_run % 2 = 1), false) AS contracts FROM runs)
    SELECT CASE WHEN contracts THEN ((x >> 20) << 20) | rank ELSE x END, lowest IS NOT NULL
    FROM (SELECT *, lag(contracts, 1, false) OVER (ORDER BY x) AS absorbed FROM chosen)
    WHERE NOT absorbed))
SELECT x >> 52 AS word, x & 1048575 AS token FROM tokens WHERE NOT live ORDER BY x
"""

DECODE = """
SELECT doc, list(bytes ORDER BY pos) AS parts
FROM doc_tokens JOIN vocabulary USING (token) GROUP BY doc ORDER BY doc
"""

LONG_WORD = 64
WORDS_AT_ONCE = 50_000
LONG_WORDS_AT_ONCE = 2_000


class BytePairCodec:
    """Encodes and decodes texts with one vocabulary, through a DuckDB database in this process's memory."""

    def __init__(self, ranks: dict[bytes, int]):
        if max(ranks.values(), default=0) >= 1 << 20:
            raise ValueError("token ids must be below 1,048,576")
        self.ranks = ranks
        self.byte_tokens = np.array([ranks[bytes([byte])] for byte in range(256)], dtype=np.int64)
        self.split = regex.compile(SPLIT_PATTERN)
        self.cache = PieceCache(self._encode_pieces)
        self.database = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        merges = [(ranks[token[:cut]], ranks[token[cut:]], rank) for token, rank in ranks.items()
                  for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks]
        left, right, rank = np.array(merges, dtype=np.int64).reshape(-1, 3).T
        unsteady = np.union1d(left[left > rank], right[right > rank])
        self._store("merges", pair=left << 20 | right, rank=rank, steady=~np.isin(rank, unsteady))
        self._store("vocabulary", token=np.array(list(ranks.values()), dtype=np.int64), bytes=list(ranks))

    def _store(self, name: str, **columns) -> None:
        self.database.register("incoming", pa.table({k: pa.array(v) for k, v in columns.items()}))
        self.database.execute(f"CREATE TABLE {name} AS SELECT * FROM incoming")
        self.database.unregister("incoming")

    def _query(self, sql: str, name: str, **columns) -> pa.Table:
        self.database.register(name, pa.table({k: pa.array(v) for k, v in columns.items()}))
        found = self.database.sql(sql).to_arrow_table()
        self.database.unregister(name)
        return found

    def contract(self, words: list[bytes], sql: str = CONTRACT) -> list[bytes]:
        """The ids of each word, by merging its bytes."""
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        word = np.repeat(np.arange(len(words)), lengths)
        pos = np.arange(len(word)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        tokens = self.byte_tokens[np.frombuffer(b"".join(words), dtype=np.uint8)]
        found = self._query(sql, "word_bytes", word=word, pos=pos, token=tokens)
        ids = found["token"].to_numpy().astype("<u4").tobytes()
        ends = np.cumsum(np.bincount(found["word"].to_numpy(), minlength=len(words))) * 4
        return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def _encode_pieces(self, pieces: list[str]) -> Iterator[bytes]:
        split = [self.split.findall(piece) for piece in pieces]
        ids: dict[str, bytes] = {}
        short, long = [], []
        for word in set().union(*split):
            data = word.encode()
            if data in self.ranks:
                ids[word] = self.ranks[data].to_bytes(4, "little")
            elif word[0] == " " and (known := self.cache.after_space.get(word[1:])) is not None:
                ids[word] = known
            else:
                (short if len(data) < LONG_WORD else long).append(word)
        for words, sql, most in ((short, CONTRACT, WORDS_AT_ONCE), (long, CONTRACT_LONG, LONG_WORDS_AT_ONCE)):
            for start in range(0, len(words), most):
                some = words[start:start + most]
                ids.update(zip(some, self.contract([word.encode() for word in some], sql)))
        return (b"".join(map(ids.__getitem__, words)) for words in split)

    def encode(self, texts: list[str]) -> list[bytes]:
        return self.cache.encode(texts)

    def decode(self, encoded: list[bytes]) -> list[bytes]:
        """The bytes that each list of ids stands for."""
        lengths = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded)) // 4
        doc = np.repeat(np.arange(len(encoded)), lengths)
        pos = np.arange(len(doc)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        tokens = np.frombuffer(b"".join(encoded), dtype="<u4").astype(np.int64)
        found = self._query(DECODE, "doc_tokens", doc=doc, pos=pos, token=tokens)
        texts = [b""] * len(encoded)
        for chunk in found.to_batches():
            parts = chunk["parts"]
            size = np.frombuffer(parts.values.buffers()[1], dtype=np.int32)[parts.values.offset:][:len(parts.values) + 1]
            data, ends = memoryview(parts.values.buffers()[2] or b""), size[parts.offsets.to_numpy()].tolist()
            for number, begin, end in zip(chunk["doc"].to_pylist(), ends[:-1], ends[1:]):
                texts[number] = bytes(data[begin:end])
        return texts


_codecs: dict[str, BytePairCodec] = {}


def codec_of(ranks: dict[bytes, int]) -> BytePairCodec:
    """This process's codec for a vocabulary; tasks that follow each other in a worker share its cache."""
    key = hashlib.sha256(repr(sorted(ranks.items())).encode()).hexdigest()
    if key not in _codecs:
        _codecs[key] = BytePairCodec(ranks)
    return _codecs[key]


def tokenize_documents(docs: DataFrame, ranks: dict[bytes, int], with_ids: bool = True) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256, ids) for every row of `docs`.

    `ids` holds the token ids as little-endian unsigned 32-bit integers and is
    left out without `with_ids`. `decoded_sha256` is taken from the text that
    the ids decode to. A null text counts as empty and has no tokens. Only
    doc_id and text are read; repeated rows stay repeated.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(ranks)
    columns = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"] + ["ids"] * with_ids
    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string" + ", ids binary" * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(vocabulary.value)
        for batch in batches:
            begin = 0
            for texts in in_slices(batch["text"].to_pylist()):
                ids = codec.encode(texts)
                rows = [batch["doc_id"].slice(begin, len(texts)), pa.array([len(i) // 4 for i in ids], pa.int64()),
                        pa.array([hashlib.sha256(i).hexdigest() for i in ids]),
                        pa.array([hashlib.sha256(text).hexdigest() for text in codec.decode(ids)])]
                begin += len(texts)
                yield pa.RecordBatch.from_arrays(rows + [pa.array(ids, pa.binary())] * with_ids, columns)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def document_tokens(spark: SparkSession, source_dir: str, rank_path: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text for every document."""
    return tokenize_documents(read_table(spark, source_dir, "documents"), read_ranks(rank_path or rank_file()),
                              with_ids=False)
