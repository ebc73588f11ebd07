"""Token ids packed into rows of one length, as binary matrices for training.

Documents are tokenised and end with a separator id. One longer than a row is
cut into full rows and a rest, so nothing is lost. Segments are packed best fit
decreasing: from the longest to the shortest, each goes to the fullest row that
still has room, which a segment tree over the possible amounts of room finds in
a number of steps that grows with the logarithm of the row length. Every input
partition is packed for itself in windows of bounded size, without a shuffle,
and a task that is run again packs the same rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from roadstar.llm.inputs import read_table
from roadstar.llm.tokens import SPLIT_PATTERN, PieceCache, in_slices, rank_file, read_ranks

PACKED = ("ids binary, positions binary, cu_seqlens array<int>, doc_ids array<bigint>, doc_offsets array<bigint>")


class RoomTree:
    """Open rows by the room they have left; finds the row with the least room that is enough."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.count = [0] * (2 * self.leaves)  # open rows below each node; leaf `room` stands at leaves + room
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]

    def _change(self, room: int, by: int) -> None:
        node = self.leaves + room
        while node:
            self.count[node] += by
            node >>= 1

    def add(self, row: int, room: int) -> None:
        self.rows[room].append(row)
        self._change(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """(row, room) of the fullest row with room for `need`, which is then no longer open; None if there is none."""
        node = self.leaves + need
        if not self.count[node]:
            # Up to the first turn where something lies to the right, then down to its leftmost row.
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return self.rows[room].pop(), room


def best_fit_decreasing(lengths: list[int], row_length: int) -> list[list[int]]:
    """Which segments each row holds, longest first; every length is from 1 to `row_length`."""
    rows: list[list[int]] = []
    tree = RoomTree(row_length)
    for segment in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        found = tree.take(lengths[segment])
        if found is None:
            rows.append([])
            found = len(rows) - 1, row_length
        row, room = found
        rows[row].append(segment)
        if room > lengths[segment]:
            tree.add(row, room - lengths[segment])
    return rows


def pack(doc_ids: list[int], tokens: list[np.ndarray], row_length: int, pad_id: int) -> Iterator[tuple]:
    """Packed rows of PACKED columns; `tokens` holds each document's ids."""
    segments = [(doc, start, ids[start:start + row_length]) for doc, ids in zip(doc_ids, tokens)
                for start in range(0, len(ids), row_length)]
    for row in best_fit_decreasing([len(ids) for _, _, ids in segments], row_length):
        held = [segments[i] for i in row]
        ends = np.cumsum([0] + [len(ids) for _, _, ids in held])
        packed = np.full(row_length, pad_id, dtype=tokens[0].dtype)
        packed[:ends[-1]] = np.concatenate([ids for _, _, ids in held])
        # Positions start again at 0 with every segment, and with the padding.
        starts = np.append(ends, row_length) if ends[-1] < row_length else ends
        positions = np.arange(row_length) - np.repeat(starts[:-1], np.diff(starts))
        yield (packed.tobytes(), positions.astype("<u4").tobytes(), ends.tolist(),
               [doc for doc, _, _ in held], [start for _, start, _ in held])


def pack_documents(docs: DataFrame, ranks: dict[bytes, int], row_length: int = 4096,
                   window_tokens: int = 8_000_000) -> DataFrame:
    """One row for every packed row of `row_length` ids.

    `ids` are little-endian unsigned integers, of 16 bits if all ids fit and
    else of 32; `positions` have 32 bits. Joined and reshaped to `row_length`
    columns, the values of many rows are one matrix. `cu_seqlens` are the
    cumulative segment lengths from 0; `doc_ids` and `doc_offsets` say which
    document each segment comes from and at which of its tokens it starts. The
    separator, which also pads, is the first id above the vocabulary. A null or
    empty text gives its separator alone. Only doc_id and text are read;
    repeated rows are packed each for itself.
    """
    separator = max(ranks.values()) + 1
    kind = "<u2" if separator < 1 << 16 else "<u4"
    vocabulary = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tiktoken.Encoding("documents", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary.value, special_tokens={})
        cache = PieceCache(lambda pieces: (np.array(encoder.encode_ordinary(piece), dtype=kind).tobytes()
                                           for piece in pieces), most=300_000)
        end = np.array([separator], dtype=kind).tobytes()
        doc_ids, tokens, held = [], [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            rows = list(pack(doc_ids, tokens, row_length, separator))
            for start in range(0, len(rows), 256):
                columns = zip(*rows[start:start + 256])
                types = [pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                                 ["ids", "positions", "cu_seqlens", "doc_ids", "doc_offsets"])

        for batch in batches:
            ids = iter(batch["doc_id"].to_pylist())
            for texts in in_slices(batch["text"].to_pylist()):
                for encoded in cache.encode(texts):
                    doc_ids.append(next(ids))
                    tokens.append(np.frombuffer(encoded + end, dtype=kind))
                    held += len(tokens[-1])
                if held >= window_tokens:
                    yield from packed()
                    doc_ids, tokens, held = [], [], 0
        if tokens:
            yield from packed()

    return docs.select("doc_id", "text").mapInArrow(run, PACKED)


def packed_documents(spark: SparkSession, source_dir: str, rank_path: str | None = None) -> DataFrame:
    """All documents as packed rows of 4,096 token ids."""
    return pack_documents(read_table(spark, source_dir, "documents"), read_ranks(rank_path or rank_file()))
