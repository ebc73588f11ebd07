"""Chat conversations as token ids with a loss mask.

Every turn is encoded by itself: a reserved start id, the role and a line feed,
the text, a reserved end id and a line feed. Reserved ids lie above the
vocabulary, so no text can produce them. Where the tokens are written out as
text, the reserved ids read as marks, and the same marks inside a turn's text
are escaped, so the written form can be split again without doubt. The loss
mask is the running sum of +1 where an assistant's text begins and -1 where it
ends.

Turns are encoded before the shuffle. Afterwards a conversation passes through
its task turn by turn, so a very long one needs no more memory than a short one.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstar.llm.tokens import SPLIT_PATTERN, PieceCache, in_slices

START_MARK, END_MARK = "<|im_start|>", "<|im_end|>"

FORMATTED = ("conv_id bigint, part bigint, token_start bigint, ids binary, loss_mask binary")


def escape(text: str) -> str:
    """Put a backslash into every `<|`, and one more into every `<\\|`, `<\\\\|` and so on; `unescape` undoes it."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """A role on one line: control strings escaped, backslashes doubled, line feeds written as \\n."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def reserved_ids(ranks: dict[bytes, int]) -> tuple[int, int]:
    """The ids of the start and the end mark: the first two above the vocabulary."""
    return max(ranks.values()) + 1, max(ranks.values()) + 2


def format_conversations(turns: DataFrame, ranks: dict[bytes, int], learn_from: str = "assistant") -> DataFrame:
    """One row per turn of conv_id, turn, role and text, as the conversation's tokens from `token_start` on.

    `part` counts the turns from 0. `ids` are little-endian unsigned 32-bit
    integers; `loss_mask` has a byte for each, 1 where the text of a
    `learn_from` turn is. Rows go by turn, null first, then by role and text;
    repeated rows are turns of their own. A null role or text counts as empty.
    Joined in order, the parts of a conversation are its whole sequence.
    """
    start_id, end_id = reserved_ids(ranks)
    vocabulary = turns.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tiktoken.Encoding("turns", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary.value, special_tokens={})
        cache = PieceCache(lambda pieces: (np.array(encoder.encode_ordinary(piece), dtype="<u4").tobytes()
                                           for piece in pieces), most=300_000)
        start, end = (np.array([i], dtype="<u4").tobytes() for i in (start_id, end_id))
        line = cache.encode(["\n"])[0]
        for batch in batches:
            roles = [role or "" for role in batch["role"].to_pylist()]
            heads = [start + ids for ids in cache.encode([escape_role(role) + "\n" for role in roles])]
            bodies = [ids for texts in in_slices(batch["text"].to_pylist()) for ids in cache.encode(list(map(escape, texts)))]
            learn = [(len(head) // 4, (len(head) + len(body)) // 4) if role == learn_from else (0, 0)
                     for role, head, body in zip(roles, heads, bodies)]
            yield pa.RecordBatch.from_arrays(
                [batch[c] for c in ("conv_id", "turn", "role", "text_order")]
                + [pa.array([h + b + end + line for h, b in zip(heads, bodies)], pa.binary()),
                   pa.array([a for a, _ in learn], pa.int64()), pa.array([b for _, b in learn], pa.int64())],
                ["conv_id", "turn", "role", "text_order", "ids", "learn_start", "learn_end"])

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, part, begin = None, 0, 0
        for batch in batches:
            rows = []
            for conv, ids, learn_start, learn_end in zip(*(batch[c].to_pylist() for c in (
                    "conv_id", "ids", "learn_start", "learn_end"))):
                if part == 0 or conv != now:
                    now, part, begin = conv, 0, 0
                size = len(ids) // 4
                steps = np.zeros(size + 1, dtype=np.int8)
                np.add.at(steps, [learn_start, learn_end], [1, -1])
                rows.append((conv, part, begin, ids, np.cumsum(steps, dtype=np.int8)[:size].tobytes()))
                part, begin = part + 1, begin + size
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary()))],
                    ["conv_id", "part", "token_start", "ids", "loss_mask"])

    order = ["conv_id", "turn", "role", "text_order"]
    text = F.coalesce("text", F.lit(""))
    return (turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), "role", "text", F.sha2(text, 256).alias("text_order"))
            .mapInArrow(encode, "conv_id bigint, turn bigint, role string, text_order string, ids binary, "
                                "learn_start bigint, learn_end bigint")
            .repartition("conv_id").sortWithinPartitions(*order).mapInArrow(assemble, FORMATTED))


def read_back(formatted: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """What the formatted conversations say, read from their ids and masks alone: one row per conversation.

    `n_turns` and `turns_sha256` (of role, line feed, text, line feed for each
    turn), `loss_chars` and `loss_sha256` of the unescaped text under the
    mask, and `formatted_chars`, the length of the written form.
    """
    start_id, end_id = reserved_ids(ranks)
    vocabulary = formatted.sparkSession.sparkContext.broadcast(ranks)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = {rank: token for token, rank in vocabulary.value.items()}
        pieces |= {start_id: START_MARK.encode(), end_id: END_MARK.encode()}

        def decode(ids: np.ndarray) -> str:
            return b"".join(map(pieces.__getitem__, ids.tolist())).decode()

        rows = ((conv, np.frombuffer(ids, dtype="<u4"), np.frombuffer(mask, dtype=np.int8) > 0)
                for batch in batches for conv, ids, mask in zip(*(batch[c].to_pylist() for c in ("conv_id", "ids", "loss_mask"))))
        found = []
        for conv, parts in groupby(rows, key=lambda row: row[0]):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = chars = 0
            for _, ids, mask in parts:
                written = decode(ids)
                chars += len(written)
                for turn in written.split(START_MARK)[1:]:
                    role, text = turn[:turn.rindex(END_MARK)].split("\n", 1)
                    turns.update(f"{unescape_role(role)}\n{unescape(text)}\n".encode())
                    n_turns += 1
                learned = unescape(decode(ids[mask]))
                loss_chars += len(learned)
                loss.update(learned.encode())
            found.append((conv, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
            if len(found) == 1000:
                yield batch_of(found)
                found = []
        if found:
            yield batch_of(found)

    def batch_of(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)],
                                          ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")
            .mapInArrow(read, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                              "loss_sha256 string, formatted_chars bigint"))
