"""Token vocabularies, and texts turned into token ids through a cache of what was seen before.

A text is cut before every single space that starts a word. No token reaches
over such a place, so the pieces can be encoded apart, and most pieces of a
corpus have been seen already. Ids travel as little-endian unsigned 32-bit
integers.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from itertools import chain, filterfalse, islice

#: How texts are split before byte pairs are merged: contractions, then words, numbers and other signs with one
#: leading space, then white space.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

_BEFORE_WORD = re.compile(r" (?=\S)")
_SPACE_ELSEWHERE = re.compile(r" (?!\S)")


def rank_file(name: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> str:
    """Path of a rank file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes with their ranks, which are also their ids, from lines of base64 and number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def cut_before_words(text: str) -> list[str]:
    """The text cut at every space that a word follows, without those spaces."""
    return _BEFORE_WORD.split(text) if _SPACE_ELSEWHERE.search(text) else text.split(" ")


class PieceCache:
    """Encodes texts piece by piece; pieces it has not seen go to `encode_new` together.

    The cache starts afresh when it holds more than `most` pieces, so memory
    stays bounded whatever the corpus holds.
    """

    def __init__(self, encode_new: Callable[[list[str]], Iterator[bytes]], most: int = 600_000):
        self.encode_new, self.most = encode_new, most
        self.after_space: dict[str, bytes] = {}  # ids of a piece together with the space before it

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.after_space) > self.most:
            self.after_space.clear()
        cut = [cut_before_words(text) for text in texts]
        firsts = [pieces.pop(0) for pieces in cut]
        new = list(set(filterfalse(self.after_space.__contains__, chain.from_iterable(cut))))
        ids = self.encode_new(firsts + [" " + piece for piece in new])
        starts = list(islice(ids, len(firsts)))
        self.after_space.update(zip(new, ids))
        return [start + b"".join(map(self.after_space.__getitem__, pieces)) for start, pieces in zip(starts, cut)]


def in_slices(texts: list[str | None], most_chars: int = 1_000_000) -> Iterator[list[str]]:
    """The texts in order, null as empty, in lists of about `most_chars` characters or a single longer text."""
    held, chars = [], 0
    for text in texts:
        held.append(text or "")
        chars += len(held[-1])
        if chars >= most_chars:
            yield held
            held, chars = [], 0
    if held:
        yield held
