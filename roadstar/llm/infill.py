"""Documents rearranged for learning to fill in the middle.

A document is cut at two line ends into prefix, middle and suffix, which change
places around marks. For many documents at once this is one movement of bytes:
every stretch of a text is shifted by a fixed distance. The distances stand as
differences where stretches begin, their running sum gives every byte its own,
and one scatter writes all outputs. Gathering the same places again restores
the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.llm.inputs import read_table, text_bytes

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARKS = (PREFIX, SUFFIX, MIDDLE)
#: The parts in the order in which each form writes them: 0 prefix, 1 middle, 2 suffix.
FORMS = {"psm": ((PREFIX, 0), (SUFFIX, 2), (MIDDLE, 1)), "spm": ((SUFFIX, 2), (PREFIX, 0), (MIDDLE, 1))}
WINDOW = 1 << 20
COLUMNS = "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"


def moved(source: np.ndarray, starts: np.ndarray, targets: np.ndarray, out: np.ndarray, back: bool = False) -> None:
    """Scatter stretches of `source`, which begin at `starts` and fill it, to `targets` in `out`; or gather them `back`.

    Places are worked out for a window of bytes at a time, so they take no more room for a long text.
    """
    shifts = targets - starts
    steps = np.diff(shifts, prepend=0)
    carried = 0
    for at in range(0, len(source), WINDOW):
        end = min(at + WINDOW, len(source))
        first, last = np.searchsorted(starts, [at, end])
        change = np.zeros(end - at, dtype=np.int64)
        np.add.at(change, starts[first:last] - at, steps[first:last])  # stretches without bytes share their start
        change[0] += carried
        shift = np.cumsum(change)
        carried = shift[-1]
        places = np.arange(at, end) + shift
        if back:
            source[at:end] = out[places]
        else:
            out[places] = source[at:end]


def line_cuts(text: np.ndarray, draws: tuple[int, int]) -> tuple[int, int, int]:
    """Number of lines, and the bytes before which the middle begins and ends, for two draws."""
    ends = np.flatnonzero(text == ord("\n")) + 1
    if len(text) and text[-1] != ord("\n"):
        ends = np.append(ends, len(text))
    low, high = sorted(draw % (len(ends) + 1) for draw in draws)
    return len(ends), int(ends[low - 1]) if low else 0, int(ends[high - 1]) if high else 0


def draws_of(doc_id: int | None, seed: int) -> list[int]:
    """Four numbers that depend on the document and the seed alone; a missing id has numbers too."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[at:at + 8], 16) for at in range(0, 32, 8)]


def _chars(text: np.ndarray) -> int:
    return int(np.count_nonzero(text & 0xC0 != 0x80))


def rearrange(doc_ids: list[int | None], texts: list[bytes], seed: int, infill_percent: int, spm_percent: int) -> list[tuple]:
    """Rows of COLUMNS for some documents."""
    source = np.frombuffer(b"".join(texts), dtype=np.uint8)
    rows, starts, targets, marks, base, written = [], [], [], [], 0, 0
    for doc_id, text in zip(doc_ids, texts):
        first, second, third, fourth = draws_of(doc_id, seed)
        n, low, high = line_cuts(source[base:base + len(text)], (first, second))
        begin = written
        if not text or third % 100 >= infill_percent or any(mark in text for mark in MARKS):
            form, sizes = "plain", (None, None)
            starts.append(base)
            targets.append(written)
            written += len(text)
        else:
            form = "spm" if fourth % 100 < spm_percent else "psm"
            sizes = _chars(source[base:base + low]), _chars(source[base + low:base + high])
            cuts, place = (0, low, high, len(text)), {}
            for mark, part in FORMS[form]:
                marks.append((written, mark))
                place[part] = written + len(mark)
                written = place[part] + cuts[part + 1] - cuts[part]
            starts += [base + cut for cut in cuts[:3]]
            targets += [place[part] for part in range(3)]
        rows.append((doc_id, n, form, *sizes, begin, written))
        base += len(text)
    out = np.empty(written, dtype=np.uint8)
    for at, mark in marks:
        out[at:at + len(mark)] = np.frombuffer(mark, dtype=np.uint8)
    moved(source, np.array(starts, np.int64), np.array(targets, np.int64), out)
    return [(*row[:-2], out[row[-2]:row[-1]].tobytes().decode()) for row in rows]


def put_back(outputs: list[bytes], forms: list[str | None]) -> list[str]:
    """The texts that were rearranged, from the outputs and their forms alone."""
    starts, targets, ends, base, length = [], [], [], 0, 0
    for output, form in zip(outputs, forms):
        if form in FORMS:
            found = [output.index(mark) for mark, _ in FORMS[form]] + [len(output)]
            parts = {part: (found[i] + len(mark), found[i + 1]) for i, (mark, part) in enumerate(FORMS[form])}
        else:
            parts = {0: (0, len(output))}
        for part in sorted(parts):
            starts.append(length)
            targets.append(base + parts[part][0])
            length += parts[part][1] - parts[part][0]
        ends.append(length)
        base += len(output)
    source = np.empty(length, dtype=np.uint8)
    moved(source, np.array(starts, np.int64), np.array(targets, np.int64), np.frombuffer(b"".join(outputs), np.uint8), back=True)
    return [source[start:end].tobytes().decode() for start, end in zip([0, *ends], ends)]


def _groups(texts: Iterator[bytes | None], most: int = 1 << 22) -> Iterator[list[bytes]]:
    held, size = [], 0
    for text in texts:
        held.append(text or b"")
        size += len(held[-1])
        if size >= most:
            yield held
            held, size = [], 0
    if held:
        yield held


def infill_documents(docs: DataFrame, seed: int = 7, infill_percent: int = 100, spm_percent: int = 50) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output): every document, rearranged at line ends.

    `n` is the number of lines. Form "psm" writes prefix, suffix, middle and
    "spm" suffix, prefix, middle, each behind its mark. Form "plain" leaves the
    text as it is, with null sizes: null and empty texts, texts that hold a mark
    themselves, and a share of the others. Cuts and form follow from doc_id and
    seed, so rows that share an id are cut alike. Only doc_id and text are read.
    """
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, at = batch["doc_id"].to_pylist(), 0
            for texts in _groups(text_bytes(batch["text"])):
                rows = rearrange(ids[at:at + len(texts)], texts, seed, infill_percent, spm_percent)
                at += len(texts)
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                                                 ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, COLUMNS)


def restored(output: Column, form: Column) -> Column:
    """The text that `infill_documents` made `output` from."""
    @F.arrow_udf("string")
    def of(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        names, texts = forms.to_pylist(), []
        for some in _groups(text_bytes(outputs)):
            texts += put_back(some, names[len(texts):len(texts) + len(some)])
        return pa.array(texts, pa.string())
    return of(output, form)


def infilled_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Form and sizes of every document rearranged for infilling, with digests of the output and of the text restored from it."""
    made = infill_documents(read_table(spark, source_dir, "documents"), seed=7, infill_percent=100, spm_percent=50)
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
