"""Readers of the corpus tables, and the definition of a word that the operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: A word is a longest run of characters other than space, tab, line feed, vertical tab, form feed and return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def text_bytes(texts: pa.Array) -> Iterator[bytes | None]:
    """The UTF-8 bytes of each text, a few at a time, so that a batch is not held twice."""
    for start in range(0, len(texts), 256):
        yield from texts.slice(start, 256).cast(pa.binary()).to_pylist()
