"""From raw documents to token ids: reject, deduplicate, redact, mix, tokenise.

Every stage takes (spark, docs, sf_dir) and works on all documents that the one
before kept. All but the last return the columns of `documents`. `run` writes
each stage's result as Parquet to the shared checkpoint folder and reads it
again, so a stage that fails does not undo the ones before it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.llm.byte_bpe import tokenize_documents
from roadstar.llm.inputs import read_table
from roadstar.llm.quality_rules import fit_quality_rules, judge_documents
from roadstar.llm.secret_scan import new_ledger_dir, redact_documents
from roadstar.llm.simhash import keep_first_of_groups
from roadstar.llm.source_mix import mixed_documents
from roadstar.llm.tokens import rank_file, read_ranks
from roadstar.session import durable_dir


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rules and the rules learned from the labelled ones."""
    rules = fit_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    rows = docs.select("text", F.struct("*").alias("row"))
    return judge_documents(rows, rules).where("judged.kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near-duplicates."""
    return keep_first_of_groups(docs, shingle_words=4, max_distance=4)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of every secret; n_chars follows the new text."""
    return redact_documents(docs, new_ledger_dir(spark)).withColumn("n_chars", F.length("text").cast("long"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, in the order of the mix; its shards grow in number, not in size."""
    return mixed_documents(docs, shards=max(64, docs.count() // 20_000), weights=(3, 1, 2), share=1.5, max_passes=2)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text they decode to."""
    return tokenize_documents(docs, read_ranks(rank_file()))


STAGES = [
    ("quality_rules", reject_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_to_targets),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in `sf_dir`; the result of the last."""
    out = durable_dir(spark, f"corpus-{uuid.uuid4().hex}")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
