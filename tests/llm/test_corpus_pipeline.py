"""The whole pipeline over a small made-up corpus: one document for each stage to catch, odd rows and clashing names."""

import hashlib
import os
import random
import sys

import pytest
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))
import corpus_pipeline

COLUMNS = ("doc_id long, text string, lang string, source string, n_chars long, judged string, dedup_id long, "
           "secret_blob string, mix_shard int, row string, deal int, blob string")


def corpus(spark, folder, rows):
    extra = ("j", 5, "b", 7, "r", 1, "x")
    docs = [(i, text, "en", source, len(text or ""), *extra) for i, text, source in rows]
    spark.createDataFrame(docs, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i, _, _ in rows[:5]], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def prose():
    rng = random.Random(15)
    return [" ".join("".join(rng.choices("abcdefghij", k=rng.randrange(3, 9))) for _ in range(150)) for _ in range(30)]


def test_each_stage_catches_its_document(spark, tmp_path, prose):
    key = "-----BEGIN PRIVATE KEY-----\n" + "MIIEow+/\n" * 40 + "-----END PRIVATE KEY-----"  # made up
    rows = [(i, text, f"s{i % 3}") for i, text in enumerate(prose)]
    rows += [(100, prose[0], "s0"), (101, "too short", "s1"), (102, None, None), (103, f"{prose[5][::-1]}\n{key}", "s2")]
    folder = corpus(spark, tmp_path, rows)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == [c.split()[0] for c in COLUMNS.split(", ")]
        seen[name] = {r.doc_id: r for r in docs.collect()}
        docs = spark.createDataFrame(docs.collect(), COLUMNS)
    everyone = {i for i, _, _ in rows}
    assert set(seen["quality_rules"]) == everyone - {101, 102}
    assert set(seen["simhash_near_dedup"]) == everyone - {100, 101, 102}
    assert seen["secret_scan"][103].text == f"{prose[5][::-1]}\n[secret]"
    assert all(seen["secret_scan"][i].text == prose[i] for i in range(30))
    assert all((r.judged, r.dedup_id, r.secret_blob, r.mix_shard, r.row) == ("j", 5, "b", 7, "r") for r in seen["source_mix"].values())
    out = corpus_pipeline.run(spark, folder).groupBy("doc_id").agg(F.first("decoded_sha256").alias("sha"), F.count(F.lit(1)).alias("n"))
    got = {r.doc_id: r for r in out.collect()}
    assert set(got) == set(seen["source_mix"]) and max(r.n for r in got.values()) <= 2
    assert all(got[i].sha == hashlib.sha256(r.text.encode()).hexdigest() for i, r in seen["source_mix"].items())


def test_an_empty_corpus_gives_an_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(spark, corpus(spark, tmp_path, [])).count() == 0
