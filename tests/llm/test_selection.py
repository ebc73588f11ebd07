"""Quality rules, secret scans, the source mix and shards, on made-up rows."""

import hashlib
import random
import re
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from roadstar.llm import quality_rules, secret_scan, sharding, source_mix


def test_counts_of_odd_texts():
    def counted(text):
        return dict(zip(quality_rules.COUNTS, quality_rules.count_text(None if text is None else text.encode())))
    assert set(counted(None).values()) == set(counted("").values()) == {0}
    got = counted("é #b c\né #b c\n \n\né #b c d")
    assert (got["n_words"], got["word_chars"], got["n_symbols"], got["n_dup_lines"]) == (9, 14, 3, 1)
    rng = random.Random(4)
    for _ in range(200):
        words = [rng.choice("abc") for _ in range(rng.randrange(12))]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        want = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert counted(" ".join(words))["n_repeat_words"] == len(want)


def labelled(rng, rows):
    """Made-up counts: low quality means many symbols, or capitals in texts with many exclamations."""
    words = rng.integers(60, 900, rows)
    symbols, shouting = rng.random(rows) < 0.1, rng.random(rows) < 0.1
    table = pd.DataFrame({c: rng.integers(0, 5, rows) for c in quality_rules.COUNTS})
    table["n_words"], table["word_chars"], table["n_lines"] = words, words * 5, words // 20
    table["n_distinct_words"] = words // 2
    table["n_symbols"] = np.where(symbols, words, 0) + rng.integers(0, 5, rows)
    table["n_capitals"] = np.where(shouting, words * 4, words // 10)
    table["n_exclamations"] = np.where(shouting, words, 0)
    return table.assign(quality=np.where(symbols | shouting, 0, 1))


def test_rules_find_the_planted_signal_on_rows_they_have_not_seen(spark):
    rng = np.random.default_rng(5)
    rules = quality_rules.learn_rules(labelled(rng, 4000))
    fresh = labelled(rng, 2000)
    stats = {c: F.col(c) for c in quality_rules.COUNTS}
    got = spark.createDataFrame(fresh).select("quality", quality_rules.rejecting_rule(rules, stats).alias("rule")).toPandas()
    assert len(rules) >= 2
    assert ((got["rule"].isna()) == (got["quality"] == 1)).mean() > 0.99  # the majority class alone gives 0.81
    assert quality_rules.learn_rules(fresh[fresh.quality == 1]) == []


def test_judging_keeps_columns_and_rejects_short_and_repetitive_texts(spark):
    good = " ".join(f"w{i}" for i in range(80))
    docs = spark.createDataFrame([(1, good, "x"), (2, None, None), (3, "a b c " * 60, "y"), (1, good, "x")],
                                 "doc_id long, text string, stats string")
    got = quality_rules.judge_documents(docs, [])
    assert got.columns == ["doc_id", "text", "stats", "judged"]
    assert sorted((r.doc_id, r.judged.kept, r.judged.base_failed) for r in got.collect()) == [
        (1, True, False), (1, True, False), (2, False, True), (3, False, True)]


# Made up to look like credentials.
SECRETS = ["password: hunter22", "API_KEY='abc/def=='", "token=abc", "secret=token: abcdefgh", "AKIA" + "Z" * 16,
           "AKIA" + "Z" * 15, "0123456789abcdef01234567", "token = \"" + "0a" * 20 + "\"", "paſſword: hunter22"]


def plain_spans(text):
    assign = re.compile(secret_scan.RULES[0].pattern, re.A)
    found = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def test_spans_ledger_and_redaction(spark, tmp_path):
    rng = random.Random(6)
    texts = [None, "", *SECRETS] + ["é\n".join(rng.choices(SECRETS + ["plain", "日本", " "], k=6)) for _ in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ledger = str(tmp_path / "ledger")
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in secret_scan.scan_secrets(docs, ledger).collect()}
    assert got == {i: plain_spans(t or "") for i, t in enumerate(texts)}
    scanned = spark.read.parquet(ledger).count()
    assert scanned == len({t or "" for t in texts})  # one scan for each content
    more = docs.union(spark.createDataFrame([(500, "a new token=0123456"), (501, texts[2])], docs.schema))
    assert secret_scan.scan_secrets(more, ledger).count() == len(texts) + 2
    assert spark.read.parquet(ledger).count() == scanned + 1
    secret_scan.scan_secrets(docs, ledger, secret_scan.RULES[:1]).count()  # other rules, so all is scanned again
    assert spark.read.parquet(ledger).count() == 2 * scanned + 1
    clean = {r.doc_id: r.text for r in secret_scan.redact_documents(docs, ledger).collect()}
    for i, text in enumerate(texts):
        want, at = "", 0
        for start, _, _, end in got[i]:
            if start >= at:
                want += text[at:start] + "[secret]"
            at = max(at, end)
        assert clean[i] == (want + text[at:] if text else text)


def test_keys_provider_tokens_and_passwords_in_urls(spark, tmp_path):
    # Made up to look like credentials.
    key = "-----BEGIN RSA PRIVATE KEY-----\nProc-Type: 4,ENCRYPTED\n\n" + "MIIEow+/Gh\n" * 900 + "-----END RSA PRIVATE KEY-----"
    cut = "-----BEGIN PRIVATE KEY-----\n" + ("Qz+/" * 16 + "\n") * 9 + "Qz+/" * 16
    secrets = {"private_key": [key, cut], "provider_token": ["ghp_" + "aB3" * 12, "xoxb-" + "12345-" * 3 + "Zz", "glpat-" + "x_Y9" * 5],
               "url_password": ["postgres://me:p@ss:w0rd@", "redis://:hunter22@"]}
    cases = [(kind, secret) for kind, some in secrets.items() for secret in some]
    plain = ["https://a.example:80/x@y", "-----BEGIN PUBLIC KEY-----", "ghp_short", "me:you@a.example"]
    texts = [f"é {secret} and on" for _, secret in cases] + plain
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in secret_scan.document_secrets(spark, str(tmp_path)).collect()}
    for i, text in enumerate(texts):
        want = f"{cases[i][0]}:2:{2 + len(cases[i][1])}" if i < len(cases) else ""
        assert (got[i].spans, got[i].n_assign, got[i].n_access, got[i].n_hex) == (want, 0, 0, 0), text[:60]
        assert got[i].base_sha256 == hashlib.sha256(b"").hexdigest()
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    clean = {r.doc_id: r.text for r in secret_scan.redact_documents(docs, str(tmp_path / "ledger")).collect()}
    assert clean == {i: "é [secret] and on" if i < len(cases) else text for i, text in enumerate(texts)}


def test_mix_meets_its_targets(spark):
    rng = random.Random(7)
    rows = [(i, " ".join("w" * rng.randrange(1, 200)), rng.choice(["a", "b", "b", "b", "b", "Z", "é", None]), i)
            for i in range(1500)] + [(2000, None, "a", 0), (2001, "", "only empty", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size long")
    mix = source_mix.mix_sources(docs, shards=7, block_docs=8)
    got = mix.toPandas()
    again = source_mix.mix_sources(docs.repartition(3), shards=7, block_docs=8).toPandas()
    key = got.sort_values("doc_id")[["doc_id", "taken", "draws"]].astype(str).values.tolist()
    assert key == again.sort_values("doc_id")[["doc_id", "taken", "draws"]].astype(str).values.tolist()
    sizes = {i: len((text or "").split()) for i, text, _, _ in rows}
    assert {r.doc_id: r["size"] for _, r in got.iterrows()} == sizes
    sums = got.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert ((sums.taken - sums.target).abs() <= 0.5).all() and (got["taken"] <= 2 * got["size"]).all()
    # Weights by code point order, null last: Z 3, a 1, b 2, "only empty" 3, é 1, null 2, filled up step by step.
    weight = dict(zip(["Z", "a", "b", "only empty", "é", None], [3, 1, 2, 3, 1, 2]))
    size = {None if pd.isna(s) else s: v for s, v in sums["size"].items()}
    left, open_, target = 1.5 * sum(size.values()), set(size), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * level > 2 * size[s]}
        target |= {s: 2 * size[s] if s in full else weight[s] * level for s in (full or open_)}
        left, open_ = left - sum(2 * size[s] for s in full), open_ - full if full else set()
    for source, want in target.items():
        assert abs(sums.target[source if source else np.nan] - want) < 1e-6
    # Every block draw belongs to one shard, and the shards get nearly equal numbers of blocks.
    draws = got[["source", "draws"]].explode("draws").dropna(subset="draws")
    assert {d["shard"] for d in draws["draws"]} == set(range(7))
    out = source_mix.mixed_documents(docs, shards=7, block_docs=8)
    assert out.columns == docs.columns and out.groupBy("doc_id").count().agg(F.max("count")).first()[0] == 2
    assert source_mix.mix_sources(docs.limit(0)).count() == 0


def test_documents_without_an_id_are_mixed_too(spark):
    rows = [(None, "a b c", "x"), (None, "d e", None), (1, "f g", "x"), (1, "h", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = source_mix.mixed_documents(docs, shards=2, weights=(1,), share=2, max_passes=2)  # every source twice
    assert sorted(map(repr, map(tuple, out.collect()))) == sorted(map(repr, rows * 2))


def test_quota_tree_deals_all_blocks_evenly(spark):
    quotas = spark.createDataFrame([(0, 4000), (1, 37), (2, 0), (3, 963)], "source_no int, quota long")
    ends = {r.source_no: r.shard_ends for r in source_mix.deal_quotas(quotas, 10, seed=1).collect()}
    assert {s: e[-1] for s, e in ends.items()} == {0: 4000, 1: 37, 2: 0, 3: 963}
    blocks = np.diff(np.array([[0] + ends[s] for s in range(4)]), axis=1)
    assert (blocks >= 0).all() and np.ptp(blocks.sum(axis=0)) <= 4
    assert 3 < blocks[3].std() < 20  # drawn, not cut evenly: about 8 is expected


def test_shards_are_balanced_contiguous_and_gapless(spark):
    rng = random.Random(8)
    rows = [(i * 3, None if i % 50 == 0 else "é" * rng.randrange(300), i) for i in range(900)]
    docs = spark.createDataFrame(rows + [(3, "twice", 0), (3, "twice", 0)], "doc_id long, text string, shard long")
    got = sharding.balanced_shards(docs, 7).toPandas()
    assert len(got) == 902
    texts = {i: (text or "").encode() for i, text, _ in rows}
    assert all(r["size"] == len(texts[r.doc_id]) + 16 and r.text_crc32 == zlib.crc32(texts[r.doc_id])
               for _, r in got[got.doc_id != 3].iterrows())
    by = got.groupby("shard").agg(size=("size", "sum"), low=("doc_id", "min"), high=("doc_id", "max"))
    assert list(by.index) == list(range(7)) and np.ptp(by["size"]) <= 2 * got["size"].max()
    assert (by.low.values[1:] >= by.high.values[:-1]).all()
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in got.groupby("shard"))
    assert sharding.balanced_shards(docs.limit(0), 7).count() == 0


def test_the_cut_stays_within_its_shards_at_any_size(spark):
    totals = [16, 10**10, 10**12, 10**14, 10**16]
    rows = [(total - size, size, total) for total in totals for size in (0, 1, 16, 500, 5000) if size <= total]
    rows += [(0, size, total) for _, size, total in rows]
    got = spark.createDataFrame(rows, "start long, size long, total long").select(
        "*", sharding.shard_at(F.col("start"), F.col("size"), F.col("total"), 40).alias("shard")).collect()
    for r in got:
        assert r.shard == min(39, (2 * r.start + r["size"]) * 40 // (2 * r.total)), r


def test_private_keys_of_any_length(spark):
    # Made up to look like keys.
    begin, end, line = "-----BEGIN EC PRIVATE KEY-----", "-----END EC PRIVATE KEY-----", "MIIEow+/" * 8
    keys = [f"{begin}\n" + f"{line}\n" * lines + mark for lines in (10, 5000) for mark in (end, "ab=")]
    keys.append(f"{begin}\\n" + f"{line}\\n" * 40 + end)  # as inside JSON
    keys.append(begin + "\n" + "x - y -- z\n" * 20_000 + end)
    texts = [f"é {key} and on" for key in keys]
    many = f"{begin} text - " * 1000 + "word - " * 200_000
    docs = spark.createDataFrame(list(enumerate([*texts, many])), "id int, text string")
    got = {r.id: r.spans for r in docs.select("id", secret_scan.find_spans(F.col("text")).alias("spans")).collect()}
    for i, key in enumerate(keys):
        assert [(s.start, s.end) for s in got[i] if s.kind == "private_key"] == [(2, 2 + len(key))], i
    assert len(got[len(keys)]) == 1000


def test_sums_over_blocks_are_the_same_in_any_chunks(spark):
    rng = random.Random(3)
    rows = [(source, p, block, rng.randrange(9)) for source in (0, 1) for p in (0, 1) for block in range(0, 60, source + 1)]
    blocks = spark.createDataFrame(rows, "source_no int, pass int, block long, n long")
    expected = {row: sum(r[3] for r in rows if r[0] == row[0] and r[1:3] < row[1:3]) for row in rows}
    for chunk_blocks in (1, 7, 4096):
        got = source_mix.sum_before(blocks, "n", ["pass", "block"], "before", chunk_blocks).collect()
        assert {(r.source_no, r["pass"], r.block, r.n): r.before for r in got} == expected
