"""Collocations, shared lines and infilling against plain versions, on made-up rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa

from roadstar.llm import collocations, infill, line_dedup

ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def plain_collocations(rows, min_count, percent, top):
    total, count = Counter(), defaultdict(Counter)
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n\v\f\r]", (text or "").translate(ASCII_LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for i in range(len(words)):
                for n in range(1, 5):
                    if i + n <= len(words):
                        count[lang][tuple(words[i:i + n])] += 1
    out = []
    for lang, found in count.items():
        phrases = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        scored = []
        for p, a in phrases.items():
            if any(100 * b >= percent * a and len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))
                   for q, b in phrases.items()):
                continue
            score, cut, l, r = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k, found[p[:k]], found[p[k:]])
                                   for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return sorted(out)


def test_collocations_equal_a_plain_count(spark):
    rng = random.Random(11)
    words = ["of", "Of", "the", "New", "york", "é", "É", "a\x01", "a", "x\x00y", "b c", "日本", "z'z"]
    rows = [(None, "en"), ("", "en"), (" \t\n", "en"), ("one", None), ("New York " * 50, "en"), ("the the " * 40, "en")]
    for i in range(500):
        text = "".join(rng.choice(words) + rng.choice([" "] * 9 + ["  ", "\t", ". ", "\n", ","]) for _ in range(rng.randrange(60)))
        rows.append((text + " rare%d" % i, rng.choice(["en", "en", "en", "fr", None, ""])))
    docs = spark.createDataFrame([(*row, "n", 0) for row in rows], "text string, lang string, phrase string, rank int").repartition(5)
    for min_count, top in ((6, 2000), (30, 7)):
        got = sorted(map(tuple, collocations.collocations(docs, min_count, 80, top, chunk_bytes=2000).collect()))
        assert got == plain_collocations(rows, min_count, 80, top)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_states_that_go_on_in_the_next_batch_or_range():
    rows = [("en", b"a ", 1), ("en", b"a b ", 2), ("en", b"a b c ", 3), ("en", b"a c ", 4), ("en", b"b ", 1), ("fr", b"b ", 9), ("fr", b"b a ", 2)]
    want = Counter()
    for lang, phrase, n in rows:
        words = phrase.split()
        for depth in range(1, len(words) + 1):
            want[lang, b" ".join(words[:depth]) + b" "] += n
    schema = pa.schema([("lang", pa.string()), ("phrase", pa.binary()), ("n", pa.int64())])
    for cut in range(1, len(rows)):
        for size in (1, 2, 7):
            got = Counter()
            for part in (rows[:cut], rows[cut:]):
                batches = [pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in part[i:i + size]], schema)
                           for i in range(0, len(part), size)]
                for batch in collocations.weigh_states(iter(batches), 5):
                    for r in batch.to_pylist():
                        got[r["lang"], r["phrase"]] += r["n"]
            assert {k: n for k, n in got.items() if n >= 5} == {k: n for k, n in want.items() if n >= 5}


def plain_lines(rows):
    holders = defaultdict(set)
    place = lambda doc_id: (doc_id is None, doc_id or 0)
    key = lambda line: line.strip(" \t\n\v\f\r").translate(ASCII_LOWER)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 10:
                holders[key(line)].add(place(doc_id))
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if key(line) not in holders or min(holders[key(line)]) == place(doc_id)]
        out.append((doc_id, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    return sorted(out, key=repr)


def test_shared_lines_stay_in_the_first_document(spark, tmp_path):
    rng = random.Random(12)
    shared = ["A Shared line", " a shared line\t", "ÉTÉ et hiver", "été et hiver", "short", "", "\v  \r", "123456789", "1234567890"]
    rows = [(None, "a shared line\nmine alone here"), (None, None), (7, None), (8, ""), (9, "a shared line\n" * 3000 + "end")]
    rows += [(i, "\n".join(rng.choice([*shared, f"line of {rng.randrange(99)} others"]) for _ in range(rng.randrange(1, 30))))
             for i in range(10, 300)]
    rows += [(20, "another text\na shared line"), rows[30], rows[30]]
    docs = spark.createDataFrame([(*row, 0, "x") for row in rows], "doc_id long, text string, h1 int, line string")
    docs.repartition(4).write.parquet(str(tmp_path / "documents.parquet"))
    got = sorted(map(tuple, line_dedup.document_lines(spark, str(tmp_path)).collect()), key=repr)
    assert got == plain_lines(rows)
    assert line_dedup.line_bitmaps(docs.limit(0)).count() == 0


def plain_infill(doc_id, text, seed, percent, spm):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    low, high = sorted((h1 % (len(lines) + 1), h2 % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:low], lines[low:high], lines[high:]))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= percent:
        return len(lines), "plain", None, None, text
    if h4 % 100 < spm:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilling_equals_a_plain_version_and_can_be_undone(spark):
    rng = random.Random(13)
    texts = [None, "", "\n", "no line end", "<P> in it\nand more", "<\nP>\n", "日本\n" * 5] + [
        "".join(rng.choice(["é", "\n", "word ", "<", "S>", "\r\n", "<M"]) for _ in range(rng.randrange(80))) for _ in range(400)]
    texts.append("long line é\n" * 300_000)  # longer than one window of bytes
    rows = [(i % 350, text, "psm", 0) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n int")
    for percent in (100, 60):
        made = infill.infill_documents(docs, 3, percent, 50)
        got = made.withColumn("restored", infill.restored(made["output"], made["form"])).collect()
        want = [(i, *plain_infill(i, text or "", 3, percent, 50), text or "") for i, text, _, _ in rows]
        assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
        assert {r.form for r in got} == {"plain", "psm", "spm"}
    missing = infill.infill_documents(spark.createDataFrame([(None, "a\nb\n")], "doc_id long, text string")).first()
    assert missing.doc_id is None and missing.n == 2
    assert infill.infill_documents(docs.limit(0)).count() == 0
