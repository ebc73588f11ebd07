"""Near-duplicate texts and embeddings against comparisons of all pairs, on made-up rows."""

import numpy as np
import xxhash

from roadstar.llm import components, embedding_dedup, grouped, simhash


def reach(ids, linked):
    """Smallest id each can reach, by flooding; `linked` is a symmetric matrix."""
    order = np.argsort(ids, kind="stable")
    out, seen = {}, set()
    for first in order:
        if first in seen:
            continue
        queue = [first]
        seen.add(first)
        while queue:
            at = queue.pop()
            out[at] = ids[first]
            new = [i for i in np.flatnonzero(linked[at]) if i not in seen]
            seen.update(new)
            queue += new
    return out


def test_components_of_a_long_chain_a_star_and_repeated_links(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 40)] + [(9, 5), (7, 7), (None, 3)]
    got = {r.id: r.component_id for r in
           components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(101, 161)} | {i: 5 for i in range(6, 40)}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_spanning_labels_of_random_graphs():
    rng = np.random.default_rng(1)
    for _ in range(20):
        a, b = rng.integers(0, 60, (2, 40))
        linked = np.zeros((60, 60), dtype=bool)
        linked[a, b] = linked[b, a] = True
        want = reach(np.arange(60), linked)
        assert grouped.spanning_labels(60, a, b).tolist() == [want[i] for i in range(60)]


def plain_fingerprint(text, size):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "")
             .replace("\n", " ").replace("\t", " ").split(" ") if w]
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_a_plain_count():
    for text in (None, "", " \n", "One", "a b c", "É É a b\nc  d e\tA b É é", "x y z w " * 50):
        assert simhash.fingerprint(None if text is None else text.encode(), 4) == plain_fingerprint(text, 4)


def test_links_are_exactly_the_pairs_within_the_distance(spark):
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 1 << 63, 12, dtype=np.uint64)
    flips = [sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 5), replace=False)) for _ in range(240)]
    fps = np.unique(np.array([int(centres[i % 12]) ^ f for i, f in enumerate(flips)], dtype=np.uint64))
    linked = np.bitwise_count(fps[:, None] ^ fps) <= 4
    signed = fps.view(np.int64)
    want = reach(signed, linked)
    for block_rows in (2048, 5):  # the small blocks split every bucket
        links = simhash.link_fingerprints(spark.createDataFrame([(int(f),) for f in signed], "fp long"), 4, block_rows)
        got = {r.id: r.component_id for r in components.connected_components(links).collect()}
        assert {int(f): got.get(int(f), int(f)) for f in signed} == {int(signed[i]): int(c) for i, c in want.items()}


def test_groups_of_documents_with_nulls_copies_and_clashing_columns(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(5, text, "a", 1), (3, text.upper() + " ", "b", 2), (9, text + " more", "a", 3), (7, None, None, 4),
            (8, "", "a", 5), (1, "quite another text of its own", "a", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string, component_id long")
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(docs).collect()}
    assert groups == {5: 3, 3: 3, 9: 3, 7: 7, 8: 7, 1: 1}
    kept = simhash.keep_first_of_groups(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 3, 7}
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_repeated_rows_and_texts_that_share_an_id(spark):
    text, other = (" ".join(f"{w}{i}" for i in range(400)) for w in ("word", "thing"))
    rows = [(1, text), (1, text), (2, text + " more"), (2, other), (3, other), (None, text), (None, "has no id"), (None, "has no id")]
    kept = simhash.keep_first_of_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(repr, map(tuple, kept))) == sorted(map(repr, [(1, text), (2, other), (None, "has no id")]))


def test_embeddings_against_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((15, 16))
    vectors = np.float32([centres[i % 15] + rng.standard_normal(16) * (0.05 + 0.2 * (i % 3)) for i in range(300)])
    vectors[200:260] = vectors[0]  # copies
    labels = [None if i % 29 == 0 else int(i % 15 % 2) for i in range(300)]
    rows = [(i + 10, v.tolist(), label) for i, (v, label) in enumerate(zip(vectors, labels))]
    odd = [(1, None, 1), (2, [0.0] * 16, 1), (3, [None] + [1.0] * 15, 1), (4, [float("nan")] * 16, 1),
           (5, [float("inf")] * 16, 1), (6, [], 1), (7, [1.0, 2.0], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    same = np.array([[a is not None and a == b for b in labels] for a in labels])
    linked = (units @ units.T >= 0.93) & same
    np.fill_diagonal(linked, False)
    want = reach(np.arange(300) + 10, linked)
    for block_rows in (2048, 8):
        got = {r.vec_id: r for r in embedding_dedup.embedding_groups(table, miss=1e-9, block_rows=block_rows).collect()}
        assert len(got) == 307 and linked.sum() > 1000
        for i in range(300):
            r = got[i + 10]
            assert (r.n_links, r.component_id, r.kept) == (linked[i].sum(), want[i], want[i] == i + 10)
        assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(1, 8))
    assert embedding_dedup.embedding_groups(table.limit(0)).count() == 0


def test_vectors_that_share_an_id_or_have_none(spark):
    a, near_a, b = [1.0, 0.0, 0.1], [1.0, 0.01, 0.1], [0.0, 1.0, 0.0]
    rows = [(5, a, 1), (5, b, 1), (3, near_a, 1), (None, b, 1), (None, [0.0, 0.0, 1.0], 1), (None, None, 1)]
    got = embedding_dedup.embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), miss=1e-9)
    want = [(5, 1, 3, False), (5, 1, 5, True), (3, 1, 3, True), (None, 1, 5, False), (None, 0, None, True), (None, 0, None, True)]
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))


def test_pairs_just_above_the_threshold_are_found(spark):
    rng = np.random.default_rng(8)
    one = rng.standard_normal((1500, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    aside = rng.standard_normal((1500, 64))
    aside -= (aside * one).sum(axis=1, keepdims=True) * one
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    cosine = rng.uniform(0.931, 0.95, (1500, 1))
    both = np.concatenate([one, cosine * one + np.sqrt(1 - cosine ** 2) * aside])
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(both)], "vec_id long, embedding array<double>, label int")
    assert embedding_dedup.embedding_groups(table).where("n_links > 0").count() >= 0.99 * 3000
