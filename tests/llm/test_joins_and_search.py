"""Searches and joins of the corpus operators against brute force over small tables built here."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from feedlens.llm import components, fingerprints, jaccard_groups, topk_search


def test_top_k_equals_brute_force_with_ties(spark):
    rnd = random.Random(4)
    rows = {i: [rnd.randint(-2, 2) for _ in range(6)] for i in range(60)}
    rows |= {i: rows[1] for i in range(60, 75)}  # equal vectors tie
    extra = [(100, None), (101, [1, None]), (None, [1, 1]), (5, rows[5])]
    docs = spark.createDataFrame([*rows.items(), *extra], "vec_id long, w array<long>")
    out = topk_search.top_k(docs, "vec_id", F.col("w"), F.col("vec_id") % 20 == 0, k=7)
    got = {}
    for r in out.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    dot = lambda a, b: sum(x * y for x, y in zip(rows[a], rows[b]))
    want = {q: sorted(((i, dot(q, i)) for i in rows if i != q), key=lambda x: (-x[1], x[0]))[:7] for q in (0, 20, 40, 60)}
    assert got == want
    assert topk_search.top_k(docs.limit(0), "vec_id", F.col("w"), F.col("vec_id") % 20 == 0).count() == 0


def _edited(words, rnd, share):
    return [w if rnd.random() > share else f"new{rnd.randint(0, 10 ** 6)}" for w in words]


def _jaccard_case(rnd):
    passage = [f"p{i}" for i in range(30)]
    texts = {}
    for family in range(12):
        base = [f"w{rnd.randint(0, 3000)}" for _ in range(rnd.choice([4, 12, 40, 150]))]
        for _ in range(rnd.choice([1, 2, 15])):
            texts[len(texts)] = " ".join(_edited(base, rnd, rnd.choice([0, 0, 0.01, 0.04])) + passage * (family % 2))
    return texts | {900: None, 901: "", 902: "one", 903: "ONE", 904: "one two", 905: "  \t"}


def _brute(texts, words, percent):
    sets = {}
    for i, t in texts.items():
        w = (t or "").lower().split()
        sets[i] = {tuple(w[j:j + words]) for j in range(len(w) - words + 1)} if len(w) >= words else {tuple(w)} - {()}
    root, links = {i: i for i in texts}, dict.fromkeys(texts, 0)
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                links[a], links[b] = links[a] + 1, links[b] + 1
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i], links[i]) for i in texts}


def test_jaccard_join_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard_groups, "BLOCK", 4)  # so that families span several blocks
    texts = _jaccard_case(random.Random(9))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for words, percent in ((3, 90), (5, 80)):
        rows = jaccard_groups.link_documents(docs, words=words, percent=percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in rows} == _brute(texts, words, percent)
    assert jaccard_groups.link_documents(docs.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i + 1, i) for i in range(10, 40)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    found = dict(components.components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 10 for i in range(10, 41)} | {i: 100 for i in range(100, 120)}


def test_fingerprint_search_finds_all_within_the_radius(spark):
    rnd = random.Random(3)
    base = [rnd.getrandbits(63) for _ in range(40)]
    near = [b ^ sum(1 << i for i in rnd.sample(range(62), n)) for b in base for n in (1, 3, 4)]
    frame = lambda values: spark.createDataFrame([(v,) for v in values], "fingerprint long")
    got = {tuple(r) for r in fingerprints.within_radius(frame([*base, None]), frame([*near, *near[:3]])).collect()}
    assert got == {(a, b) for a in base for b in near if (a ^ b).bit_count() <= 3}
    table = [*base, *base[:5], *near]
    counts = dict(map(tuple, fingerprints.count_near(frame([*base, None]), frame([*table, None])).collect()))
    assert counts == {a: sum((a ^ b).bit_count() <= 3 for b in table) for a in base}


def test_fingerprints_of_equal_and_edited_texts(spark):
    rnd = random.Random(8)
    texts = [" ".join(f"w{rnd.randint(0, 9999)}" for _ in range(120)) for _ in range(30)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(50, texts[0]), (51, None), (52, ""), (None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    pairs = fingerprints.with_next_text(docs, "doc_id", "text", 4).collect()
    order = [t or "" for _, t in sorted(rows, key=lambda r: -1 if r[0] is None else r[0], reverse=True)]
    want = sorted(zip(order, [*order[1:], order[0]]))
    assert sorted((r.text, r.next_text) for r in pairs) == want
    prints = {r.doc_id: r.fingerprint for r in fingerprints.fingerprints(docs, "text", ["doc_id"]).collect()}
    assert prints[0] == prints[50] and prints[51] == prints[52] and len(prints) == 34
    assert (prints[0] ^ prints[1]) & ((1 << 64) - 1) != 0
