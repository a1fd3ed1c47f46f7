"""Repeated passages, similar documents, near embeddings, exact search and web archives against brute force."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from dailyseries.llm import embedding_groups, near_duplicates, nearest, web_archive
from dailyseries.session import new_work_dir


def groups(ids, links):
    """The smallest id reachable from each id."""
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80)])
def test_similar_documents_match_brute_force(spark, words, percent):
    rng = random.Random(words)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    rows = []
    for _ in range(12):  # made-up texts with copies that differ in some words
        base = [word() for _ in range(rng.choice([2, 8, 60, 300]))]
        for _ in range(rng.choice([1, 12])):
            rows.append((len(rows), " ".join(word() if rng.random() < 0.012 else w.upper() for w in base)))
    rows += [(900, None), (901, ""), (902, " \n"), (903, "one"), (904, "ONE"), (905, "one two")]

    def shingles(text):
        own = (text or "").lower().split()
        return {tuple(own[i:i + words]) for i in range(max(1, len(own) - words + 1))} if own else set()

    sets = {i: shingles(t) for i, t in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = groups(sets, links)
    got = near_duplicates.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), words, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(sets[i]), want[i]) for i in sets}


def _vectors():
    rng = np.random.default_rng(4)
    base = rng.normal(size=(20, 64))
    near = [b + rng.normal(size=64) * s for b in base for s in (0, 0, 0.05, 0.1, 0.2, 0.3)]
    rows = [(i, [float(x) for x in v], i % 2 if i > 60 else 1) for i, v in enumerate(near)]
    return rows + [(500, None, 1), (501, [0.0] * 64, 1), (502, [None] * 64, 1), (503, [float("nan")] * 64, 1), (504, rows[0][1], None), (505, [1.0, 2.0], 1)]


def test_near_embeddings_match_brute_force(spark):
    rows = _vectors()
    usable = {i: (np.array(v) / np.linalg.norm(v), label) for i, v, label in rows[:120]}
    links = [(a, b) for a, (v, x) in usable.items() for b, (w, y) in usable.items() if a < b and x == y and v @ w >= 0.93]
    want = groups([r[0] for r in rows], links)
    got = embedding_groups.embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), block=16).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in got} == {
        i: (sum(i in pair for pair in links), want[i], want[i] == i) for i, _, _ in rows}


def test_best_matches_are_exact(spark):
    rows = [(i, v) for i, v, _ in _vectors()]
    whole = {i: np.floor(1024 * np.array(v)).astype(int) for i, v in rows[:120] + [(504, rows[0][1])]}
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest.best_matches(df, df.where("vec_id % 7 = 0"), 5, query_block=8, vector_block=32).collect()
    want = set()
    for q in [i for i in whole if i % 7 == 0]:
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)}
    assert {tuple(r) for r in got} == want


def test_matches_of_repeated_and_empty_vectors(spark):
    # Made-up vectors: one id for equal and for different rows, and vectors without components.
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (0, [2.0, 0.0]), (1, [3.0, 1.0]), (2, []), (3, []), (4, None), (None, [9.0, 9.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = sorted(tuple(r) for r in nearest.best_matches(df, df.where("vec_id IN (0, 2)"), 2).collect())
    unit = 1024 * 1024
    assert got == sorted([(0, 1, 1, 3 * unit), (0, 2, 0, 2 * unit)] * 2 + [(0, 1, 1, 6 * unit), (0, 2, 0, 2 * unit), (2, 1, 3, 0)])
    assert nearest.best_matches(df.where("false"), df.where("false")).count() == 0


def test_archives_come_back_whole(spark):
    # Made-up pages: equal payloads, short ones, and one that takes several segments and chunks.
    long = "é<p>\r\n\r\n0\r\n" * 3000
    pages = [(1, "http://a.example/x y", long), (2, None, long), (3, "http://a.example/2", "short"), (4, "http://a.example/3", "short"), (5, "u", None), (6, "u", "ü" * 80), (9, "u", long)]
    folder = new_work_dir(spark, "test-archives")
    web_archive.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder, segment_bytes=5000, chunk_bytes=700)
    got = {r["page_id"]: r for r in web_archive.read_archives(spark, folder).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in got.items()} == {
        1: ("response", None), 2: ("revisit", 1), 3: ("response", None), 4: ("response", None), 5: ("response", None), 6: ("response", None), 9: ("revisit", 1)}
    for i, _, html in pages:
        if i not in (2, 9):
            assert hashlib.sha256(got[i]["payload"]).digest() == hashlib.sha256((html or "").encode()).digest()


def test_rows_that_share_a_page_id_each_have_a_record(spark):
    # Made-up pages, repeated ones among them.
    a, b = "a" * 200, "b" * 40_000
    cases = {
        ((1, a), (1, a), (2, a)): [(1, "response", None), (1, "revisit", 1), (2, "revisit", 1)],
        ((1, a), (2, a), (2, b)): [(1, "response", None), (2, "response", None), (2, "revisit", 1)],
        ((1, b), (1, b + "x"), (2, None), (2, "")): [(1, "response", None), (1, "response", None), (2, "response", None), (2, "response", None)],
        (): []}
    for pages, want in cases.items():
        folder = new_work_dir(spark, "test-pages")
        spark.createDataFrame([(i, None, html) for i, html in pages], "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
        rows = web_archive.archived_pages(spark, folder).collect()
        assert sorted(((r["page_id"], r["record_type"], r["refers_to"]) for r in rows), key=str) == want
        assert sorted((r["page_id"], r["payload_digest"], r["payload_bytes"]) for r in rows) == sorted(
            (i, hashlib.sha256((html or "").encode()).hexdigest(), len(html or "")) for i, html in pages)


def test_leftover_candidates_are_compared_in_large_groups_too(spark, monkeypatch):
    # Made-up chains of documents that each differ a little, and blocks so small that groups take several.
    monkeypatch.setattr(near_duplicates, "BLOCK", 3)
    rng = random.Random(3)
    docs, words = [], []
    for i in range(120):
        words = [f"w{rng.randrange(10**6)}" for _ in range(rng.choice([6, 9, 60, 90]))] if i % 6 == 0 else list(words)
        words[rng.randrange(len(words))] = f"x{i}"
        docs.append((i, " ".join(words)))
    sets = {i: set(zip(*(text.split()[k:] for k in range(2)))) for i, text in docs}
    links = [(a, b) for a in sets for b in range(a) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = groups(sets, links)
    found = near_duplicates.similar_groups(spark.createDataFrame(docs, "doc_id long, text string"), words=2, percent=80)
    assert {r.doc_id: r.component_id for r in found.collect()} == want
    assert len(set(want.values())) < len(want)
