"""Line quality against enumeration, and whole documents with odd ones among them."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from dailyseries.llm import line_quality
from dailyseries.llm.words import text_bytes


def test_marginals_are_those_of_all_labellings():
    rng = np.random.default_rng(3)
    first, steps = np.array([0, 1, 5, 12]), rng.normal(size=(2, 2))
    evidence = rng.normal(size=12) * 3
    good, pairs = line_quality.marginals(evidence, steps, first)
    for a, b in zip(first, first[1:]):
        total, sums, both = 0.0, np.zeros(b - a), np.zeros((b - a, 2, 2))
        for labels in itertools.product((0, 1), repeat=int(b - a)):
            weight = np.exp(sum(evidence[a:b][np.array(labels) == 1]) + sum(steps[x, y] for x, y in zip(labels, labels[1:])))
            total += weight
            sums += weight * np.array(labels)
            for i, (x, y) in enumerate(zip(labels, labels[1:]), start=1):
                both[i, x, y] += weight
        assert np.allclose(good[a:b], sums / total)
        assert np.allclose(pairs[a:b], both / total)


def test_lines_cover_each_text():
    import pyarrow as pa

    data, bounds = text_bytes(pa.array(["a\nb\n", "", "\n\n", "last", ""]))
    begins, first = line_quality.lines_of(data, bounds)
    assert np.diff(first).tolist() == [2, 1, 2, 1, 1]
    assert np.diff(begins).tolist() == [2, 2, 0, 1, 1, 4, 0]
    assert line_quality.line_features(data, begins).shape == (7, line_quality.FEATURES)


# Made-up documents: sentences are good, shouting and symbols are bad.
GOOD = [f"This is line {i} of a calm text.\nIt goes on, as texts do, for {i % 7} more words.\nThen it ends." for i in range(60)]
BAD = [f"BUY!!! NOW!!! {i} %%% ### TODAY!!!\nCLICK*** HERE*** ***\nWIN!!! WIN!!! WIN!!!" for i in range(60)]


@pytest.fixture(scope="module")
def model(spark):
    documents = spark.createDataFrame([(i, text, "x") for i, text in enumerate(GOOD + BAD)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i < 60), "x") for i in range(0, 120, 2)] + [(1, None, "x"), (3, 7, "x")], "doc_id long, good int, text string")
    return line_quality.learn(documents, labels)


def test_held_out_documents_are_told_apart(spark, model):
    rows = [(i, text) for i, text in enumerate(GOOD + BAD) if i % 2]
    odd = [(1000, None), (1001, ""), (None, GOOD[1]), (1002, GOOD[1]), (1002, GOOD[1]), (1003, "\n".join(GOOD) * 40), (1004, "x" * 300_000)]
    scored = line_quality.document_scores(spark.createDataFrame([(i, t, "x") for i, t in rows + odd], "doc_id long, text string, score string"), model).collect()
    assert len(scored) == len(rows) + len(odd)
    assert all(0 <= r["score"] <= 1 for r in scored)
    assert all((r["score"] > 0.5) == (r["doc_id"] < 60) for r in scored if r["doc_id"] is not None and r["doc_id"] < 1000)
    assert {r["lines"] for r in scored if r["doc_id"] in (1000, 1001)} == {1}


def test_nothing_to_learn_from(spark):
    documents = spark.createDataFrame([(1, "one text")], "doc_id long, text string")
    assert line_quality.learn(documents, spark.createDataFrame([], "doc_id long, good int")) is None
    assert line_quality.learn(documents, spark.createDataFrame([(1, 1)], "doc_id long, good int")) is None
    assert [r["score"] for r in line_quality.document_scores(documents, None).collect()] == [0.5]
    assert line_quality.document_scores(documents.where("false"), None).count() == 0


def test_quality_of_stored_documents(spark, sf_tiny):
    rows = line_quality.document_quality(spark, sf_tiny).collect()
    assert len(rows) == spark.read.parquet(f"{sf_tiny}/documents.parquet").count()
    quality = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{sf_tiny}/labels.parquet").collect()}
    judged = [(r["predicted"], quality[r["doc_id"]]) for r in rows if r["held_out"] and r["doc_id"] in quality]
    assert judged and sum(a == b for a, b in judged) >= 0.9 * len(judged)
