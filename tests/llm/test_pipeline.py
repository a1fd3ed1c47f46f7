"""Stages of the corpus pipeline on rows that doc_id does not tell apart."""

from __future__ import annotations

import corpus_pipeline


def test_rows_are_judged_by_doc_id_and_text(spark):
    # Made-up texts: repeated rows, one doc_id for two texts, and rows without doc_id.
    long = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))
    rows = [(1, long), (1, long), (2, "good morning"), (2, "12 34"), (None, "56"), (None, f"{long} more"), (None, "something else"), (3, None)]
    docs = spark.createDataFrame([(i, text, "en") for i, text in rows], "doc_id long, text string, lang string")

    spoken = corpus_pipeline.keep_language(spark, docs, "")
    assert spoken.columns == docs.columns
    assert sorted(map(str, ((r["doc_id"], r["text"]) for r in spoken.collect()))) == sorted(map(str, (
        (1, long), (2, "good morning"), (None, f"{long} more"), (None, "something else"))))

    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    assert sorted(map(str, ((r["doc_id"], r["text"]) for r in kept.collect()))) == sorted(map(str, (
        (1, long), (2, "good morning"), (2, "12 34"), (None, "56"), (None, "something else"), (3, None))))


def test_length_follows_a_passage_cut_within_a_line(spark):
    # Made-up texts that share 60 words in the middle of a line.
    shared = " ".join(f"s{i}" for i in range(60))
    rows = [(1, f"a {shared} b", 0), (2, f"c {shared} d", 0), (3, shared, 0)]
    got = corpus_pipeline.remove_repeated_lines(spark, spark.createDataFrame(rows, "doc_id long, text string, n_chars long"), "")
    assert sorted(tuple(r) for r in got.collect()) == [(1, rows[0][1], 0), (2, "c d", 3)]


def test_columns_named_like_line_counts_stay(spark):
    # Made-up texts that share 60 words.
    shared = " ".join(f"s{i}" for i in range(60))
    docs = spark.createDataFrame([(1, f"a {shared}", "x"), (2, f"b {shared}", "y")], "doc_id long, text string, lines string")
    got = corpus_pipeline.remove_repeated_lines(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted(tuple(r) for r in got.collect()) == [(1, f"a {shared}", "x"), (2, "b", "y")]
