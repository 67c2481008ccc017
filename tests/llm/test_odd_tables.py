"""Operators and pipeline stages on empty tables and on rows with nulls, repeated rows,
very long texts and extra columns whose names the operators use themselves."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corvid.llm import line_runs, passages, similarity_join

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, version string, hash long, root long, found string"


@pytest.fixture(scope="module")
def rows(spark):
    long = " ".join(f"word{i % 977} of{i % 13}" for i in range(60_000))  # made up
    texts = [(1, "One text of a few words."), (1, "One text of a few words."), (2, None), (None, "A text without an id."), (3, ""), (4, long), (5, long), (6, "12 34")]
    return spark.createDataFrame([(i, t, "en", None, None, "x", None, 1, None, "y") for i, t in texts], SCHEMA)


@pytest.mark.parametrize("empty", [True, False])
def test_stages(spark, small, rows, empty):
    docs = rows.where("false") if empty else rows
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, small)
        assert found.columns == rows.columns
        kept.append(sorted((r.doc_id or 0) for r in found.select("doc_id").collect()))
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, small)
    assert tokens.count() == docs.count()
    # Languages: no letters, no text.  Lines: the copy is emptied.  Copies: one of each.
    assert kept == ([[], [], [], []] if empty else [[0, 1, 1, 4, 5], [0, 1, 1, 2, 3, 4, 6], [0, 1, 2, 3, 4, 6], [0, 1, 1, 2, 3, 4, 5, 6]])


def test_operators_keep_rows(spark, rows):
    assert passages.remove_repeated_passages(rows).count() == line_runs.remove_repeated_runs(rows).count() == similarity_join.near_duplicates(rows).count() == 8
    assert similarity_join.near_duplicates(rows).where(F.col("doc_id") == 5).first().component_id == 4
