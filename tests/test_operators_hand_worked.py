"""Relational and feature operators on small hand-worked inputs."""

import pytest

from corvid.operators import features as FE
from corvid.operators.relational import column_summary, distinct_row_count, group_count_having, top_k


def test_string_column_summary_is_text_ordered(spark):
    df = spark.createDataFrame([("999", 1), ("4710", 2), ("4710", 3)], "v string, seq long")
    s = column_summary(df, "v", ["seq"]).first()
    assert (s["min"], s["max"]) == ("4710", "999")  # text order, not numeric
    assert s["first"] == "999" and s["last"] == "4710"
    assert s["count"] == 3 and s["count_distinct"] == 2


def test_numeric_column_summary(spark):
    df = spark.createDataFrame([(999.0, 1), (4710.0, 2), (4710.0, 3)], "v double, seq long")
    s = column_summary(df, "v", ["seq"]).first()
    assert s["sum"] == pytest.approx(10419.0) and s["sum_distinct"] == pytest.approx(5709.0)
    assert s["avg"] == pytest.approx(3473.0)


def test_string_index_ties_sort_as_text(spark):
    df = spark.createDataFrame([("2",), ("10",), ("7",), ("7",)], "v string")
    model = FE.string_index("v", "i").fit(df)
    assert model.labels == ["7", "10", "2"]


def test_tokenizer_keeps_inner_empty_tokens(spark):
    df = spark.createDataFrame([("A  b,\tC ",)], "t string")
    assert FE.tokenize("t", "tok").transform(df).first()["tok"] == ["a", "", "b,", "c"]


def test_counts_distinct_rows_and_top_k(spark):
    df = spark.createDataFrame([("x", 1), ("x", 1), ("y", 2), (None, 3)], "k string, v long")
    assert distinct_row_count(df).first()["distinct_rows"] == 3
    counts = {r["k"]: r["count"] for r in group_count_having(df, ["k"]).collect()}
    assert counts == {"x": 2, "y": 1, None: 1}
    assert [r["k"] for r in group_count_having(df, ["k"], above=1).collect()] == ["x"]
    from pyspark.sql import functions as F

    ranked = top_k(df.distinct(), 2, [F.col("v").desc(), F.col("k")]).orderBy("rank").collect()
    assert [(r["rank"], r["v"]) for r in ranked] == [(1, 3), (2, 2)]
