"""Post models: laws from their definitions, and metric code against MLlib."""

import math

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from corvid.operators.metrics import classification_metrics
from corvid.plans import post_models as PM


def test_classification_metrics_hand_worked(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (2.0, 1.0)], "label double, prediction double")
    m = classification_metrics(df).first()
    assert m["accuracy"] == pytest.approx(0.6)
    assert m["weighted_precision"] == pytest.approx(0.6667, abs=1e-4)
    assert m["weighted_recall"] == pytest.approx(0.6)
    assert m["f1"] == pytest.approx(0.58, abs=1e-4)
    for name, key in [("weightedPrecision", "weighted_precision"), ("weightedRecall", "weighted_recall"), ("f1", "f1")]:
        assert m[key] == pytest.approx(MulticlassClassificationEvaluator(metricName=name).evaluate(df))


@pytest.mark.parametrize("job", [PM.post_type_logistic, PM.post_type_tree])
def test_type_classifiers_beat_majority(spark, medium, job):
    m = job(spark, medium).first()
    train, test = PM._split(PM._type_rows(spark, medium), 0.2)
    n = test.count()
    majority = test.groupBy("status_type").count().agg(F.max("count")).first()[0] / n
    assert m["n_test"] == n
    assert m["weighted_recall"] == pytest.approx(m["accuracy"])
    assert m["accuracy"] > majority


def test_type_predictions_show_each_held_out_delivery(spark, medium):
    shown = PM.post_type_predictions(spark, medium).cache()
    rows = PM._type_rows(spark, medium)
    assert shown.count() == shown.select("status_id", "ingested_at").distinct().count()
    held = rows.join(shown.select("status_id").distinct(), "status_id").select("status_id", "ingested_at").distinct().count()
    assert shown.count() == held and 0.1 < held / rows.select("status_id", "ingested_at").distinct().count() < 0.3
    commonest = shown.groupBy("status_type").count().agg(F.max("count")).first()[0]
    assert shown.where("logistic_type = status_type").count() > commonest
    assert shown.where("tree_type = status_type").count() > commonest


def test_type_predictions_prepare_their_training_rows_once(spark, small, monkeypatch):
    prepared = []
    deal = PM.M.training_rows
    monkeypatch.setattr(PM.M, "training_rows", lambda *a: prepared.append(deal(*a)) or prepared[-1])
    PM.post_type_predictions(spark, small)
    assert [rows.columns for rows in prepared] == [["status_type", *PM.COUNT_COLUMNS]]
    assert not prepared[0].is_cached


def test_linear_regression_closed_form(spark, medium):
    r = PM.loves_linear_regression(spark, medium).first()
    train, _ = PM._split(PM._loves_rows(spark, medium), 0.3)
    s = train.agg(F.corr("reactions", "loves").alias("r"), F.stddev_pop("reactions").alias("sx"),
                  F.stddev_pop("loves").alias("sy"), F.count("*").alias("n")).first()
    lam, a = 0.3 / s["sy"], 0.8
    slope = math.copysign(max(abs(s["r"]) - lam * a, 0) / (1 + lam * (1 - a)), s["r"]) * s["sy"] / s["sx"]
    assert r["coefficient"] == pytest.approx(slope, rel=1e-3)
    assert r["n_train"] == s["n"] and r["test_mse"] >= 0


def test_tree_regression_laws(spark, small):
    r = PM.loves_tree_regression(spark, small).first()
    _, test = PM._split(PM._loves_rows(spark, small), 0.3)
    spread = test.agg(F.var_pop("loves")).first()[0]
    assert r["n_test"] == test.count()
    assert r["test_mse"] < spread  # better than always answering the mean
    assert r["test_r2"] == pytest.approx(1 - r["test_mse"] / spread, rel=1e-6)


def test_actual_vs_predicted_counts(spark, small):
    t = PM.actual_vs_predicted_table(spark, small)
    _, test = PM._split(PM._loves_rows(spark, small), 0.3)
    assert t.agg(F.sum("n")).first()[0] == test.count()
    assert t.select("trend_slope").distinct().count() == 1


def test_kmeans_select_assign_scatter(spark, small):
    sel = PM.post_kmeans_select_k(spark, small).collect()
    assert sorted(r["k"] for r in sel) == [2, 3, 4]
    assert sum(r["is_best"] for r in sel) == 1 and all(-1 <= r["silhouette"] <= 1 for r in sel)
    best = [r["k"] for r in sel if r["is_best"]][0]
    assigned = PM.post_kmeans_assign(spark, small)
    n = PM._cluster_rows(spark, small).count()
    assert assigned.count() == n
    assert assigned.agg(F.max("cluster")).first()[0] < best
    # Equal feature pairs share a cluster.
    assert assigned.groupBy("sads", "reactions").agg(F.count_distinct("cluster").alias("c")).where("c > 1").count() == 0
    assert PM.post_cluster_scatter(spark, small).agg(F.sum("n")).first()[0] == n
