"""Evaluation metrics as one-row DataFrames.

Classification metrics come from one confusion table -- a ``groupBy(label,
prediction).count()`` whose size is bounded by the number of classes -- so all
of them share a single pass over the predictions.  Regression metrics are one
aggregation pass.
"""

from __future__ import annotations

from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def classification_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Accuracy, weighted precision, weighted recall, weighted F1, test error and row count.

    Per class c: precision = tp / predicted-as-c (0 when never predicted),
    recall = tp / true-c, F1 their harmonic mean (0 when both are 0); weights
    are the true-class shares.  Labels and predictions may be of any type.
    """
    confusion = df.groupBy(F.col(label).alias("l"), F.col(prediction).alias("p")).agg(F.count(F.lit(1)).alias("c"))
    truth = confusion.groupBy(F.col("l").alias("cls")).agg(
        F.sum("c").alias("true_n"), F.sum(F.when(F.col("l") == F.col("p"), F.col("c")).otherwise(0)).alias("tp"))
    predicted = confusion.groupBy(F.col("p").alias("cls")).agg(F.sum("c").alias("pred_n"))
    per_class = truth.join(predicted, "cls", "left")
    precision = F.when(F.coalesce("pred_n", F.lit(0)) > 0, F.col("tp") / F.col("pred_n")).otherwise(0.0)
    recall = F.col("tp") / F.col("true_n")
    f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).otherwise(0.0)
    totals = per_class.agg(
        F.sum("true_n").alias("n"), F.sum("tp").alias("tp"),
        F.sum(precision * F.col("true_n")).alias("wp"), F.sum(recall * F.col("true_n")).alias("wr"),
        F.sum(f1 * F.col("true_n")).alias("wf"))
    acc = F.col("tp") / F.col("n")
    return totals.select(
        acc.alias("accuracy"), (F.col("wp") / F.col("n")).alias("weighted_precision"),
        (F.col("wr") / F.col("n")).alias("weighted_recall"), (F.col("wf") / F.col("n")).alias("f1"),
        (F.lit(1.0) - acc).alias("test_error"), F.col("n").cast("bigint").alias("n_test"))


def regression_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """MSE, RMSE, R² (1 - SSE/SST, may be negative) and row count in one pass."""
    err = F.pow(F.col(label) - F.col(prediction), 2)
    agg = df.agg(F.avg(err).alias("mse"), F.var_pop(label).alias("var"), F.count(F.lit(1)).alias("n"))
    return agg.select(
        "mse", F.sqrt("mse").alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.col("mse"), F.col("var"))).alias("r2"), F.col("n").cast("bigint").alias("n"))


def silhouette(df: DataFrame, features: str = "features", prediction: str = "prediction") -> float:
    """Mean silhouette with squared Euclidean distance (MLlib's exact
    per-cluster-aggregate form, no pairwise join)."""
    return ClusteringEvaluator(featuresCol=features, predictionCol=prediction,
                               distanceMeasure="squaredEuclidean", metricName="silhouette").evaluate(df)
