"""Model fitting helpers over MLlib estimators.

Fitting is distributed by MLlib (gradient and statistics aggregation per
iteration); only model parameters come back to the driver.  Every indexing,
scaling and encoding stage is fitted on the training rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.operators import features as FE
from corvid.operators.metrics import silhouette


LEAST_PARTITIONS = 32
ROWS_PER_PARTITION = 1_000_000


def training_rows(df: DataFrame, columns: Sequence[str] = ("*",)) -> DataFrame:
    """Training rows dealt by their values over partitions of at most about
    ``ROWS_PER_PARTITION`` rows, in order, and persisted for the several passes a fit makes.
    The number of partitions follows from the rows alone, so seeded fits give the same
    model whatever the input's partitions and the session's cores.  All columns deal and order
    the rows; only ``columns`` are kept."""
    from pyspark import StorageLevel

    keys = [name for name, kind in df.dtypes if kind != "vector"]
    n = max(LEAST_PARTITIONS, -(-df.count() // ROWS_PER_PARTITION))
    return df.repartition(n, *keys).sortWithinPartitions(*keys).select(*columns).persist(StorageLevel.MEMORY_AND_DISK)


def fit_label_classifier(train: DataFrame, label: str, feature_cols: Sequence[str], estimator, scale: bool):
    """Fit label indexing, feature assembly, optional scaling and a classifier
    on the training rows.

    Returns a function mapping any DataFrame with the feature columns to
    ``predicted`` labels in the original label values; the label column of
    that DataFrame is never read, so unseen labels cannot fail the job.  Also
    returns the model, which adds the same ``predicted`` column and can be saved.
    Several fits can share one result of ``training_rows``, which stays persisted.
    """
    shared = train.is_cached
    if not shared:
        train = training_rows(train, [label, *feature_cols])
    try:
        indexer = FE.string_index(label, "__label_idx").fit(train)
        stages = [FE.assemble_vector(feature_cols, "__raw")]
        if scale:
            stages.append(FE.standard_scale("__raw", "__features"))
        features = "__features" if scale else "__raw"
        estimator = estimator.setFeaturesCol(features).setLabelCol("__label_idx").setPredictionCol("__pred")
        model = Pipeline(stages=[*stages, estimator]).fit(indexer.transform(train))
    finally:
        if not shared:
            train.unpersist()
    whole = PipelineModel(stages=[*model.stages, FE.label_back(indexer.labels, "__pred", "predicted")])
    return whole.transform, whole


def fit_regressor(train: DataFrame, label: str, feature_cols: Sequence[str], estimator) -> PipelineModel:
    """Assemble features and fit a regressor on the training rows."""
    estimator = estimator.setFeaturesCol("__features").setLabelCol(label)
    train = training_rows(train)
    try:
        return Pipeline(stages=[FE.assemble_vector(feature_cols, "__features"), estimator]).fit(train)
    finally:
        train.unpersist()


def kmeans_sweep(features: DataFrame, ks: Sequence[int], seed: int = 42, features_col: str = "features"):
    """Fit k-means for each k and score it by silhouette.

    Returns ``[(k, silhouette, model)]``.  The caller caches ``features``;
    every fit and score reads the same cached rows.
    """
    results = []
    for k in ks:
        model = KMeans(k=k, seed=seed, featuresCol=features_col, predictionCol="cluster").fit(features)
        score = silhouette(model.transform(features), features_col, "cluster")
        results.append((k, float(score), model))
    return results


def best_k(results) -> tuple[int, float, KMeansModel]:
    """Highest silhouette; ties go to the smallest k."""
    return sorted(results, key=lambda r: (-r[1], r[0]))[0]


def scale_columns(df: DataFrame, cols: Sequence[str], output: str = "features") -> DataFrame:
    """Assemble ``cols`` and divide by their sample standard deviations."""
    assembled = FE.assemble_vector(cols, "__raw").transform(df)
    return FE.standard_scale("__raw", output).fit(assembled).transform(assembled).drop("__raw")


def cluster_bins(assigned: DataFrame, x: str, y: str, x_width: float, y_width: float,
                 cluster: str = "cluster") -> DataFrame:
    """Row counts per cluster and (x, y) bin: a chart table whose size is
    bounded by the bins, not by the rows."""
    return assigned.groupBy(
        F.col(cluster).cast("int").alias("cluster"),
        F.floor(F.col(x) / x_width).cast("bigint").alias(f"{x}_bin"),
        F.floor(F.col(y) / y_width).cast("bigint").alias(f"{y}_bin"),
    ).agg(F.count(F.lit(1)).alias("n"))
