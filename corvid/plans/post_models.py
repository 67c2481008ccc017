"""Models over posts: post-type classifiers, love-reaction regressions,
the actual-versus-predicted chart table and k-means clustering of posts.

Splits hash ``(status_id, ingested_at)`` with the seed, so identical copies of
a row always land on the same side and the split does not depend on
partitioning.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, StructField, StructType

from corvid.functions.parse import number_text
from corvid.functions.split import hash_split_label
from corvid.operators import models as M
from corvid.operators.metrics import classification_metrics, regression_metrics
from corvid.plans.posts import COUNT_COLUMNS, POST_TYPES, filled_counts, posts
from corvid.runtime import checkpointed, work_path

SEED = 42


def _split(df: DataFrame, test_fraction: float, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    tagged = df.withColumn("__split", hash_split_label(test_fraction, seed, "status_id", "ingested_at"))
    return tagged.where("__split = 'train'").drop("__split"), tagged.where("__split = 'test'").drop("__split")


# ------------------------------------------------------------ classification

def _type_rows(spark: SparkSession, base: str) -> DataFrame:
    rows = posts(spark, base, ["status_id", "status_type", "ingested_at", *COUNT_COLUMNS])
    return filled_counts(rows.where(F.col("status_type").isNotNull()))


def _type_metrics(spark: SparkSession, base: str, estimator, scale: bool) -> DataFrame:
    train, test = _split(_type_rows(spark, base), 0.2)
    predict, _ = M.fit_label_classifier(train, "status_type", COUNT_COLUMNS, estimator, scale)
    return classification_metrics(predict(test), "status_type", "predicted")


def post_type_logistic(spark: SparkSession, base: str) -> DataFrame:
    """Post type from the nine counts scaled by training deviations;
    unregularised logistic regression, 50 iterations; held-out metrics."""
    return _type_metrics(spark, base, LogisticRegression(maxIter=50, regParam=0.0), scale=True)


def post_type_tree(spark: SparkSession, base: str) -> DataFrame:
    """Post type from the nine unscaled counts; depth-5 Gini tree, 32 bins; held-out metrics."""
    return _type_metrics(spark, base, DecisionTreeClassifier(maxDepth=5, maxBins=32, impurity="gini", seed=SEED),
                         scale=False)


def post_type_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Every held-out delivery with its actual type and the types that the logistic
    regression and the tree predict.  All deliveries of a post are on the same side."""
    rows = _type_rows(spark, base).dropDuplicates(["status_id", "ingested_at"])
    tagged = rows.withColumn("side", hash_split_label(0.2, SEED, "status_id"))
    shown = tagged.where("side = 'test'").drop("side")
    train = M.training_rows(tagged.where("side = 'train'").drop("side"), ["status_type", *COUNT_COLUMNS])
    try:
        for name, estimator, scale in (
                ("logistic_type", LogisticRegression(maxIter=50, regParam=0.0), True),
                ("tree_type", DecisionTreeClassifier(maxDepth=5, maxBins=32, impurity="gini", seed=SEED), False)):
            predict, _ = M.fit_label_classifier(train, "status_type", COUNT_COLUMNS, estimator, scale)
            shown = predict(shown).select(*shown.columns, F.col("predicted").alias(name))
    finally:
        train.unpersist()
    return shown.select("status_id", "ingested_at", "status_type", "logistic_type", "tree_type")


def typed_posts(spark: SparkSession, base: str) -> DataFrame:
    """One row per post: ``given_type``, the last type it was delivered with (null if none),
    and the nine counts of its latest delivery."""
    rows = posts(spark, base, ["status_id", "status_type", "ingested_at", *COUNT_COLUMNS])
    kind = F.lower(F.trim("status_type"))
    rows = rows.withColumn("kind", F.when(kind.isin(POST_TYPES), kind))
    with_type = F.when(F.col("kind").isNotNull(), F.col("ingested_at"))  # max_by leaves out nulls
    latest = rows.groupBy("status_id").agg(F.max_by("kind", with_type).alias("given_type"), F.max_by(F.struct(*COUNT_COLUMNS), "ingested_at").alias("r"))
    return filled_counts(latest.select("status_id", "given_type", "r.*"))


def save_type_model(typed: DataFrame, path: str) -> None:
    """Fit a logistic regression of the given types on the scaled counts and save it."""
    _, model = M.fit_label_classifier(typed.where("given_type is not null").drop("status_id"), "given_type", COUNT_COLUMNS,
                                      LogisticRegression(maxIter=50, regParam=0.0), scale=True)
    model.save(path)


def post_types_completed(spark: SparkSession, base: str, model: str | None = None) -> DataFrame:
    """Every post with its given type or, where it has none, with a predicted one.

    ``model`` is the folder of a model saved earlier, which is used without a new fit.
    Without it one is fitted on the posts that have a type and saved in the shared folder.
    Where no post has a type, none can be predicted and both columns are null.
    """
    typed = checkpointed(typed_posts(spark, base))
    given = typed.where("given_type is not null")
    if model is None:
        if given.isEmpty():
            return typed.select("status_id", "given_type", F.lit(None).cast("string").alias("predicted_type"))
        model = work_path(spark, "post-type-model")
        save_type_model(typed, model)
    predicted = PipelineModel.load(model).transform(typed.where("given_type is null"))
    return given.select("status_id", "given_type", F.lit(None).cast("string").alias("predicted_type")).union(
        predicted.select("status_id", "given_type", "predicted"))


# ---------------------------------------------------------------- regression

def _loves_rows(spark: SparkSession, base: str) -> DataFrame:
    rows = posts(spark, base, ["status_id", "ingested_at", "num_reactions", "num_loves"])
    xy = rows.select("status_id", "ingested_at", number_text("num_reactions").alias("reactions"),
                     number_text("num_loves").alias("loves"))
    return xy.where(F.col("reactions").isNotNull() & F.col("loves").isNotNull())


def _elastic_net():
    return LinearRegression(maxIter=10, regParam=0.3, elasticNetParam=0.8)


def loves_linear_regression(spark: SparkSession, base: str) -> DataFrame:
    """Elastic-net least squares of loves on reactions (70/30 split):
    coefficient, intercept, held-out MSE and R², and both row counts."""
    train, test = _split(_loves_rows(spark, base), 0.3)
    model = M.fit_regressor(train, "loves", ["reactions"], _elastic_net())
    lr = model.stages[-1]
    m = regression_metrics(model.transform(test), "loves", "prediction")
    return m.select(
        F.lit(float(lr.coefficients[0])).alias("coefficient"), F.lit(float(lr.intercept)).alias("intercept"),
        F.col("mse").alias("test_mse"), F.col("r2").alias("test_r2"),
        F.lit(int(lr.summary.numInstances)).cast("bigint").alias("n_train"), F.col("n").alias("n_test"))


def loves_tree_regression(spark: SparkSession, base: str) -> DataFrame:
    """Depth-5 variance regression tree of loves on reactions: held-out R², MSE, rows."""
    train, test = _split(_loves_rows(spark, base), 0.3)
    tree = DecisionTreeRegressor(maxDepth=5, maxBins=32, impurity="variance", seed=SEED)
    model = M.fit_regressor(train, "loves", ["reactions"], tree)
    m = regression_metrics(model.transform(test), "loves", "prediction")
    return m.select(F.col("r2").alias("test_r2"), F.col("mse").alias("test_mse"), F.col("n").alias("n_test"))


def actual_vs_predicted_table(spark: SparkSession, base: str) -> DataFrame:
    """Held-out (actual, predicted) loves truncated to integers and counted,
    with the least-squares line of predicted on actual on every row."""
    train, test = _split(_loves_rows(spark, base), 0.3)
    predicted = M.fit_regressor(train, "loves", ["reactions"], _elastic_net()).transform(test)
    slope, intercept = predicted.agg(F.regr_slope("prediction", "loves"), F.regr_intercept("prediction", "loves")).first()
    counts = predicted.groupBy(F.col("loves").cast("bigint").alias("actual"),
                               F.col("prediction").cast("bigint").alias("predicted")).agg(
        F.count(F.lit(1)).alias("n"))
    return counts.withColumns({"trend_slope": F.lit(slope).cast("double"),
                               "trend_intercept": F.lit(intercept).cast("double")})


# ---------------------------------------------------------------- clustering

KS = (2, 3, 4)


def _cluster_rows(spark: SparkSession, base: str) -> DataFrame:
    rows = posts(spark, base, ["status_id", "ingested_at", "num_sads", "num_reactions"])
    xy = rows.select("status_id", "ingested_at", number_text("num_sads").alias("sads"),
                     number_text("num_reactions").alias("reactions"))
    return xy.where(F.col("sads").isNotNull() & F.col("reactions").isNotNull())


def _sweep(spark: SparkSession, base: str):
    features = M.training_rows(M.scale_columns(_cluster_rows(spark, base), ["sads", "reactions"]))
    return features, M.kmeans_sweep(features, KS, SEED)


def post_kmeans_select_k(spark: SparkSession, base: str) -> DataFrame:
    """Silhouette of k-means on scaled (sads, reactions) for k = 2, 3, 4, and the best k."""
    features, results = _sweep(spark, base)
    best = M.best_k(results)[0]
    features.unpersist()
    schema = StructType([StructField("k", IntegerType()), StructField("silhouette", DoubleType()),
                         StructField("is_best", BooleanType())])
    return spark.createDataFrame([(k, s, k == best) for k, s, _ in results], schema)


def post_kmeans_assign(spark: SparkSession, base: str) -> DataFrame:
    """Every clustered post row with its cluster under the best k."""
    features, results = _sweep(spark, base)
    _, _, model = M.best_k(results)
    return model.transform(features).select("status_id", "ingested_at", "sads", "reactions",
                                            F.col("cluster").cast("int"))


def post_cluster_scatter(spark: SparkSession, base: str) -> DataFrame:
    """Rows per cluster and (sads / 10, reactions / 100) bin."""
    assigned = post_kmeans_assign(spark, base)
    return M.cluster_bins(assigned, "sads", "reactions", 10.0, 100.0)
