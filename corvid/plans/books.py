"""Book jobs: current ratings, rating/review joins, review text features,
the review-text rating classifier, and matrix-factorisation recommendations.

Users and books are heavily skewed (a shared catalogue of popular books takes
most ratings); per-book statistics are aggregated before any join so the join
sees one row per book.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from corvid.functions.parse import decimal_label
from corvid.functions.split import hash_split_label
from corvid.operators import features as FE
from corvid.operators import recommend as R
from corvid.operators.metrics import classification_metrics
from corvid.runtime import read_table


def ratings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "book_ratings", ["user_id", "book_id", "rating", "rated_at"])


def reviews(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "book_reviews", ["review_id", "book_id", "review_text", "rating", "posted_at"])


# ------------------------------------------------------------------ ratings

def book_ratings_latest(spark: SparkSession, base: str) -> DataFrame:
    """One current rating per (user, book): latest rated_at wins, then the larger rating."""
    rated = ratings(spark, base).where(F.col("rating").isNotNull())
    latest = rated.groupBy("user_id", "book_id").agg(F.max(F.struct("rated_at", "rating")).alias("r"))
    return latest.select("user_id", "book_id", F.col("r.rating").alias("rating"), F.col("r.rated_at").alias("rated_at"))


BOOK_RATINGS_LATEST_SQL = """
SELECT user_id, book_id, arg_max(rating, (rated_at, rating)) AS rating, max(rated_at) AS rated_at
FROM book_ratings WHERE rating IS NOT NULL GROUP BY user_id, book_id
"""


def review_book_stats_left(spark: SparkSession, base: str) -> DataFrame:
    """Every review with its book's rating count and mean (null when unrated)."""
    stats = ratings(spark, base).where(F.col("rating").isNotNull()).groupBy("book_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"))
    return reviews(spark, base).select("review_id", "book_id").join(stats, "book_id", "left").select(
        "review_id", "book_id", "n_ratings", "avg_rating")


REVIEW_BOOK_STATS_LEFT_SQL = """
WITH s AS (SELECT book_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM book_ratings
           WHERE rating IS NOT NULL GROUP BY book_id)
SELECT r.review_id, r.book_id, s.n_ratings, s.avg_rating FROM book_reviews r LEFT JOIN s ON s.book_id = r.book_id
"""


def rated_books_reviews_right(spark: SparkSession, base: str) -> DataFrame:
    """Every rated book with each of its reviews, or one review-less row."""
    rated = ratings(spark, base).select("book_id").distinct()
    return reviews(spark, base).select("book_id", "review_id").join(rated, "book_id", "right").select(
        "book_id", "review_id")


RATED_BOOKS_REVIEWS_RIGHT_SQL = """
SELECT b.book_id, r.review_id FROM book_reviews r RIGHT JOIN (SELECT DISTINCT book_id FROM book_ratings) b
ON r.book_id = b.book_id
"""


# ------------------------------------------------------------------ reviews

def clean_reviews(df: DataFrame) -> DataFrame:
    """Trim outer spaces (U+0020 only) from the text, read the rating label,
    and drop rows with empty text or no label."""
    cleaned = df.select("review_id", F.trim("review_text").alias("review_text"), decimal_label("rating").alias("label"))
    return cleaned.where(F.col("review_text").isNotNull() & (F.length("review_text") >= 1) & F.col("label").isNotNull())


def review_clean(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned reviews with an integer label and the text length in characters."""
    return clean_reviews(reviews(spark, base)).withColumn("text_length", F.length("review_text").cast("int"))


REVIEW_CLEAN_SQL = r"""
WITH c AS (SELECT review_id, trim(review_text, ' ') AS review_text,
                  CASE WHEN regexp_full_match(trim(rating, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                       THEN CAST(trunc(CAST(trim(rating, ' ') AS DECIMAL(38, 9))) AS INTEGER) END AS label
           FROM book_reviews)
SELECT review_id, review_text, label, CAST(length(review_text) AS INTEGER) AS text_length FROM c
WHERE review_text IS NOT NULL AND length(review_text) >= 1 AND label IS NOT NULL
"""


def review_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Lower-cased white-space tokens of each cleaned review, and the same
    tokens without English stop words."""
    cleaned = clean_reviews(reviews(spark, base))
    tokens = FE.tokenize("review_text", "tokens").transform(cleaned)
    terms = FE.remove_stop_words("tokens", "terms").transform(tokens)
    return terms.select("review_id", "tokens", "terms")


def review_hashed_term_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per review, the number of its tokens in each of 262,144 hashed buckets."""
    cleaned = clean_reviews(reviews(spark, base))
    tokens = FE.tokenize("review_text", "tokens").transform(cleaned)
    tf = FE.hashing_tf("tokens", "tf").transform(tokens)
    entries = FE.sparse_entries(tf, "tf", ["review_id"])
    return entries.select("review_id", F.col("bucket").cast("int"), F.col("n").cast("int"))


def review_rating_classifier(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Predict the rating label from review words; held-out metrics.

    The chain (label index, tokens, stop words, hashed counts, multinomial
    logistic regression, 100 iterations) is fitted on the training 70% only
    and applied to the held-out 30%; predictions are mapped back to the
    original labels.  The model reads the raw term counts as they are (no
    per-feature standardisation) with a light L2 penalty: unpenalised, a fit
    over 262,144 hashed features memorises the training reviews and scores
    below always guessing the most common label.  Buckets with the same count in every
    training review cannot tell ratings apart and are left out, as every iteration sends
    one number per bucket and label to the driver.
    """
    cleaned = clean_reviews(reviews(spark, base)).withColumn("split", hash_split_label(0.3, seed, "review_id"))
    train, test = cleaned.where("split = 'train'"), cleaned.where("split = 'test'")
    indexer = FE.string_index("label", "label_idx").fit(train)
    indexed = indexer.transform(train)
    words = Pipeline(stages=[FE.tokenize("review_text", "tokens"), FE.remove_stop_words("tokens", "terms"),
                             FE.hashing_tf("terms", "counts")]).fit(indexed)
    differing = FE.drop_constant("counts", "features").fit(words.transform(indexed))
    text = PipelineModel(stages=[*words.stages, *([differing] if differing.selectedFeatures else [])])
    model = LogisticRegression(featuresCol="features" if differing.selectedFeatures else "counts", labelCol="label_idx", maxIter=100,
                               family="multinomial", regParam=0.01, standardization=False).fit(text.transform(indexed))
    back = FE.label_back(indexer.labels, "prediction", "predicted")
    scored = back.transform(model.transform(text.transform(test)))
    return classification_metrics(scored.select(F.col("label").cast("string").alias("label"), "predicted"),
                                  "label", "predicted")


# -------------------------------------------------------------- factorising

def _rated_split(spark: SparkSession, base: str, seed: int = 42):
    rated = ratings(spark, base).where(F.col("rating").isNotNull())
    side = hash_split_label(0.2, seed, "user_id", "book_id", "rating", "rated_at")
    rated = rated.withColumn("split", side)
    users = R.dense_index(rated, "user_id", "u")
    books = R.dense_index(rated, "book_id", "i")
    indexed = R.attach_index(R.attach_index(rated, users, "user_id"), books, "book_id")
    train = indexed.where("split = 'train'")
    test = indexed.where("split = 'test'")
    return train, test, users, books


def _fit(spark: SparkSession, base: str, seed: int = 42):
    train, test, users, books = _rated_split(spark, base, seed)
    model = R.fit_als(train.select("u", "i", F.col("rating").cast("float").alias("rating")), seed=seed)
    return model, train, test, users, books


def _seen(test: DataFrame, train: DataFrame) -> DataFrame:
    return (test.join(train.select("u").distinct(), "u", "left_semi")
            .join(train.select("i").distinct(), "i", "left_semi"))


def book_als_rmse(spark: SparkSession, base: str) -> DataFrame:
    """Held-out RMSE of a rank-10 factorisation, with scored and dropped row counts.

    Held-out rows are predicted with cold-start ``nan`` so one aggregation
    pass counts the rows whose user or book was unseen in training (dropped)
    and scores the rest.
    """
    model, _, test, _, _ = _fit(spark, base)
    predicted = model.setColdStartStrategy("nan").transform(test)
    seen = ~F.isnan("prediction")
    err = F.when(seen, F.pow(F.col("rating") - F.col("prediction"), 2))
    return predicted.agg(
        F.sqrt(F.avg(err)).alias("rmse"),
        F.count(F.when(seen, 1)).alias("n_scored"),
        F.count(F.when(~seen, 1)).alias("n_dropped"))


def busiest_user(spark: SparkSession, base: str) -> int:
    """The user with the most non-null ratings, ties to the smallest id."""
    rated = ratings(spark, base).where(F.col("rating").isNotNull())
    row = rated.groupBy("user_id").count().orderBy(F.col("count").desc(), F.col("user_id")).first()
    return row["user_id"]


def book_rank_for_user(spark: SparkSession, base: str, user: int | None = None) -> DataFrame:
    """One user's held-out books, ranked by predicted rating (ties by book_id)."""
    who = busiest_user(spark, base) if user is None else user
    model, train, test, _, _ = _fit(spark, base)
    mine = _seen(test.where(F.col("user_id") == F.lit(who)), train)
    scored = model.transform(mine)
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.col("prediction").desc(), F.col("book_id")))
    return scored.select(rank.cast("int").alias("rank"), "book_id", "rating",
                         F.col("prediction").cast("double").alias("prediction"))


def book_top_items_per_user(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """Top ``n`` books by predicted score for every training user."""
    model, _, _, users, books = _fit(spark, base)
    top = R.top_n(R.recommendations(model, "user", n), "u", "i", n)
    return (R.attach_index(R.attach_index(top, users, "u"), books, "i")
            .select("user_id", "rank", "book_id", "score"))


def book_top_users_per_item(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """Top ``n`` users by predicted score for every training book."""
    model, _, _, users, books = _fit(spark, base)
    top = R.top_n(R.recommendations(model, "item", n), "i", "u", n)
    return (R.attach_index(R.attach_index(top, users, "u"), books, "i")
            .select("book_id", "rank", "user_id", "score"))
