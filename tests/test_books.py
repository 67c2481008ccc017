"""Book jobs without a SQL form: checked against brute force and their laws."""

import re

from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.sql import functions as F

from corvid.operators import recommend as R
from corvid.plans import books


def _java_split_lower(text):
    parts = re.split(r"[ \t\n\x0b\f\r]", text.lower())
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_review_tokens_match_brute_force(spark, odd):
    cleaned = {r["review_id"]: r["review_text"] for r in books.review_clean(spark, odd).collect()}
    stop = set(w.lower() for w in StopWordsRemover.loadDefaultStopWords("english"))
    got = books.review_tokens(spark, odd).collect()
    assert len(got) == len(cleaned)
    for r in got:
        toks = _java_split_lower(cleaned[r["review_id"]])
        assert r["tokens"] == toks
        assert r["terms"] == [t for t in toks if t.lower() not in stop]


def test_hashed_term_counts_match_brute_force(spark, small):
    cleaned = {r["review_id"]: r["review_text"] for r in books.review_clean(spark, small).collect()}
    ht = HashingTF(numFeatures=262144)
    expected = {}
    for rid, text in cleaned.items():
        for t in _java_split_lower(text):
            key = (rid, ht.indexOf(t))
            expected[key] = expected.get(key, 0) + 1
    got = {(r["review_id"], r["bucket"]): r["n"] for r in books.review_hashed_term_counts(spark, small).collect()}
    assert got == expected


def test_rating_classifier_laws(spark, medium):
    from corvid.functions.split import hash_split_label

    m = books.review_rating_classifier(spark, medium).first()
    cleaned = books.clean_reviews(books.reviews(spark, medium))
    test = cleaned.where(hash_split_label(0.3, 42, "review_id") == "test")
    majority = test.groupBy("label").count().agg(F.max("count")).first()[0] / test.count()
    assert m["accuracy"] > majority and m["n_test"] == test.count()
    assert abs(m["weighted_recall"] - m["accuracy"]) < 1e-9
    assert abs(m["test_error"] - (1 - m["accuracy"])) < 1e-9
    assert 0 <= m["f1"] <= 1 and m["n_test"] > 0


def test_rating_classifier_sends_only_buckets_that_differ(spark, tmp_path, monkeypatch):
    widths = []
    fit = books.LogisticRegression.fit
    monkeypatch.setattr(books.LogisticRegression, "fit", lambda self, rows: widths.append(fit(self, rows)) or widths[-1])
    for name, texts, width in (("two", ["good story", "dull story"], 2), ("same", ["story"], 262144)):
        rows = [(i, 1, texts[i % len(texts)], str(1 + i % 2), None) for i in range(60)]
        spark.createDataFrame(rows, "review_id long, book_id long, review_text string, rating string, posted_at timestamp_ntz").write.parquet(
            str(tmp_path / name / "book_reviews.parquet"))
        m = books.review_rating_classifier(spark, str(tmp_path / name)).first()
        assert widths[-1].numFeatures == width
        assert m["n_test"] > 0 and (name == "same" or m["accuracy"] == 1)


def test_als_rmse_beats_mean(spark, small):
    r = books.book_als_rmse(spark, small).first()
    assert r["rmse"] >= 0 and r["n_scored"] > 0
    train, test, _, _ = books._rated_split(spark, small)
    mean = train.agg(F.avg("rating")).first()[0]
    seen = books._seen(test, train)
    base_rmse = seen.agg(F.sqrt(F.avg(F.pow(F.col("rating") - F.lit(mean), 2)))).first()[0]
    assert r["rmse"] < base_rmse
    assert r["n_scored"] == seen.count() and r["n_scored"] + r["n_dropped"] == test.count()


def test_recommendations_are_ranked(spark, small):
    top = books.book_top_items_per_user(spark, small)
    rows = top.orderBy("user_id", "rank").collect()
    assert rows and all(1 <= r["rank"] <= 5 for r in rows)
    for a, b in zip(rows, rows[1:]):
        if a["user_id"] == b["user_id"]:
            assert a["score"] >= b["score"] - 1e-6
    assert top.groupBy("user_id", "rank").count().where("count > 1").count() == 0
    ranked = books.book_rank_for_user(spark, small).orderBy("rank").collect()
    preds = [r["prediction"] for r in ranked]
    assert preds == sorted(preds, reverse=True)
    items = books.book_top_users_per_item(spark, small)
    assert items.groupBy("book_id", "rank").count().where("count > 1").count() == 0


def test_ties_of_any_length_are_kept_whole(spark):
    """Made up: owner 1 rates 200 items alike, owner 2 none."""
    class Model:
        def recommendForAllUsers(self, n, users=(1, 2)):
            score = {1: lambda i: 9.0 if i == 150 else 5.0, 2: lambda i: float(i)}
            best = lambda u: sorted(((i, score[u](i)) for i in range(200)), key=lambda x: (-x[1], -x[0]))[:n]
            return spark.createDataFrame([(u, best(u)) for u in users], "u int, recommendations array<struct<i:int,rating:float>>")

        def recommendForUserSubset(self, users, n):
            return self.recommendForAllUsers(n, [r.u for r in users.collect()])

        recommendForAllItems = recommendForItemSubset = None

    top = R.top_n(R.recommendations(Model(), "user", 3, spare=2), "u", "i", 3).collect()
    assert sorted((r.u, r["rank"], r.i) for r in top) == [(1, 1, 150), (1, 2, 0), (1, 3, 1), (2, 1, 199), (2, 2, 198), (2, 3, 197)]
