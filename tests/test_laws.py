"""Laws of jobs whose exact output is open: estimates and stable splits."""

from pyspark.sql import functions as F

from corvid.functions.text import space_pieces
from corvid.plans import chat, posts


def test_distinct_words_estimate_within_five_percent(spark, medium):
    est = chat.chat_distinct_words_approx(spark, medium).first()["distinct_words"]
    words = chat.chat_lines(spark, medium, ["value"]).select(F.explode(space_pieces("value")).alias("w"))
    exact = words.where("w <> ''").agg(F.count_distinct("w")).first()[0]
    assert abs(est - exact) / exact < 0.05


def test_holdout_share_and_stability(spark, medium):
    split = posts.post_holdout_split(spark, medium)
    n, n_test = split.agg(F.count("*"), F.count(F.when(F.col("split") == "test", 1))).first()
    assert abs(n_test / n - 0.2) < 0.01
    assert split.select("status_id").distinct().count() == n
    again = posts.post_holdout_split(spark, medium).repartition(5)
    assert split.exceptAll(again).count() == 0
