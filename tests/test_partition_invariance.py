"""Results must not depend on how many partitions the shuffles use."""

import pytest

from corvid.plans import chat, posts, profiles, sales
from tests.oracle import rows_of

JOBS = [chat.word_counts_sorted, chat.word_records_desc, posts.post_holdout_split, posts.top_reacted_posts,
        sales.sales_seasonal_naive_forecast, profiles.profile_strong_components, chat.chat_distinct_words_approx]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_result_at_1_and_7_partitions(spark, odd, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(rows_of(job(spark, odd)), key=repr))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
