"""Plan checks: declarative jobs stay JVM-side, never form all pairs, and
push their filters into the Parquet scan."""

import contextlib
import io

import pytest

from corvid.plans import books, chat, grocery, posts, profiles, routes, sales

PLAN_ONLY_JOBS = [
    routes.route_pair_counts, routes.route_graph_size, posts.post_engagement_summary, posts.top_reacted_posts,
    posts.post_growth_join, posts.post_holdout_split, posts.link_post_lines, posts.page_post_activity,
    chat.chat_token_pairs, chat.sender_token_totals, chat.top_words, chat.chat_distinct_words_approx,
    grocery.member_item_lists, grocery.grocery_baskets, grocery.walk_in_member_lookup,
    books.book_ratings_latest, books.review_book_stats_left, books.rated_books_reviews_right, books.review_clean,
    sales.sales_series_prepare, sales.sales_differences, sales.sales_seasonal_naive_forecast,
    sales.sales_year_pairs_left, profiles.link_triplets, profiles.profile_graph_size, profiles.profile_mutual_links,
]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", PLAN_ONLY_JOBS, ids=[j.__name__ for j in PLAN_ONLY_JOBS])
def test_plan_has_no_python_rows_or_pairs(spark, small, job):
    text = _plan(job(spark, small))
    for bad in ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{job.__name__} plan contains {bad}"


def test_filters_reach_the_scan(spark, small):
    assert "EqualTo(member_number,1000)" in _plan(grocery.walk_in_member_lookup(spark, small))
    incident = _plan(profiles.profile_incident_links(spark, small))
    assert "Or(EqualTo(src,11),EqualTo(dst,11))" in incident
    assert "ReadSchema: struct<src:bigint,dst:bigint>" in incident
