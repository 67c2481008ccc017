"""Jobs whose result plain SQL states exactly: each is compared with its
expected-result SQL in DuckDB over the small tables and the odd tables (nulls,
repeated rows, repeated keys)."""

import pytest

from corvid.plans import books, chat, grocery, posts, profiles, routes, sales
from tests.oracle import assert_matches_sql

CASES = [
    (chat.chat_token_pairs, chat.CHAT_TOKEN_PAIRS_SQL),
    (chat.sender_token_totals, chat.SENDER_TOKEN_TOTALS_SQL),
    (chat.word_counts_sorted, chat.WORD_COUNTS_SORTED_SQL),
    (chat.word_records_desc, chat.WORD_RECORDS_DESC_SQL),
    (chat.top_words, chat.TOP_WORDS_SQL),
    (chat.first_chat_lines, chat.FIRST_CHAT_LINES_SQL),
    (chat.chat_distinct_texts, chat.CHAT_DISTINCT_TEXTS_SQL),
    (chat.chat_word_count_text_export, chat.CHAT_WORD_COUNT_TEXT_EXPORT_SQL),
    (posts.status_type_index, posts.STATUS_TYPE_INDEX_SQL),
    (posts.status_type_one_hot, posts.STATUS_TYPE_ONE_HOT_SQL),
    (posts.post_feature_scaling, posts.POST_FEATURE_SCALING_SQL),
    (posts.post_counts_cast_filled, posts.POST_COUNTS_CAST_FILLED_SQL),
    (posts.post_engagement_summary, posts.POST_ENGAGEMENT_SUMMARY_SQL),
    (posts.top_reacted_posts, posts.TOP_REACTED_POSTS_SQL),
    (posts.popular_posts_report, posts.POPULAR_POSTS_REPORT_SQL),
    (posts.post_growth_join, posts.POST_GROWTH_JOIN_SQL),
    (posts.post_holdout_split, posts.POST_HOLDOUT_SPLIT_SQL),
    (posts.link_post_lines, posts.LINK_POST_LINES_SQL),
]


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_matches_sql(job(spark, base), sql, base)


GROCERY_CASES = [
    (grocery.member_line_counts, grocery.MEMBER_LINE_COUNTS_SQL),
    (grocery.member_item_counts, grocery.MEMBER_ITEM_COUNTS_SQL),
    (grocery.member_item_lists, grocery.MEMBER_ITEM_LISTS_SQL),
    (grocery.walk_in_member_lookup, grocery.WALK_IN_MEMBER_LOOKUP_SQL),
    (grocery.grocery_baskets, grocery.GROCERY_BASKETS_SQL),
]
# The smallest tables hold 54 baskets, so a 1% support means one basket and
# every subset of the largest basket would be frequent; mining runs on the
# larger tables.
MINING_CASES = [
    (grocery.grocery_frequent_itemsets, grocery.GROCERY_FREQUENT_ITEMSETS_SQL),
    (grocery.grocery_association_rules, grocery.GROCERY_ASSOCIATION_RULES_SQL),
    (grocery.grocery_basket_completion, grocery.GROCERY_BASKET_COMPLETION_SQL),
]


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("job,sql", GROCERY_CASES, ids=[c[0].__name__ for c in GROCERY_CASES])
def test_grocery_job_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_matches_sql(job(spark, base), sql, base)


@pytest.mark.parametrize("which", ["medium", "odd"])
@pytest.mark.parametrize("job,sql", MINING_CASES, ids=[c[0].__name__ for c in MINING_CASES])
def test_basket_mining_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_matches_sql(job(spark, base), sql, base)


SALES_CASES = [
    (sales.sales_month_parse, sales.SALES_MONTH_PARSE_SQL),
    (sales.series_sum_count, sales.SERIES_SUM_COUNT_SQL),
    (sales.series_last_value, sales.SERIES_LAST_VALUE_SQL),
    (sales.series_record_extremes, sales.SERIES_RECORD_EXTREMES_SQL),
    (sales.sales_year_pairs_inner, sales.SALES_YEAR_PAIRS_INNER_SQL),
    (sales.sales_year_pairs_left, sales.SALES_YEAR_PAIRS_LEFT_SQL),
    (sales.sales_year_pairs_right, sales.SALES_YEAR_PAIRS_RIGHT_SQL),
    (sales.sales_series_prepare, sales.SALES_SERIES_PREPARE_SQL),
    (sales.sales_holdout_split, sales.SALES_HOLDOUT_SPLIT_SQL),
    (sales.sales_differences, sales.SALES_DIFFERENCES_SQL),
    (sales.sales_seasonal_naive_forecast, sales.SALES_SEASONAL_NAIVE_FORECAST_SQL),
    (sales.forecast_overlay_table, sales.FORECAST_OVERLAY_TABLE_SQL),
]


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("job,sql", SALES_CASES, ids=[c[0].__name__ for c in SALES_CASES])
def test_sales_job_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_matches_sql(job(spark, base), sql, base)


GRAPH_CASES = [
    (profiles.profile_graph_size, profiles.PROFILE_GRAPH_SIZE_SQL),
    (profiles.link_multiplicity, profiles.LINK_MULTIPLICITY_SQL),
    (profiles.profile_incident_links, profiles.PROFILE_INCIDENT_LINKS_SQL),
    (profiles.friend_subgraph, profiles.FRIEND_SUBGRAPH_SQL),
    (profiles.link_triplets, profiles.LINK_TRIPLETS_SQL),
    (profiles.profile_in_degrees, profiles.PROFILE_IN_DEGREES_SQL),
    (profiles.profile_pagerank, profiles.PROFILE_PAGERANK_SQL),
    (profiles.profile_strong_components, profiles.PROFILE_STRONG_COMPONENTS_SQL),
    (profiles.profile_shortest_paths, profiles.PROFILE_SHORTEST_PATHS_SQL),
    (routes.airport_pagerank, routes.AIRPORT_PAGERANK_SQL),
]


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("job,sql", GRAPH_CASES, ids=[c[0].__name__ for c in GRAPH_CASES])
def test_graph_job_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_matches_sql(job(spark, base), sql, base)


BOOK_CASES = [
    (books.book_ratings_latest, books.BOOK_RATINGS_LATEST_SQL),
    (books.review_book_stats_left, books.REVIEW_BOOK_STATS_LEFT_SQL),
    (books.rated_books_reviews_right, books.RATED_BOOKS_REVIEWS_RIGHT_SQL),
    (books.review_clean, books.REVIEW_CLEAN_SQL),
]


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("job,sql", BOOK_CASES, ids=[c[0].__name__ for c in BOOK_CASES])
def test_book_job_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_matches_sql(job(spark, base), sql, base)


ADDED_CASES = [
    (posts.page_post_activity, posts.PAGE_POST_ACTIVITY_SQL),
    (profiles.profile_mutual_links, profiles.PROFILE_MUTUAL_LINKS_SQL),
]


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("job,sql", ADDED_CASES, ids=[c[0].__name__ for c in ADDED_CASES])
def test_added_job_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_matches_sql(job(spark, base), sql, base)
