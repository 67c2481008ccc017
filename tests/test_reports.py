"""Suggestions, hubs, forecast scores, the hour report and completed types."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from corvid.operators import graph, models, relational, timeseries
from corvid.plans import post_models, posts, profiles, routes, sales
from tests.oracle import assert_matches_sql, rows_of


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("job,sql", [
    (profiles.profile_link_suggestions, profiles.PROFILE_LINK_SUGGESTIONS_SQL),
    (routes.route_hub_degrees, routes.ROUTE_HUB_DEGREES_SQL),
    (sales.sales_forecast_choice, sales.SALES_FORECAST_CHOICE_SQL),
    (posts.post_hour_report, posts.POST_HOUR_REPORT_SQL),
    (profiles.profile_triangles, profiles.PROFILE_TRIANGLES_SQL),
    (sales.sales_unusual_months, sales.SALES_UNUSUAL_MONTHS_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_job_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_matches_sql(job(spark, base), sql, base)


def test_two_step_counts_with_a_hot_vertex(spark):
    edges = {(i, 100) for i in range(40)} | {(100, i) for i in range(5, 9)} | {(1, 200), (200, 7), (200, 200)}
    rows = spark.createDataFrame(sorted(edges), "src long, dst long")
    want = {}
    for a, b in edges:
        for c, d in edges:
            if b == c:
                want[a, d] = want.get((a, d), 0) + 1
    for split in (3, 1000):
        got = graph.two_step_counts(rows, rows, "n", split)
        assert {(r.src, r.dst): r.n for r in got.collect()} == want


def test_best_two_steps_past_busy_vertices(spark):
    edges = {(i, hub) for i in range(60) for hub in (100, 101, 102) if i % (hub - 98)} | {(i, (7 * i + 3) % 60) for i in range(60)}
    edges |= {(hub, i) for hub in (100, 101, 102) for i in range(hub - 100, 60, 2)} | {(5, i) for i in range(30)}
    edges = {(a, b) for a, b in edges if a != b}
    taken = edges | {(i, i) for i in range(9)} | {(8, i) for i in range(50)}
    counts = {}
    for a, b in edges:
        for c, d in edges:
            if b == c and a != d and (a, d) not in taken:
                counts.setdefault(a, {}).setdefault(d, 0)
                counts[a][d] += 1
    want = {(a, i, d, n) for a, found in counts.items() for i, (d, n) in enumerate(sorted(found.items(), key=lambda x: (-x[1], x[0]))[:4], 1)}
    rows, left_out = (spark.createDataFrame(sorted(x), "src long, dst long") for x in (edges, taken))
    for busy in (0, 200, 10**9):
        got = graph.best_two_steps(rows, rows, left_out, 4, "n", busy)
        assert {(r.src, r["rank"], r.dst, r.n) for r in got.collect()} == want


def test_suggestions_do_not_walk_every_path_through_a_busy_vertex(spark, monkeypatch):
    """Twice the followers and twice the followed make four times the paths; they are not all built."""
    built = []
    plain = graph.two_step_counts
    monkeypatch.setattr(graph, "two_step_counts", lambda *a: built.append(plain(*a)) or built[-1])
    edges = spark.range(1, 401).selectExpr("id AS src", "0L AS dst").union(spark.range(401, 801).selectExpr("0L AS src", "id AS dst"))
    got = graph.best_two_steps(edges, edges, edges, 2).collect()
    assert {(r.src, r["rank"], r.dst, r.via) for r in got} == {(i, j, 400 + j, 1) for i in range(1, 401) for j in (1, 2)}
    assert [x.count() for x in built] == [0]


def test_triangles_around_a_hot_vertex(spark):
    edges = [(0, i) for i in range(1, 60)] + [(i + 1, i) for i in range(1, 59, 2)] + [(3, 3), (1, 2), (1, 0)]
    got = {r.id: (r.contacts, r.triangles) for r in graph.triangle_counts(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert got == {0: (59, 29), 59: (1, 0)} | {i: (2, 1) for i in range(1, 59)}


def test_running_total_over_blocks(spark):
    rows = spark.range(1, 50).withColumn("v", F.col("id") % 7)
    got = relational.running_total(rows, "id", "v", "s", block=10)
    assert {r.id: r.s for r in got.collect()} == {i: sum(x % 7 for x in range(1, i + 1)) for i in range(1, 50)}


def test_a_month_far_above_its_season_is_unusual(spark):
    rows = [("s", f"{2000 + i // 12}-{i % 12 + 1:02}", 1000 + 5 * i + 50 * (i % 12) + (900 if i == 65 else 0)) for i in range(120)]
    series = timeseries.series_prepare(spark.createDataFrame(rows, "k string, month string, sales long"), "k", "month", "sales")
    got = timeseries.unusual_months(series, "k", "sales").collect()
    assert len(got) == 108 and [str(r.month) for r in got if r.is_unusual] == ["2005-06-01"]


def test_named_posts_answer_other_questions(spark, small):
    total = posts.post_hour_report(spark, small, "SELECT count(*) AS n, count(published_at) AS dated FROM current_posts").first()
    assert total.n == posts.posts(spark, small, ["status_id"]).distinct().count()
    assert total.dated == posts.post_hour_report(spark, small).agg(F.sum("posts")).first()[0]


def test_completed_types(spark, small, odd, tmp_path):
    for base in (small, odd):
        done = post_models.post_types_completed(spark, base)
        typed = post_models.typed_posts(spark, base)
        assert done.count() == typed.count() == posts.posts(spark, base, ["status_id"]).distinct().count()
        assert done.where("(given_type is null) = (predicted_type is null)").isEmpty()
        counts = typed.select("status_id", F.struct(*posts.COUNT_COLUMNS).alias("c"))
        kinds = done.where("predicted_type is not null").join(counts, "status_id").groupBy("c").agg(F.count_distinct("predicted_type").alias("n"))
        assert kinds.where("n > 1").isEmpty()


def test_a_saved_type_model_serves_other_posts(spark, tmp_path):
    # Made up: videos have many shares, photos many likes.
    columns = "status_id string, status_type string, ingested_at timestamp_ntz, " + ", ".join(f"{c} string" for c in posts.COUNT_COLUMNS)
    def table(name, kinds):
        rows = [(f"{i}", t, None, *[str(900 + i if c == hot else i % 5) for c in posts.COUNT_COLUMNS]) for i, (t, hot) in enumerate(kinds)]
        frame = spark.createDataFrame(rows, columns).withColumn("ingested_at", F.lit("2024-01-01").cast("timestamp_ntz"))
        frame.write.parquet(f"{tmp_path}/{name}/posts.parquet")
        return f"{tmp_path}/{name}"
    first = table("first", [(" Video", "num_shares"), ("photo", "num_likes")] * 20)
    later = table("later", [(None, "num_shares"), ("?", "num_likes"), ("LINK", "num_likes")])
    path = f"{tmp_path}/model"
    post_models.save_type_model(post_models.typed_posts(spark, first), path)
    got = {r.status_id: (r.given_type, r.predicted_type) for r in post_models.post_types_completed(spark, later, model=path).collect()}
    assert got == {"0": (None, "video"), "1": (None, "photo"), "2": ("link", None)}
    assert isinstance(PipelineModel.load(path), PipelineModel)
    untyped = table("untyped", [(None, "num_likes")])
    assert rows_of(post_models.post_types_completed(spark, untyped)) == [("0", None, None)]


def test_fits_do_not_depend_on_the_input_partitions(spark, small, monkeypatch):
    monkeypatch.setattr(models, "ROWS_PER_PARTITION", 20)
    typed = post_models.typed_posts(spark, small)
    found = []
    for n in (2, 7):
        rows = typed.where("given_type is not null").drop("status_id").repartition(n)
        cached = models.training_rows(rows)
        assert cached.rdd.getNumPartitions() == max(32, -(-rows.count() // 20)) > 32
        cached.unpersist()
        _, model = models.fit_label_classifier(rows, "given_type", posts.COUNT_COLUMNS, post_models.LogisticRegression(maxIter=20), scale=True)
        found.append(model.stages[2].coefficientMatrix.toArray().tolist())
    assert found[0] == found[1]
