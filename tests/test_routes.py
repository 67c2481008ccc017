import pytest
from pyspark.sql import functions as F

from corvid.plans import routes
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("which", ["small", "odd"])
def test_busy_routes_export_matches_sql(spark, request, which):
    base = request.getfixturevalue(which)
    out = routes.busy_routes_export(spark, base)
    assert out.columns == ["src", "dst", "count", "source_color", "destination_color"]
    assert_matches_sql(out, routes.BUSY_ROUTES_SQL, base)


def test_busy_routes_export_writes_one_sorted_file(spark, odd, tmp_path):
    target = str(tmp_path / "export")
    routes.busy_routes_export(spark, odd, path=target)
    routes.busy_routes_export(spark, odd, path=target)  # a rerun replaces, never appends
    import glob

    files = glob.glob(target + "/*.csv")
    assert len(files) == 1
    lines = open(files[0]).read().splitlines()
    assert lines[0] == "src,dst,count,source_color,destination_color"
    counts = [int(line.split(",")[2]) for line in lines[1:]]
    assert len(counts) > 1 and counts == sorted(counts, reverse=True)
    assert len(counts) == routes.busy_routes_export(spark, odd, path=target).count()


@pytest.mark.parametrize("name", ["route_graph_size", "route_pair_counts"])
def test_route_queries_match_sql(spark, odd, name):
    df = getattr(routes, name)(spark, odd)
    sql = {"route_graph_size": routes.ROUTE_GRAPH_SIZE_SQL, "route_pair_counts": routes.ROUTE_PAIR_COUNTS_SQL}[name]
    assert_matches_sql(df, sql, odd)


def test_pagerank_sums_to_vertex_count(spark, small):
    ranks = routes.airport_pagerank(spark, small)
    n, total = ranks.agg(F.count("*"), F.sum("pagerank")).first()
    assert n > 0 and abs(total - n) < 1e-6 * n
