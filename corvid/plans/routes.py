"""Air-route jobs: route graph, busy-pair export, pair counts, airport PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from corvid.operators import graph as G
from corvid.operators.relational import add_constants, group_count_having, ordered_position, running_total
from corvid.runtime import broadcast_if_small, checkpointed, read_table, state_path
from corvid.sources.files import csv_export_single, csv_scan_inferred

# Map colours of the busy-route report: source end, destination end.
SOURCE_COLOR = "#3358FF"
DESTINATION_COLOR = "#FF3F33"

BUSY_ROUTES_SCHEMA = StructType([
    StructField("src", StringType()),
    StructField("dst", StringType()),
    StructField("count", LongType()),
    StructField("source_color", StringType()),
    StructField("destination_color", StringType()),
])


def route_graph(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Airports (both endpoints, non-null, as stored) and one edge per route row."""
    routes = read_table(spark, base, "air_routes", ["source_airport", "destination_airport", "airline"])
    return G.graph_build(None, routes, src="source_airport", dst="destination_airport")


def busy_routes(edges: DataFrame, threshold: int = 5) -> DataFrame:
    """Airport pairs with more than ``threshold`` routes plus map colours.

    Codes compare as stored; a null code is its own value.
    """
    pairs = group_count_having(edges, ["src", "dst"], above=threshold)
    return add_constants(pairs, {"source_color": SOURCE_COLOR, "destination_color": DESTINATION_COLOR})


def busy_routes_export(spark: SparkSession, base: str, threshold: int = 5, path: str | None = None) -> DataFrame:
    """Export the busy-pair table as exactly one headered CSV file, busiest
    first, replacing any previous export; returns the exported rows as read
    back from the file."""
    _, edges = route_graph(spark, base)
    report = busy_routes(edges, threshold)
    out = path or state_path(spark, "busy-routes", base)
    csv_export_single(report, out, [F.col("count").desc(), F.col("src").asc_nulls_first(), F.col("dst").asc_nulls_first()])
    return csv_scan_inferred(spark, out, schema=BUSY_ROUTES_SCHEMA)


BUSY_ROUTES_SQL = """
SELECT source_airport AS src, destination_airport AS dst, count(*) AS count,
       '#3358FF' AS source_color, '#FF3F33' AS destination_color
FROM air_routes
GROUP BY source_airport, destination_airport
HAVING count(*) > 5
"""


def route_graph_size(spark: SparkSession, base: str) -> DataFrame:
    """Airports over both endpoints, source airports alone, and routes, in one
    pass: each route contributes its two ends, tagged with the side and with
    the route counted once on its source end."""
    routes = read_table(spark, base, "air_routes", ["source_airport", "destination_airport"])
    ends = routes.select(F.col("source_airport").alias("code"), F.lit(True).alias("is_src"), F.lit(1).alias("w")).unionByName(
        routes.select(F.col("destination_airport").alias("code"), F.lit(False).alias("is_src"), F.lit(0).alias("w")))
    per_code = ends.groupBy("code").agg(F.max("is_src").alias("is_src"), F.sum("w").alias("routes"))
    return per_code.agg(
        F.count("code").alias("n_airports"),
        F.count(F.when(F.col("is_src") & F.col("code").isNotNull(), 1)).alias("n_source_airports"),
        F.coalesce(F.sum("routes"), F.lit(0)).cast("bigint").alias("n_routes"),
    )


ROUTE_GRAPH_SIZE_SQL = """
SELECT (SELECT count(DISTINCT c) FROM (SELECT source_airport AS c FROM air_routes
                                       UNION ALL SELECT destination_airport FROM air_routes)) AS n_airports,
       (SELECT count(DISTINCT source_airport) FROM air_routes) AS n_source_airports,
       (SELECT count(*) FROM air_routes) AS n_routes
"""


def route_pair_counts(spark: SparkSession, base: str, bound: int = 0) -> DataFrame:
    """Routes and distinct airlines per normalised (trimmed, upper-cased)
    airport pair, pairs with more than ``bound`` routes."""
    routes = read_table(spark, base, "air_routes", ["airline", "source_airport", "destination_airport"])
    norm = routes.select(
        "airline",
        F.upper(F.trim("source_airport")).alias("source_airport"),
        F.upper(F.trim("destination_airport")).alias("destination_airport"),
    ).where(F.col("source_airport").isNotNull() & F.col("destination_airport").isNotNull())
    out = norm.groupBy("source_airport", "destination_airport").agg(
        F.count(F.lit(1)).alias("routes"), F.count_distinct("airline").alias("airlines"))
    return out.where(F.col("routes") > F.lit(bound))


ROUTE_PAIR_COUNTS_SQL = """
SELECT upper(trim(source_airport)) AS source_airport, upper(trim(destination_airport)) AS destination_airport,
       count(*) AS routes, count(DISTINCT airline) AS airlines
FROM air_routes
WHERE source_airport IS NOT NULL AND destination_airport IS NOT NULL
GROUP BY 1, 2
HAVING count(*) > 0
"""


def route_hub_degrees(spark: SparkSession, base: str) -> DataFrame:
    """In- and out-degree of every airport, its rank by their sum, and the share of all
    routes that start or end at an airport of this rank or a better one.

    A route counts at the better of its two airports' ranks, so one between two hubs
    counts once."""
    routes = read_table(spark, base, "air_routes", ["source_airport", "destination_airport"]).dropna()
    pairs = checkpointed(routes.toDF("src", "dst").groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n")))
    ends = pairs.select(F.col("src").alias("airport"), F.lit(0).alias("i"), F.col("n").alias("o")).union(pairs.select("dst", "n", F.lit(0)))
    degrees = ends.groupBy("airport").agg(F.sum("i").alias("in_degree"), F.sum("o").alias("out_degree"))
    ranked = ordered_position(degrees, [(F.col("in_degree") + F.col("out_degree")).desc(), F.col("airport").asc()], "rank")
    ranks = broadcast_if_small(ranked.select("airport", "rank"))
    placed = pairs.join(ranks.toDF("src", "a"), "src").join(ranks.toDF("dst", "b"), "dst")
    met = placed.groupBy(F.least("a", "b").alias("rank")).agg(F.sum("n").alias("met"))
    total = pairs.agg(F.sum("n")).first()[0]
    shares = running_total(ranked.join(met, "rank", "left").fillna(0, ["met"]), "rank", "met", "covered")
    return shares.select("airport", "in_degree", "out_degree", F.col("rank").cast("int"), (F.col("covered") / F.lit(total)).alias("hub_share"))


ROUTE_HUB_DEGREES_SQL = """
WITH r AS (SELECT source_airport AS s, destination_airport AS d FROM air_routes WHERE s IS NOT NULL AND d IS NOT NULL),
g AS (SELECT airport, sum(i) AS i, sum(o) AS o FROM (SELECT s AS airport, 0 AS i, 1 AS o FROM r UNION ALL SELECT d, 1, 0 FROM r) GROUP BY airport),
k AS (SELECT *, row_number() OVER (ORDER BY i + o DESC, airport) AS rank FROM g),
m AS (SELECT least(a.rank, b.rank) AS rank, count(*) AS n FROM r JOIN k a ON a.airport = s JOIN k b ON b.airport = d GROUP BY 1)
SELECT airport, CAST(i AS BIGINT) AS in_degree, CAST(o AS BIGINT) AS out_degree, CAST(rank AS INTEGER) AS rank,
       sum(coalesce(n, 0)) OVER (ORDER BY rank) / (SELECT count(*) FROM r) AS hub_share
FROM k LEFT JOIN m USING (rank)
"""


def airport_pagerank(spark: SparkSession, base: str, rounds: int = 5) -> DataFrame:
    """Five-round PageRank over airports; routes with a null end are skipped."""
    vertices, edges = route_graph(spark, base)
    edges = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    ranks = G.pagerank(vertices, edges, 0.15, rounds)
    return ranks.select(F.col("id").alias("airport"), "pagerank")


def _airport_pagerank_sql() -> str:
    from corvid.plans.profiles import pagerank_sql

    vertices = ("v AS (SELECT DISTINCT id FROM (SELECT source_airport AS id FROM air_routes UNION ALL "
                "SELECT destination_airport FROM air_routes) x WHERE id IS NOT NULL)")
    edges = ("SELECT source_airport AS src, destination_airport AS dst FROM air_routes "
             "WHERE source_airport IS NOT NULL AND destination_airport IS NOT NULL")
    return pagerank_sql(vertices, edges, "airport")


AIRPORT_PAGERANK_SQL = _airport_pagerank_sql()
