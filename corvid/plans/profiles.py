"""Profile-graph jobs: size, link multiplicity, subgraphs, triplets, degrees,
PageRank, strongly connected components and shortest paths.

Vertices are the distinct ids among ``profiles.profile_id`` and both link
ends, so links to profiles without a row still count.  A few profiles receive
a large share of links; per-vertex sums are combined map-side and joins rely
on adaptive skew splitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvid.operators import graph as G
from corvid.runtime import read_table


def profiles(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, base, "profiles", columns or ["profile_id", "display_name", "age", "joined_at"])


def links(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, base, "profile_links", columns or ["src", "dst", "relation", "created_at"])


def profile_graph(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return G.graph_build(profiles(spark, base, ["profile_id"]), links(spark, base), id_col="profile_id")


def profile_graph_size(spark: SparkSession, base: str) -> DataFrame:
    """Vertices, edges and link ends without a profile row, in one pass over
    the tagged id list (each id carries whether it has a profile row)."""
    p = profiles(spark, base, ["profile_id"])
    e = links(spark, base, ["src", "dst"])
    ids = (p.select(F.col("profile_id").alias("id"), F.lit(True).alias("known"), F.lit(0).alias("w"))
           .unionByName(e.select(F.col("src").alias("id"), F.lit(False).alias("known"), F.lit(1).alias("w")))
           .unionByName(e.select(F.col("dst").alias("id"), F.lit(False).alias("known"), F.lit(0).alias("w"))))
    per_id = ids.groupBy("id").agg(F.max("known").alias("known"), F.sum("w").alias("edges"),
                                  F.max(F.when(~F.col("known"), 1).otherwise(0)).alias("is_end"))
    return per_id.agg(
        F.count("id").alias("n_vertices"),
        F.coalesce(F.sum("edges"), F.lit(0)).cast("bigint").alias("n_edges"),
        F.count(F.when(F.col("id").isNotNull() & ~F.col("known") & (F.col("is_end") == 1), 1)).alias("n_dangling"),
    )


PROFILE_GRAPH_SIZE_SQL = """
SELECT (SELECT count(DISTINCT id) FROM (SELECT profile_id AS id FROM profiles UNION ALL SELECT src FROM profile_links
                                        UNION ALL SELECT dst FROM profile_links)) AS n_vertices,
       (SELECT count(*) FROM profile_links) AS n_edges,
       (SELECT count(DISTINCT id) FROM (SELECT src AS id FROM profile_links UNION ALL SELECT dst FROM profile_links) e
        WHERE id NOT IN (SELECT profile_id FROM profiles WHERE profile_id IS NOT NULL)) AS n_dangling
"""


def link_multiplicity(spark: SparkSession, base: str) -> DataFrame:
    """Links per directed (src, dst) pair, any relation, repeats and self-loops included."""
    return G.edge_multiplicity(links(spark, base, ["src", "dst"]))


LINK_MULTIPLICITY_SQL = "SELECT src, dst, count(*) AS n FROM profile_links GROUP BY src, dst"


def profile_incident_links(spark: SparkSession, base: str, profile: int = 11) -> DataFrame:
    """Link multiplicity for links touching one profile."""
    return G.incident_edge_counts(links(spark, base, ["src", "dst"]), profile)


PROFILE_INCIDENT_LINKS_SQL = """
SELECT src, dst, count(*) AS n FROM profile_links WHERE src = 11 OR dst = 11 GROUP BY src, dst
"""


def friend_subgraph(spark: SparkSession, base: str, relation: str = "friend") -> DataFrame:
    """Edges of the friend subgraph, with the vertex count the filter keeps."""
    vertices = profiles(spark, base, ["profile_id"]).select(F.col("profile_id").alias("id"))
    v, e = G.edge_subgraph(vertices, links(spark, base, ["src", "dst", "relation", "created_at"]),
                           F.col("relation") == F.lit(relation))
    n_vertices = v.agg(F.count_distinct("id")).first()[0]
    return e.select("src", "dst", "created_at", F.lit(n_vertices).cast("bigint").alias("n_vertices"))


FRIEND_SUBGRAPH_SQL = """
SELECT src, dst, created_at, (SELECT count(DISTINCT profile_id) FROM profiles) AS n_vertices
FROM profile_links WHERE relation = 'friend'
"""


def link_triplets(spark: SparkSession, base: str) -> DataFrame:
    """Every link whose two ends have profile rows, with both profiles."""
    vertices = profiles(spark, base, ["profile_id", "display_name", "age"]).withColumnRenamed("profile_id", "id")
    t = G.motif_triplets(vertices, links(spark, base))
    return t.select(
        F.col("ab.src").alias("src"), F.col("ab.dst").alias("dst"), F.col("ab.relation").alias("relation"),
        F.col("ab.created_at").alias("created_at"),
        F.col("a.display_name").alias("src_name"), F.col("a.age").alias("src_age"),
        F.col("b.display_name").alias("dst_name"), F.col("b.age").alias("dst_age"))


LINK_TRIPLETS_SQL = """
SELECT l.src, l.dst, l.relation, l.created_at, a.display_name AS src_name, a.age AS src_age,
       b.display_name AS dst_name, b.age AS dst_age
FROM profile_links l JOIN profiles a ON a.profile_id = l.src JOIN profiles b ON b.profile_id = l.dst
"""


def profile_in_degrees(spark: SparkSession, base: str) -> DataFrame:
    """Incoming links per profile id; ids with none are absent."""
    return G.in_degrees(links(spark, base, ["src", "dst"])).withColumnRenamed("id", "profile_id")


PROFILE_IN_DEGREES_SQL = "SELECT dst AS profile_id, count(*) AS in_degree FROM profile_links GROUP BY dst"


def profile_pagerank(spark: SparkSession, base: str, rounds: int = 5) -> DataFrame:
    """Five-round PageRank with reset 0.15, normalised to the vertex count."""
    vertices, edges = profile_graph(spark, base)
    return G.pagerank(vertices, edges.select("src", "dst"), 0.15, rounds).withColumnRenamed("id", "profile_id")


def profile_strong_components(spark: SparkSession, base: str) -> DataFrame:
    """Strongly connected component of every vertex, named by its smallest id."""
    vertices, edges = profile_graph(spark, base)
    return G.strongly_connected_components(vertices, edges.select("src", "dst")).withColumnRenamed("id", "profile_id")


def profile_shortest_paths(spark: SparkSession, base: str, start: int = 13, target_age: int = 60,
                           max_hops: int = 2) -> DataFrame:
    """All shortest directed paths (up to ``max_hops``) from one profile to
    any profile of the target age."""
    p = profiles(spark, base, ["profile_id", "age"]).withColumnRenamed("profile_id", "id")
    vertices = G.graph_build(p, links(spark, base, ["src", "dst"]))[0].join(p, "id", "left")
    return G.bfs_shortest_paths(vertices, links(spark, base, ["src", "dst"]), F.col("id") == F.lit(start),
                                F.col("age") == F.lit(target_age), max_hops)


def _vertices_sql() -> str:
    return ("v AS (SELECT DISTINCT id FROM (SELECT profile_id AS id FROM profiles UNION ALL SELECT src FROM profile_links"
            " UNION ALL SELECT dst FROM profile_links) x WHERE id IS NOT NULL)")


def pagerank_sql(vertices_cte: str, edges_select: str, id_name: str, rounds: int = 5, reset: float = 0.15) -> str:
    """Expected-result SQL for fixed-round PageRank, one CTE per round."""
    parts = [vertices_cte, f"e AS ({edges_select})",
             "deg AS (SELECT src, count(*) AS d FROM e GROUP BY src)",
             "w AS (SELECT e.src, e.dst, 1.0 / deg.d AS w FROM e JOIN deg ON deg.src = e.src)",
             "r0 AS (SELECT id, 1.0 AS r FROM v)"]
    for k in range(1, rounds + 1):
        parts.append(
            f"r{k} AS (SELECT v.id, {reset} + {1 - reset} * coalesce(s.x, 0) AS r FROM v LEFT JOIN "
            f"(SELECT w.dst, sum(r{k - 1}.r * w.w) AS x FROM w JOIN r{k - 1} ON r{k - 1}.id = w.src GROUP BY w.dst) s "
            f"ON s.dst = v.id)")
    return ("WITH " + ",\n".join(parts) +
            f"\nSELECT id AS {id_name}, r * (SELECT count(*) FROM r{rounds}) / (SELECT sum(r) FROM r{rounds}) AS pagerank"
            f" FROM r{rounds}")


PROFILE_PAGERANK_SQL = pagerank_sql(_vertices_sql(), "SELECT src, dst FROM profile_links", "profile_id")

PROFILE_STRONG_COMPONENTS_SQL = f"""
WITH RECURSIVE {_vertices_sql()},
e AS (SELECT DISTINCT src, dst FROM profile_links WHERE src <> dst),
reach(a, b) AS (SELECT src, dst FROM e UNION SELECT reach.a, e.dst FROM reach JOIN e ON e.src = reach.b)
SELECT v.id AS profile_id, least(v.id, coalesce(min(r1.b), v.id)) AS component
FROM v LEFT JOIN reach r1 ON r1.a = v.id AND EXISTS (SELECT 1 FROM reach r2 WHERE r2.a = r1.b AND r2.b = v.id)
GROUP BY v.id
"""

PROFILE_SHORTEST_PATHS_SQL = """
WITH e AS (SELECT DISTINCT src, dst FROM profile_links WHERE src <> dst),
t AS (SELECT profile_id AS id FROM profiles WHERE age = 60),
p0 AS (SELECT CAST(13 AS BIGINT) AS from_id, CAST(13 AS BIGINT) AS to_id, 0 AS hops, [CAST(13 AS BIGINT)] AS path
       WHERE 13 IN (SELECT id FROM t)),
p1 AS (SELECT CAST(13 AS BIGINT) AS from_id, dst AS to_id, 1 AS hops, [CAST(13 AS BIGINT), dst] AS path
       FROM e WHERE src = 13 AND dst IN (SELECT id FROM t)),
p2 AS (SELECT CAST(13 AS BIGINT) AS from_id, e2.dst AS to_id, 2 AS hops, [CAST(13 AS BIGINT), e1.dst, e2.dst] AS path
       FROM e e1 JOIN e e2 ON e2.src = e1.dst
       WHERE e1.src = 13 AND e2.dst <> 13 AND e2.dst <> e1.dst AND e2.dst IN (SELECT id FROM t))
SELECT * FROM p0
UNION ALL SELECT * FROM p1 WHERE NOT EXISTS (SELECT 1 FROM p0)
UNION ALL SELECT * FROM p2 WHERE NOT EXISTS (SELECT 1 FROM p0) AND NOT EXISTS (SELECT 1 FROM p1)
"""


def profile_mutual_links(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of distinct profiles linked both ways (for example follow-backs):
    one row per unordered pair ``low < high`` with the number of links in
    each direction.  Links are first counted per directed pair, so the
    matching join sees one row per pair, however often a pair repeats."""
    pairs = G.edge_multiplicity(links(spark, base, ["src", "dst"]).where(F.col("src") != F.col("dst")))
    forward = pairs.where(F.col("src") < F.col("dst")).select(
        F.col("src").alias("low"), F.col("dst").alias("high"), F.col("n").alias("low_to_high"))
    backward = pairs.where(F.col("src") > F.col("dst")).select(
        F.col("dst").alias("low"), F.col("src").alias("high"), F.col("n").alias("high_to_low"))
    return forward.join(backward, ["low", "high"])


PROFILE_MUTUAL_LINKS_SQL = """
WITH p AS (SELECT src, dst, count(*) AS n FROM profile_links WHERE src <> dst GROUP BY src, dst)
SELECT a.src AS low, a.dst AS high, a.n AS low_to_high, b.n AS high_to_low
FROM p a JOIN p b ON a.src = b.dst AND a.dst = b.src WHERE a.src < a.dst
"""


def profile_link_suggestions(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Up to ``k`` profiles that each profile has no link to yet, ranked by how many of the
    profiles that it follows follow them.  Every link but a blocked one counts as following;
    suggested profiles have a profile row."""
    every = links(spark, base, ["src", "dst", "relation"])
    follows = every.where("src != dst and coalesce(relation, '') != 'blocked'").select("src", "dst").distinct()
    known = profiles(spark, base, ["profile_id"]).select(F.col("profile_id").alias("dst")).distinct()
    linked = every.select("src", "dst").distinct()
    best = G.best_two_steps(follows, follows.join(known, "dst", "left_semi"), linked, k, "mutual")
    return best.select(F.col("src").alias("profile_id"), "rank", F.col("dst").alias("suggested_id"), "mutual")


PROFILE_LINK_SUGGESTIONS_SQL = """
WITH f AS (SELECT DISTINCT src, dst FROM profile_links WHERE src != dst AND coalesce(relation, '') != 'blocked'),
c AS (SELECT a.src, b.dst, count(*) AS mutual FROM f a JOIN f b ON a.dst = b.src WHERE a.src != b.dst GROUP BY 1, 2),
n AS (SELECT * FROM c WHERE dst IN (SELECT profile_id FROM profiles)
      AND NOT EXISTS (SELECT 1 FROM profile_links l WHERE l.src = c.src AND l.dst = c.dst)),
r AS (SELECT *, row_number() OVER (PARTITION BY src ORDER BY mutual DESC, dst) AS rank FROM n)
SELECT src AS profile_id, CAST(rank AS INTEGER) AS rank, dst AS suggested_id, mutual FROM r WHERE rank <= 5
"""


def profile_triangles(spark: SparkSession, base: str) -> DataFrame:
    """How close-knit each profile's circle is: its contacts, how many pairs of them are
    contacts of each other, and their share of all such pairs (null below two contacts)."""
    vertices, edges = profile_graph(spark, base)
    found = vertices.select("id").distinct().join(G.triangle_counts(edges), "id", "left").fillna(0, ["contacts", "triangles"])
    pairs = F.col("contacts") * (F.col("contacts") - 1) / 2
    return found.select(F.col("id").alias("profile_id"), "contacts", "triangles",
                        F.when(F.col("contacts") > 1, F.col("triangles") / pairs).alias("clustering"))


PROFILE_TRIANGLES_SQL = f"""
WITH {_vertices_sql()},
p AS (SELECT src, dst FROM profile_links WHERE src <> dst UNION SELECT dst, src FROM profile_links WHERE src <> dst),
c AS (SELECT src AS id, count(*) AS contacts FROM p GROUP BY 1),
t AS (SELECT a.src AS id, count(*) // 2 AS triangles
      FROM p a JOIN p b ON b.src = a.dst JOIN p c ON c.src = a.src AND c.dst = b.dst GROUP BY 1)
SELECT id AS profile_id, coalesce(contacts, 0) AS contacts, coalesce(triangles, 0) AS triangles,
       CASE WHEN contacts > 1 THEN coalesce(triangles, 0) / (contacts * (contacts - 1) / 2) END AS clustering
FROM v LEFT JOIN c USING (id) LEFT JOIN t USING (id)
"""
