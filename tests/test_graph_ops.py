"""Graph operators on hand-worked graphs and against brute force."""

import random

import pytest
from pyspark.sql import functions as F

from corvid.operators import graph as G

# Made up for the test: ferry piers with their berths, and the crossings between them.
PIERS = [("ash", 3), ("birch", 1), ("cedar", 7), ("elm", 2), ("fir", 5)]
CROSSINGS = [("ash", "birch"), ("birch", "cedar"), ("cedar", "birch"), ("cedar", "elm"), ("elm", "fir"),
             ("ash", "fir"), ("fir", "elm"), ("birch", "elm"), ("birch", "elm")]


@pytest.fixture
def ferries(spark):
    v = spark.createDataFrame(PIERS, "id string, berths long")
    e = spark.createDataFrame([(s, d, "daily") for s, d in CROSSINGS], "src string, dst string, relation string")
    return v, e


def _power_iteration(rounds, reset):
    out = {p: sum(s == p for s, _ in CROSSINGS) for p, _ in PIERS}
    rank = {p: 1.0 for p, _ in PIERS}
    for _ in range(rounds):
        rank = {p: reset + (1 - reset) * sum(rank[s] / out[s] for s, d in CROSSINGS if d == p) for p in rank}
    scale = len(rank) / sum(rank.values())
    return {p: x * scale for p, x in rank.items()}


def test_pagerank_matches_power_iteration(ferries):
    v, e = ferries
    got = {r["id"]: r["pagerank"] for r in G.pagerank(v, e, 0.15, 5).collect()}
    assert got == pytest.approx(_power_iteration(5, 0.15), abs=1e-9)


def test_size_degrees_and_motif(ferries):
    v, e = ferries
    assert G.graph_size(v, e).first().asDict() == {"n_vertices": 5, "n_edges": 9}
    assert {r["id"]: r["in_degree"] for r in G.in_degrees(e).collect()} == {"birch": 2, "cedar": 1, "elm": 4, "fir": 2}
    assert G.motif_triplets(v, e).count() == 9
    assert G.incident_edge_counts(e, "cedar").count() == 3


def test_scc_finds_two_loops(ferries):
    v, e = ferries
    got = {r["id"]: r["component"] for r in G.strongly_connected_components(v, e).collect()}
    assert got == {"ash": "ash", "birch": "birch", "cedar": "birch", "elm": "elm", "fir": "elm"}


def test_bfs_returns_only_shortest(ferries):
    v, e = ferries
    rows = G.bfs_shortest_paths(v, e, F.col("id") == "ash", F.col("id") == "cedar", 3).collect()
    assert [r["path"] for r in rows] == [["ash", "birch", "cedar"]]
    assert G.bfs_shortest_paths(v, e, F.col("id") == "elm", F.col("id") == "ash", 3).count() == 0
    same = G.bfs_shortest_paths(v, e, F.col("id") == "fir", F.col("berths") == 5, 2).collect()
    assert [(r["hops"], r["path"]) for r in same] == [(0, ["fir"])]


def _brute_scc(n, edges):
    reach = [[i == j for j in range(n)] for i in range(n)]
    for s, d in edges:
        reach[s][d] = True
    for k in range(n):
        for i in range(n):
            if reach[i][k]:
                for j in range(n):
                    if reach[k][j]:
                        reach[i][j] = True
    return {i: min(j for j in range(n) if reach[i][j] and reach[j][i]) for i in range(n)}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_scc_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    n = 25
    edges = [(rnd.randrange(n), rnd.randrange(n)) for _ in range(40)]
    v = spark.createDataFrame([(i,) for i in range(n)], "id long")
    e = spark.createDataFrame(edges, "src long, dst long")
    got = {r["id"]: r["component"] for r in G.strongly_connected_components(v, e).collect()}
    assert got == _brute_scc(n, edges)
