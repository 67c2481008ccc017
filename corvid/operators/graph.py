"""Property-graph analytics on a pair of DataFrames.

A graph is a vertex table with an ``id`` column and an edge table with ``src``
and ``dst`` columns, plus any attributes.  Iterative algorithms run as a loop of
joins and aggregations on the driver; only scalars (counts of changed rows)
come back each round, and every round's state is checkpointed in the shared
folder so plans stay small and a lost executor costs one round.

Hot vertices (a few ids holding a large share of edges) are handled by
map-side partial aggregation for per-vertex sums and by adaptive skew-join
splitting for the joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corvid.runtime import broadcast_if_small, checkpointed


# ------------------------------------------------------------------ building

def graph_build(vertices: DataFrame | None, edges: DataFrame, id_col: str = "id", src: str = "src",
                dst: str = "dst", endpoints: str = "both") -> tuple[DataFrame, DataFrame]:
    """Normalise a graph to ``id`` / ``src`` / ``dst`` column names.

    Without a vertex table the vertices are the distinct non-null endpoints:
    ``endpoints='both'`` (default) takes sources and destinations,
    ``'source'`` only sources.  With a vertex table, endpoints missing from it
    are added, so every edge end is a vertex.
    """
    e = edges.withColumnsRenamed({src: "src", dst: "dst"}) if (src, dst) != ("src", "dst") else edges
    ends = [e.select(F.col("src").alias("id"))]
    if endpoints == "both":
        ends.append(e.select(F.col("dst").alias("id")))
    v_ids = ends[0] if len(ends) == 1 else ends[0].unionByName(ends[1])
    if vertices is not None:
        v = vertices.withColumnRenamed(id_col, "id") if id_col != "id" else vertices
        v_ids = v.select("id").unionByName(v_ids)
    return v_ids.where(F.col("id").isNotNull()).distinct(), e


def graph_size(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """One row: vertex and edge counts."""
    tagged = vertices.select(F.lit(1).alias("__v"), F.lit(0).alias("__e")).unionByName(
        edges.select(F.lit(0).alias("__v"), F.lit(1).alias("__e")))
    return tagged.agg(F.sum("__v").cast("bigint").alias("n_vertices"), F.sum("__e").cast("bigint").alias("n_edges"))


def edge_multiplicity(edges: DataFrame, name: str = "n") -> DataFrame:
    """Parallel edges per directed (src, dst) pair."""
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias(name))


def incident_edge_counts(edges: DataFrame, vertex, name: str = "n") -> DataFrame:
    """Edge multiplicity for edges touching one vertex (a self-loop counts once per row)."""
    touching = edges.where((F.col("src") == F.lit(vertex)) | (F.col("dst") == F.lit(vertex)))
    return edge_multiplicity(touching, name)


def edge_subgraph(vertices: DataFrame, edges: DataFrame, predicate: Column | str) -> tuple[DataFrame, DataFrame]:
    """Keep the edges matching ``predicate``; every vertex stays."""
    return vertices, edges.where(predicate)


def in_degrees(edges: DataFrame) -> DataFrame:
    """Incoming edges per vertex; vertices with none are absent."""
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))


def out_degrees(edges: DataFrame) -> DataFrame:
    """Outgoing edges per vertex; vertices with none are absent."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))


def motif_triplets(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """The one-edge pattern (a)-[ab]->(b): every edge whose ends are both
    vertices, with the vertex records as structs ``a`` and ``b`` and the edge
    record as ``ab``."""
    a = vertices.select(F.col("id").alias("__a_id"), F.struct(*[F.col(c) for c in vertices.columns]).alias("a"))
    b = vertices.select(F.col("id").alias("__b_id"), F.struct(*[F.col(c) for c in vertices.columns]).alias("b"))
    ab = edges.select(F.col("src").alias("__s"), F.col("dst").alias("__d"),
                      F.struct(*[F.col(c) for c in edges.columns]).alias("ab"))
    return (ab.join(a, ab["__s"] == a["__a_id"]).join(b, ab["__d"] == b["__b_id"])
            .select("a", "ab", "b"))


def triangle_counts(edges: DataFrame) -> DataFrame:
    """``id``, ``contacts`` and ``triangles`` of every vertex with an edge to another one.

    Direction, repeated edges and self-loops don't matter.  Every pair of contacts leads
    from the vertex with fewer contacts to the other.  No vertex then leads to more than the
    square root of twice the pairs, however many contacts it has, and a triangle is found
    once: as a vertex that both ends of a pair lead to.
    """
    pairs = checkpointed(edges.where("src != dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct())
    contacts = checkpointed(pairs.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("contacts")))
    sized = pairs.join(contacts.toDF("a", "n"), "a").join(contacts.toDF("b", "m"), "b")
    ends = F.array_sort(F.array(F.struct("n", F.col("a").alias("id")), F.struct(F.col("m").alias("n"), F.col("b").alias("id"))))
    led = checkpointed(sized.select(ends[0]["id"].alias("low"), ends[1]["id"].alias("high")))
    ahead = led.groupBy("low").agg(F.collect_list("high").alias("ahead"))
    both = led.join(ahead, "low").join(ahead.toDF("high", "others"), "high")
    shared = both.select("low", "high", F.array_intersect("ahead", "others").alias("third")).where(F.size("third") > 0)
    size, one = F.size("third").cast("long").alias("n"), F.lit(1).cast("long").alias("n")
    corners = F.concat(F.array(F.struct(F.col("low").alias("id"), size), F.struct(F.col("high").alias("id"), size)),
                       F.transform("third", lambda x: F.struct(x.alias("id"), one)))
    found = shared.select(F.inline(corners)).groupBy("id").agg(F.sum("n").alias("triangles"))
    return contacts.join(found, "id", "left").select("id", "contacts", F.coalesce("triangles", F.lit(0).cast("long")).alias("triangles"))


def two_step_counts(first: DataFrame, second: DataFrame, name: str = "via", split: int = 100_000) -> DataFrame:
    """``src``, ``dst`` and the number of vertices between them: ``src`` leads there by
    ``first`` and they lead on to ``dst`` by ``second``.  Both hold distinct edges.

    A vertex that more than ``split`` edges of ``first`` lead to is dealt over several
    tasks: its incoming edges are divided among them, and each gets its outgoing ones.
    """
    met = first.groupBy(F.col("dst").alias("mid")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > split)
    parts = broadcast_if_small(checkpointed(met.select("mid", F.ceil(F.col("n") / split).cast("int").alias("parts"))))
    n_parts = F.coalesce("parts", F.lit(1))
    come = first.select("src", F.col("dst").alias("mid")).join(parts, "mid", "left")
    come = come.select("src", "mid", F.pmod(F.xxhash64("src"), n_parts).cast("int").alias("part"))
    go = second.select(F.col("src").alias("mid"), "dst").join(parts, "mid", "left")
    go = go.select("mid", "dst", F.explode(F.sequence(F.lit(0), n_parts - 1)).alias("part"))
    return come.join(go, ["mid", "part"]).groupBy("src", "dst").agg(F.count(F.lit(1)).alias(name))


def best_two_steps(first: DataFrame, second: DataFrame, taken: DataFrame, k: int, name: str = "via", busy: int = 10_000) -> DataFrame:
    """Of the vertices two steps away from each ``src``, the ``k`` with the most vertices
    between, ranked, ties to the smaller ``dst``; ``src`` itself and the pairs in ``taken``
    are left out.  All three tables hold distinct edges.

    A vertex with more than ``busy`` paths through it is not walked path by path, as these
    grow with the square of its edges.  All sources that lead to the same busy vertices share
    one ranking of what lies behind them.  A source reads only the top of it: ``k`` places, and
    one for each vertex that it may have to leave out.
    """
    n, many = F.count(F.lit(1)), F.lit(0).cast("long")
    through = in_degrees(first).join(out_degrees(second), "id").where(F.col("in_degree") * F.col("out_degree") > busy)
    hubs = broadcast_if_small(checkpointed(through.select("id")))
    to_hub, from_hub = hubs.toDF("dst"), hubs.toDF("src")
    gates = checkpointed(first.join(to_hub, "dst", "left_semi").groupBy("src").agg(F.array_sort(F.collect_list("dst")).alias("gates")))
    behind = checkpointed(second.join(from_hub, "src", "left_semi"))

    # Pairs that also meet at other vertices: both kinds of paths are added up.
    reached = broadcast_if_small(behind.groupBy("dst").agg(F.collect_list("src").alias("doors")))
    plain = two_step_counts(first.join(to_hub, "dst", "left_anti"), second, name).where("src != dst")
    plain = plain.join(taken, ["src", "dst"], "left_anti").join(reached, "dst", "left").join(gates, "src", "left")
    shared = F.coalesce(F.size(F.array_intersect("gates", "doors")).cast("long"), many)
    plain = plain.select("src", "dst", (F.col(name) + F.when(F.col("gates").isNotNull() & F.col("doors").isNotNull(), shared).otherwise(many)).alias(name))

    # Pairs that meet at busy vertices only: the top of the ranking for the source's set of them.
    wanted = gates.join(taken.groupBy("src").agg(n.alias("left_out")), "src", "left")
    wanted = wanted.select("src", "gates", (F.coalesce("left_out", many) + k + 1).alias("places"))
    deepest = wanted.groupBy("gates").agg(F.max("places").alias("deepest"))
    ranking = deepest.select("gates", "deepest", F.explode("gates").alias("src")).join(behind, "src").groupBy("gates", "deepest", "dst").agg(n.alias(name))
    place = F.row_number().over(Window.partitionBy("gates").orderBy(F.desc(name), "dst")).cast("long")
    ranking = ranking.withColumn("place", place).where("place <= deepest").drop("deepest")
    top = wanted.select("src", "gates", F.explode(F.sequence(F.lit(1).cast("long"), "places")).alias("place")).join(ranking, ["gates", "place"])
    top = top.where("src != dst").select("src", "dst", name).join(taken, ["src", "dst"], "left_anti")

    # A pair in both has its full count in the first, which is the larger one.
    rank = F.row_number().over(Window.partitionBy("src").orderBy(F.desc(name), "dst"))
    best = [x.withColumn("rank", rank).where(F.col("rank") <= k).drop("rank") for x in (plain, top)]
    both = best[0].unionByName(best[1]).groupBy("src", "dst").agg(F.max(name).alias(name))
    return both.withColumn("rank", rank).where(F.col("rank") <= k)


# ------------------------------------------------------------------ PageRank

def pagerank(vertices: DataFrame, edges: DataFrame, reset_probability: float = 0.15, max_iter: int = 5) -> DataFrame:
    """Fixed-round PageRank normalised so ranks sum to the vertex count.

    Every vertex starts at 1.  Each round
    ``r(v) = reset + (1 - reset) * sum over edges u->v of r(u) / outdeg(u)``,
    parallel edges and self-loops counting separately; a vertex without
    out-edges passes nothing on.  After the last round all ranks are scaled by
    one factor so they sum to the number of vertices.
    """
    v = vertices.select("id")
    outdeg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("__deg"))
    weights = (edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("__mult"))
               .join(outdeg, "src")
               .select("src", "dst", (F.col("__mult") / F.col("__deg")).alias("__w")))
    weights = checkpointed(weights)
    ranks = checkpointed(v.withColumn("rank", F.lit(1.0)))
    for _ in range(max_iter):
        contrib = (weights.join(ranks.withColumnRenamed("id", "src"), "src")
                   .groupBy("dst").agg(F.sum(F.col("rank") * F.col("__w")).alias("__in")))
        ranks = checkpointed(
            v.join(contrib.withColumnRenamed("dst", "id"), "id", "left").select(
                "id", (F.lit(reset_probability) + F.lit(1.0 - reset_probability) * F.coalesce("__in", F.lit(0.0))).alias("rank")
            )
        )
    n, total = ranks.agg(F.count(F.lit(1)), F.sum("rank")).first()
    if not n:
        return ranks.withColumnRenamed("rank", "pagerank")
    return ranks.select("id", (F.col("rank") * F.lit(n / total)).alias("pagerank"))


# ------------------------------------------------------ strongly connected

def _trim(active_v: DataFrame, active_e: DataFrame) -> DataFrame:
    """Vertices with no incoming or no outgoing edge inside the active graph."""
    has_in = active_e.select(F.col("dst").alias("id")).distinct()
    has_out = active_e.select(F.col("src").alias("id")).distinct()
    both = has_in.join(has_out, "id")
    return active_v.join(both, "id", "left_anti")


def strongly_connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Label every vertex with the smallest vertex id of its strongly connected
    component, computed to convergence.

    Each outer round: vertices with no in- or out-edge left are singletons;
    then every remaining vertex takes the smallest id that reaches it (forward
    min-label propagation), each vertex whose label is itself is a root, and
    the vertices that reach their root inside the same label class (backward
    sweep) form the root's component and leave the graph.  ``max_rounds``, if
    given, bounds the number of propagation steps and raises when exceeded.
    """
    steps = 0

    def tick():
        nonlocal steps
        steps += 1
        if max_rounds is not None and steps > max_rounds:
            raise RuntimeError(f"strongly connected components did not converge in {max_rounds} rounds")

    edges_clean = checkpointed(edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct())
    active_v = checkpointed(vertices.select("id").distinct())
    active_e = edges_clean
    done: list[DataFrame] = []
    while True:
        # Peel singletons until none are left to peel cheaply.
        while True:
            single = checkpointed(_trim(active_v, active_e))
            if single.isEmpty():
                break
            done.append(single.select("id", F.col("id").alias("component")))
            active_v = checkpointed(active_v.join(single, "id", "left_anti"))
            active_e = checkpointed(active_e.join(single.withColumnRenamed("id", "src"), "src", "left_anti")
                                    .join(single.withColumnRenamed("id", "dst"), "dst", "left_anti")
                                    .select("src", "dst"))
        if active_v.isEmpty():
            break
        # Forward: label(v) = smallest id that reaches v.
        label = checkpointed(active_v.select("id", F.col("id").alias("label")))
        while True:
            tick()
            cand = (active_e.join(label.withColumnRenamed("id", "src"), "src")
                    .groupBy("dst").agg(F.min("label").alias("__cand")))
            nxt = (label.join(cand.withColumnRenamed("dst", "id"), "id", "left")
                   .select("id", F.least("label", F.coalesce("__cand", "label")).alias("label"),
                           (F.col("__cand") < F.col("label")).alias("__changed")))
            nxt = checkpointed(nxt)
            label = nxt.drop("__changed")
            if nxt.where("__changed").isEmpty():
                break
        # Backward: from each root, within its label class.
        inner = checkpointed(
            active_e.join(label.withColumnsRenamed({"id": "src", "label": "__ls"}), "src")
            .join(label.withColumnsRenamed({"id": "dst", "label": "__ld"}), "dst")
            .where(F.col("__ls") == F.col("__ld")).select("src", "dst")
        )
        reached = checkpointed(label.where(F.col("id") == F.col("label")))
        frontier = reached.select("id")
        while True:
            tick()
            new = (inner.join(frontier.withColumnRenamed("id", "dst"), "dst").select(F.col("src").alias("id"))
                   .distinct().join(reached.select("id"), "id", "left_anti")
                   .join(label, "id"))
            new = checkpointed(new)
            if new.isEmpty():
                break
            reached = checkpointed(reached.unionByName(new))
            frontier = new.select("id")
        done.append(reached.select("id", F.col("label").alias("component")))
        active_v = checkpointed(active_v.join(reached.select("id"), "id", "left_anti"))
        if active_v.isEmpty():
            break
        keep = active_v
        active_e = checkpointed(active_e.join(keep.withColumnRenamed("id", "src"), "src", "left_semi")
                                .join(keep.withColumnRenamed("id", "dst"), "dst", "left_semi"))
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out


# ----------------------------------------------------------------------- BFS

def bfs_shortest_paths(vertices: DataFrame, edges: DataFrame, from_expr: Column | str, to_expr: Column | str,
                       max_path_length: int = 2) -> DataFrame:
    """All shortest directed paths from vertices matching ``from_expr`` to
    vertices matching ``to_expr``, up to ``max_path_length`` hops.

    ``h`` is the smallest number of hops at which any target is reached (0 when
    a start is itself a target).  Distances are found level by level first;
    paths are then expanded only along edges that step from level k to k + 1
    and lead on to a target, so no dead-end path is ever built.  Parallel
    edges give one path.  Output: ``from_id, to_id, hops, path`` (empty when
    no target is within reach).
    """
    e = edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    e = checkpointed(e)
    targets = checkpointed(vertices.where(to_expr).select("id").distinct())
    level = checkpointed(vertices.where(from_expr).select(F.col("id").alias("from_id"), "id").distinct())
    levels = [level]
    visited = level
    hops = None
    for k in range(max_path_length + 1):
        if not level.join(targets, "id", "left_semi").isEmpty():
            hops = k
            break
        if k == max_path_length:
            break
        nxt = (level.join(e.withColumnRenamed("src", "id"), "id")
               .select("from_id", F.col("dst").alias("id")).distinct()
               .join(visited, ["from_id", "id"], "left_anti"))
        nxt = checkpointed(nxt)
        if nxt.isEmpty():
            break
        levels.append(nxt)
        visited = checkpointed(visited.unionByName(nxt))
        level = nxt
    if hops is None:
        id_type = vertices.schema["id"].dataType.simpleString()
        schema = f"from_id {id_type}, to_id {id_type}, hops int, path array<{id_type}>"
        return vertices.sparkSession.createDataFrame([], schema)
    # Backward prune: keep only vertices that lie on some shortest path.
    keep = [None] * (hops + 1)
    keep[hops] = levels[hops].join(targets, "id", "left_semi")
    for k in range(hops - 1, -1, -1):
        step = (levels[k].join(e.withColumnRenamed("src", "id"), "id")
                .join(keep[k + 1].withColumnRenamed("id", "dst"), ["from_id", "dst"], "left_semi")
                .select("from_id", "id").distinct())
        keep[k] = checkpointed(step)
    paths = keep[0].select("from_id", "id", F.array(F.col("id")).alias("path"))
    for k in range(1, hops + 1):
        paths = (paths.join(e.withColumnRenamed("src", "id"), "id")
                 .join(keep[k].withColumnRenamed("id", "dst"), ["from_id", "dst"], "left_semi")
                 .select("from_id", F.col("dst").alias("id"),
                         F.concat("path", F.array(F.col("dst"))).alias("path")))
    return paths.select("from_id", F.col("id").alias("to_id"),
                        F.lit(hops).cast("int").alias("hops"), "path")
