"""Exact top-k inner-product search by tiled matrix products.

Queries and candidates are packed into tiles of a few thousand vectors.  Candidate
tiles are dealt over shards, and every shard gets all query tiles.  Each pair of tiles
is one matrix product, from which every query keeps its ``k`` best; the short lists
are then merged per query, first where they arise and then overall.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TILE_ROWS = 2048


def _tiles(vectors: DataFrame, prefix: str) -> DataFrame:
    """Pack ``id, vector`` rows of equal length into rows of one matrix each."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def tile(width: int) -> pa.RecordBatch:
            ids, data = (np.concatenate(x) for x in zip(*held.pop(width), strict=True))
            ids, first = np.unique(ids, return_index=True)
            return pa.RecordBatch.from_arrays([pa.array([width], pa.int32()), pa.array([ids.tobytes()]), pa.array([data[first].tobytes()])], [f"{prefix}_width", f"{prefix}_ids", f"{prefix}_data"])

        for batch in batches:
            ids, lists = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1)
            values, widths = lists.flatten().to_numpy(zero_copy_only=False), lists.value_lengths().to_numpy(zero_copy_only=False)
            starts = np.append(0, np.cumsum(widths))
            for width in np.unique(widths):
                rows = np.flatnonzero(widths == width)
                for at in range(0, len(rows), TILE_ROWS):
                    some = rows[at : at + TILE_ROWS]
                    held.setdefault(int(width), []).append((ids[some], values[starts[some][:, None] + np.arange(width)]))
                    if sum(len(x[0]) for x in held[width]) >= TILE_ROWS:
                        yield tile(int(width))
        for width in list(held):
            yield tile(width)

    return vectors.mapInArrow(pack, f"{prefix}_width int, {prefix}_ids binary, {prefix}_data binary")


def _best(queries: np.ndarray, query_ids: np.ndarray, shard: np.ndarray, shard_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` best of a shard whose ids ascend; ties to the smaller id."""
    peak = float(np.abs(queries).max(initial=0)) * float(np.abs(shard).max(initial=0)) * max(1, queries.shape[1])
    exact = peak < 2**53  # doubles then hold every partial sum exactly, and multiply faster
    scores = queries.astype(float) @ shard.astype(float).T if exact else queries @ shard.T
    scores = scores.astype(np.int64)
    own = query_ids[:, None] == shard_ids
    least = np.iinfo(np.int64).min
    scores[own] = least
    k = min(k, len(shard_ids))
    bar = np.partition(scores, -k, axis=1)[:, -k][:, None]
    above, level = scores > bar, scores == bar
    keep = (above | level & (np.cumsum(level, 1) <= k - above.sum(1)[:, None])) & ~own
    row, column = np.nonzero(keep)
    return query_ids[row], shard_ids[column], scores[row, column]


def top_k(queries: DataFrame, candidates: DataFrame, k: int, id_column: str = "vec_id", vector_column: str = "vector") -> DataFrame:
    """The ``k`` candidates with the greatest inner product for each query.

    Vectors are arrays of integers, and scores are exact.  Returns ``query_id``,
    ``rank`` (from 1), the candidate's id and ``score``; equal scores go to the
    smaller id, and a query with fewer candidates gets them all.  A query never finds
    its own id, rows repeated under one id count once, null ids or vectors take no
    part, and vectors are compared only with vectors of their own length.
    """
    integers = [x.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<long>").alias("vector")).dropna() for x in (queries, candidates)]
    n_shards = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asked = _tiles(integers[0], "query").withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))))
    shards = _tiles(integers[1], "shard").withColumn("shard", F.pmod(F.xxhash64("shard_ids"), F.lit(n_shards)).cast("int"))
    pairs = shards.join(asked, "shard").where("query_width = shard_width")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, shard_ids = (np.frombuffer(row[f"{x}_ids"], np.int64) for x in ("query", "shard"))
                data, shard = (np.frombuffer(row[f"{x}_data"], np.int64).reshape(len(i), row["query_width"]) for x, i in (("query", ids), ("shard", shard_ids)))
                for at in range(0, len(ids), 512):
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in _best(data[at : at + 512], ids[at : at + 512], shard, shard_ids, k)], ["query_id", "id", "score"])

    found = pairs.mapInArrow(search, "query_id long, id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    short = found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    return short.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_column), "score")
