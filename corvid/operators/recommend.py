"""Explicit-feedback matrix factorisation (MLlib ALS) on arbitrary 64-bit ids.

ALS needs 32-bit integer ids.  Ids are mapped to dense integers by numbering
the distinct ids in sorted order with a distributed ranking (no driver-side
label list), and mapped back after recommending.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.operators.relational import ordered_position
from corvid.runtime import broadcast_if_small, checkpointed


def dense_index(df: DataFrame, column: str, name: str) -> DataFrame:
    """``(column, name)``: every distinct non-null value numbered 0..n-1 in sorted order."""
    ids = df.select(column).where(F.col(column).isNotNull()).distinct()
    return ordered_position(ids, [F.col(column).asc()], "__pos").select(
        column, (F.col("__pos") - 1).cast("int").alias(name))


def attach_index(df: DataFrame, index: DataFrame, column: str) -> DataFrame:
    """Join a dense index onto ``df``; the index side is broadcast only when
    its row count is proven small."""
    return df.join(broadcast_if_small(index), column)


def fit_als(train: DataFrame, user: str = "u", item: str = "i", rating: str = "rating", rank: int = 10,
            max_iter: int = 10, reg_param: float = 0.1, seed: int = 42) -> ALSModel:
    """Explicit ALS; unseen users and items are dropped at prediction time."""
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg_param, seed=seed, userCol=user, itemCol=item,
              ratingCol=rating, coldStartStrategy="drop", implicitPrefs=False)
    return als.fit(train)


SPARE = 20
"""How many more recommendations to ask for at first, so that ties at the last place are seen."""


def recommendations(model: ALSModel, owner: str, n: int, spare: int = SPARE) -> DataFrame:
    """``recommendFor*`` lists that hold everything tied with the ``n``-th place.

    ``owner`` is ``user`` or ``item``.  Owners whose list ends within such a tie are asked
    again for four times as many, until every tie is whole."""
    for_all, for_some = {"user": (model.recommendForAllUsers, model.recommendForUserSubset),
                         "item": (model.recommendForAllItems, model.recommendForItemSubset)}[owner]
    ask = n + spare
    lists, whole = checkpointed(for_all(ask)), None
    while True:
        scores = F.col("recommendations.rating")
        cut = (F.size(scores) >= ask) & (F.get(scores, n - 1) == F.get(scores, ask - 1))
        whole = lists.where(~cut) if whole is None else whole.union(lists.where(~cut))
        open_ = lists.where(cut)
        if open_.isEmpty():
            return whole
        ask *= 4
        lists = checkpointed(for_some(open_.drop("recommendations"), ask))


def top_n(recs: DataFrame, owner: str, other: str, n: int, n_col: str = "recommendations") -> DataFrame:
    """Flatten ``recommendFor*`` output into the first ``n`` ``(owner, rank, other, score)``
    rows by score, equal scores by ``other`` (dense indexes follow the ids' order)."""
    order = F.array_sort(F.transform(n_col, lambda r: F.struct((-r["rating"]).alias("score"), r[other].alias("other"))))
    flat = recs.select(owner, F.posexplode(F.slice(order, 1, n)).alias("__pos", "__r"))
    return flat.select(owner, (F.col("__pos") + 1).cast("int").alias("rank"),
                       F.col("__r.other").alias(other), (-F.col("__r.score")).cast("double").alias("score"))
