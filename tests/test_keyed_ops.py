"""Key/value operators and pair joins on hand-worked rows."""

import pytest
from pyspark.sql import functions as F

from corvid.operators import keyed as K
from corvid.operators.relational import ordered_position, pair_join


# Made up for the test: parcels weighed at three depots, one weight missing.
WEIGHTS = [("north", 12, 5), ("south", 7, 1), ("north", 4, 2), ("quay", None, 3), ("north", 12, 4), ("quay", 30, 6)]


@pytest.fixture
def bag(spark):
    return spark.createDataFrame(WEIGHTS, "key string, value long, seq long")


def as_dict(df, k, v):
    return {r[k]: r[v] for r in df.collect()}


def test_reductions(bag):
    totals = {"north": 28, "south": 7, "quay": 30}
    assert as_dict(K.reduce_by_key(bag, "key", "value"), "key", "value") == totals
    assert as_dict(K.fold_by_key(bag, "key", "value"), "key", "value") == totals
    assert {r["key"]: r["sum"] for r in K.aggregate_by_key(bag, "key", "value").collect()} == totals
    assert as_dict(K.count_by_key(bag, "key"), "key", "count") == {"north": 3, "south": 1, "quay": 2}
    weighed = bag.where("value is not null")
    assert {k: sorted(v) for k, v in as_dict(K.combine_by_key(weighed, "key", "value"), "key", "values").items()} == {"north": [4, 12, 12], "south": [7], "quay": [30]}
    assert as_dict(K.group_by_key(weighed, "key", "value"), "key", "size") == {"north": 3, "south": 1, "quay": 1}
    by_value = {(r["key"], r["value"]): r["count"] for r in K.count_by_value(weighed.drop("seq")).collect()}
    assert by_value == {("north", 12): 2, ("north", 4): 1, ("south", 7): 1, ("quay", 30): 1}
    assert as_dict(K.last_value_by_key(weighed, "key", "value", ["seq"]), "key", "value") == {"north": 12, "south": 7, "quay": 30}
    assert sorted(r["value"] for r in K.lookup_key(bag, "key", "north", "value").collect()) == [4, 12, 12]
    extremes = K.record_min_max(weighed, "key", "value").first()
    assert tuple(extremes[x] for x in ("min_key", "min_value", "max_key", "max_value")) == ("north", 4, "south", 7)


def test_fold_gives_zero_for_all_null_key(spark):
    df = spark.createDataFrame([("a", None), ("b", 5)], "key string, value long")
    assert as_dict(K.fold_by_key(df, "key", "value"), "key", "value") == {"a": 0, "b": 5}


def test_pair_joins(spark):
    left = spark.createDataFrame([("north", 1), ("north", 2), ("mill", 5), (None, 8)], "key string, value long")
    right = spark.createDataFrame([("north", 40), ("quay", 50), (None, 60), (None, 61), ("north", None)], "key string, value long")
    inner = pair_join(left, right)
    assert inner.columns == ["key", "value_left", "value_right"]
    assert inner.count() == 6  # two by two for north, and the null keys meet
    assert pair_join(left, right, how="left").count() == 7
    assert pair_join(left, right, how="left").where("key = 'mill' and value_right is null").count() == 1
    assert pair_join(left, right, how="right").where("key = 'quay' and value_left is null").count() == 1


def test_ordered_position_descending_whole_record(spark):
    df = spark.createDataFrame([("c", 3), ("b", 2), ("b", 1), ("a", 1), ("a", 5)], "key string, value long")
    got = ordered_position(df, [F.col("key").desc(), F.col("value").desc()], "pos", partitions=3)
    order = [(r["key"], r["value"]) for r in got.orderBy("pos").collect()]
    assert order == [("c", 3), ("b", 2), ("b", 1), ("a", 5), ("a", 1)]
    assert [r["pos"] for r in got.orderBy("pos").collect()] == [1, 2, 3, 4, 5]
