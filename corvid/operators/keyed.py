"""Keyed-bag operators: per-key reductions over ``(key, value)`` tables.

All reductions are algebraic, so Spark combines partial results on the map
side before the shuffle; a hot key costs one partial row per partition, not
one shuffled row per input row.  Per-key value lists are built from
pre-counted ``(key, value, n)`` rows, so the shuffle carries distinct values
only, however often a value repeats.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_REDUCERS = {"sum": F.sum, "min": F.min, "max": F.max, "count": F.count, "avg": F.avg}


def reduce_by_key(df: DataFrame, key: str, value: str, op: str = "sum", name: str | None = None) -> DataFrame:
    """Associative reduction of ``value`` per ``key`` (sum, min, max, count, avg)."""
    return df.groupBy(key).agg(_REDUCERS[op](value).alias(name or value))


def aggregate_by_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """``(sum, count)`` of ``value`` per key in one pass; count is of all rows."""
    return df.groupBy(key).agg(F.sum(value).alias("sum"), F.count(F.lit(1)).alias("count"))


def fold_by_key(df: DataFrame, key: str, value: str, zero: int | float = 0, name: str | None = None) -> DataFrame:
    """Per-key sum starting from ``zero``: keys whose values are all null get ``zero``."""
    return df.groupBy(key).agg((F.lit(zero) + F.coalesce(F.sum(value), F.lit(0))).alias(name or value))


def value_lists(df: DataFrame, key: str | Sequence[str], value: str, name: str = "values",
                distinct: bool = False) -> DataFrame:
    """Sorted list of non-null values per key, repeats kept unless ``distinct``.

    Values are counted per (key, value) first; the list is then rebuilt from
    the counts, so the shuffle carries one row per distinct value.
    """
    keys = [key] if isinstance(key, str) else list(key)
    counted = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__n"))
    per_key = counted.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(F.col(value).alias("v"), "__n"))).alias("__vc"))
    if distinct:
        lists = F.transform("__vc", lambda e: e["v"])
    else:
        lists = F.flatten(F.transform("__vc", lambda e: F.array_repeat(e["v"], e["__n"].cast("int"))))
    return per_key.select(*keys, lists.alias(name))


def combine_by_key(df: DataFrame, key: str, value: str, name: str = "values") -> DataFrame:
    """All values per key as one sorted list, duplicates kept."""
    return value_lists(df, key, value, name)


def group_by_key(df: DataFrame, key: str, value: str, lists: bool = False) -> DataFrame:
    """Group size per key, or the sorted value list when ``lists`` is set."""
    if lists:
        return value_lists(df, key, value)
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("size"))


def count_by_key(df: DataFrame, key: str | Sequence[str], name: str = "count") -> DataFrame:
    """Rows per key (null is its own key)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_by_value(df: DataFrame, name: str = "count") -> DataFrame:
    """Rows per whole record."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))


def last_value_by_key(df: DataFrame, key: str, value: str, order: Sequence[Column | str]) -> DataFrame:
    """One value per key: the value of the greatest ``order`` (later wins)."""
    o = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    return df.groupBy(key).agg(F.max_by(value, o).alias(value))


def lookup_key(df: DataFrame, key: str, wanted, *values: str) -> DataFrame:
    """All rows of one key value (the filter reaches the Parquet scan)."""
    return df.where(F.col(key) == F.lit(wanted)).select(*(values or df.columns))


def record_min_max(df: DataFrame, key: str, value: str) -> DataFrame:
    """Smallest and largest ``(key, value)`` record, ordered by key then value."""
    rec = F.struct(F.col(key).alias("k"), F.col(value).alias("v"))
    out = df.agg(F.min(rec).alias("lo"), F.max(rec).alias("hi"))
    return out.select(
        F.col("lo.k").alias(f"min_{key}"), F.col("lo.v").alias(f"min_{value}"),
        F.col("hi.k").alias(f"max_{key}"), F.col("hi.v").alias(f"max_{value}"),
    )
