"""Relational operators: projection, casting, filters, joins, aggregates, sorts.

Each is a thin, parameterised layer over the DataFrame API, so Catalyst sees
one declarative plan and can prune columns and push filters into the scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from corvid.functions.parse import number_text
from corvid.functions.text import delimited_field, space_pieces
from corvid.runtime import checkpointed


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- projection

def project_columns(df: DataFrame, *cols: str | Column) -> DataFrame:
    """Keep the named columns (or expressions), in that order."""
    return df.select(*cols)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns old -> new in one projection."""
    return df.withColumnsRenamed(dict(mapping))


def cast_columns(df: DataFrame, columns: Sequence[str], to: str = "double") -> DataFrame:
    """Cast text columns to numbers; text that is not a plain number becomes null."""
    if to == "double":
        return df.withColumns({c: number_text(c) for c in columns})
    return df.withColumns({c: number_text(c).try_cast(to) for c in columns})


def fill_nulls(df: DataFrame, columns: Sequence[str], value: float = 0) -> DataFrame:
    """Replace nulls in numeric ``columns`` with ``value``; other columns stay."""
    return df.fillna(value, subset=list(columns))


def add_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Attach literal columns."""
    return df.withColumns({k: F.lit(v) for k, v in values.items()})


# ------------------------------------------------------------------- filters

def filter_threshold(df: DataFrame, column: str, bound: float, cast: str | None = "double") -> DataFrame:
    """Rows whose value (read as a number when ``cast``) exceeds ``bound``."""
    value = number_text(column) if cast else F.col(column)
    return df.where(value > F.lit(bound))


def filter_equals(df: DataFrame, condition: Column | str) -> DataFrame:
    """Rows matching an equality Column or a SQL predicate string."""
    return df.where(condition)


def filter_delimited_field(df: DataFrame, line_col: str, index: int, value: str, sep: str = ",") -> DataFrame:
    """Lines whose ``index``-th delimited field equals ``value``; short lines drop."""
    return df.where(delimited_field(line_col, index, sep) == F.lit(value))


def explode_tokens(df: DataFrame, text_col: str, keep: Sequence[str] = (), token: str = "token",
                   position: str | None = "position") -> DataFrame:
    """One row per space-separated piece of ``text_col`` (empty pieces kept)."""
    keep_cols = [F.col(c) for c in keep]
    if position:
        return df.select(*keep_cols, F.posexplode(space_pieces(text_col)).alias(position, token))
    return df.select(*keep_cols, F.explode(space_pieces(text_col)).alias(token))


def map_to_pairs(df: DataFrame, token: str = "token", one: str = "one") -> DataFrame:
    """Attach the count one to every row, the map step of a counting job."""
    return df.withColumn(one, F.lit(1))


# --------------------------------------------------------------------- joins

def join_with_suffixes(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner",
                       suffixes: tuple[str, str] = ("_left", "_right"), null_safe: bool = False) -> DataFrame:
    """Equi-join on ``on`` with bag semantics; colliding non-key columns get
    suffixes instead of coming out twice.

    With ``null_safe`` null keys match each other, as in key/value pair joins.
    """
    on = list(on)
    shared = (set(left.columns) & set(right.columns)) - set(on)
    lsel = [F.col(c).alias(c + suffixes[0]) if c in shared else F.col(c) for c in left.columns]
    rsel = [F.col(c).alias(c + suffixes[1]) if c in shared else F.col(c) for c in right.columns]
    l2 = left.select(*lsel)
    r2 = right.select(*[F.col(k).alias(f"__r_{k}") if k in on else c for k, c in zip(right.columns, rsel)])
    cond = None
    for k in on:
        term = l2[k].eqNullSafe(r2[f"__r_{k}"]) if null_safe else l2[k] == r2[f"__r_{k}"]
        cond = term if cond is None else cond & term
    joined = l2.join(r2, cond, how)
    keys = [F.coalesce(l2[k], r2[f"__r_{k}"]).alias(k) if how in ("right", "full", "outer") else l2[k] for k in on]
    rest_l = [F.col(c) for c in l2.columns if c not in on]
    rest_r = [F.col(c) for c in r2.columns if not c.startswith("__r_")]
    return joined.select(*keys, *rest_l, *rest_r)


def pair_join(left: DataFrame, right: DataFrame, key: str = "key", how: str = "inner") -> DataFrame:
    """Key/value pair join: ``(key, left_value, right_value)`` per match, null
    keys matching each other; duplicates multiply."""
    return join_with_suffixes(left, right, [key], how, null_safe=True)


# ---------------------------------------------------------------- aggregates

def column_summary(df: DataFrame, column: str, order: Sequence[str]) -> DataFrame:
    """Count, distinct count, first/last by ``order``, min, max, sum, distinct
    sum and mean of one column, in a single aggregation pass."""
    c = F.col(column)
    order_key = F.struct(*[F.col(o) for o in order])
    return df.agg(
        F.count(c).alias("count"),
        F.count_distinct(c).alias("count_distinct"),
        F.min_by(c, order_key).alias("first"),
        F.max_by(c, order_key).alias("last"),
        F.min(c).alias("min"),
        F.max(c).alias("max"),
        F.sum(c).alias("sum"),
        F.sum_distinct(c).alias("sum_distinct"),
        F.avg(c).alias("avg"),
    )


def distinct_row_count(df: DataFrame) -> DataFrame:
    """Number of distinct whole records, as a one-row table."""
    return df.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))


def group_count_having(df: DataFrame, keys: Sequence[str], above: int | None = None, name: str = "count") -> DataFrame:
    """Rows per key (null is its own key), optionally only counts above ``above``."""
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    return out.where(F.col(name) > above) if above is not None else out


def distinct_values(df: DataFrame, *cols: str) -> DataFrame:
    """Distinct rows of the given columns (all columns when none given)."""
    return (df.select(*cols) if cols else df).distinct()


# -------------------------------------------------------------- sorts, top-k

def order_by(df: DataFrame, *order: Column | str) -> DataFrame:
    """Total sort (range-partitioned, distributed)."""
    return df.orderBy(*order)


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of a total order, numbered 1..k.

    The limit is applied first (a distributed top-k), so the numbering window
    only ever sees ``k`` rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def take_first(df: DataFrame, n: int, order: Sequence[Column | str]) -> DataFrame:
    """The first ``n`` rows in a total order."""
    return df.orderBy(*order).limit(n)


def ordered_position(df: DataFrame, order: Sequence[Column], name: str = "position",
                     partitions: int | None = None) -> DataFrame:
    """1-based position of every row in a total order, computed without moving
    all rows into one partition.

    Rows are range partitioned and sorted by the order, numbered in place and
    materialised (so the numbers are fixed); a prefix sum over the per-partition
    row counts -- one small row per partition -- shifts the local numbers into
    global positions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The id holds the partition in its upper bits and the row's place in it in the lower 33.
    fixed = checkpointed(df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                         .withColumn("__id", F.monotonically_increasing_id()))
    part = F.shiftright("__id", 33).alias("__part")
    sizes = fixed.groupBy(part).agg(F.count(F.lit(1)).alias("__n"))
    before = F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("__part", F.coalesce(before, F.lit(0)).alias("__offset"))
    # One row per partition: a bounded broadcast.
    out = fixed.withColumn("__part", part).join(F.broadcast(offsets), "__part")
    place = F.col("__offset") + F.col("__id").bitwiseAND((1 << 33) - 1) + 1
    return out.withColumn(name, place).drop("__part", "__id", "__offset")


def running_total(df: DataFrame, position: str, value: str, name: str, block: int = 100_000) -> DataFrame:
    """Sum of ``value`` over all rows up to each row's ``position`` (unique whole numbers).

    Rows are summed within blocks of positions, and the blocks' totals -- one small row
    for each -- are carried on, so no task sees all rows."""
    rows = df.withColumn("__block", F.floor(F.col(position) / block))
    totals = rows.groupBy("__block").agg(F.sum(value).alias("__sum"))
    before = F.sum("__sum").over(Window.orderBy("__block").rowsBetween(Window.unboundedPreceding, -1))
    within = F.sum(value).over(Window.partitionBy("__block").orderBy(position))
    return (rows.withColumn(name, within).join(totals.select("__block", before.alias("__before")), "__block")
            .withColumn(name, F.col(name) + F.coalesce("__before", F.lit(0))).drop("__block", "__before"))
