"""Keep one current row per key by merging arrival batches into a table of parts.

A merge writes only the batch, reduced to one row per key, as the next numbered part and
then records the commit, so its cost follows the batch and not the table.  Reading merges
the committed parts.  After ``MOST_PARTS`` parts one merge also folds them into a whole
table, from which later parts go on.

Each key keeps the set of arrival times it has seen, so merging the same delivery twice
is a no-op and the result does not depend on batch order or size.  A part whose commit
was never recorded is written anew by the next merge.  Folded parts stay on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.runtime import read_if_there

MOST_PARTS = 16


def committed_parts(spark: SparkSession, table: str) -> range:
    """Numbers of the parts that together hold the table; none for a new one."""
    commits = read_if_there(spark, f"{table}/_commits")
    if commits is None:
        return range(0)
    newest = commits.agg(F.max(F.struct("part", "since")).alias("newest")).first().newest
    return range(newest.since, newest.part + 1)


def _latest(rows: DataFrame, key: str, order: str) -> DataFrame:
    """One row per key: the one with the greatest ``order``, and all deliveries seen."""
    columns = [c for c in rows.columns if c not in (key, order, "delivered")]
    merged = rows.groupBy(key).agg(
        F.max_by(F.struct(*columns), order).alias("r"), F.max(order).alias(order),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("delivered")))).alias("delivered"))
    return merged.select(key, *[F.col(f"r.{c}").alias(c) for c in columns], order, "delivered")


def read_current(spark: SparkSession, table: str, key: str, order: str) -> DataFrame | None:
    """The merged table, or None if nothing was merged yet."""
    parts = committed_parts(spark, table)
    if not parts:
        return None
    stored = spark.read.parquet(*[f"{table}/part-{n}" for n in parts])
    return stored if len(parts) == 1 else _latest(stored, key, order)


def merge_latest(batch: DataFrame, table: str, key: str, order: str, columns: list[str], most_parts: int = MOST_PARTS) -> None:
    """Merge ``batch`` into the table: per ``key``, the row with the greatest
    ``order`` wins, and ``delivered`` collects the distinct ``order`` values."""
    spark = batch.sparkSession
    parts = committed_parts(spark, table)
    rows = batch.select(key, *columns, order, F.array(F.col(order)).alias("delivered"))
    fold = len(parts) >= most_parts
    if fold:
        rows = spark.read.parquet(*[f"{table}/part-{n}" for n in parts]).unionByName(rows)
    _latest(rows, key, order).write.mode("overwrite").parquet(f"{table}/part-{parts.stop}")
    since = parts.stop if fold else parts.start
    spark.createDataFrame([(parts.stop, since)], "part long, since long").write.mode("append").parquet(f"{table}/_commits")


def upsert_stream(arrivals: DataFrame, table: str, checkpoint: str, key: str, order: str, columns: list[str],
                  timeout_s: float | None = None) -> None:
    """Merge every micro-batch of a streaming DataFrame into the table."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_latest(batch, table, key, order, columns)

    q = (arrivals.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
         .trigger(availableNow=True).start())
    q.awaitTermination(timeout_s)
    if q.isActive:
        q.stop()
        raise TimeoutError(f"stream did not finish within {timeout_s} s")
    if q.exception() is not None:
        raise q.exception()
