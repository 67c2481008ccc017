"""Stream sources, transforms and sinks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState
from pyspark.sql.types import StructType

from corvid.functions.text import space_pieces, word_count
from corvid.runtime import read_if_there

if TYPE_CHECKING:
    import pandas as pd


def file_stream(spark: SparkSession, path: str, schema: StructType | str, fmt: str = "parquet",
                files_per_trigger: int | None = 1, glob: str | None = None, **options) -> DataFrame:
    """A file-stream source with a declared schema.

    Files are taken oldest first by modification time, ``files_per_trigger``
    per micro-batch.  ``glob`` picks files inside ``path`` by name, so one
    table file can be streamed out of a folder holding several.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.options(**options).load(path)


def daily_counts(stream: DataFrame, text_col: str = "status_published") -> DataFrame:
    """Running row count per date, the date being the text before the first
    space (the whole text without a space; null stays null)."""
    return stream.groupBy(F.substring_index(F.col(text_col), " ", 1).alias("date")).agg(
        F.count(F.lit(1)).alias("count"))


def word_counts(stream: DataFrame, text_col: str = "value") -> DataFrame:
    """Running count per word (split at every single space, empty words kept)."""
    words = stream.select(F.explode(space_pieces(text_col)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def sliding_word_counts(stream: DataFrame, time_col: str, size: str = "10 seconds", slide: str = "5 seconds",
                        text_col: str = "value", watermark: str | None = None) -> DataFrame:
    """Word counts per event-time window ``[start, end)`` of length ``size``
    starting every ``slide``; each occurrence counts in every window holding
    its time.  Without ``watermark`` late rows always count and state is
    kept; with one, windows older than the watermark are finalised and freed."""
    s = stream
    if watermark:
        s = s.withColumn(time_col, F.col(time_col).cast("timestamp")).withWatermark(time_col, watermark)
    words = s.select(F.col(time_col), F.explode(space_pieces(text_col)).alias("word"))
    counted = words.groupBy(F.window(time_col, size, slide).alias("w"), "word").agg(F.count(F.lit(1)).alias("count"))
    return counted.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count")


def as_instant(c: Column | str) -> Column:
    """A time without zone as the instant that it names in UTC.  Watermarks need instants;
    a plain cast would shift or merge hours in zones that change their clocks."""
    return F.concat(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"), F.lit("Z")).cast("timestamp")


def as_local(instant: Column) -> Column:
    """The time without zone that ``as_instant`` was made from."""
    seconds = (F.unix_micros(instant) / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def finished_window_counts(stream: DataFrame, key: str, time_col: str, text_col: str, size: str = "10 seconds",
                           slide: str = "5 seconds", lateness: str = "10 minutes") -> DataFrame:
    """Rows and words per key and event-time window, each window given out once.

    A window is finished when its end is at least ``lateness`` before the latest time
    seen; only then is it given out, and its state is dropped.  Rows of finished windows
    would be lost, so the stream must bring rows at most ``lateness`` out of order.
    Run it in append mode."""
    timed = stream.select(key, as_instant(time_col).alias("__at"), word_count(text_col).alias("__words"))
    windows = timed.withWatermark("__at", lateness).groupBy(key, F.window("__at", size, slide).alias("__w"))
    counted = windows.agg(F.count(F.lit(1)).alias("lines"), F.sum("__words").cast("bigint").alias("words"))
    return counted.select(key, as_local(F.col("__w.start")).alias("window_start"),
                          as_local(F.col("__w.end")).alias("window_end"), "lines", "words")


def first_of_each_key(stream: DataFrame, key: str, time_col: str) -> DataFrame:
    """The earliest row of every key, given out in the batch that brings it.

    Keys are remembered in the stream's checkpoint, so no later row of a key comes out
    again, after a restart neither.  The stream must bring rows in the order of
    ``time_col``, batch by batch.  State holds one flag per key: filter first.  Run it in
    append mode."""

    def first(_: tuple, batches: Iterator[pd.DataFrame], known: GroupState) -> Iterator[pd.DataFrame]:
        if known.exists:
            return
        earliest = None
        for rows in batches:
            row = rows.nsmallest(1, time_col)
            if earliest is None or row[time_col].iloc[0] < earliest[time_col].iloc[0]:
                earliest = row
        known.update((True,))
        yield earliest

    return stream.groupBy(key).applyInPandasWithState(first, stream.schema, "known boolean", "append", "NoTimeout")


def arrival_stamp(stream: DataFrame, name: str = "arrived_at") -> DataFrame:
    """Stamp each row with the processing time of the micro-batch that read it."""
    return stream.withColumn(name, F.current_timestamp())


def run_to_table(result: DataFrame, output: str, checkpoint: str, mode: str = "complete",
                 timeout_s: float | None = None) -> None:
    """Run a stream until all available input is processed.

    ``complete``: after every micro-batch the whole result table replaces the
    Parquet folder at ``output``.  ``append``: each micro-batch's new rows are
    written to a ``batch=<id>`` folder of their own, so a replayed batch replaces itself.  Progress is kept in ``checkpoint``, so a rerun resumes where
    the last one stopped.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output if mode == "complete" else f"{output}/batch={batch_id}")

    _run_batches(result, publish, checkpoint, mode, timeout_s)


def _run_batches(stream: DataFrame, publish: Callable[[DataFrame, int], None], checkpoint: str, mode: str, timeout_s: float | None) -> None:
    q = (stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
         .foreachBatch(publish).trigger(availableNow=True).start())
    q.awaitTermination(timeout_s)
    if q.isActive:
        q.stop()
        raise TimeoutError(f"stream did not finish within {timeout_s} s")
    if q.exception() is not None:
        raise q.exception()


def run_to_totals(stream: DataFrame, count: Callable[[DataFrame], DataFrame], output: str, checkpoint: str,
                  timeout_s: float | None = None) -> DataFrame:
    """Run a stream until all available input is processed and return the totals of all its rows.

    ``count`` makes a table of keys and their ``count`` from the rows of one micro-batch.
    Its counts are added to the totals published before, and the whole result is published
    anew.  The totals are a stored table, so they may be far larger than the memory that a
    running aggregate would hold.  Two folders take turns: a batch reads one and replaces the
    other, so a batch that is run again after a failure is not counted twice.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        totals = count(batch)
        if batch_id:
            keys = [c for c in totals.columns if c != "count"]
            before = batch.sparkSession.read.parquet(f"{output}/{(batch_id - 1) % 2}").drop("batch")
            totals = totals.unionByName(before).groupBy(*keys).agg(F.sum("count").alias("count"))
        totals.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{output}/{batch_id % 2}")

    _run_batches(stream, publish, checkpoint, "append", timeout_s)
    published = [t for t in (read_if_there(stream.sparkSession, f"{output}/{turn}") for turn in (0, 1)) if t is not None]
    newest = max(published, key=lambda t: next((row.batch for row in t.select("batch").take(1)), -1))
    return newest.drop("batch")
