"""Bring a stored table to a stream in the order of its times.

A file stream takes files by their age, whatever times their rows have.  Streams that
close time windows, or act on the first row of a key, need their input in time order.
``in_time_order`` therefore lands the table in slices of rising time and lets the stream
run after each of them, the way a live feed would deliver it.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.runtime import read_if_there, work_path
from corvid.streaming.streams import file_stream


def in_time_order(table: DataFrame, time_col: str, landing: str, slices: int) -> Iterator[DataFrame]:
    """Land the rows of ``table`` under ``landing`` in ``slices`` parts of similar size and
    rising ``time_col``, and yield a stream of the landed rows after each part.

    Equal times stay together.  Each part reads only its own times, so Parquet files and
    row groups that hold other times are skipped.  A later call with the same ``landing``
    adds the rows that are later than all landed ones, and yields at least once, so that a
    stream which stopped early finishes its input.
    """
    spark, kind = table.sparkSession, table.schema[time_col].dataType
    landed = read_if_there(spark, f"{landing}/*")
    latest = None if landed is None else landed.agg(F.max(time_col).cast("string")).first()[0]
    new = table if latest is None else table.where(F.col(time_col) > F.lit(latest).cast(kind))
    shares = F.array(*[F.lit(i / slices) for i in range(1, slices)])
    cuts = new.agg(F.transform(F.percentile_approx(time_col, shares), lambda x: x.cast("string"))).first()[0] if slices > 1 else []
    bounds = [None, *sorted(set(cuts or [])), None]
    for low, high in zip(bounds[:-1], bounds[1:], strict=True):
        part = new if low is None else new.where(F.col(time_col) > F.lit(low).cast(kind))
        part = part if high is None else part.where(F.col(time_col) <= F.lit(high).cast(kind))
        part.write.parquet(work_path(spark, "slice", landing))
        yield file_stream(spark, f"{landing}/*", table.schema, files_per_trigger=None)
