"""Sessions: rows of a key that follow each other without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def session_starts(df: DataFrame, key: str, time_col: str, gap: str, name: str = "session_start") -> DataFrame:
    """Add the time at which each row's session began.

    A row begins a session if it comes ``gap`` (as in ``5 minutes``) or more after the row
    before it, or is the first of its key.  Keys and times are not null.

    Rows are sorted within each key and hour, so a key that holds a large share of all
    rows is spread over many tasks.  What one hour must know of earlier ones is found from
    a single row per key and hour.
    """
    pause = F.expr(f"INTERVAL {gap}")
    hour = ["__day", "__hour"]
    within = Window.partitionBy(key, *hour).orderBy(time_col)
    rows = df.withColumns({"__day": F.to_date(time_col), "__hour": F.hour(time_col)})
    rows = rows.withColumn("__before", F.lag(time_col).over(within))
    rows = rows.withColumn("__start", F.when(F.col(time_col) >= F.col("__before") + pause, F.col(time_col)))

    hours = rows.groupBy(key, *hour).agg(F.min(time_col).alias("first"), F.max(time_col).alias("last"), F.max("__start").alias("start"))
    order = Window.partitionBy(key).orderBy(*hour)
    before = F.lag("last").over(order)
    hours = hours.withColumn("opening", F.when(before.isNull() | (F.col("first") >= before + pause), F.col("first")))
    carried = F.last(F.coalesce("start", "opening"), ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    hours = hours.select(key, *hour, F.coalesce("opening", carried).alias("__open"))

    found = rows.join(hours, [key, *hour]).withColumn(name, F.coalesce(F.max("__start").over(within), "__open"))
    return found.select(*df.columns, name)
