"""Monthly time series per key, as long DataFrames ``(key, month, t, value)``.

Every step is keyed by series: one shuffle on the series key places each
series in one partition, and all later window steps (numbering, holdout
splits, lags, forecasts) reuse that partitioning without another shuffle.
A series is bounded by its month range, so per-series work never grows with
the number of series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from corvid.functions.parse import is_month_text, month_start


def series_prepare(df: DataFrame, key: str, month: str, value: str, partitions: int | None = None) -> DataFrame:
    """Regular monthly series: valid ``yyyy-MM`` months only, one value per
    month (a month sent twice keeps its largest non-null value), and every
    gap between a series' first and last month made explicit with a null.
    ``t`` numbers the months of a series from 0.

    Rows are hash-partitioned by series into ``partitions`` partitions
    (default ``spark.sql.shuffle.partitions``).  The count is explicit so
    adaptive execution keeps it: later per-series steps can be compute-heavy
    even when the table is small in bytes.
    """
    valid = df.where(is_month_text(F.col(month))).select(
        F.col(key), month_start(F.col(month)).alias("month"), F.col(value).alias("__v"))
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    per_month = valid.repartition(n, key).groupBy(key, "month").agg(F.max("__v").alias("__v"))
    w = Window.partitionBy(key).orderBy("month")
    nxt = F.lead("month").over(w)
    first = F.min("month").over(Window.partitionBy(key))
    spans = per_month.select(key, F.col("month").alias("__m"), "__v", nxt.alias("__next"), first.alias("__first"))
    gap_end = F.coalesce(F.add_months(F.col("__next"), -1), F.col("__m"))
    months = F.sequence(F.col("__m"), gap_end, F.expr("INTERVAL 1 MONTH"))
    filled = spans.select(key, "__m", "__v", "__first", F.explode(months).alias("month"))
    return filled.select(
        key, "month",
        F.months_between("month", "__first").cast("int").alias("t"),
        F.when(F.col("month") == F.col("__m"), F.col("__v")).alias(value),
    )


def holdout_split(series: DataFrame, key: str, train_fraction: float = 0.8) -> DataFrame:
    """``segment`` train for the first ``floor(train_fraction * n)`` months of
    each series, test for the rest; adds ``n`` and ``n_train``."""
    n = F.max("t").over(Window.partitionBy(key)) + 1
    with_n = series.withColumn("n", n.cast("int"))
    n_train = F.floor(F.col("n") * F.lit(train_fraction)).cast("int")
    return with_n.withColumn("n_train", n_train).withColumn(
        "segment", F.when(F.col("t") < F.col("n_train"), F.lit("train")).otherwise(F.lit("test")))


def differences(series: DataFrame, key: str, value: str, period: int = 12) -> DataFrame:
    """First difference and its seasonal (lag ``period``) difference per series;
    null whenever a value used is null or before the series start."""
    w = Window.partitionBy(key).orderBy("t")
    d1 = F.col(value) - F.lag(value, 1).over(w)
    out = series.withColumn("diff1", d1)
    return out.withColumn("seasonal_diff", F.col("diff1") - F.lag("diff1", period).over(w))


def _forecast_steps(split: DataFrame, key: str, value: str, period: int) -> DataFrame:
    """One row per series and test month with the values that simple forecasts start from:
    the last training value ``y_last``, the one ``period`` months before it ``y_season``,
    and ``y_same``, that of the same month in the last ``period``; ``rounds`` full periods
    lie before the test month.  Series whose last ``period + 1`` training values are not
    all present give no rows."""
    tail = split.where((F.col("segment") == "train") & (F.col("t") >= F.col("n_train") - (period + 1)))
    per_series = tail.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("t", F.col(value).cast("double").alias("y")))).alias("__hist"),
        F.count(F.col(value)).alias("__present"),
        F.first("n").alias("n"), F.first("n_train").alias("n_train"),
        F.min("month").alias("__tail_start"),
    )
    ok = per_series.where((F.col("__present") == period + 1) & (F.size("__hist") == period + 1) & (F.col("n") > F.col("n_train")))
    steps = ok.withColumn("step", F.explode(F.sequence(F.lit(1), F.col("n") - F.col("n_train"))))
    y = F.transform("__hist", lambda e: e["y"])
    return steps.select(
        key, F.col("step").cast("int"), F.add_months("__tail_start", F.col("step") + period).alias("month"),
        F.element_at(y, period + 1).alias("y_last"), F.element_at(y, 1).alias("y_season"),
        F.element_at(y, ((F.col("step") - 1) % period).cast("int") + 2).alias("y_same"),
        F.floor((F.col("step") - 1) / period).alias("rounds"))


_SEASONAL_NAIVE = "y_last + rounds * (y_last - y_season) + y_same - y_season"


def seasonal_naive_forecast(split: DataFrame, key: str, value: str, period: int = 12) -> DataFrame:
    """Forecasts of the ARIMA (0,1,0)(0,1,0)[period] model without constant.

    With ``T`` the last training month, the model repeats the last
    ``period`` first differences, so step ``h`` is
    ``y(T) + q * (y(T) - y(T - period)) + y(T - period + 1 + r) - y(T - period)``
    with ``q, r = divmod(h - 1, period)`` -- the same numbers as iterating
    ``y(t-1) + y(t-period) - y(t-period-1)`` over earlier forecasts.  Series
    whose last ``period + 1`` training values are not all present give no rows.
    """
    steps = _forecast_steps(split, key, value, period)
    return steps.select(key, "step", "month", F.expr(_SEASONAL_NAIVE).cast("double").alias("forecast"))


METHODS = {"last_value": "y_last", "same_month": "y_same", "seasonal_naive": _SEASONAL_NAIVE}
"""Simple forecasts: the last value, that of the same month a year before, and the model
of ``seasonal_naive_forecast``."""


def score_forecasts(split: DataFrame, key: str, value: str, period: int = 12) -> DataFrame:
    """How far each of ``METHODS`` misses the test months of each series.

    One row per series and method: ``n_scored`` test months with a value, mean absolute and
    root mean squared error, and ``is_best`` for the lowest ``rmse`` (ties: the method named
    first).  All methods see the same months in one aggregation, so equal errors stay equal.
    """
    actual = split.where((F.col("segment") == "test") & F.col(value).isNotNull()).select(key, "month", F.col(value).alias("__actual"))
    both = _forecast_steps(split, key, value, period).join(actual, [key, "month"])
    miss = {m: F.expr(f"({formula}) - __actual") for m, formula in METHODS.items()}
    scores = both.groupBy(key).agg(F.count(F.lit(1)).cast("int").alias("n_scored"), F.array(*[
        F.struct(F.sqrt(F.avg(x * x)).alias("rmse"), F.lit(i).alias("place"), F.lit(m).alias("method"), F.avg(F.abs(x)).alias("mae"))
        for i, (m, x) in enumerate(miss.items())]).alias("scores"))
    each = scores.select(key, "n_scored", F.array_min("scores")["method"].alias("best"), F.inline("scores"))
    return each.select(key, "method", "n_scored", "mae", "rmse", (F.col("method") == F.col("best")).alias("is_best"))


def unusual_months(series: DataFrame, key: str, value: str, least: float = 0.001, times: float = 3.0) -> DataFrame:
    """Each month's value beside what trend and season let expect, for prepared series.

    The trend is the centred mean over a year, so the half years at both ends and months
    near a gap have none and are left out.  A calendar month's effect is its mean distance
    from the trend, less the mean of all twelve.  Series that lack two months with a trend
    for some calendar month are left out.  A month is unusual if it misses the expected
    value by more than ``least`` and by more than ``times`` the root mean square of its series.
    """
    year = Window.partitionBy(key).orderBy("t")
    wide, narrow = year.rowsBetween(-6, 6), year.rowsBetween(-5, 5)
    trend = F.when(F.count(value).over(wide) == 13, (F.sum(value).over(wide) + F.sum(value).over(narrow)) / 24)
    known = series.withColumn("trend", trend).where("trend is not null").withColumn("__season", F.month("month"))
    season, whole = Window.partitionBy(key, "__season"), Window.partitionBy(key)
    known = known.select("*", F.avg(F.col(value) - F.col("trend")).over(season).alias("__raw"), F.count("*").over(season).alias("__n"),
                         (F.row_number().over(season.orderBy("t")) == 1).alias("__first"))
    known = known.select("*", (F.sum(F.when(F.col("__first"), F.col("__raw"))).over(whole) / 12).alias("__level"),
                         F.count(F.when(F.col("__first") & (F.col("__n") > 1), 1)).over(whole).alias("__seasons")).where("__seasons = 12")
    known = known.withColumn("expected", F.col("trend") + F.col("__raw") - F.col("__level"))
    miss = F.abs(F.col(value) - F.col("expected"))
    usual = F.sqrt(F.avg(miss * miss).over(whole))
    return known.select(key, "month", value, "trend", "expected", ((miss > least) & (miss > times * usual)).alias("is_unusual"))
