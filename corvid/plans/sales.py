"""Monthly sales jobs: parsing, per-series aggregates, year pairs, prepared
series, holdout splits, differences and forecasts."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.functions.parse import is_month_text, month_start
from corvid.operators import timeseries as TS
from corvid.operators.keyed import record_min_max
from corvid.operators.relational import join_with_suffixes
from corvid.runtime import read_table

KEY = "series_id"


def monthly_sales(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "monthly_sales", ["series_id", "month", "sales"])


def sales_month_parse(spark: SparkSession, base: str) -> DataFrame:
    """Every row with its month text as a first-of-month date (null if malformed)."""
    return monthly_sales(spark, base).select("series_id", "month", month_start("month").alias("month_start"), "sales")


_VALID_MONTH_SQL = "regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])')"

SALES_MONTH_PARSE_SQL = f"""
SELECT series_id, month, CASE WHEN {_VALID_MONTH_SQL} THEN CAST(month || '-01' AS DATE) END AS month_start, sales
FROM monthly_sales
"""


def series_sum_count(spark: SparkSession, base: str) -> DataFrame:
    """Per series, in one pass: total of non-null sales (0 if none), values and rows."""
    return monthly_sales(spark, base).groupBy("series_id").agg(
        F.coalesce(F.sum("sales"), F.lit(0)).cast("bigint").alias("total_sales"),
        F.count("sales").alias("n_values"), F.count(F.lit(1)).alias("n_rows"))


SERIES_SUM_COUNT_SQL = """
SELECT series_id, CAST(coalesce(sum(sales), 0) AS BIGINT) AS total_sales, count(sales) AS n_values, count(*) AS n_rows
FROM monthly_sales GROUP BY series_id
"""


def series_last_value(spark: SparkSession, base: str) -> DataFrame:
    """Latest valid month with a value per series, and its largest value."""
    rows = monthly_sales(spark, base).where(is_month_text(F.col("month")) & F.col("sales").isNotNull())
    latest = rows.groupBy("series_id").agg(F.max(F.struct("month", "sales")).alias("r"))
    return latest.select("series_id", F.col("r.month").alias("month"), F.col("r.sales").alias("sales"))


SERIES_LAST_VALUE_SQL = f"""
SELECT series_id, max(month) AS month, arg_max(sales, (month, sales)) AS sales
FROM monthly_sales WHERE {_VALID_MONTH_SQL} AND sales IS NOT NULL GROUP BY series_id
"""


def series_record_extremes(spark: SparkSession, base: str) -> DataFrame:
    """Smallest and largest (series_id, sales) record over non-null sales."""
    rows = monthly_sales(spark, base).where(F.col("sales").isNotNull())
    return record_min_max(rows, "series_id", "sales")


SERIES_RECORD_EXTREMES_SQL = """
SELECT arg_min(series_id, (series_id, sales)) AS min_series_id, arg_min(sales, (series_id, sales)) AS min_sales,
       arg_max(series_id, (series_id, sales)) AS max_series_id, arg_max(sales, (series_id, sales)) AS max_sales
FROM monthly_sales WHERE sales IS NOT NULL
"""


def _year_side(df: DataFrame, year: str, name: str) -> DataFrame:
    exact = F.coalesce(F.col("month").rlike(r"^[0-9]{4}-[0-9]{2}$"), F.lit(False))
    return df.where(exact & F.col("month").startswith(year + "-")).select("series_id", F.col("sales").alias(name))


def _year_pairs(spark: SparkSession, base: str, how: str) -> DataFrame:
    rows = monthly_sales(spark, base)
    left, right = _year_side(rows, "2023", "sales_2023"), _year_side(rows, "2024", "sales_2024")
    return join_with_suffixes(left, right, ["series_id"], how).select("series_id", "sales_2023", "sales_2024")


def sales_year_pairs_inner(spark: SparkSession, base: str) -> DataFrame:
    """Every 2023 value of a series paired with every 2024 value of it."""
    return _year_pairs(spark, base, "inner")


def sales_year_pairs_left(spark: SparkSession, base: str) -> DataFrame:
    """As the inner pairs, keeping 2023 values whose series has no 2024 row."""
    return _year_pairs(spark, base, "left")


def sales_year_pairs_right(spark: SparkSession, base: str) -> DataFrame:
    """As the inner pairs, keeping 2024 values whose series has no 2023 row."""
    return _year_pairs(spark, base, "right")


def _pairs_sql(how: str) -> str:
    side = "regexp_full_match(month, '[0-9]{4}-[0-9]{2}') AND month LIKE '{y}-%'"
    key = "coalesce(a.series_id, b.series_id)" if how == "RIGHT" else "a.series_id"
    return f"""
WITH a AS (SELECT series_id, sales FROM monthly_sales WHERE {side.replace('{y}', '2023')}),
b AS (SELECT series_id, sales FROM monthly_sales WHERE {side.replace('{y}', '2024')})
SELECT {key} AS series_id, a.sales AS sales_2023, b.sales AS sales_2024 FROM a {how} JOIN b ON a.series_id = b.series_id
"""


SALES_YEAR_PAIRS_INNER_SQL = _pairs_sql("INNER")
SALES_YEAR_PAIRS_LEFT_SQL = _pairs_sql("LEFT")
SALES_YEAR_PAIRS_RIGHT_SQL = _pairs_sql("RIGHT")


def prepared_series(spark: SparkSession, base: str) -> DataFrame:
    return TS.series_prepare(monthly_sales(spark, base), KEY, "month", "sales")


def sales_series_prepare(spark: SparkSession, base: str) -> DataFrame:
    """Regular monthly series: one value per month, gaps as explicit nulls."""
    return prepared_series(spark, base).select(KEY, "month", "t", "sales")


_PREPARED_SQL = f"""
WITH v AS (SELECT series_id, CAST(month || '-01' AS DATE) AS month, max(sales) AS sales FROM monthly_sales
           WHERE {_VALID_MONTH_SQL} GROUP BY 1, 2),
b AS (SELECT series_id, min(month) AS lo, max(month) AS hi FROM v GROUP BY 1),
cal AS (SELECT series_id, lo, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM b),
prep AS (SELECT cal.series_id, cal.month,
                CAST(date_diff('month', cal.lo, cal.month) AS INTEGER) AS t, v.sales
         FROM cal LEFT JOIN v ON v.series_id = cal.series_id AND v.month = cal.month),
split AS (SELECT *, max(t) OVER (PARTITION BY series_id) + 1 AS n,
                 CAST(floor(0.8 * (max(t) OVER (PARTITION BY series_id) + 1)) AS INTEGER) AS n_train FROM prep)
"""

SALES_SERIES_PREPARE_SQL = _PREPARED_SQL + "SELECT series_id, month, t, sales FROM prep"


def sales_holdout_split(spark: SparkSession, base: str) -> DataFrame:
    """First 80% of each prepared series' months for training, the rest for testing."""
    split = TS.holdout_split(prepared_series(spark, base), KEY)
    return split.select(KEY, "month", "sales", "segment")


SALES_HOLDOUT_SPLIT_SQL = _PREPARED_SQL + """
SELECT series_id, month, sales, CASE WHEN t < n_train THEN 'train' ELSE 'test' END AS segment FROM split
"""


def sales_differences(spark: SparkSession, base: str) -> DataFrame:
    """First and seasonal (lag 12) differences of each prepared series."""
    return TS.differences(prepared_series(spark, base), KEY, "sales").select(
        KEY, "month", "sales", "diff1", "seasonal_diff")


SALES_DIFFERENCES_SQL = _PREPARED_SQL + """,
d AS (SELECT *, sales - lag(sales, 1) OVER (PARTITION BY series_id ORDER BY t) AS diff1 FROM prep)
SELECT series_id, month, sales, diff1, diff1 - lag(diff1, 12) OVER (PARTITION BY series_id ORDER BY t) AS seasonal_diff
FROM d
"""


def sales_seasonal_naive_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Test-month forecasts of the (0,1,0)(0,1,0)[12] model without constant."""
    split = TS.holdout_split(prepared_series(spark, base), KEY)
    return TS.seasonal_naive_forecast(split, KEY, "sales")


SALES_SEASONAL_NAIVE_FORECAST_SQL = _PREPARED_SQL + """,
tail AS (SELECT series_id, n, n_train, min(month) AS tail_start,
                list(CAST(sales AS DOUBLE) ORDER BY t) AS y, count(sales) AS present
         FROM split WHERE t < n_train AND t >= n_train - 13 GROUP BY series_id, n, n_train),
steps AS (SELECT *, unnest(range(1, n - n_train + 1)) AS step FROM tail WHERE present = 13 AND n > n_train)
SELECT series_id, CAST(step AS INTEGER) AS step, CAST(tail_start + to_months(CAST(step + 12 AS INTEGER)) AS DATE) AS month,
       y[13] + floor((step - 1) / 12) * (y[13] - y[1]) + y[((step - 1) % 12) + 2] - y[1] AS forecast
FROM steps
"""


def sales_forecast_choice(spark: SparkSession, base: str) -> DataFrame:
    """Three simple forecasts of each series scored on its test months, and the best named."""
    return TS.score_forecasts(TS.holdout_split(prepared_series(spark, base), KEY), KEY, "sales")


SALES_FORECAST_CHOICE_SQL = _PREPARED_SQL + """,
tail AS (SELECT series_id, n_train, list(CAST(sales AS DOUBLE) ORDER BY t) AS y, count(sales) AS present
         FROM split WHERE t < n_train AND t >= n_train - 13 GROUP BY series_id, n_train),
h AS (SELECT series_id, y, sales, t - n_train AS h FROM split JOIN tail USING (series_id, n_train)
      WHERE present = 13 AND t >= n_train AND sales IS NOT NULL),
e AS (SELECT series_id, 1 AS i, 'last_value' AS method, y[13] - sales AS e FROM h
      UNION ALL SELECT series_id, 2, 'same_month', y[h % 12 + 2] - sales FROM h
      UNION ALL SELECT series_id, 3, 'seasonal_naive', y[13] + (h // 12) * (y[13] - y[1]) + y[h % 12 + 2] - y[1] - sales FROM h),
s AS (SELECT series_id, i, method, CAST(count(*) AS INTEGER) AS n_scored, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse FROM e GROUP BY ALL)
SELECT series_id, method, n_scored, mae, rmse, row_number() OVER (PARTITION BY series_id ORDER BY rmse, i) = 1 AS is_best FROM s
"""


def sales_unusual_months(spark: SparkSession, base: str) -> DataFrame:
    """Months in which a series sold far more or less than its trend and season let expect."""
    return TS.unusual_months(prepared_series(spark, base), KEY, "sales")


SALES_UNUSUAL_MONTHS_SQL = _PREPARED_SQL + """,
tr AS (SELECT a.series_id, a.month, a.sales, sum(b.sales * CASE WHEN abs(a.t - b.t) = 6 THEN 0.5 ELSE 1 END) / 12.0 AS trend
       FROM prep a JOIN prep b ON a.series_id IS NOT DISTINCT FROM b.series_id AND b.t BETWEEN a.t - 6 AND a.t + 6
       GROUP BY ALL HAVING count(b.sales) = 13),
raw AS (SELECT series_id, month(month) AS m, avg(sales - trend) AS e, count(*) AS n FROM tr GROUP BY 1, 2),
lvl AS (SELECT series_id, avg(e) AS level FROM raw GROUP BY 1 HAVING count(*) = 12 AND min(n) > 1),
x AS (SELECT tr.*, trend + e - level AS expected FROM tr
      JOIN raw ON raw.series_id IS NOT DISTINCT FROM tr.series_id AND m = month(month)
      JOIN lvl ON lvl.series_id IS NOT DISTINCT FROM tr.series_id)
SELECT series_id, month, sales, trend, expected, abs(sales - expected) > 0.001
       AND abs(sales - expected) > 3 * sqrt(avg((sales - expected) ** 2) OVER (PARTITION BY series_id)) AS is_unusual
FROM x
"""


def forecast_overlay_table(spark: SparkSession, base: str) -> DataFrame:
    """Train, test and seasonal-naive forecast values on one time axis."""
    split = TS.holdout_split(prepared_series(spark, base), KEY)
    actual = split.select(KEY, "month", "segment", F.col("sales").cast("double").alias("value"))
    fc = TS.seasonal_naive_forecast(split, KEY, "sales").select(
        KEY, "month", F.lit("forecast").alias("segment"), F.col("forecast").alias("value"))
    return actual.unionByName(fc)


FORECAST_OVERLAY_TABLE_SQL = _PREPARED_SQL + """,
tail AS (SELECT series_id, n, n_train, min(month) AS tail_start,
                list(CAST(sales AS DOUBLE) ORDER BY t) AS y, count(sales) AS present
         FROM split WHERE t < n_train AND t >= n_train - 13 GROUP BY series_id, n, n_train),
steps AS (SELECT *, unnest(range(1, n - n_train + 1)) AS step FROM tail WHERE present = 13 AND n > n_train)
SELECT series_id, month, CASE WHEN t < n_train THEN 'train' ELSE 'test' END AS segment, CAST(sales AS DOUBLE) AS value
FROM split
UNION ALL
SELECT series_id, CAST(tail_start + to_months(CAST(step + 12 AS INTEGER)) AS DATE) AS month, 'forecast' AS segment,
       y[13] + floor((step - 1) / 12) * (y[13] - y[1]) + y[((step - 1) % 12) + 2] - y[1] AS value
FROM steps
"""


# ------------------------------------------------------- per-series models
#
# One pandas call per series: the prepared table is already hash-partitioned
# by series_id, so the grouped map adds no shuffle, and a series is bounded by
# its month range.

ADF_SCHEMA = ("series_id string, n int, lags int, statistic double, p_value double, "
              "should_diff boolean, status string")


def _adf_group(pdf):
    import pandas as pd

    from corvid.operators.adf import adf_test

    pdf = pdf.sort_values("t")
    values = pdf["sales"].dropna().to_numpy(dtype=float)
    r = adf_test(values)
    return pd.DataFrame([{"series_id": pdf["series_id"].iloc[0], **r}])


def sales_adf_test(spark: SparkSession, base: str) -> DataFrame:
    """Augmented Dickey-Fuller test (constant and trend) per prepared series."""
    prepared = prepared_series(spark, base).select(KEY, "t", "sales")
    return prepared.groupBy(KEY).applyInPandas(_adf_group, ADF_SCHEMA)
