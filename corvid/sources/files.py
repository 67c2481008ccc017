"""CSV and text files in and out.

Readers never infer types unless asked, because inference costs a full extra
pass over the data; a declared ``schema`` skips it.  Writers keep values exactly
as they are (no trimming of outer white space, nulls as empty fields).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Keep outer white space on both read and write: codes like ' ABC' are data.
_CSV_EXACT = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def csv_scan_strings(spark: SparkSession, path: str, columns: Sequence[str] | None = None, header: bool = True,
                     one_line_rows: bool = False) -> DataFrame:
    """Read CSV with every column as a string.

    Quoted cells may hold line breaks; each file is then read by one task.  Files without
    such cells can be split over tasks: say so with ``one_line_rows``.

    With ``header`` the first line names the columns; otherwise ``columns``
    must name them in file order.
    """
    reader = spark.read.options(**_CSV_EXACT).option("header", str(header).lower()).option("multiLine", str(not one_line_rows).lower())
    if columns is not None:
        reader = reader.schema(StructType([StructField(c, StringType()) for c in columns]))
    return reader.csv(path)


def csv_scan_inferred(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read headered CSV with typed columns: declared by ``schema`` or inferred."""
    reader = spark.read.options(**_CSV_EXACT).option("header", "true")
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", "true").csv(path)


def text_scan(spark: SparkSession, path: str, min_partitions: int | None = None) -> DataFrame:
    """One row per line (column ``value``), header lines included."""
    df = spark.read.text(path)
    if min_partitions and df.rdd.getNumPartitions() < min_partitions:
        df = df.repartition(min_partitions)
    return df


def inline_table(spark: SparkSession, rows: Iterable, schema: StructType | str | Sequence[str]) -> DataFrame:
    """A small table from local values (tests, parameters, lookup tables)."""
    return spark.createDataFrame(list(rows), schema)


def sql_over_view(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Run SQL over DataFrames named in the query as ``{name}``."""
    return spark.sql(query, **tables)


def as_text_columns(df: DataFrame) -> DataFrame:
    """Every column cast to string, as a headered CSV file would present it."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def csv_sink_overwrite(df: DataFrame, path: str, header: bool = False) -> None:
    """Replace the folder at ``path`` with CSV part files."""
    df.write.mode("overwrite").options(**_CSV_EXACT).option("header", str(header).lower()).csv(path)


def csv_export_single(df: DataFrame, path: str, order: Sequence[Column | str], mode: str = "overwrite") -> None:
    """Write exactly one headered CSV file, rows in ``order``.

    Meant for small, bounded report tables: the final sort runs in one task.
    ``mode`` is explicit; overwrite replaces the previous export.
    """
    (
        df.repartition(1)
        .sortWithinPartitions(*order)
        .write.mode(mode)
        .options(**_CSV_EXACT)
        .option("header", "true")
        .csv(path)
    )


def text_sink(lines: DataFrame, path: str, order: Sequence[Column | str] | None = None) -> None:
    """Replace the folder at ``path`` with text files, one line per row.

    ``lines`` has one string column.  With ``order`` the rows are range
    partitioned and sorted, so part files read in name order list lines in
    that order.
    """
    out = lines.orderBy(*order) if order else lines
    out.write.mode("overwrite").text(path)
