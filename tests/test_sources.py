"""File sources and sinks: exact round trips through fresh folders."""

import glob

from pyspark.sql import functions as F

from corvid.sources import files as S

# Made-up cells with outer spaces, quotes, commas, tabs and a null.
ROWS = [("a", " padded ", "1,204"), ("b", 'say "hi"', "12.0"), ("c", "tab\there", None), ("d", "two\nlines", "1")]
SCHEMA = "k string, text string, n string"


def test_headerless_csv_round_trip(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    out = str(tmp_path / "csv")
    S.csv_sink_overwrite(df, out)
    S.csv_sink_overwrite(df, out)  # replaces, never appends
    back = S.csv_scan_strings(spark, out, columns=["k", "text", "n"], header=False)
    assert sorted(back.collect()) == sorted(df.collect())


def test_single_export_is_one_sorted_headered_file(spark, tmp_path):
    df = spark.range(100).select((F.col("id") % 7).alias("g"), F.col("id"))
    out = str(tmp_path / "export")
    S.csv_export_single(df, out, [F.col("id").desc()])
    files = glob.glob(out + "/*.csv")
    assert len(files) == 1
    lines = open(files[0]).read().splitlines()
    assert lines[0] == "g,id" and [int(x.split(",")[1]) for x in lines[1:]] == list(range(99, -1, -1))
    typed = S.csv_scan_inferred(spark, out, schema="g long, id long")
    assert typed.count() == 100 and dict(typed.dtypes)["id"] == "bigint"
    guessed = S.csv_scan_inferred(spark, out)
    assert guessed.dtypes == [("g", "int"), ("id", "int")] and sorted(guessed.collect()) == sorted(typed.collect())


def test_text_sink_orders_lines_and_text_scan_reads_them(spark, tmp_path):
    lines = spark.createDataFrame([(w,) for w in ["pear", "apple", "fig"]], "value string")
    out = str(tmp_path / "text")
    S.text_sink(lines, out, order=["value"])
    back = S.text_scan(spark, out, min_partitions=2)
    assert sorted(r["value"] for r in back.collect()) == ["apple", "fig", "pear"]
    parts = sorted(glob.glob(out + "/part-*"))
    in_file_order = [line for p in parts for line in open(p).read().splitlines()]
    assert in_file_order == ["apple", "fig", "pear"]


def test_sql_over_named_frames(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    out = S.sql_over_view(spark, "SELECT count(*) AS n FROM {t} WHERE n IS NOT NULL", t=df)
    assert out.first()["n"] == 3
