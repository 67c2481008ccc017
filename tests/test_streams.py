"""Streams equal the same computation over the table; restarts resume; the
keyed merge is independent of batching."""

import datetime
import os
import shutil

import pytest
from pyspark.sql import functions as F

from corvid.plans import chat, streams
from corvid.streaming import streams as S
from tests.oracle import assert_matches_sql, rows_of


def test_word_count_stream_equals_batch(spark, odd):
    got = streams.chat_word_counts_stream(spark, odd)
    want = chat.word_counts(chat.chat_lines(spark, odd, ["value"]))
    assert sorted(rows_of(got)) == sorted(rows_of(want))





def test_sliding_counts_match_sql(spark, small):
    assert_matches_sql(streams.chat_sliding_word_counts(spark, small), streams.CHAT_SLIDING_WORD_COUNTS_SQL, small)


def test_arrival_stamp_one_value_per_batch(spark, small):
    got = streams.chat_arrival_stamp(spark, small)
    assert got.where("arrived_at IS NULL").count() == 0
    assert got.count() == chat.chat_lines(spark, small).count()
    assert got.select("arrived_at").distinct().count() == 1  # one file, one batch


def _write_batches(spark, src, folder, n_files):
    rows = src.withColumn("__b", F.pmod(F.xxhash64("landing_file"), F.lit(n_files)))
    for b in range(n_files):
        rows.where(F.col("__b") == b).drop("__b").coalesce(1).write.parquet(os.path.join(folder, f"part{b}"))
    return folder


def test_upsert_any_batching_equals_sql(spark, small, tmp_path):
    assert_matches_sql(streams.posts_latest_upsert(spark, small), streams.POSTS_LATEST_UPSERT_SQL, small)
    posts = spark.read.schema(streams.POSTS_SCHEMA).parquet(os.path.join(small, "posts.parquet"))
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    _write_batches(spark, posts, landing, 4)
    stream = S.file_stream(spark, landing, streams.POSTS_SCHEMA, "parquet", 1, recursiveFileLookup="true")
    table = str(tmp_path / "latest")
    got = streams.latest_posts_from_stream(spark, stream, table)
    assert_matches_sql(got, streams.POSTS_LATEST_UPSERT_SQL, small)
    # A rerun on the same folder and checkpoint resumes and changes nothing.
    again = streams.latest_posts_from_stream(spark, S.file_stream(
        spark, landing, streams.POSTS_SCHEMA, "parquet", 1, recursiveFileLookup="true"), table)
    assert sorted(rows_of(again)) == sorted(rows_of(got))


def test_ingest_matches_sql_and_rerun_adds_nothing(spark, odd, tmp_path):
    assert_matches_sql(streams.posts_landing_ingest(spark, odd), streams.POSTS_LANDING_INGEST_SQL, odd)
    landed = spark.read.schema(streams.POSTS_SCHEMA).parquet(os.path.join(odd, "posts.parquet"))
    clean, quarantine = str(tmp_path / "clean"), str(tmp_path / "quarantine")
    first = streams.ingest_landed_posts(landed, clean, quarantine).count()
    n_bad = spark.read.parquet(quarantine).count()
    assert streams.ingest_landed_posts(landed, clean, quarantine).count() == first
    assert spark.read.parquet(quarantine).count() == n_bad
    assert first + n_bad == landed.distinct().count()


def test_ingest_of_other_months_and_without_bad_rows(spark, small, tmp_path):
    landed = spark.read.schema(streams.POSTS_SCHEMA).parquet(os.path.join(small, "posts.parquet"))
    good = landed.join(streams.validate_posts(landed).where("reason is null").select("status_id", "ingested_at"), ["status_id", "ingested_at"], "left_semi").select(landed.columns)
    clean, quarantine = str(tmp_path / "clean"), str(tmp_path / "quarantine")
    load = lambda rows: streams.ingest_landed_posts(rows, clean, quarantine).count()
    assert load(good.limit(0)) == 0
    early, late = good.where("year(ingested_at) < 2024"), good.where("year(ingested_at) >= 2024")
    n, m = (x.select("status_id", "ingested_at").distinct().count() for x in (early, late))
    assert n and m and [load(early), load(late), load(early), load(good)] == [n, n + m, n + m, n + m]


def test_watermarked_windows_are_final_counts(spark, small, tmp_path):
    stream = streams._chat_stream(spark, small)
    windowed = S.sliding_word_counts(stream, "sent_at", watermark="10 minutes")
    S.run_to_table(windowed, str(tmp_path / "out"), str(tmp_path / "ck"), mode="append")
    emitted = spark.read.parquet(str(tmp_path / "out"))
    complete = streams.chat_sliding_word_counts(spark, small)

    def key(r):
        return (r["window_start"].replace(tzinfo=None).isoformat(), r["word"])

    full = {key(r): r["count"] for r in complete.collect()}
    got = {key(r): r["count"] for r in emitted.collect()}
    assert got and len(got) < len(full) + 1
    # Timestamps differ in type (zone-less vs session zone UTC), not in value.
    assert all(full.get(k) == v for k, v in got.items())


def test_stream_job_reads_a_folder_table_and_resumes(spark, tmp_path):
    from corvid.plans import streams as jobs

    base, state = str(tmp_path / "tables"), str(tmp_path / "state")
    lines = spark.createDataFrame([(1, None, "c", "s", "oak elm"), (2, None, "c", "s", "oak")], jobs.CHAT_SCHEMA)
    lines.repartition(2).write.parquet(f"{base}/chat_feed.parquet")
    count = lambda: {r["word"]: r["count"] for r in jobs.chat_word_counts_stream(spark, base, state).collect()}
    assert count() == {"oak": 2, "elm": 1}
    assert count() == {"oak": 2, "elm": 1}
    lines.limit(1).write.mode("append").parquet(f"{base}/chat_feed.parquet")
    assert sum(count().values()) in (4, 5)


def test_sliding_counts_add_up_over_batches_without_running_state(spark, tmp_path):
    base, state = str(tmp_path / "tables"), str(tmp_path / "state")
    at = datetime.datetime(2024, 1, 1, 0, 0, 7)
    want = {}
    for n, text in enumerate(["oak elm", "oak", "elm  oak"]):
        late = at - datetime.timedelta(hours=n)
        lines = spark.createDataFrame([(n, at, "c", "s", text), (n + 10, late, "c", "s", "fir")], streams.CHAT_SCHEMA)
        lines.coalesce(1).write.mode("append").parquet(f"{base}/chat_feed.parquet")
        for time, word in [*((at, w) for w in text.split(" ")), (late, "fir")]:
            for start in (time.replace(second=0), time.replace(second=5)):
                want[start, word] = want.get((start, word), 0) + 1
        for _ in range(2):  # the second run finds nothing new
            got = streams.chat_sliding_word_counts(spark, base, state)
            assert {(r.window_start, r.word): r["count"] for r in got.collect()} == want
    assert not list((tmp_path / "state").rglob("state/0"))  # windows are stored in the result alone


def test_merge_takes_a_new_stream_on_an_existing_table(spark, tmp_path):
    from corvid.streaming.upsert import committed_parts, merge_latest, read_current

    table = str(tmp_path / "table")
    held = []
    for key, at in (("a", 1), ("b", 1), ("a", 2), ("a", 2), ("a", 0)):
        merge_latest(spark.createDataFrame([(key, at, at * 10)], "k string, at long, v long"), table, "k", "at", ["v"], most_parts=2)
        held.append(len(committed_parts(spark, table)))
    assert held == [1, 2, 1, 2, 1]  # small parts, folded at intervals
    assert {r["k"]: (r["v"], r["delivered"]) for r in read_current(spark, table, "k", "at").collect()} == {"a": (20, [0, 1, 2]), "b": (10, [1])}


def test_a_replaced_table_gives_a_fresh_result(spark, tmp_path):
    from corvid.plans import streams as jobs

    def put(words, mode):
        lines = spark.createDataFrame([(1, None, "c", "s", words)], jobs.CHAT_SCHEMA)
        lines.write.mode(mode).parquet(f"{tmp_path}/chat_feed.parquet")
        return {r["word"]: r["count"] for r in jobs.chat_word_counts_stream(spark, str(tmp_path)).collect()}

    assert put("oak elm", "error") == {"oak": 1, "elm": 1}
    assert put("oak", "append") == {"oak": 2, "elm": 1}
    assert put("fir", "overwrite") == {"fir": 1}
