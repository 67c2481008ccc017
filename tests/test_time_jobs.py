"""Jobs that follow time: alerts, finished windows and conversations."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from corvid.operators.sessions import session_starts
from corvid.plans import chat, streams
from corvid.streaming import streams as S
from tests.oracle import assert_matches_sql, rows_of

START = dt.datetime(2024, 3, 31, 0, 0)


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("job,sql", [
    (streams.viral_post_alerts, streams.VIRAL_POST_ALERTS_SQL),
    (streams.chat_channel_sliding_counts, streams.CHAT_CHANNEL_SLIDING_COUNTS_SQL),
    (chat.chat_conversations, chat.CHAT_CONVERSATIONS_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_job_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_matches_sql(job(spark, base), sql, base)


def posts(spark, rows):
    full = [{"status_id": i, "page_id": 1, "num_reactions": n, "ingested_at": START + dt.timedelta(hours=h)} for i, n, h in rows]
    return spark.createDataFrame(full, "status_id string, page_id long, num_reactions string, ingested_at timestamp_ntz")


def test_alerts_go_on_after_a_restart(spark, tmp_path):
    base, state = str(tmp_path / "tables"), str(tmp_path / "state")
    first = [("a", "4000", 5), ("a", "3001.9", 1), ("b", "3000", 2), ("c", "n/a", 3), ("d", None, 4), ("e", "9000", 0)]
    posts(spark, first).repartition(3).write.parquet(f"{base}/posts.parquet")
    found = lambda slices: {r.status_id: r.reactions for r in streams.viral_post_alerts(spark, base, state=state, slices=slices).collect()}
    assert found(2) == {"a": 3001, "e": 9000}
    assert found(1) == {"a": 3001, "e": 9000}
    posts(spark, [("a", "8000", 6), ("b", "3001", 7), ("b", "7000", 8), ("b", "7000", 8)]).write.mode("append").parquet(f"{base}/posts.parquet")
    assert found(3) == {"a": 3001, "e": 9000, "b": 3001}
    alerts = streams.viral_post_alerts(spark, base, state=state)
    assert alerts.count() == 3 and alerts.columns == ["status_id", "page_id", "ingested_at", "reactions"]


def test_jobs_on_empty_tables(spark, tmp_path):
    posts(spark, []).write.parquet(f"{tmp_path}/posts.parquet")
    spark.createDataFrame([], streams.CHAT_SCHEMA).write.parquet(f"{tmp_path}/chat_feed.parquet")
    assert streams.viral_post_alerts(spark, str(tmp_path)).count() == 0
    assert streams.chat_channel_sliding_counts(spark, str(tmp_path)).count() == 0
    assert chat.chat_conversations(spark, str(tmp_path)).count() == 0


def test_windows_do_not_depend_on_where_rows_are_stored(spark, small, tmp_path):
    lines = chat.chat_lines(spark, small)
    lines.repartition(5, F.xxhash64("line_id")).write.parquet(f"{tmp_path}/chat_feed.parquet")
    want = sorted(rows_of(streams.chat_channel_sliding_counts(spark, small, slices=1)))
    state = str(tmp_path / "state")
    assert sorted(rows_of(streams.chat_channel_sliding_counts(spark, str(tmp_path), state, slices=4))) == want
    assert sorted(rows_of(streams.chat_channel_sliding_counts(spark, str(tmp_path), state))) == want


def test_times_keep_their_hour_in_zones_that_change_clocks(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    times = [START + dt.timedelta(minutes=30 * i, microseconds=i) for i in range(8)] + [dt.datetime(1969, 12, 31, 23, 59, 59, 5)]
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")  # 02:00 to 03:00 does not exist on this day
        rows = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
        assert [r.t for r in rows.select(S.as_local(S.as_instant("t")).alias("t")).collect()] == times
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_sessions_across_hours(spark):
    minutes = {"a": [0, 4, 8, 13, 57, 61, 65, 69, 74, 200, 200, 204], "b": [58, 63], "c": [59, 63, 181, 185]}
    rows = [(k, START + dt.timedelta(minutes=m)) for k, v in minutes.items() for m in v]
    want = {}
    for k, v in minutes.items():
        start = before = None
        for m in v:
            start = m if before is None or m - before >= 5 else start
            want[k, m], before = start, m
    found = session_starts(spark.createDataFrame(rows, "k string, t timestamp_ntz").repartition(3), "k", "t", "5 minutes", "s").collect()
    assert len(found) == len(rows)
    assert {(r.k, (r.t - START).seconds // 60): (r.s - START).seconds // 60 for r in found} == want
