"""Streaming and incremental jobs over the chat feed and landed posts.

Stream results are published after every micro-batch to a Parquet folder
under the session's shared folder and returned as a table once all available
input has been processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from corvid.functions.parse import COUNT_PATTERN, published_time, whole_number_text
from corvid.plans.posts import COUNT_COLUMNS, POST_TYPES
from corvid.runtime import read_if_there, read_table, stream_state_path, work_path
from corvid.streaming import streams as S
from corvid.streaming.replay import in_time_order
from corvid.streaming.upsert import read_current, upsert_stream

CHAT_SCHEMA = StructType([
    StructField("line_id", LongType()), StructField("sent_at", TimestampNTZType()),
    StructField("channel", StringType()), StructField("sender", StringType()), StructField("value", StringType()),
])

POSTS_SCHEMA = StructType(
    [StructField("status_id", StringType()), StructField("page_id", LongType()),
     StructField("status_type", StringType()), StructField("status_published", StringType())]
    + [StructField(c, StringType()) for c in COUNT_COLUMNS]
    + [StructField("landing_file", StringType()), StructField("ingested_at", TimestampNTZType())]
)


def _stream_path(base: str, table: str) -> str:
    """A pattern that matches the table whether it is one file or a folder of files."""
    return f"{base.rstrip('/')}/{table}.parque[t]"


FILES_PER_BATCH = 1000
"""Every batch publishes the whole result or table anew, so a batch takes many files."""


def _chat_stream(spark: SparkSession, base: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    return S.file_stream(spark, _stream_path(base, "chat_feed"), CHAT_SCHEMA, "parquet", files_per_batch)


def _run(spark: SparkSession, result: DataFrame, root: str, mode: str = "complete") -> DataFrame:
    """Run a stream with its checkpoint and result under ``root``; a later run with the
    same ``root`` resumes and reads only new files."""
    S.run_to_table(result, f"{root}/result", f"{root}/checkpoint", mode)
    return spark.read.parquet(f"{root}/result").drop("batch")


def chat_word_counts_stream(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Running count of every word over the chat feed read as a stream."""
    root = state or stream_state_path(spark, "chat-word-counts", base, "chat_feed")
    return S.run_to_totals(_chat_stream(spark, base), S.word_counts, f"{root}/totals", f"{root}/totals-checkpoint")


def chat_sliding_word_counts(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Word counts in 10-second event-time windows sliding every 5 seconds."""
    root = state or stream_state_path(spark, "chat-sliding-counts", base, "chat_feed")
    return S.run_to_totals(_chat_stream(spark, base), lambda lines: S.sliding_word_counts(lines, "sent_at"), f"{root}/totals", f"{root}/totals-checkpoint")


def chat_arrival_stamp(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Every chat line with the processing time of the micro-batch that read it."""
    stamped = S.arrival_stamp(_chat_stream(spark, base).select("line_id", "sent_at", "value"))
    return _run(spark, stamped, state or stream_state_path(spark, "chat-arrival", base, "chat_feed"), mode="append")


def chat_channel_sliding_counts(spark: SparkSession, base: str, state: str | None = None, slices: int = 3) -> DataFrame:
    """Lines and words per channel in 10-second windows sliding every 5 seconds.

    The feed is replayed in time order, so no line comes too late.  Each window is given
    out once, when the feed is 10 minutes past its end; later ones are left out.  A call
    with the ``state`` folder of an earlier one goes on from there.
    """
    root = state or work_path(spark, "channel-counts")
    lines = read_table(spark, base, "chat_feed", ["channel", "sent_at", "value"])
    for stream in in_time_order(lines, "sent_at", f"{root}/landing", slices):
        S.run_to_table(S.finished_window_counts(stream, "channel", "sent_at", "value"), f"{root}/result", f"{root}/checkpoint", "append")
    return spark.read.parquet(f"{root}/result").drop("batch")


CHAT_CHANNEL_SLIDING_COUNTS_SQL = """
WITH l AS (SELECT channel, CAST(to_timestamp(floor(epoch(sent_at) / 5) * 5) AS TIMESTAMP) AS s,
                  CASE WHEN value IS NULL THEN 0 ELSE len(string_split(value, ' ')) END AS words FROM chat_feed),
w AS (SELECT channel, s AS window_start, words FROM l UNION ALL SELECT channel, s - INTERVAL 5 SECOND, words FROM l)
SELECT channel, window_start, window_start + INTERVAL 10 SECOND AS window_end, count(*) AS lines, CAST(sum(words) AS BIGINT) AS words
FROM w GROUP BY channel, window_start
HAVING window_start + INTERVAL 10 SECOND <= (SELECT max(sent_at) FROM chat_feed) - INTERVAL 10 MINUTE
"""


# ------------------------------------------------------------ landed posts

def viral_post_alerts(spark: SparkSession, base: str, threshold: int = 3000, state: str | None = None, slices: int = 3) -> DataFrame:
    """One alert per post: its first delivery with more than ``threshold`` reactions.

    Deliveries are replayed in the order of their arrival.  Posts that have raised an alert
    are remembered; a call with the ``state`` folder of an earlier one goes on from there
    and returns the alerts of both.
    """
    root = state or work_path(spark, "viral-posts")
    posts = read_table(spark, base, "posts", ["status_id", "page_id", "ingested_at", "num_reactions"])
    for stream in in_time_order(posts, "ingested_at", f"{root}/landing", slices):
        viral = stream.withColumn("reactions", whole_number_text("num_reactions")).drop("num_reactions").where(F.col("reactions") > threshold)
        S.run_to_table(S.first_of_each_key(viral, "status_id", "ingested_at"), f"{root}/result", f"{root}/checkpoint", "append")
    return spark.read.parquet(f"{root}/result").drop("batch")



def validate_posts(landed: DataFrame) -> DataFrame:
    """Typed posts plus ``reason``: null for a good row, else the failed
    checks (publishing time, post type, count cells) joined by ';'."""
    type_clean = F.lower(F.trim("status_type"))
    published = published_time("status_published")
    bad_counts = [F.col(c).isNotNull() & ~F.trim(F.col(c)).rlike(COUNT_PATTERN) for c in COUNT_COLUMNS]
    any_bad_count = bad_counts[0]
    for b in bad_counts[1:]:
        any_bad_count = any_bad_count | b
    reason = F.concat_ws(";",
                         F.when(published.isNull(), F.lit("status_published")),
                         F.when(~F.coalesce(type_clean.isin(POST_TYPES), F.lit(False)), F.lit("status_type")),
                         F.when(any_bad_count, F.lit("counts")))
    return landed.select(
        "*", type_clean.alias("__type"), published.alias("published_at"),
        *[whole_number_text(c).alias(f"__{c}") for c in COUNT_COLUMNS],
        F.when(reason != "", reason).alias("reason"))


CLEAN_COLUMNS = ["status_id", "page_id", "status_type", "published_at", *COUNT_COLUMNS, "landing_file", "ingested_at"]


def clean_rows(checked: DataFrame) -> DataFrame:
    good = checked.where(F.col("reason").isNull())
    return good.select("status_id", "page_id", F.col("__type").alias("status_type"), "published_at",
                       *[F.col(f"__{c}").alias(c) for c in COUNT_COLUMNS], "landing_file", "ingested_at")


def _store_by_month(rows: DataFrame, path: str) -> None:
    """Append rows to a table with a folder for each month of arrival, in files of even size."""
    rows.hint("rebalance", "arrived_in").write.mode("append").partitionBy("arrived_in").parquet(path)


def _of_the_same_months(history: DataFrame, arrivals: DataFrame) -> DataFrame:
    """The stored rows that ``arrivals`` may repeat; folders of other months are not read."""
    first, last = arrivals.agg(F.min("arrived_in"), F.max("arrived_in")).first()
    return history.where(F.col("arrived_in").isNull() | F.col("arrived_in").between(F.lit(first).cast("date"), F.lit(last).cast("date")))


def ingest_landed_posts(landed: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Validate landed rows, append new good rows to the clean table and new
    bad rows (with their reason) to the quarantine table, and return the
    clean table.  Rows already stored -- same ``(status_id, ingested_at)``
    for clean rows, same content for quarantined rows -- are not added again,
    so rerunning on the same files adds nothing.

    The validated rows are persisted once (memory, spilling to disk) so the
    two writes share one scan and one validation pass.
    """
    from pyspark import StorageLevel

    spark = landed.sparkSession
    checked = validate_posts(landed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        month = F.trunc("ingested_at", "month").alias("arrived_in")
        good = clean_rows(checked).dropDuplicates(["status_id", "ingested_at"]).select("*", month)
        bad = checked.where(F.col("reason").isNotNull()).select(*landed.columns, "reason", month).distinct()
        existing, seen = read_if_there(spark, clean_path, good.schema), read_if_there(spark, quarantine_path, bad.schema)
        if existing is not None:
            stored = _of_the_same_months(existing, checked.select(month)).select("status_id", "ingested_at")
            good = good.join(stored, ["status_id", "ingested_at"], "left_anti")
        if seen is not None:
            bad = bad.exceptAll(_of_the_same_months(seen, checked.select(month)).select(bad.columns))
        _store_by_month(good, clean_path)
        _store_by_month(bad, quarantine_path)
    finally:
        checked.unpersist()
    return spark.read.schema(good.schema).parquet(clean_path).drop("arrived_in")


def posts_landing_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Load the landed post file (declared schema) into the clean posts table,
    quarantining rows that fail validation."""
    landed = spark.read.schema(POSTS_SCHEMA).parquet(f"{base.rstrip('/')}/posts.parquet")
    root = stream_state_path(spark, "posts-ingest", base, "posts")
    return ingest_landed_posts(landed, f"{root}/clean", f"{root}/quarantine")


def _ingest_sql_where(good: bool) -> str:
    counts = " AND ".join(
        f"({c} IS NULL OR regexp_full_match(trim({c}), '[0-9]+(\\.[0-9]+)?'))" for c in COUNT_COLUMNS)
    pub = ("regexp_full_match(status_published, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}') "
           "AND try_strptime(status_published, '%m/%d/%Y %H:%M') IS NOT NULL")
    typ = "lower(trim(status_type)) IN ('photo', 'video', 'status', 'link', 'event')"
    cond = f"({pub}) AND ({typ}) AND ({counts})"
    return cond if good else f"NOT coalesce({cond}, false)"


def _whole(c: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({c}), '[0-9]+(\\.[0-9]+)?') "
            f"THEN CAST(regexp_extract(trim({c}), '^[0-9]+') AS BIGINT) END AS {c}")


VIRAL_POST_ALERTS_SQL = f"""
SELECT status_id, any_value(page_id) AS page_id, min(ingested_at) AS ingested_at, arg_min(reactions, ingested_at) AS reactions
FROM (SELECT status_id, page_id, ingested_at, {_whole("num_reactions").replace("AS num_reactions", "AS reactions")} FROM posts) p
WHERE reactions > 3000 GROUP BY status_id
"""


POSTS_LANDING_INGEST_SQL = f"""
SELECT DISTINCT status_id, page_id, lower(trim(status_type)) AS status_type,
       try_strptime(status_published, '%m/%d/%Y %H:%M') AS published_at,
       {", ".join(_whole(c) for c in COUNT_COLUMNS)}, landing_file, ingested_at
FROM posts WHERE {_ingest_sql_where(True)}
"""


def posts_latest_upsert(spark: SparkSession, base: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Merge good landed rows, batch by batch, into a table keyed by
    status_id holding each post's newest delivery and its delivery count."""
    landed = S.file_stream(spark, _stream_path(base, "posts"), POSTS_SCHEMA, "parquet", files_per_batch)
    return latest_posts_from_stream(spark, landed, stream_state_path(spark, "posts-latest", base, "posts"))


UPSERT_COLUMNS = ["page_id", "status_type", "published_at", *COUNT_COLUMNS]


def latest_posts_from_stream(spark: SparkSession, landed: DataFrame, table: str | None = None) -> DataFrame:
    """Run the keyed merge over a stream of landed rows and return the table."""
    good = clean_rows(validate_posts(landed))
    root = table or work_path(spark, "posts-latest")
    upsert_stream(good, f"{root}/table", f"{root}/checkpoint", "status_id", "ingested_at", UPSERT_COLUMNS)
    current = read_current(spark, f"{root}/table", "status_id", "ingested_at")
    return current.select("status_id", *UPSERT_COLUMNS, "ingested_at",
                          F.size("delivered").cast("bigint").alias("deliveries"))


POSTS_LATEST_UPSERT_SQL = f"""
WITH g AS (SELECT DISTINCT status_id, page_id, lower(trim(status_type)) AS status_type,
                  try_strptime(status_published, '%m/%d/%Y %H:%M') AS published_at,
                  {", ".join(_whole(c) for c in COUNT_COLUMNS)}, ingested_at
           FROM posts WHERE {_ingest_sql_where(True)}),
r AS (SELECT *, row_number() OVER (PARTITION BY status_id ORDER BY ingested_at DESC) AS rn,
             count(*) OVER (PARTITION BY status_id) AS deliveries FROM g)
SELECT status_id, page_id, status_type, published_at, {", ".join(COUNT_COLUMNS)}, ingested_at, deliveries
FROM r WHERE rn = 1
"""


# Landed post files: headered CSV, one file per arrival (named by the
# landing file), every field quoted with doubled quotes inside, nulls written
# as \N so that an empty text stays distinct from a missing one.
LANDED_NULL = "\\N"


def landed_posts_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Landed post CSV files as a stream with a declared schema,
    ``files_per_batch`` files per micro-batch, oldest file first."""
    return S.file_stream(spark, landing_dir, POSTS_SCHEMA, "csv", files_per_batch, header="true",
                         multiLine="true", escape='"', ignoreLeadingWhiteSpace="false",
                         ignoreTrailingWhiteSpace="false", nullValue=LANDED_NULL, emptyValue="")


def post_daily_counts_from_landing(spark: SparkSession, landing_dir: str, files_per_batch: int = 1,
                                   output: str | None = None) -> DataFrame:
    """Running post count per publishing date over landed files, the complete
    table republished after every micro-batch; returns the final table."""
    counts = S.daily_counts(landed_posts_stream(spark, landing_dir, files_per_batch))
    root = output or work_path(spark, "post-daily-counts")
    S.run_to_table(counts, f"{root}/result", f"{root}/checkpoint", "complete")
    return spark.read.parquet(f"{root}/result")


POST_DAILY_COUNTS_SQL = """
SELECT CASE WHEN status_published IS NULL THEN NULL
            WHEN strpos(status_published, ' ') = 0 THEN status_published
            ELSE substr(status_published, 1, strpos(status_published, ' ') - 1) END AS date,
       count(*) AS count
FROM posts GROUP BY 1
"""


CHAT_WORD_COUNTS_STREAM_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(value, ' ')) AS word FROM chat_feed WHERE value IS NOT NULL) w
GROUP BY word
"""

CHAT_SLIDING_WORD_COUNTS_SQL = """
WITH w AS (SELECT sent_at, unnest(string_split(value, ' ')) AS word FROM chat_feed WHERE value IS NOT NULL),
s AS (SELECT word, to_timestamp(floor(epoch(sent_at) / 5) * 5) AS s0 FROM w)
SELECT ws AS window_start, ws + INTERVAL 10 SECOND AS window_end, word, count(*) AS count FROM (
  SELECT word, CAST(s0 AS TIMESTAMP) AS ws FROM s UNION ALL SELECT word, CAST(s0 AS TIMESTAMP) - INTERVAL 5 SECOND FROM s)
GROUP BY 1, 2, 3
"""
