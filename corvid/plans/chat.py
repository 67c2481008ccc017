"""Chat-feed batch jobs: tokens, word counts, rankings, distinct counts, export.

Words are the pieces of a line split at every single space (U+0020): repeated
or outer spaces give empty words, tabs stay inside words, case and Unicode are
kept.  Word counting is an algebraic aggregate, so very frequent words are
combined on the map side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.functions.text import pair_line, space_pieces, word_count
from corvid.operators.relational import explode_tokens, map_to_pairs, ordered_position, take_first, top_k
from corvid.operators.sessions import session_starts
from corvid.runtime import read_table, state_path
from corvid.sources.files import text_sink


def chat_lines(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, base, "chat_feed", columns or ["line_id", "sent_at", "channel", "sender", "value"])


def word_counts(lines: DataFrame, text_col: str = "value", drop_empty: bool = False) -> DataFrame:
    """Occurrences per word over all lines (repeated lines count every time)."""
    words = lines.select(F.explode(space_pieces(text_col)).alias("word"))
    if drop_empty:
        words = words.where(F.col("word") != "")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def chat_token_pairs(spark: SparkSession, base: str) -> DataFrame:
    """One row per word occurrence with its line, position and the count one."""
    tokens = explode_tokens(chat_lines(spark, base, ["line_id", "value"]), "value", keep=["line_id"])
    return map_to_pairs(tokens).select("line_id", F.col("position").cast("int"), "token", F.col("one").cast("int"))


CHAT_TOKEN_PAIRS_SQL = """
SELECT line_id, CAST(i - 1 AS INTEGER) AS position, parts[i] AS token, 1 AS one
FROM (SELECT line_id, string_split(value, ' ') AS parts FROM chat_feed WHERE value IS NOT NULL) s,
     LATERAL (SELECT unnest(range(1, len(parts) + 1)) AS i) r
"""


def sender_token_totals(spark: SparkSession, base: str) -> DataFrame:
    """Lines and words per sender; a per-key sum starting from zero."""
    lines = chat_lines(spark, base, ["sender", "value"])
    return lines.groupBy("sender").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(word_count("value")), F.lit(0)).cast("bigint").alias("words"),
    )


SENDER_TOKEN_TOTALS_SQL = """
SELECT sender, count(*) AS lines,
       CAST(coalesce(sum(CASE WHEN value IS NULL THEN 0 ELSE len(string_split(value, ' ')) END), 0) AS BIGINT) AS words
FROM chat_feed GROUP BY sender
"""


def word_counts_sorted(spark: SparkSession, base: str) -> DataFrame:
    """Word counts with each word's 1-based place in ascending code-point order."""
    counts = word_counts(chat_lines(spark, base, ["value"]))
    return ordered_position(counts, [F.col("word").asc()], "position").select(
        "word", "count", F.col("position").cast("bigint"))


WORD_COUNTS_SORTED_SQL = """
SELECT word, count(*) AS count, row_number() OVER (ORDER BY word) AS position
FROM (SELECT unnest(string_split(value, ' ')) AS word FROM chat_feed WHERE value IS NOT NULL) w
GROUP BY word
"""


def word_records_desc(spark: SparkSession, base: str) -> DataFrame:
    """(word, count) records ranked descending by word, then by count."""
    counts = word_counts(chat_lines(spark, base, ["value"]))
    ranked = ordered_position(counts, [F.col("word").desc(), F.col("count").desc()], "rank")
    return ranked.select(F.col("rank").cast("bigint"), "word", "count")


WORD_RECORDS_DESC_SQL = """
SELECT row_number() OVER (ORDER BY word DESC, count(*) DESC) AS rank, word, count(*) AS count
FROM (SELECT unnest(string_split(value, ' ')) AS word FROM chat_feed WHERE value IS NOT NULL) w
GROUP BY word
"""


def top_words(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent non-empty words, ties by word."""
    counts = word_counts(chat_lines(spark, base, ["value"]), drop_empty=True)
    ranked = top_k(counts, k, [F.col("count").desc(), F.col("word").asc()])
    return ranked.select(F.col("rank").cast("int"), "word", "count")


TOP_WORDS_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, word) AS INTEGER) AS rank, word, count(*) AS count
  FROM (SELECT unnest(string_split(value, ' ')) AS word FROM chat_feed WHERE value IS NOT NULL) w
  WHERE word <> ''
  GROUP BY word) t
WHERE rank <= 100
"""


def first_chat_lines(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """The ``n`` lines with the smallest line_id, as stored."""
    return take_first(chat_lines(spark, base, ["line_id", "sent_at", "value"]), n, [F.col("line_id")])


FIRST_CHAT_LINES_SQL = "SELECT line_id, sent_at, value FROM chat_feed ORDER BY line_id LIMIT 5"


def chat_distinct_texts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct non-null line texts (compared exactly) and total lines."""
    lines = chat_lines(spark, base, ["value"])
    return lines.agg(F.count_distinct("value").alias("distinct_texts"), F.count(F.lit(1)).alias("total_lines"))


CHAT_DISTINCT_TEXTS_SQL = "SELECT count(DISTINCT value) AS distinct_texts, count(*) AS total_lines FROM chat_feed"


def chat_distinct_words_approx(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-empty words.

    Sketches merge by register-wise maximum, so the estimate does not depend
    on partitioning, and no per-word shuffle is needed at all.
    """
    words = chat_lines(spark, base, ["value"]).select(F.explode(space_pieces("value")).alias("word"))
    return words.where(F.col("word") != "").agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"))


def chat_word_count_text_export(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Write ``('word', count)`` lines ordered by word as a text folder
    (replacing it) and return the lines read back."""
    counts = word_counts(chat_lines(spark, base, ["value"]))
    lines = counts.select(F.col("word"), pair_line("word", "count").alias("line"))
    out = path or state_path(spark, "word-count-lines", base)
    text_sink(lines.orderBy("word").select("line"), out)
    return spark.read.text(out).withColumnRenamed("value", "line")


CHAT_WORD_COUNT_TEXT_EXPORT_SQL = r"""
SELECT '(''' || replace(replace(replace(replace(replace(word, '\', '\\'), '''', '\'''), chr(9), '\t'), chr(10), '\n'), chr(13), '\r')
       || ''', ' || CAST(count(*) AS VARCHAR) || ')' AS line
FROM (SELECT unnest(string_split(value, ' ')) AS word FROM chat_feed WHERE value IS NOT NULL) w
GROUP BY word
"""


def chat_conversations(spark: SparkSession, base: str, gap: str = "5 minutes") -> DataFrame:
    """Conversations of every channel, which ``gap`` without a line separates: first and
    last time, number of lines and of different senders."""
    lines = session_starts(chat_lines(spark, base, ["channel", "sent_at", "sender"]), "channel", "sent_at", gap, "started_at")
    return lines.groupBy("channel", "started_at").agg(
        F.max("sent_at").alias("ended_at"), F.count(F.lit(1)).alias("lines"), F.count_distinct("sender").alias("senders"))


CHAT_CONVERSATIONS_SQL = """
WITH g AS (SELECT *, sent_at - lag(sent_at) OVER (PARTITION BY channel ORDER BY sent_at) < INTERVAL 5 MINUTE AS goes_on FROM chat_feed),
n AS (SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER (PARTITION BY channel ORDER BY sent_at) AS number FROM g)
SELECT channel, min(sent_at) AS started_at, max(sent_at) AS ended_at, count(*) AS lines, count(DISTINCT sender) AS senders
FROM n GROUP BY channel, number
"""
