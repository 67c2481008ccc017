"""Social post jobs over the landed ``posts`` table.

Post counts land as raw CSV text.  Every job states how it reads them:
``number_text`` (digits with an optional fraction, else null),
``whole_number_text`` (the same, fraction dropped) or filled with zero.
A post may arrive several times; rows sharing ``status_id`` and
``ingested_at`` are identical copies.
"""

from __future__ import annotations

from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.window import Window

from corvid.functions.parse import number_text, published_time, whole_number_text
from corvid.functions.split import hash_split_label
from corvid.functions.text import delimited_field
from corvid.operators.relational import top_k
from corvid.runtime import read_table, state_path
from corvid.sources.files import as_text_columns, csv_scan_strings, csv_sink_overwrite

COUNT_COLUMNS = [
    "num_reactions", "num_comments", "num_shares", "num_likes", "num_loves",
    "num_wows", "num_hahas", "num_sads", "num_angrys",
]
POST_TYPES = ["photo", "video", "status", "link", "event"]
POST_COLUMNS = ["status_id", "page_id", "status_type", "status_published", *COUNT_COLUMNS, "landing_file", "ingested_at"]


def posts(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, base, "posts", columns or POST_COLUMNS)


def filled_counts(df: DataFrame) -> DataFrame:
    """The nine count cells as doubles, unreadable text and nulls as 0."""
    return df.withColumns({c: F.coalesce(number_text(c), F.lit(0.0)) for c in COUNT_COLUMNS})


def _num_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), '[0-9]+(\\.[0-9]+)?') THEN CAST(trim({c}) AS DOUBLE) END"


def _whole_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), '[0-9]+(\\.[0-9]+)?') THEN CAST(regexp_extract(trim({c}), '^[0-9]+') AS BIGINT) END"


# ----------------------------------------------------------------- indexing

def status_type_index(spark: SparkSession, base: str) -> DataFrame:
    """Post types ranked by frequency from 0, ties to the first in code-point
    order.  The ranking window only sees one row per distinct type."""
    counts = posts(spark, base, ["status_type"]).where(F.col("status_type").isNotNull()) \
        .groupBy("status_type").agg(F.count(F.lit(1)).alias("n"))
    rank = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("status_type").asc())) - 1
    return counts.select("status_type", "n", rank.cast("int").alias("type_index"))


STATUS_TYPE_INDEX_SQL = """
SELECT status_type, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, status_type) - 1 AS INTEGER) AS type_index
FROM posts WHERE status_type IS NOT NULL GROUP BY status_type
"""


def status_type_one_hot(spark: SparkSession, base: str) -> DataFrame:
    """Indicator vector per type from its frequency index; the last index is all zeros."""
    index = status_type_index(spark, base).withColumn("type_index_d", F.col("type_index").cast("double"))
    encoder = OneHotEncoder(inputCols=["type_index_d"], outputCols=["vec"], dropLast=True)
    encoded = encoder.fit(index).transform(index)
    return encoded.select("status_type", "type_index", vector_to_array("vec").alias("one_hot"))


STATUS_TYPE_ONE_HOT_SQL = """
WITH idx AS (
  SELECT status_type, CAST(row_number() OVER (ORDER BY count(*) DESC, status_type) - 1 AS INTEGER) AS type_index
  FROM posts WHERE status_type IS NOT NULL GROUP BY status_type),
k AS (SELECT count(*) AS k FROM idx)
SELECT status_type, type_index,
       CASE WHEN k.k <= 1 THEN CAST([] AS DOUBLE[])
            ELSE list_transform(range(0, k.k - 1), lambda i: CASE WHEN i = type_index THEN 1.0 ELSE 0.0 END::DOUBLE) END AS one_hot
FROM idx, k
"""


# ------------------------------------------------------------------ scaling

def post_feature_scaling(spark: SparkSession, base: str) -> DataFrame:
    """The nine filled counts per row divided by each count's sample standard
    deviation over all rows (no centring; a constant count scales to 0)."""
    rows = filled_counts(posts(spark, base, ["status_id", "ingested_at", *COUNT_COLUMNS]))
    assembled = VectorAssembler(inputCols=COUNT_COLUMNS, outputCol="features").transform(rows)
    scaler = StandardScaler(inputCol="features", outputCol="scaled_vec", withMean=False, withStd=True).fit(assembled)
    return scaler.transform(assembled).select("status_id", "ingested_at", vector_to_array("scaled_vec").alias("scaled"))


def _scaling_sql() -> str:
    nums = ", ".join(f"coalesce({_num_sql(c)}, 0.0) AS {c}" for c in COUNT_COLUMNS)
    sds = ", ".join(f"stddev_samp({c}) AS sd_{c}" for c in COUNT_COLUMNS)
    vec = ", ".join(f"CASE WHEN coalesce(sd_{c}, 0) = 0 THEN 0.0 ELSE {c} / sd_{c} END" for c in COUNT_COLUMNS)
    return f"""
WITH f AS (SELECT status_id, ingested_at, {nums} FROM posts),
s AS (SELECT {sds} FROM f)
SELECT status_id, ingested_at, [{vec}] AS scaled FROM f, s
"""


POST_FEATURE_SCALING_SQL = _scaling_sql()


def post_counts_cast_filled(spark: SparkSession, base: str) -> DataFrame:
    """Every row with its nine counts as doubles, unreadable and null as 0."""
    rows = posts(spark, base, ["status_id", "status_type", "ingested_at", *COUNT_COLUMNS])
    return filled_counts(rows)


POST_COUNTS_CAST_FILLED_SQL = "SELECT status_id, status_type, ingested_at, " + ", ".join(
    f"coalesce({_num_sql(c)}, 0.0) AS {c}" for c in COUNT_COLUMNS) + " FROM posts"


# ------------------------------------------------------------------ summary

def post_engagement_summary(spark: SparkSession, base: str) -> DataFrame:
    """Whole-table figures in one aggregation pass: published rows, distinct
    types, first and last publication by (ingested_at, status_id), and
    extremes, totals and mean of the numeric reaction count."""
    rows = posts(spark, base, ["status_id", "status_type", "status_published", "num_reactions", "ingested_at"])
    reactions = number_text("num_reactions")
    order = F.struct("ingested_at", "status_id")
    return rows.select("status_type", "status_published", reactions.alias("reactions"), order.alias("o")).agg(
        F.count("status_published").alias("published_count"),
        F.count_distinct("status_type").alias("type_count"),
        F.min_by("status_published", "o").alias("first_published"),
        F.max_by("status_published", "o").alias("last_published"),
        F.min("reactions").alias("min_reactions"),
        F.max("reactions").alias("max_reactions"),
        F.sum("reactions").alias("sum_reactions"),
        F.sum_distinct("reactions").alias("sum_distinct_reactions"),
        F.avg("reactions").alias("avg_reactions"),
    )


POST_ENGAGEMENT_SUMMARY_SQL = f"""
WITH p AS (SELECT *, {_num_sql('num_reactions')} AS reactions FROM posts)
SELECT count(status_published) AS published_count, count(DISTINCT status_type) AS type_count,
       arg_min_null(status_published, (ingested_at, status_id)) AS first_published,
       arg_max_null(status_published, (ingested_at, status_id)) AS last_published,
       min(reactions) AS min_reactions, max(reactions) AS max_reactions, sum(reactions) AS sum_reactions,
       sum(DISTINCT reactions) AS sum_distinct_reactions, avg(reactions) AS avg_reactions
FROM p
"""


# -------------------------------------------------------------- latest rows

def latest_deliveries(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per status_id, ``columns`` of its row with the greatest ingested_at."""
    latest = F.max_by(F.struct(*columns), "ingested_at")
    return df.groupBy("status_id").agg(latest.alias("r"), F.max("ingested_at").alias("ingested_at")) \
        .select("status_id", *[F.col(f"r.{c}").alias(c) for c in columns], "ingested_at")


def top_reacted_posts(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` posts with the most reactions in their latest delivery."""
    latest = latest_deliveries(posts(spark, base, ["status_id", "page_id", "num_reactions", "ingested_at"]),
                               ["page_id", "num_reactions"])
    scored = latest.select("status_id", "page_id", whole_number_text("num_reactions").alias("reactions")) \
        .where(F.col("reactions").isNotNull())
    ranked = top_k(scored, k, [F.col("reactions").desc(), F.col("status_id").asc()])
    return ranked.select(F.col("rank").cast("int"), "status_id", "page_id", "reactions")


TOP_REACTED_POSTS_SQL = f"""
WITH latest AS (
  SELECT status_id, arg_max(page_id, ingested_at) AS page_id, arg_max_null(num_reactions, ingested_at) AS num_reactions
  FROM posts GROUP BY status_id),
scored AS (SELECT status_id, page_id, {_whole_sql('num_reactions')} AS reactions FROM latest)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY reactions DESC, status_id) AS INTEGER) AS rank, status_id, page_id, reactions
  FROM scored WHERE reactions IS NOT NULL) t
WHERE rank <= 10
"""


def popular_posts_report(spark: SparkSession, base: str, threshold: int = 3000, path: str | None = None) -> DataFrame:
    """Save the whole post table as headerless text CSV (replacing the folder),
    read it back with every column as text, and list rows whose reaction
    count exceeds ``threshold``."""
    out = path or state_path(spark, "posts-csv", base)
    csv_sink_overwrite(as_text_columns(posts(spark, base)), out, header=False)
    text = csv_scan_strings(spark, out, columns=POST_COLUMNS, header=False)
    reactions = whole_number_text("num_reactions")
    return text.select("status_id", reactions.alias("reactions")).where(F.col("reactions") > F.lit(threshold))


POPULAR_POSTS_REPORT_SQL = f"""
SELECT status_id, reactions FROM (SELECT status_id, {_whole_sql('num_reactions')} AS reactions FROM posts) p
WHERE reactions > 3000
"""


def post_growth_join(spark: SparkSession, base: str) -> DataFrame:
    """First and latest delivery of every post delivered at least twice.

    This is the inner match of the first-delivery side with the
    latest-delivery side on status_id, computed as one aggregation so the
    table is shuffled once and no join is needed.
    """
    rows = posts(spark, base, ["status_id", "num_reactions", "num_comments", "ingested_at"])
    rec = F.struct("ingested_at", whole_number_text("num_reactions").alias("reactions"),
                   whole_number_text("num_comments").alias("comments"))
    per_post = rows.groupBy("status_id").agg(
        F.min_by(rec, "ingested_at").alias("first"), F.max_by(rec, "ingested_at").alias("last"),
        F.count_distinct("ingested_at").alias("deliveries"))
    return per_post.where(F.col("deliveries") >= 2).select(
        "status_id",
        F.col("first.ingested_at").alias("first_ingested_at"), F.col("last.ingested_at").alias("last_ingested_at"),
        F.col("first.reactions").alias("first_reactions"), F.col("last.reactions").alias("last_reactions"),
        F.col("first.comments").alias("first_comments"), F.col("last.comments").alias("last_comments"),
    )


POST_GROWTH_JOIN_SQL = f"""
WITH r AS (SELECT status_id, ingested_at, {_whole_sql('num_reactions')} AS reactions,
                  {_whole_sql('num_comments')} AS comments FROM posts),
f AS (SELECT status_id, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
      FROM r GROUP BY status_id HAVING count(DISTINCT ingested_at) >= 2),
a AS (SELECT DISTINCT status_id, ingested_at, reactions, comments FROM r)
SELECT f.status_id, f.first_ingested_at, f.last_ingested_at, a1.reactions AS first_reactions,
       a2.reactions AS last_reactions, a1.comments AS first_comments, a2.comments AS last_comments
FROM f JOIN a a1 ON a1.status_id = f.status_id AND a1.ingested_at = f.first_ingested_at
       JOIN a a2 ON a2.status_id = f.status_id AND a2.ingested_at = f.last_ingested_at
"""


def post_holdout_split(spark: SparkSession, base: str, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Train/test label per distinct status_id from a seeded hash of the id,
    so every delivery of a post lands on the same side on any cluster."""
    ids = posts(spark, base, ["status_id"]).distinct()
    return ids.select("status_id", hash_split_label(test_fraction, seed, "status_id").alias("split"))


POST_HOLDOUT_SPLIT_SQL = """
SELECT DISTINCT status_id,
       CASE WHEN CAST(('0x' || substr(md5('42:' || status_id), 1, 8)) AS BIGINT) / 4294967296.0 < 0.2
            THEN 'test' ELSE 'train' END AS split
FROM posts
"""


def post_lines(df: DataFrame) -> DataFrame:
    """Each post rendered as one comma-joined text line, null as empty, no quoting."""
    cols = ["status_id", "status_type", "status_published", *COUNT_COLUMNS]
    return df.select(F.concat_ws(",", *[F.coalesce(F.col(c), F.lit("")) for c in cols]).alias("line"))


def link_post_lines(spark: SparkSession, base: str, value: str = "link") -> DataFrame:
    """Post lines whose second comma-separated field equals ``value``."""
    lines = post_lines(posts(spark, base, ["status_id", "status_type", "status_published", *COUNT_COLUMNS]))
    return lines.where(delimited_field("line", 1, ",") == F.lit(value))


LINK_POST_LINES_SQL = """
WITH l AS (SELECT concat_ws(',', coalesce(status_id, ''), coalesce(status_type, ''), coalesce(status_published, ''),
   coalesce(num_reactions, ''), coalesce(num_comments, ''), coalesce(num_shares, ''), coalesce(num_likes, ''),
   coalesce(num_loves, ''), coalesce(num_wows, ''), coalesce(num_hahas, ''), coalesce(num_sads, ''),
   coalesce(num_angrys, '')) AS line FROM posts)
SELECT line FROM l WHERE len(string_split(line, ',')) >= 2 AND string_split(line, ',')[2] = 'link'
"""


def page_post_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per page and publishing month: posts, and total reactions and comments
    from each post's latest delivery.

    Posts are reduced to their latest delivery first (keyed by status_id,
    which spreads evenly), so the busiest page only meets the second,
    algebraic aggregation, which is combined map-side.  Posts without a
    readable publishing time fall in a null month.
    """
    from corvid.functions.parse import published_time

    latest = latest_deliveries(posts(spark, base, ["status_id", "page_id", "status_published", "num_reactions",
                                                   "num_comments", "ingested_at"]),
                               ["page_id", "status_published", "num_reactions", "num_comments"])
    month = F.trunc(published_time("status_published").cast("date"), "month")
    return latest.groupBy("page_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.coalesce(F.sum(whole_number_text("num_reactions")), F.lit(0)).cast("bigint").alias("reactions"),
        F.coalesce(F.sum(whole_number_text("num_comments")), F.lit(0)).cast("bigint").alias("comments"))


PAGE_POST_ACTIVITY_SQL = f"""
WITH latest AS (
  SELECT status_id, arg_max(page_id, ingested_at) AS page_id, arg_max_null(status_published, ingested_at) AS sp,
         arg_max_null(num_reactions, ingested_at) AS num_reactions, arg_max_null(num_comments, ingested_at) AS num_comments
  FROM posts GROUP BY status_id)
SELECT page_id,
       CAST(date_trunc('month', CASE WHEN regexp_full_match(sp, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}')
                                     THEN try_strptime(sp, '%m/%d/%Y %H:%M') END) AS DATE) AS month,
       count(*) AS posts, CAST(coalesce(sum({_whole_sql('num_reactions')}), 0) AS BIGINT) AS reactions,
       CAST(coalesce(sum({_whole_sql('num_comments')}), 0) AS BIGINT) AS comments
FROM latest GROUP BY 1, 2
"""


CURRENT_POSTS = "current_posts"

POST_HOURS_QUERY = f"""
SELECT weekday(published_at) + 1 AS weekday, hour(published_at) AS hour, count(*) AS posts, percentile(reactions, 0.5) AS median_reactions
FROM {CURRENT_POSTS}
WHERE published_at IS NOT NULL
GROUP BY ALL
"""


def name_current_posts(spark: SparkSession, base: str) -> None:
    """Offer the latest delivery of every post to SQL in this session, as the table
    ``current_posts`` with ``status_id``, ``page_id``, ``published_at`` (local time, null
    if unreadable), ``reactions`` (null if unreadable) and ``ingested_at``."""
    columns = ["page_id", "status_published", "num_reactions"]
    latest = latest_deliveries(posts(spark, base, ["status_id", *columns, "ingested_at"]), columns)
    latest.select("status_id", "page_id", published_time("status_published").alias("published_at"),
                  number_text("num_reactions").alias("reactions"), "ingested_at").createOrReplaceTempView(CURRENT_POSTS)


def post_hour_report(spark: SparkSession, base: str, query: str = POST_HOURS_QUERY) -> DataFrame:
    """Posts and their exact median reactions per weekday (1 is Monday) and hour of
    publishing, or any other report that ``query`` asks of ``current_posts``."""
    name_current_posts(spark, base)
    return spark.sql(query)


POST_HOUR_REPORT_SQL = f"""
WITH latest AS (SELECT status_id, arg_max_null(status_published, ingested_at) AS p, arg_max_null(num_reactions, ingested_at) AS num_reactions
                FROM posts GROUP BY status_id),
t AS (SELECT try_strptime(p, '%m/%d/%Y %H:%M') AS published, {_num_sql("num_reactions")} AS reactions FROM latest
      WHERE regexp_full_match(p, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}'))
SELECT CAST(isodow(published) AS INTEGER) AS weekday, CAST(hour(published) AS INTEGER) AS hour, count(*) AS posts, median(reactions) AS median_reactions
FROM t WHERE published IS NOT NULL GROUP BY 1, 2
"""
