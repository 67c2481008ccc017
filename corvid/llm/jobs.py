"""The operators applied to a folder of tables: one function ``(spark, base)`` per job.

``base`` holds one Parquet table per name (``documents``, ``labels``, ``benchmark``,
``embeddings``, ``pages``).  Every job reads its whole tables and returns its full result.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm import bpe, decontaminate, insults, languages, line_runs, passages, pseudonyms, quality, samples, similarity_join, token_alignment, url_rules, vector_search
from corvid.runtime import read_if_there, read_table, shared_dir


def encode_texts(spark: SparkSession, base: str) -> DataFrame:
    """Token count and digests of every document under the 50k byte-level vocabulary."""
    tokens = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return bpe.encode_documents(read_table(spark, base, "documents"), tokens, digests=True)


def _share(n: int, of: str = "doc_id") -> Column:
    """A stable number from 0 to n - 1 for each id, to hold rows out of training."""
    return F.crc32(F.col(of).cast("string")) % n


def detect_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, from profiles of three quarters of them."""
    docs = read_table(spark, base, "documents", ["doc_id", "text", "lang"])
    profiles = languages.fit_profiles(docs.where(_share(4) != 2))
    found = docs.select("doc_id", (_share(4) == 2).alias("held_out"), languages.language_of(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def find_benchmark_text(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document consists of passages of the benchmark."""
    match = decontaminate.benchmark_matches(F.col("text"), read_table(spark, base, "benchmark"))
    found = read_table(spark, base, "documents", ["doc_id", "text"]).select("doc_id", match.alias("match"))
    return found.select(
        "doc_id",
        "match.n_words",
        "match.n_hit",
        F.size("match.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("match.items"), ","), 256).alias("items_sha256"),
        decontaminate.contaminated(F.col("match")).alias("contaminated"),
    )


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest vectors, by integer inner product, of every fiftieth id."""
    usable = "embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    vectors = read_table(spark, base, "embeddings", ["vec_id", "embedding"]).where(usable)
    vectors = vectors.selectExpr("vec_id", "transform(embedding, x -> floor(256 * double(x))) as vector")
    return vector_search.top_k(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def _labelled(spark: SparkSession, base: str, label: str) -> tuple[list[str | None], list[int]]:
    """A sample of labelled documents outside the fifth that is held out."""
    docs, labels = read_table(spark, base, "documents", ["doc_id", "text"]), read_table(spark, base, "labels")
    return samples.labelled_sample(docs, labels.where(_share(5) != 0), label)


def score_quality(spark: SparkSession, base: str) -> DataFrame:
    """How likely every document is of good quality."""
    model = quality.fit(*_labelled(spark, base, "quality"))
    docs = read_table(spark, base, "documents", ["doc_id", "text"])
    found = docs.select("doc_id", (_share(5) == 0).alias("held_out"), quality.quality(F.col("text"), model).alias("score"))
    return found.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def score_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """How likely every document is toxic."""
    model = insults.fit(*_labelled(spark, base, "toxic"))
    docs = read_table(spark, base, "documents", ["doc_id", "text"])
    found = docs.select("doc_id", (_share(5) == 0).alias("held_out"), insults.toxicity(F.col("text"), model).alias("score"))
    return found.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def find_repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Passages of documents that an earlier document or place has already."""
    found = passages.repeated_passages(read_table(spark, base, "documents", ["doc_id", "text"]))
    return found.select(F.col("id").alias("doc_id"), "start", "stop", "n_words", F.col("first_id").alias("first_doc_id"))


def _stored_key(spark: SparkSession) -> str:
    """The random key that this cluster's shared folder keeps; made on first use."""
    path = f"{shared_dir(spark)}/pseudonym-key"
    if read_if_there(spark, path) is None:
        spark.createDataFrame([(secrets.token_hex(32),)], "key string").coalesce(1).write.parquet(path)
    return spark.read.parquet(path).first().key


def pseudonymise_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document with personal data replaced by pseudonyms.  The secret key is the
    session setting ``spark.corvid.pseudonym.key``, or else one that is made once and kept
    in the shared folder."""
    key = spark.conf.get("spark.corvid.pseudonym.key", "") or _stored_key(spark)
    docs = read_table(spark, base, "documents", ["doc_id", "text"])
    return docs.select("doc_id", pseudonyms.pseudonymise(F.col("text"), key).alias("found")).select("doc_id", "found.text", "found.n_replaced")


def find_repeated_line_runs(spark: SparkSession, base: str) -> DataFrame:
    """Runs of lines in documents that occur earlier in the corpus."""
    found = line_runs.repeated_runs(read_table(spark, base, "documents", ["doc_id", "text"]))
    return found.select(F.col("id").alias("doc_id"), "first_line", "n_lines", "start", "stop", "n_words")


def find_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The group of near-duplicate documents that every document belongs to."""
    return similarity_join.near_duplicates(read_table(spark, base, "documents", ["doc_id", "text"]))


PAGE_RULES = [
    url_rules.Rule("org/", "allow"),
    url_rules.Rule("example.org/es/", "block"),
    url_rules.Rule("example.org/en/1", "block"),
    url_rules.Rule("com/fr/", "allow"),
    url_rules.Rule("com/de/", "block"),
]
UNWANTED_HOSTS = ["*casino**", "*bets.**", "*adult**", "*pills**", "*spam**", "*.ads-**"]
"""Hosts named for gambling, adult content, drugs, spam or advertising."""

PAGE_VERDICTS_SQL = """
WITH a AS (SELECT page_id, CASE WHEN strpos(url, '://') > 0 THEN substr(url, strpos(url, '://') + 3) ELSE '' END AS rest FROM pages),
b AS (SELECT page_id, regexp_extract(rest, '^[^?#]*') AS rest FROM a),
c AS (SELECT page_id, translate(regexp_extract(rest, '^[^/]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
             substr(rest, length(regexp_extract(rest, '^[^/]*')) + 1) AS path FROM b),
d AS (SELECT *, CASE
        WHEN '.' || host LIKE '%.example.org' AND starts_with(path, '/en/1') THEN 'example.org/en/1'
        WHEN '.' || host LIKE '%.example.org' AND starts_with(path, '/es/') THEN 'example.org/es/'
        WHEN '.' || host LIKE '%.com' AND starts_with(path, '/fr/') THEN 'com/fr/'
        WHEN '.' || host LIKE '%.com' AND starts_with(path, '/de/') THEN 'com/de/'
        WHEN '.' || host LIKE '%.org' AND starts_with(path, '/') THEN 'org/' END AS rule FROM c)
SELECT page_id, host, path, rule, CASE
    WHEN rule IN ('org/', 'com/fr/') THEN 'allow'
    WHEN rule IS NOT NULL OR regexp_matches('.' || host, 'casino|bets[.]|adult|pills|spam|[.]ads-') THEN 'block'
    ELSE 'allow' END AS verdict
FROM d
"""


def judge_pages(spark: SparkSession, base: str) -> DataFrame:
    """Whether to use every web page, by the rules for its URL."""
    found = url_rules.judge(F.col("url"), PAGE_RULES, UNWANTED_HOSTS)
    return read_table(spark, base, "pages", ["page_id", "url"]).select("page_id", found.alias("found")).select("page_id", "found.host", "found.path", "found.rule", "found.verdict")


def compare_tokenizers(spark: SparkSession, base: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary correspond in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as first, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as second:
        return token_alignment.alignment_statistics(read_table(spark, base, "documents"), first.read(), second.read())
