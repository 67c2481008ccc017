"""From raw documents to token ids in five stages.

Each stage takes the documents that the one before it kept.  Its result is written as
Parquet in the shared working folder and read again, so a lost executor costs at most
one stage, and every stage can be inspected.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm import bpe, decontaminate, languages, line_runs, similarity_join
from corvid.runtime import read_table, work_path

LEAST_LANGUAGE_SCORE = 0.2


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that resemble no language of the corpus."""
    found = languages.language_of(F.col("text"), languages.fit_profiles(docs))
    judged = docs.select(F.struct(*docs.columns).alias("doc"), found.alias("found"))
    return judged.where(F.col("found.lang") != languages.UNKNOWN).where(F.col("found.score") >= LEAST_LANGUAGE_SCORE).select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete runs of lines that occur earlier; documents with nothing left go."""
    cut = line_runs.remove_repeated_runs(docs)
    kept = cut.where(F.col("removed").isNull() | F.col("text").rlike(r"\S"))
    return kept.withColumn("n_chars", F.when(F.col("removed").isNull(), F.col("n_chars")).otherwise(F.length("text"))).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.  Repeated
    rows of one document become one; rows without an id stay."""
    first = similarity_join.near_duplicates(docs).where("component_id = doc_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").withColumn("version", F.xxhash64("text")).dropDuplicates(["doc_id", "version"])
    return kept.select(docs.columns).union(docs.where("doc_id is null"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark passages."""
    match = decontaminate.benchmark_matches(F.col("text"), read_table(spark, sf_dir, "benchmark"))
    judged = docs.select(F.struct(*docs.columns).alias("doc"), match.alias("match"))
    return judged.where(~decontaminate.contaminated(F.col("match"))).select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document under the vocabulary in ``TOKENIZER_DIR``."""
    return bpe.encode_documents(docs, bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("languages", keep_known_languages),
    ("repeated_lines", drop_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_text", drop_benchmark_text),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
