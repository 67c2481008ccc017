"""Repeated runs of lines, found with a suffix array over line sequences.

Every document is a sequence of line ids, and the suffixes of all sequences are put in
order by prefix doubling: suffixes ranked by their first ``h`` lines are ranked by
``2h`` lines from the pair of ranks at a line and ``h`` lines further.  Each round is a
few joins over the lines that can still repeat; lines that occur once leave at once.

Neighbours in that order share their first lines.  An interval with a common prefix of
enough words is a repeated run: its first occurrence, by document id and line, stays
and the later ones are deleted.  Overlapping deletions join into the longest runs.
Ranks are needed only up to the depth at which a run has enough words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corvid.llm.arrays import slices
from corvid.llm.passages import cut_units, remove_spans
from corvid.runtime import checkpointed

MIN_WORDS = 30
LINE = ["id", "version", "line"]


def _lines(docs: DataFrame, id_column: str, text_column: str, min_words: int) -> DataFrame:
    """One row per line with words.  ``ahead`` and ``behind`` count the lines of the
    shortest run with ``min_words`` words that starts or ends here, 0 if there is none."""
    kind = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            row, number, starts, stops, hashes, n = cut_units(batch.column("text"), sentences=False)
            through, here = np.cumsum(n), np.arange(len(n))
            end = np.searchsorted(through, through - n + min_words)
            ahead = np.where(end < np.searchsorted(row, row, side="right"), end - here + 1, 0)
            begin = np.searchsorted(through - n, through - min_words, side="right") - 1
            behind = np.where(begin >= np.searchsorted(row, row), here - begin + 1, 0)
            owner = pa.array(row)
            numbers = [pa.array(x.astype(np.int32)) for x in (number, starts, stops, n, ahead, behind)]
            yield pa.RecordBatch.from_arrays([batch.column("id").take(owner), batch.column("version").take(owner), *numbers, pa.array(hashes)], [*LINE, "start", "stop", "n_words", "ahead", "behind", "rank"])

    rows = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("version"), F.col(text_column).alias("text")).where("id is not null and text is not null")
    return rows.mapInArrow(run, f"id {kind}, version long, line int, start int, stop int, n_words int, ahead int, behind int, rank long")


def _doubled(ranked: DataFrame, depth: int) -> DataFrame:
    """From ranks by ``depth`` lines, the ranks by twice as many, for lines whose run of
    that length occurs more than once."""
    further = F.max("rank").over(Window.partitionBy("id", "version").orderBy("line").rangeBetween(depth, depth))
    pairs = ranked.select(*LINE, "rank", further.alias("next")).where("next is not null")
    repeated = pairs.groupBy("rank", "next").count().where("count > 1")
    # Ids grow along the global order, so they rank the pairs.
    order = repeated.orderBy("rank", "next").select("rank", "next", F.monotonically_increasing_id().alias("both"))
    return checkpointed(pairs.join(order, ["rank", "next"]).select(*LINE, F.col("both").alias("rank")))


def repeated_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Runs of lines with at least ``min_words`` words that occur earlier: ``id``,
    ``version`` (a hash of the whole text), ``first_line`` and ``n_lines`` (among lines
    with words), ``start`` and ``stop`` in characters, and ``n_words``.

    Lines are compared by their lower-case words.  A run may repeat within its own text.
    Rows repeated under one id with the same text are one occurrence.  Null, empty and
    wordless texts have no runs.
    """
    lines = _lines(docs, id_column, text_column, min_words)
    often = lines.groupBy("rank").agg(F.min(F.struct(*LINE)).alias("first"), F.max(F.struct(*LINE)).alias("last")).where("first != last").select("rank")
    known = checkpointed(lines.join(often, "rank").dropDuplicates(LINE))
    # A run is named by its length and the ranks of its first and its last 2**level lines.
    level = F.floor(F.log2("n_lines")).cast("int")
    runs = known.where("ahead > 0").select("id", "version", "line", F.col("ahead").alias("n_lines")).union(known.where("behind > 0").select("id", "version", F.expr("line - behind + 1"), "behind")).distinct()
    runs = runs.withColumn("level", level).withColumn("tail", F.expr("line + n_lines - shiftleft(1, level)").cast("int"))
    ranked, ranks, depth = known.select(*LINE, "rank"), [], 1
    while True:
        ranks.append(ranked.withColumn("level", F.lit(len(ranks))))
        if 2 * depth > min_words:
            break
        ranked, depth = _doubled(ranked, depth), 2 * depth
    every = ranks[0]
    for more in ranks[1:]:
        every = every.union(more)
    named = runs.join(every, [*LINE, "level"]).withColumnRenamed("rank", "head_rank")
    named = named.join(every.withColumnRenamed("line", "tail"), ["id", "version", "tail", "level"])
    place = F.struct(*LINE)
    name = ["n_lines", "head_rank", "rank"]
    firsts = named.groupBy(*name).agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last").select(*name, "first")
    later = named.join(firsts, name).where(place != F.col("first"))
    copied = later.select("id", "version", F.explode(F.sequence("line", F.expr("line + n_lines - 1"))).alias("line")).distinct()
    text = Window.partitionBy("id", "version").orderBy("line")
    spans = known.join(copied, LINE).withColumn("run", F.col("line") - F.row_number().over(text))
    return spans.groupBy("id", "version", "run").agg(
        F.min("line").alias("first_line"), F.count("*").alias("n_lines"), F.min("start").alias("start"), F.max("stop").alias("stop"), F.sum("n_words").alias("n_words")
    ).drop("run")


def remove_repeated_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later copies of repeated runs cut from their texts, and ``removed``."""
    return remove_spans(docs, repeated_runs(docs, id_column, text_column, min_words), id_column, text_column)
