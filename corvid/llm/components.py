"""Connected components of a link table, by alternating star contractions.

Each round connects every vertex's larger neighbours, then its smaller ones, to the
smallest vertex it knows.  Only minima per vertex are aggregated, so a vertex with very
many links costs no more than its rows, and nothing is collected.

Links are far fewer than documents, so a table of them is dealt over as many partitions as
its rows need.  One that fits a single task then takes no shuffle at all, where each round
would otherwise leave several files for every partition of the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.runtime import checkpointed

LINKS_A_TASK = 50_000
SMALL = 500_000
"""Links up to which the minima of their vertices, at most twice as many rows, are broadcast."""


def in_few_partitions(written: DataFrame, task_rows: int = LINKS_A_TASK) -> DataFrame:
    """A table that is written already, with about ``task_rows`` rows in a partition."""
    return written.coalesce(1 + written.count() // task_rows)


def components(links: DataFrame, task_rows: int = LINKS_A_TASK, small: int = SMALL) -> DataFrame:
    """``node`` and ``root``, the smallest vertex it is connected with, for every linked
    vertex that is not a root itself.  ``links`` has two columns ``a`` and ``b``."""
    edges = checkpointed(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b"))
    seen = None
    while True:
        state = edges.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        few = edges.coalesce(1 + state.n // task_rows)
        both = few.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(F.broadcast(least) if state.n <= small else least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        joined = large.join(F.broadcast(least) if state.n <= small else least, "a")
        turned = joined.select(F.inline(F.array(F.struct(F.col("b").alias("a"), F.col("m").alias("b")), F.struct("a", F.col("m").alias("b")))))
        edges = checkpointed(turned.where("a > b").distinct())
