"""A bounded sample of labelled texts to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 10_000


def labelled_sample(docs: DataFrame, labels: DataFrame, label_column: str, id_column: str = "doc_id", text_column: str = "text", rows: int = SAMPLE_ROWS) -> tuple[list[str | None], list[int]]:
    """Texts and labels of at most ``rows`` labelled documents, picked by a hash of the
    id.  This is all that reaches the driver for fitting, whatever the table sizes."""
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).dropna().dropDuplicates(["id"])
    chosen = known.orderBy(F.xxhash64("id"), "id").limit(rows)
    found = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(chosen), "id").select("text", "label").toArrow()
    return found["text"].to_pylist(), found["label"].to_pylist()
