"""Feature engineering on MLlib transformers, plus table views of their output.

MLlib stages run JVM-side and fit in one or two passes; the helpers here only
add what MLlib lacks as tables: sparse term counts as (bucket, n) rows and
label indexing that maps predictions back to the original values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    OneHotEncoder,
    StandardScaler,
    StopWordsRemover,
    StringIndexer,
    Tokenizer,
    VarianceThresholdSelector,
    VectorAssembler,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_BUCKETS = 262144


def string_index(input_col: str, output_col: str, handle_invalid: str = "error") -> StringIndexer:
    """Frequency-rank index from 0, ties in string order."""
    return StringIndexer(inputCol=input_col, outputCol=output_col, handleInvalid=handle_invalid,
                         stringOrderType="frequencyDesc")


def one_hot_encode(input_col: str, output_col: str, drop_last: bool = True) -> OneHotEncoder:
    """Index to indicator vector; with ``drop_last`` the last index is all zeros."""
    return OneHotEncoder(inputCols=[input_col], outputCols=[output_col], dropLast=drop_last, handleInvalid="keep")


def assemble_vector(input_cols: Sequence[str], output_col: str = "features") -> VectorAssembler:
    """Concatenate numeric and vector columns into one vector."""
    return VectorAssembler(inputCols=list(input_cols), outputCol=output_col)


def standard_scale(input_col: str, output_col: str) -> StandardScaler:
    """Divide each feature by its sample standard deviation, no centring."""
    return StandardScaler(inputCol=input_col, outputCol=output_col, withMean=False, withStd=True)


def tokenize(input_col: str, output_col: str) -> Tokenizer:
    """Lower-case and split at every white-space character (leading empty
    tokens kept, trailing ones dropped)."""
    return Tokenizer(inputCol=input_col, outputCol=output_col)


def remove_stop_words(input_col: str, output_col: str) -> StopWordsRemover:
    """Drop MLlib's English stop words, compared ignoring case."""
    return StopWordsRemover(inputCol=input_col, outputCol=output_col, caseSensitive=False)


def hashing_tf(input_col: str, output_col: str, num_features: int = NUM_BUCKETS) -> HashingTF:
    """Raw term counts in hashed buckets (MurmurHash3 x86_32, seed 42, UTF-8)."""
    return HashingTF(inputCol=input_col, outputCol=output_col, numFeatures=num_features)


def drop_constant(input_col: str, output_col: str) -> VarianceThresholdSelector:
    """Keep the features that differ between rows."""
    return VarianceThresholdSelector(featuresCol=input_col, outputCol=output_col, varianceThreshold=0.0)


def sparse_entries(df: DataFrame, vector_col: str, keep: Sequence[str], index: str = "bucket",
                   value: str = "n") -> DataFrame:
    """One row per stored entry of a sparse vector column: ``(index, value)``.

    The stored indices and values are read as they are, so the work stays in the
    JVM and never densifies the vector.
    """
    stored = F.unwrap_udt(vector_col)
    entries = F.arrays_zip(stored["indices"].alias("i"), stored["values"].alias("x"))
    return df.select(*keep, F.explode(entries).alias("__e")).select(
        *keep, F.col("__e.i").alias(index), F.col("__e.x").alias(value))


def label_back(labels: list[str], input_col: str, output_col: str) -> IndexToString:
    """Map predicted indices back to the original label values."""
    return IndexToString(inputCol=input_col, outputCol=output_col, labels=labels)
