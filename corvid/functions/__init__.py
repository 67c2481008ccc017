"""Column-level helpers built only from Spark SQL functions (JVM side, codegen)."""

from corvid.functions.parse import (
    number_text,
    whole_number_text,
    decimal_label,
    month_start,
    is_month_text,
    published_time,
)
from corvid.functions.text import space_pieces, word_count, pair_line, delimited_field
from corvid.functions.split import hash_fraction, hash_split_label

__all__ = [
    "number_text",
    "whole_number_text",
    "decimal_label",
    "month_start",
    "is_month_text",
    "published_time",
    "space_pieces",
    "word_count",
    "pair_line",
    "delimited_field",
    "hash_fraction",
    "hash_split_label",
]
