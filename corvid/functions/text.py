"""Text helpers: space-separated words, delimited fields and pair formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_pieces(c: Column | str) -> Column:
    """Split text at every single space (U+0020), keeping empty pieces.

    Tabs and other white space stay inside pieces; a null text gives null and
    an empty text gives one empty piece.
    """
    return F.split(_col(c), " ", -1)


def word_count(c: Column | str) -> Column:
    """Number of space-separated pieces of a text, 0 for null."""
    col = _col(c)
    return F.when(col.isNull(), F.lit(0)).otherwise(F.size(space_pieces(col)))


def delimited_field(c: Column | str, index: int, sep: str = ",") -> Column:
    """The ``index``-th field (from 0) of a delimited line, null if the line is
    shorter.  Quotes are not honoured: every separator splits."""
    import re

    return F.get(F.split(_col(c), re.escape(sep), -1), index)


def _escape(col: Column) -> Column:
    # Backslash first, so the escapes added afterwards are not doubled.
    out = F.replace(col, F.lit("\\"), F.lit("\\\\"))
    out = F.replace(out, F.lit("'"), F.lit("\\'"))
    out = F.replace(out, F.lit("\t"), F.lit("\\t"))
    out = F.replace(out, F.lit("\n"), F.lit("\\n"))
    return F.replace(out, F.lit("\r"), F.lit("\\r"))


def pair_line(key: Column | str, value: Column | str) -> Column:
    """Format a (text, number) pair as the line ``('key', value)``, with the key
    escaped the way a Python string literal would be."""
    return F.format_string("('%s', %s)", _escape(_col(key)), _col(value).cast("string"))
