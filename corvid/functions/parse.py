"""Parsing of raw text cells into typed values.

Raw landed data carries counts, ratings and dates as text.  These helpers turn
them into numbers and dates with explicit, documented rules; anything that
does not match a rule becomes null instead of failing the job (ANSI mode stays
on for everything else).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A count cell: digits, optionally followed by a dot and more digits.
COUNT_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"
# A rating label: an optionally signed decimal number.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# A month key: four digits, a hyphen and a month number 01 to 12.
MONTH_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"
# A publishing time written as M/d/yyyy H:mm.
PUBLISHED_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_text(c: Column | str) -> Column:
    """Count text as a double: outer spaces removed, digits with an optional
    fraction; anything else (or null) gives null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(COUNT_PATTERN), t.cast("double"))


def whole_number_text(c: Column | str) -> Column:
    """Count text as a whole number (the fraction is dropped); null if unreadable."""
    t = F.trim(_col(c))
    return F.when(t.rlike(COUNT_PATTERN), F.regexp_extract(t, r"^[0-9]+", 0).try_cast("bigint"))


def decimal_label(c: Column | str) -> Column:
    """Rating text read as a decimal number and truncated toward zero to an int."""
    t = F.trim(_col(c))
    whole = F.regexp_extract(t, "^[+-]?[0-9]+", 0)
    return F.when(t.rlike(DECIMAL_PATTERN), F.when(whole == "", 0).otherwise(whole.try_cast("int")))


def is_month_text(c: Column | str) -> Column:
    """True when the text is exactly a yyyy-MM month with month 01 to 12."""
    return F.coalesce(_col(c).rlike(MONTH_PATTERN), F.lit(False))


def month_start(c: Column | str) -> Column:
    """First day of a yyyy-MM month; null for any other text."""
    col = _col(c)
    return F.when(is_month_text(col), F.to_date(F.concat(col, F.lit("-01")), "yyyy-MM-dd"))


def published_time(c: Column | str) -> Column:
    """Local time written as M/d/yyyy H:mm, as a timestamp without zone.

    Out-of-range fields (month 13, day 31 in a 30-day month, hour 24,
    minute 60) give null, as does any other text.
    """
    col = _col(c)
    part = F.split(col, "[/ :]")
    month, day, year, hour, minute = (F.get(part, F.lit(i)).try_cast("int") for i in range(5))
    parsed = F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0).cast("decimal(16,6)"))
    return F.when(col.rlike(PUBLISHED_PATTERN), parsed)
