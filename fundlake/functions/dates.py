"""Lenient-in, strict-out date parsing of raw text columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundlake.functions.text import trim_ws
from fundlake.functions.util import col_of

# Accepted day formats of landed text dates, tried in this order: ISO first,
# then day-first. Spark's parser is strict: no impossible dates, no extra text.
DAY_FORMATS = ("yyyy-MM-dd", "dd-MM-yyyy")

# Month columns are written year-month and stand for the first day of the month.
MONTH_FORMAT = "yyyy-MM"


def parse_date(c: Column | str, formats: Sequence[str] = DAY_FORMATS, trim: bool = True) -> Column:
    """Trimmed text to a date; anything not a real date in one of ``formats`` is NULL."""
    text = trim_ws(col_of(c)) if trim else col_of(c)
    return F.coalesce(*[F.try_to_date(text, fmt) for fmt in formats])


def parse_month(c: Column | str, trim: bool = True) -> Column:
    """Trimmed ``yyyy-MM`` text to the first day of that month; other text is NULL."""
    text = trim_ws(col_of(c)) if trim else col_of(c)
    return F.when(
        text.rlike(r"^\d{4}-\d{2}$"),
        F.try_to_date(F.concat(text, F.lit("-01")), "yyyy-MM-dd"),
    )


def parse_day_or_month(c: Column | str, trim: bool = True) -> Column:
    """A day in one of :data:`DAY_FORMATS`, else a ``yyyy-MM`` month's first day."""
    return F.coalesce(parse_date(c, trim=trim), parse_month(c, trim=trim))
