"""Exact decimal arithmetic helpers.

Spark's ``avg`` of a decimal is already rounded to 6 places, so rounding it
again can round twice; means here are ``sum / count`` in decimal arithmetic.
``F.round`` rounds half away from zero, ``F.bround`` half to even.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundlake.functions.util import col_of

# Crore = 10^7 rupees, lakh = 10^5 rupees.
CRORE = 10_000_000
LAKH = 100_000


def dec(c: Column | str, precision: int, scale: int) -> Column:
    return col_of(c).cast(f"decimal({precision},{scale})")


def exact_mean(c: Column | str) -> Column:
    """Mean of the non-NULL values as an exact decimal quotient (NULL when none)."""
    x = col_of(c)
    return F.try_divide(F.sum(x), F.count(x).cast("decimal(20,0)"))


def round_to(c: Column, places: int, precision: int, scale: int | None = None) -> Column:
    """Round half away from zero and cast to ``decimal(precision, scale)``."""
    return F.round(c, places).cast(f"decimal({precision},{places if scale is None else scale})")


def share_pct(part: Column, whole: Column, places: int, precision: int) -> Column:
    """100 * part / whole in decimal arithmetic, rounded half away from zero; NULL if whole is 0.

    Parts and wholes are counts or money. Wider decimals would leave the
    quotient only 6 places, and rounding it again could round twice.
    """
    ratio = F.try_divide(part.cast("decimal(22,2)") * F.lit(100), whole.cast("decimal(22,2)"))
    return F.round(ratio, places).cast(f"decimal({precision},{places})")


def to_crore(amount: Column, places: int = 2, precision: int = 20) -> Column:
    """Rupees to crore, rounded half away from zero."""
    return F.round(amount / F.lit(CRORE).cast("decimal(8,0)"), places).cast(f"decimal({precision},{places})")
