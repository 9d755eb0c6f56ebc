"""Numeric column expressions: extraction, strict coercion, ranges, rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bazaar.functions.text import col_of, null_if_missing, strip_whitespace

# First signed decimal in a messy value, after thousands commas are removed.
FIRST_NUMBER = r"-?[0-9]+(?:\.[0-9]+)?"
# A value that is wholly a plain decimal number, exponent allowed.
PLAIN_NUMBER = r"^[+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"


def extract_number(c: str | Column) -> Column:
    """Delete commas, then read the first ``-?digits(.digits)?`` as a double.

    'Rs. 1,299.50' gives 1299.5, '4.5/5' gives 4.5, '.5' gives 5 and text
    without digits gives null. Ranges are not checked here.
    """
    text = F.replace(null_if_missing(c), F.lit(","), F.lit(""))
    return F.regexp_extract(text, FIRST_NUMBER, 0).try_cast("double")  # nothing found: '', which casts to null


def coerce_number(c: str | Column) -> Column:
    """Read a value strictly as a number; anything else becomes null."""
    text = strip_whitespace(null_if_missing(c))
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))


def within(c: str | Column, low: float, high: float) -> Column:
    """The value when it lies in [low, high], otherwise null (no clipping)."""
    c = col_of(c)
    return F.when(c.between(F.lit(float(low)), F.lit(float(high))), c)


def round_even(c: str | Column, digits: int) -> Column:
    """Round half to even on the double product ``x * 10**digits``.

    This is how NumPy and pandas round a float series; Spark's ``round`` and
    ``bround`` work on the decimal expansion instead and differ at ties.
    """
    c = col_of(c)
    if digits == 0:
        return F.rint(c)
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def to_cents(c: str | Column) -> Column:
    """A money value as whole cents (bigint), so sums are exact and order-free."""
    return F.rint(col_of(c) * F.lit(100.0)).cast("bigint")


def cents_to_amount(c: str | Column) -> Column:
    return col_of(c).cast("double") / F.lit(100.0)


def band_label(c: str | Column, bands, end: float) -> Column:
    """Label of the left-closed band ``[lower, next lower)`` holding the value.

    ``bands`` is a sequence of (lower bound, label) in increasing order and
    ``end`` the exclusive upper bound of the last band; outside gives null.
    """
    c = col_of(c)
    bounds = [lo for lo, _ in bands] + [end]
    expr = None
    for (lo, label), hi in zip(bands, bounds[1:]):
        cond = (c >= F.lit(lo)) & (c < F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
