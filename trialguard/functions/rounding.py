"""Decimal rounding of the exact binary value of a double, exact ties to even.

Spark's ``round`` rounds the shortest decimal text of a double half-up, and ``bround`` rounds
that text half-even; neither looks at the exact binary value, so 2.675 (really
2.67499999...) rounds to 2.68 in both. Reports must agree with a rounding of the exact value,
so the product ``x * 10^n`` is computed together with its rounding error (Dekker's exact
product): only when the floating product lands exactly on a half does the error decide.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLITTER = 134217729.0  # 2^27 + 1: splits a double into two 26-bit halves


def round_half_even(x: Column, digits: int) -> Column:
    """Round ``x`` to ``digits`` decimals (0 to 6) from its exact value, ties to even."""
    if not 0 <= digits <= 6:
        raise ValueError("digits must be between 0 and 6")
    m = float(10**digits)
    p = x * F.lit(m)
    c = x * F.lit(_SPLITTER)
    high = c - (c - x)
    err = (high * F.lit(m) - p) + (x - high) * F.lit(m)
    fl = F.floor(p).cast("double")
    tie = (p - fl) == F.lit(0.5)
    rounded = (
        F.when(tie & (err > 0), fl + F.lit(1.0))
        .when(tie & (err < 0), fl)
        .otherwise(F.rint(p))
    )
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(rounded / F.lit(m))
