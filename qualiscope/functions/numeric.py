"""Column expressions for cleaning and rounding measures.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from qualiscope.functions.util import col_of

_INF = float("inf")

# From 2**52 on a double has no fractional digits left to round.
_ROUND_LIMIT = float(1 << 52)


def is_finite(c) -> Column:
    """True when the value is neither null, NaN nor infinite."""
    c = col_of(c)
    return c.isNotNull() & ~F.isnan(c) & (c != F.lit(_INF)) & (c != F.lit(-_INF))


def clean_nonnegative(c) -> Column:
    """Null, NaN, +-infinity, negatives and text that isn't a number become 0; other values pass."""
    c = col_of(c).try_cast("double")
    return F.when(is_finite(c) & (c > 0), c).otherwise(F.lit(0.0))


def clean_signed(c) -> Column:
    """Null, NaN, +-infinity and text that isn't a number become 0; negatives survive."""
    c = col_of(c).try_cast("double")
    return F.when(is_finite(c), c).otherwise(F.lit(0.0))


def round_half_up(c, places: int = 0) -> Column:
    """Round to ``places`` decimals with ties toward +infinity.

    One explicit formula, floor(x * 10^n + 0.5) / 10^n, so every engine that
    evaluates it gives the same digits.  Null, NaN and infinities pass
    through unchanged.
    """
    c = col_of(c).cast("double")
    scale = float(10**places)
    rounded = F.floor(c * F.lit(scale) + F.lit(0.5)).cast("double") / F.lit(scale)
    return F.when(is_finite(c) & (F.abs(c) * F.lit(scale) < F.lit(_ROUND_LIMIT)), rounded).otherwise(c)


def ratio_or_zero(num, den) -> Column:
    """num / den, 0 when den is 0; null when either side is null."""
    num, den = col_of(num), col_of(den)
    return F.when(den == 0, F.lit(0.0)).otherwise(F.try_divide(num, den))


def ratio_or_null(num, den) -> Column:
    """num / den, null when den is 0 or null."""
    num, den = col_of(num), col_of(den)
    return F.when(den != 0, F.try_divide(num, den))
