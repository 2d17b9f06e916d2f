"""Display labels for the offender table, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from qualiscope.functions.numeric import is_finite, round_half_up
from qualiscope.functions.util import col_of


def _one_decimal(x: Column) -> Column:
    """x with one decimal place, a trailing '.0' dropped."""
    return F.regexp_replace(F.format_string("%.1f", round_half_up(x, 1)), r"\.0$", "")


def compact(x: Column) -> Column:
    """1.2K / 3M style text for a non-negative number of at least 1000."""
    return F.when(x >= 1e6, F.concat(_one_decimal(x / 1e6), F.lit("M"))).otherwise(
        F.concat(_one_decimal(x / 1e3), F.lit("K"))
    )


def failures_label(c, rounded: bool = True) -> Column:
    """'0' for invalid or negative; else the count, compacted from 1000 up.

    The offender table shows whole counts; the site page leaves them unrounded.
    """
    x = col_of(c)
    if not rounded:
        plain = F.regexp_replace(x.try_cast("decimal(38,12)").cast("string"), r"\.?0+$", "")
        plain = F.when(x == 0, F.lit("0")).otherwise(plain)
        return F.when(~is_finite(x) | (x < 0), F.lit("0")).when(x >= 1000, compact(x)).otherwise(plain)
    n = round_half_up(x, 0)
    return (
        F.when(~is_finite(x) | (x < 0), F.lit("0"))
        .when(n >= 1000, compact(n))
        .otherwise(n.cast("long").cast("string"))
    )


def failures_full(c) -> Column:
    """The rounded count with thousands separators ('0' for invalid or negative)."""
    x = col_of(c)
    return F.when(~is_finite(x) | (x < 0), F.lit("0")).otherwise(F.format_number(round_half_up(x, 0), 0))


def contribution_label(c) -> Column:
    """4 decimals under 1 in size, 2 under 1000, else signed K / M text."""
    x = col_of(c)
    size = F.abs(x)
    return (
        F.when(~is_finite(x), F.lit("0"))
        .when((size > 0) & (size < 1), F.format_string("%.4f", x))
        .when(size < 1000, F.format_string("%.2f", x))
        .otherwise(F.concat(F.when(x >= 0, F.lit("+")).otherwise(F.lit("-")), compact(size)))
    )
