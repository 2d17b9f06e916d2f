"""Small helpers shared by the expression modules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def label_map(mapping: dict[str, str]) -> Column:
    """A literal map column built from a small fixed dictionary."""
    items = []
    for key, value in mapping.items():
        items += [F.lit(key), F.lit(value)]
    return F.create_map(*items)


def lookup_or_self(mapping: dict[str, str], c) -> Column:
    """The mapped value of ``c``, or ``c`` itself when the map lacks it."""
    c = col_of(c)
    return F.coalesce(F.try_element_at(label_map(mapping), c), c)


def strip_space(c) -> Column:
    """Remove all surrounding white space, Unicode spaces included (not only blanks)."""
    return F.regexp_replace(col_of(c), r"(?U)^\s+|\s+$", "")
