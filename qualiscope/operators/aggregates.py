"""Grouped totals that keep hash aggregation when text labels ride along.

Spark aggregates numbers in a hash map, but ``max`` of a string has no
fixed-width buffer, so a single ``groupBy().agg(sum(...), max(label))``
sorts every input row before its partial aggregate.  Here the labels are
made grouping keys of a first, map-side-combined hash aggregate instead;
a second aggregate then folds the few label variants of each group into one
row, and only that much smaller input needs the string maximum.  Averages
are carried as sums and counts so both steps stay additive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("sum", "avg", "count", "min", "max", "rows")


def keyed_totals(
    rows: DataFrame,
    keys: list,
    measures: list[tuple[str, str, str | None]],
    labels: list[str] = (),
    smallest_labels: list[str] = (),
) -> DataFrame:
    """Aggregate ``measures`` per ``keys`` and take the greatest of each label.

    ``smallest_labels`` are carried the same way but keep their smallest
    value (e.g. the first cell name of a group).

    ``measures`` are ``(output, kind, column)`` with kind one of sum, avg,
    count (non-null values), min, max or rows (row count, column ignored).
    Results equal a one-step ``groupBy(keys).agg(...)`` with ``max(label)``
    for every label; nulls are skipped as Spark's aggregates skip them, an
    all-null average is null and a row count is never null.  ``keys`` may
    hold column names or named Columns.
    """
    partial = []
    final = []
    for i, (out, kind, column) in enumerate(measures):
        if kind not in KINDS:
            raise ValueError(f"kind must be one of {KINDS}")
        s, n = f"_p{i}_s", f"_p{i}_n"
        if kind == "sum":
            partial.append(F.sum(column).alias(s))
            final.append(F.sum(s).alias(out))
        elif kind == "avg":
            partial += [F.sum(column).alias(s), F.count(column).alias(n)]
            final.append(F.when(F.sum(n) > 0, F.sum(s) / F.sum(n)).alias(out))
        elif kind == "count":
            partial.append(F.count(column).alias(n))
            final.append(F.sum(n).cast("long").alias(out))
        elif kind == "rows":
            partial.append(F.count(F.lit(1)).alias(n))
            final.append(F.sum(n).cast("long").alias(out))
        elif kind == "min":
            partial.append(F.min(column).alias(s))
            final.append(F.min(s).alias(out))
        else:
            partial.append(F.max(column).alias(s))
            final.append(F.max(s).alias(out))
    by_label = rows.groupBy(*keys, *labels, *smallest_labels).agg(*partial)
    # The first aggregate's output starts with the keys, in order.
    key_names = by_label.columns[: len(keys)]
    return by_label.groupBy(*key_names).agg(
        *final,
        *[F.max(label).alias(label) for label in labels],
        *[F.min(label).alias(label) for label in smallest_labels],
    )
