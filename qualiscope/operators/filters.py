"""Row filters of the contribution feed.

Each predicate is a plain comparison on a stored column (or a prefix test),
so Catalyst pushes it into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualiscope.catalog import LEVEL_NATIONAL, LEVEL_SUBMARKET, SITE_CATALOG
from qualiscope.functions.periods import at_level, day_last_second, day_start


def level_for(submarket: str | None) -> int:
    """Submarket views read level 3; everything else reads the national level."""
    return LEVEL_SUBMARKET if submarket else LEVEL_NATIONAL


def resolve_metric(metric: str | None, catalog: dict[str, str] | None = None) -> str | None:
    """Turn a code or a label into a catalog code.

    Returns None when no metric is asked for.  An unknown metric resolves to
    an empty string, which matches no row.
    """
    catalog = SITE_CATALOG if catalog is None else catalog
    if metric is None or metric == "":
        return None
    if metric in catalog:
        return metric
    for code, label in catalog.items():
        if label == metric:
            return code
    return ""


def filter_contribution(
    contribution: DataFrame,
    *,
    level: int | None = None,
    catalog: dict[str, str] | None = None,
    metric: str | None = None,
    start=None,
    end=None,
    submarket: str | None = None,
    clusters: list[str] | None = None,
    site: str | None = None,
) -> DataFrame:
    """AND of the optional offender filters.

    level: first character of focus_level; catalog: allowed metric codes;
    metric: one code or label; start/end: period containment on whole days
    (period_start from start 00:00:00, period_end up to end 23:59:59, so an
    open period never passes an end bound); equality on submarket and
    site_id; membership in clusters.
    """
    catalog = SITE_CATALOG if catalog is None else catalog
    cond = F.col("metric").isin(list(catalog))
    if level is not None:
        cond = cond & at_level("focus_level", level)
    code = resolve_metric(metric, catalog)
    if code is not None:
        cond = cond & (F.col("metric") == code)
    if start:
        cond = cond & (F.col("period_start") >= day_start(start))
    if end:
        cond = cond & (F.col("period_end") <= day_last_second(end))
    if submarket:
        cond = cond & (F.col("submarket") == submarket)
    if clusters:
        cond = cond & F.col("cluster").isin(list(clusters))
    if site:
        cond = cond & (F.col("site_id") == site)
    return contribution.filter(cond)
