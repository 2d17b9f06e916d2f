"""Site offender ranking: which sites hurt the quality index most.

Plan shape: filtered scan (level, catalog and period predicates pushed into
Parquet) -> optional district semi-join -> map-side hash aggregate keyed by
site and its labels -> shuffle -> per-site fold of the few label variants
-> top-k (TakeOrderedAndProject, no global sort) -> rank, severity and
labels over the at most ``limit`` returned rows -> late district lookup.

Measures are cleaned only after ordering and the limit, so a negative row
still lowers a site's total and a null average still sorts last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qualiscope.catalog import SEVERITY_CUTS, SITE_CATALOG
from qualiscope.functions.numeric import clean_nonnegative, clean_signed, round_half_up
from qualiscope.functions.util import lookup_or_self
from qualiscope.operators.aggregates import keyed_totals
from qualiscope.operators.filters import filter_contribution, level_for, resolve_metric
from qualiscope.operators.lookups import attach_district, district_lookup, sites_in_districts

CRITERIA = ("contribution", "failures")


def offender_order(criteria: str, keys=("site_id",)) -> list[Column]:
    """Worst first: lowest average contribution, or highest total failures.

    Nulls go last, NaN ranks above +infinity (Spark's double ordering), and
    ties fall to the group keys ascending.
    """
    if criteria not in CRITERIA:
        raise ValueError(f"criteria must be one of {CRITERIA}")
    first = (
        F.col("avg_contribution").asc_nulls_last()
        if criteria == "contribution"
        else F.col("total_failures").desc_nulls_last()
    )
    return [first] + [F.col(k).asc() for k in keys]


# Per-site measures of the offender ranking: (output, aggregate, input column).
SITE_MEASURES = [
    ("avg_failures", "avg", "extra_failures"),
    ("total_failures", "sum", "extra_failures"),
    ("avg_contribution", "avg", "idx_contr"),
    ("total_contribution", "sum", "idx_contr"),
    ("record_count", "rows", None),
    ("avg_actual", "avg", "actual"),
    ("avg_target", "avg", "target"),
    ("earliest_period", "min", "period_start"),
    ("latest_period", "max", "period_end"),
]


def site_totals(
    contribution: DataFrame,
    *,
    level: int | None,
    metric: str | None = None,
    by_metric: bool = False,
    start=None,
    end=None,
    submarket: str | None = None,
    clusters: list[str] | None = None,
    site: str | None = None,
    districts: list[str] | None = None,
    district_map: DataFrame | None = None,
    with_vendor: bool = False,
    catalog: dict[str, str] | None = None,
) -> DataFrame:
    """Raw per-site (or per site and metric) totals after the filters."""
    rows = filter_contribution(
        contribution,
        level=level,
        catalog=catalog,
        metric=metric,
        start=start,
        end=end,
        submarket=submarket,
        clusters=clusters,
        site=site,
    )
    if districts and district_map is not None:
        rows = sites_in_districts(rows, district_map, submarket, districts)
    keys = ["site_id", "metric"] if by_metric else ["site_id"]
    labels = ["cluster", "submarket"] + (["vendor"] if with_vendor else [])
    out = keyed_totals(rows, keys, SITE_MEASURES, labels)
    if level is not None:
        out = out.withColumn("focus_level", F.lit(level))
    return out


def top_ranked(df: DataFrame, order: list[Column], limit: int) -> DataFrame:
    """Keep the first ``limit`` rows in ``order`` and number them from 1.

    orderBy + limit plans as a per-partition top-k merge; the numbering
    window then sees at most ``limit`` rows.
    """
    top = df.orderBy(*order).limit(int(limit))
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def clean_offender_measures(df: DataFrame) -> DataFrame:
    """Failures lose null, NaN, +-inf and negatives; contributions lose null, NaN, +-inf."""
    return df.withColumns(
        {
            "avg_failures": clean_nonnegative("avg_failures"),
            "total_failures": clean_nonnegative("total_failures"),
            "avg_contribution": clean_signed("avg_contribution"),
            "total_contribution": clean_signed("total_contribution"),
        }
    )


OFFENDER_COLUMNS = [
    "rank", "site_id", "metric", "district", "avg_failures", "total_failures", "avg_contribution",
    "total_contribution", "record_count", "cluster", "submarket", "avg_actual", "avg_target",
    "earliest_period", "latest_period", "focus_level",
]


def site_offenders(
    contribution: DataFrame,
    district_map: DataFrame | None = None,
    *,
    start=None,
    end=None,
    submarket: str | None = None,
    clusters: list[str] | None = None,
    site: str | None = None,
    districts: list[str] | None = None,
    metric: str | None = None,
    criteria: str = "contribution",
    limit: int = 1000,
    catalog: dict[str, str] | None = None,
) -> DataFrame:
    """The ranked offender list, worst first, with district and metric label.

    Without ``metric`` sites are ranked over all catalog metrics and labelled
    'All'; with one, rows are grouped by site and metric and labelled with the
    metric's display name (an unknown metric returns no rows).
    """
    catalog = SITE_CATALOG if catalog is None else catalog
    totals = site_totals(
        contribution,
        level=level_for(submarket),
        metric=metric,
        by_metric=metric is not None and metric != "",
        start=start,
        end=end,
        submarket=submarket,
        clusters=clusters,
        site=site,
        districts=districts,
        district_map=district_map,
        catalog=catalog,
    )
    label = F.lit("All") if resolve_metric(metric, catalog) is None else lookup_or_self(catalog, "metric")
    return list_offenders(totals, district_map, criteria=criteria, limit=limit, label=label)


def list_offenders(
    totals: DataFrame,
    district_map: DataFrame | None = None,
    *,
    criteria: str = "contribution",
    limit: int = 1000,
    label: Column | None = None,
) -> DataFrame:
    """Rank sites by their totals and add the metric label ('All' by default) and district."""
    ranked = clean_offender_measures(top_ranked(totals, offender_order(criteria), limit))
    ranked = ranked.withColumn("metric", F.lit("All") if label is None else label)
    if district_map is not None:
        ranked = attach_district(ranked, district_map)
    else:
        ranked = ranked.withColumn("district", F.lit(None).cast("string"))
    return ranked.select(*OFFENDER_COLUMNS)


def side_by_side(rankings: dict[str, DataFrame]) -> DataFrame:
    """One row per site that any ranking holds, with its rank, share and severity in each.

    ``rankings`` maps criteria to the offender list ranked by them; shares are
    taken within each list.
    """
    site = ["district", "cluster", "total_failures", "total_contribution", "record_count"]
    graded = ["rank", "share_pct", "severity"]
    both = None
    for criteria, offenders in rankings.items():
        one = with_severity(offenders, criteria).select(
            "site_id", F.struct(*site).alias(f"{criteria}_site"), *[F.col(c).alias(f"{criteria}_{c}") for c in graded]
        )
        both = one if both is None else both.join(one, ["site_id"], "full")
    return both.withColumn("site", F.coalesce(*[f"{c}_site" for c in rankings])).select(
        "site_id", "site.*", *[f"{criteria}_{c}" for criteria in rankings for c in graded]
    )


def site_totals_all_levels(
    contribution: DataFrame,
    *,
    start=None,
    end=None,
    submarket: str | None = None,
    clusters: list[str] | None = None,
    site: str | None = None,
    criteria: str = "contribution",
    limit: int = 1000,
) -> DataFrame:
    """Offender ranking over every focus level at once, with the vendor."""
    totals = site_totals(
        contribution,
        level=None,
        start=start,
        end=end,
        submarket=submarket,
        clusters=clusters,
        site=site,
        with_vendor=True,
    )
    ranked = clean_offender_measures(top_ranked(totals, offender_order(criteria), limit))
    return ranked.withColumn("metric", F.lit("All")).select(
        "rank", "site_id", "metric", "avg_failures", "total_failures", "avg_contribution", "total_contribution",
        "record_count", "cluster", "submarket", "avg_actual", "avg_target", "earliest_period", "latest_period",
        "vendor",
    )


def with_severity(
    offenders: DataFrame,
    criteria: str = "contribution",
    cuts=SEVERITY_CUTS,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Share of total damage and a severity grade for each returned row.

    The denominator is the sum over the returned rows only (per
    ``partition_by`` group when given), which is bounded by the ranking limit.
    """
    window = Window.partitionBy(*(partition_by or []))
    if criteria == "contribution":
        part = F.abs(F.col("total_contribution"))
        whole = F.sum(F.abs(F.col("total_contribution"))).over(window)
    elif criteria == "failures":
        part = round_half_up("total_failures", 0)
        whole = F.sum(F.col("total_failures")).over(window)
    else:
        raise ValueError(f"criteria must be one of {CRITERIA}")
    share = F.when(whole == 0, F.lit(0.0)).otherwise(F.lit(100.0) * part / whole)
    critical, high, medium = cuts
    return offenders.withColumn("share_pct", share).withColumn(
        "severity",
        F.when(F.col("share_pct") >= critical, F.lit("CRITICAL"))
        .when(F.col("share_pct") >= high, F.lit("HIGH"))
        .when(F.col("share_pct") >= medium, F.lit("MEDIUM"))
        .otherwise(F.lit("LOW")),
    )


def worst_by_avg_failures(offenders: DataFrame) -> DataFrame:
    """The returned offender with the highest average failures (smaller rank wins ties)."""
    return (
        offenders.orderBy(F.col("avg_failures").desc(), F.col("rank").asc())
        .limit(1)
        .select("site_id", "rank", "avg_failures", "total_failures", "record_count")
    )


def offenders_by_group(totals: DataFrame, group: list[str], criteria: str, limit: int) -> DataFrame:
    """Top ``limit`` rows of every group, ranked from 1, in one pass.

    A ranking window with a row-number filter plans as a per-partition group
    limit before the shuffle, so a hot group sends at most ``limit`` rows per
    input partition.
    """
    order = offender_order(criteria)
    w = Window.partitionBy(*group).orderBy(*order)
    return totals.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= int(limit))


def submarket_offenders_all(
    contribution: DataFrame,
    district_map: DataFrame | None = None,
    *,
    start=None,
    end=None,
    criteria: str = "contribution",
    limit: int = 1000,
    cuts=SEVERITY_CUTS,
) -> DataFrame:
    """The submarket offender ranking for every submarket at once, with severity.

    Rows are grouped by (submarket, site) so that only a submarket's own rows
    count within it, which is what a per-submarket request would see.
    """
    rows = filter_contribution(contribution, level=3, start=start, end=end).filter(F.col("submarket").isNotNull())
    totals = keyed_totals(rows, ["submarket", "site_id"], SITE_MEASURES[:5], ["cluster"])
    ranked = clean_offender_measures(offenders_by_group(totals, ["submarket"], criteria, limit))
    graded = with_severity(ranked, criteria, cuts, partition_by=["submarket"])
    if district_map is not None:
        graded = attach_district(graded, district_map)
    else:
        graded = graded.withColumn("district", F.lit(None).cast("string"))
    return graded.select(
        "submarket", "rank", "site_id", "avg_failures", "total_failures", "avg_contribution", "total_contribution",
        "record_count", "cluster", "share_pct", "severity", "district",
    )


def district_worklists(contribution: DataFrame, district_map: DataFrame, limit: int = 1000, catalog: dict[str, str] | None = None) -> DataFrame:
    """Each district's worst sites for every metric, over all focus levels, with the vendor to call.

    Sites belong to the district that their submarket's file gives them; those
    without one are on no list.
    """
    catalog = SITE_CATALOG if catalog is None else catalog
    placed = district_lookup(district_map).filter("district != ''")
    rows = filter_contribution(contribution, level=None, catalog=catalog).join(placed, ["submarket", "site_id"])
    keys = ["submarket", "district", "metric", "site_id"]
    totals = keyed_totals(rows, keys, SITE_MEASURES, ["cluster", "vendor"])
    place = F.row_number().over(Window.partitionBy(*keys[:3]).orderBy(*offender_order("contribution")))
    ranked = totals.withColumn("rank", place).filter(F.col("rank") <= int(limit))
    return clean_offender_measures(ranked).select(
        "submarket", "district", lookup_or_self(catalog, "metric").alias("metric"), "rank", "site_id",
        "avg_failures", "total_failures", "avg_contribution", "total_contribution", "record_count",
        "cluster", "vendor", "earliest_period", "latest_period",
    )
