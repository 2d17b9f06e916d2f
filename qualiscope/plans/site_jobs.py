"""Site drill-down, feed summary and market-trend jobs: each takes (spark, root)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualiscope.operators import drilldown as dd
from qualiscope.operators import markets as mk
from qualiscope.operators import offenders as off
from qualiscope.operators import reports as rp
from qualiscope.operators import summaries as sm
from qualiscope.plans.report import report_sections
from qualiscope.session import new_output_path
from qualiscope.sources.sinks import stored_copy, write_csv_report
from qualiscope.sources.tables import Tables

AS_OF = dt.date(2025, 4, 1)


def site_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily failure and contribution history of every site and metric at the national level."""
    return dd.site_daily(Tables(spark, root).contribution)


def site_daily_all_levels(spark: SparkSession, root: str) -> DataFrame:
    """The older site history: every focus level together, with the greatest vendor."""
    return dd.site_daily(Tables(spark, root).contribution, level_aware=False)


def site_series_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean and peak failures, points and metrics of every site's history."""
    return dd.site_series_stats(dd.site_daily(Tables(spark, root).contribution))


def stored_daily(spark: SparkSession, root: str) -> DataFrame:
    """The daily history, stored once: a grid reads it three times (cells and both axes)."""
    return stored_copy(dd.site_daily(Tables(spark, root).contribution), "site_daily")


def site_failure_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every site's zero-filled metric-by-day failure grid."""
    return dd.site_failure_grid(stored_daily(spark, root))


def site_failure_change(spark: SparkSession, root: str) -> DataFrame:
    """Day-over-day change of every site's grid, with percent change and direction."""
    return dd.site_failure_change(dd.site_failure_grid(stored_daily(spark, root)))


def site_day_total(spark: SparkSession, root: str) -> DataFrame:
    """Every site's total failures per grid day."""
    return dd.site_day_total(dd.site_failure_grid(stored_daily(spark, root)))


def site_top_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Each site's two metrics with the highest mean daily failures."""
    return dd.site_top_metrics(dd.site_daily(Tables(spark, root).contribution))


def site_report(contribution: DataFrame, site: str | None = None, start=None, end=None, active=None) -> DataFrame:
    """The whole drill-down of one site (or every site) as one sectioned result.

    The daily history is computed from the feed once and stored, and so is
    the zero-filled grid built from it, which three sections read (the grid
    itself, day-over-day change and day totals).
    """
    daily = stored_copy(dd.site_daily(contribution, site=site, start=start, end=end), "site_daily")
    grid = stored_copy(dd.site_failure_grid(daily), "site_grid")
    return report_sections(
        {
            "daily": daily,
            "stats": dd.site_series_stats(daily, active),
            "grid": grid,
            "change": dd.site_failure_change(grid),
            "day_total": dd.site_day_total(grid, active),
            "top_metrics": dd.site_top_metrics(daily),
        }
    )


def site_detail_report(spark: SparkSession, root: str) -> DataFrame:
    """The whole drill-down of every site as one sectioned result."""
    return site_report(Tables(spark, root).contribution)


def top_offender_histories(spark: SparkSession, root: str) -> DataFrame:
    """Daily history of every site in the offender ranking, carrying its rank.

    The ranking is stored first, as it is used twice: the feed is cut to the
    ranked sites before the daily history is aggregated, so the history
    shuffle carries only those sites' rows, and each gets its rank.
    """
    t = Tables(spark, root)
    ranked = stored_copy(off.site_offenders(t.contribution, t.district_map), "ranked_offenders")
    rows = t.contribution.join(ranked.select("site_id"), ["site_id"], "left_semi")
    return dd.top_offender_histories(dd.site_daily(rows), ranked)


def _trend(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return mk.market_actual_trend(off.site_offenders(t.contribution, t.district_map))


def market_actual_trend(spark: SparkSession, root: str) -> DataFrame:
    """Quality-index actuals of the ranked sites, dated by each site's first period."""
    return _trend(spark, root)


def market_actual_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean and latest score, metrics and points of the market actual trend."""
    return mk.market_actual_stats(_trend(spark, root))


def market_actual_grid(spark: SparkSession, root: str) -> DataFrame:
    """Metric-by-day grid of the market actual trend, gaps left empty."""
    return mk.market_actual_grid(_trend(spark, root))


def failure_summary(spark: SparkSession, root: str) -> DataFrame:
    """National failure counts and buckets for the three days up to 2025-04-01."""
    return sm.failure_summary(Tables(spark, root).contribution, AS_OF)


def failure_summary_all_levels(spark: SparkSession, root: str) -> DataFrame:
    """The older failure summary: the same three days and buckets over every focus level."""
    return sm.failure_summary(Tables(spark, root).contribution, AS_OF, level=None)


def failure_summary_approx(spark: SparkSession, root: str) -> DataFrame:
    """The national failure summary over the whole history, sites counted with a sketch."""
    return sm.failure_summary_approx(Tables(spark, root).contribution)


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Freshness probe of the feed: total and recent rows, first and last period start."""
    return sm.table_profile(Tables(spark, root).contribution)


def top_contribution_rows(spark: SparkSession, root: str) -> DataFrame:
    """The five raw catalog rows with the largest index contribution."""
    return sm.top_contribution_rows(Tables(spark, root).contribution)


def contribution_clean(spark: SparkSession, root: str) -> DataFrame:
    """Write the cleaned feed as a table under the shared work folder and read it back."""
    # Laid out by the parsed level, so level-filtered readers skip the other levels' files.
    return stored_copy(sm.contribution_clean(Tables(spark, root).contribution), "contribution_clean", ["level"])


def offender_report_labels(spark: SparkSession, root: str) -> DataFrame:
    """Compact display labels of the ranked sites' failures and contribution."""
    t = Tables(spark, root)
    return rp.offender_report_labels(off.site_offenders(t.contribution, t.district_map))


def export_offenders(
    offenders: DataFrame, path: str, criteria: str = "contribution", districts=None, layout: str = "level"
) -> str:
    """Write the ranked rows as the downloadable CSV report.

    layout 'level' writes the focus level and its name; 'vendor' writes the
    older layout with vendor and aggregation type, for the level-blind
    ranking.
    """
    layouts = {"level": rp.offender_export_rows, "vendor": rp.vendor_export_rows}
    if layout not in layouts:
        raise ValueError(f"layout must be one of {sorted(layouts)}")
    return write_csv_report(layouts[layout](offenders, criteria, districts), path)


def _read_export(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The report as a table; a blank text field is '', as the report has no nulls."""
    typed = {"rank": "int", "focus_level": "int", "total_failures": "bigint", "record_count": "bigint"}
    schema = ", ".join(f"{c} {typed.get(c, 'string')}" for c in columns)
    report = spark.read.option("header", True).option("escape", '"').option("multiLine", True).schema(schema).csv(path)
    return report.na.fill("", [c for c in columns if c not in typed])


def offender_export_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export the default ranking as CSV and read the file back as text columns."""
    t = Tables(spark, root)
    path = export_offenders(off.site_offenders(t.contribution, t.district_map), new_output_path(spark, "offenders_csv"))
    return _read_export(spark, path, rp.EXPORT_COLUMNS)


def offender_export_csv_all_levels(spark: SparkSession, root: str) -> DataFrame:
    """Export the level-blind ranking in the older layout (vendor, aggregation type) and read it back."""
    ranked = off.site_totals_all_levels(Tables(spark, root).contribution)
    path = export_offenders(ranked, new_output_path(spark, "offenders_csv_all_levels"), layout="vendor")
    return _read_export(spark, path, rp.VENDOR_EXPORT_COLUMNS)
