"""Offender jobs over a data folder: each takes (spark, root) and returns a DataFrame.

``root`` is a folder holding the feed tables as ``<name>.parquet``.  The
parameters the dashboards default to are spelled out here; the operators
themselves take every parameter explicitly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from qualiscope.operators import correlation
from qualiscope.operators import markets as mk
from qualiscope.operators import offenders as off
from qualiscope.sources.sinks import stored_copy, write_parts
from qualiscope.sources.tables import Tables

AS_OF = dt.date(2025, 4, 1)
# Metric shown by the per-metric ranking when a caller names none.
DEFAULT_METRIC = "VOICE_CDR_RET_25"
# The submarket whose offender page is built when a caller names none, and its districts.
DEFAULT_SUBMARKET = "Calder Harbor Metro"
DEFAULT_DISTRICTS = ("Airport", "Eastfield", "Old Town", "Uptown", "Vila Açoreira", "Westpark")


def site_offenders(spark: SparkSession, root: str) -> DataFrame:
    """The national offender ranking over the whole history, worst average contribution first."""
    t = Tables(spark, root)
    return off.site_offenders(t.contribution, t.district_map)


def site_offenders_by_failures(spark: SparkSession, root: str) -> DataFrame:
    """The offender ranking ordered by total failures, the dashboard's second sort."""
    t = Tables(spark, root)
    return off.site_offenders(t.contribution, t.district_map, criteria="failures")


def offender_json_records(spark: SparkSession, root: str) -> DataFrame:
    """The offender ranking as JSON records, the form the dashboards' API returns.

    The ranking is written as JSON Lines (ISO timestamps, null fields kept)
    under the shared work folder; the result is the written lines.
    """
    from qualiscope.session import new_output_path
    from qualiscope.sources.sinks import write_json_records

    t = Tables(spark, root)
    path = write_json_records(off.site_offenders(t.contribution, t.district_map), new_output_path(spark, "offenders_json"))
    return spark.read.text(path).withColumnRenamed("value", "record")


def site_metric_offenders(spark: SparkSession, root: str, metric: str = DEFAULT_METRIC) -> DataFrame:
    """The offender ranking for one metric (voice call retention by default), labelled."""
    t = Tables(spark, root)
    return off.site_offenders(t.contribution, t.district_map, metric=metric)


def site_totals_all_levels(spark: SparkSession, root: str) -> DataFrame:
    """The level-blind offender ranking with vendor, as the older dashboard showed it."""
    return off.site_totals_all_levels(Tables(spark, root).contribution)


def offender_severity(spark: SparkSession, root: str, criteria: str = "contribution") -> DataFrame:
    """Each ranked site's share of the total damage and its severity grade."""
    t = Tables(spark, root)
    ranked = off.site_offenders(t.contribution, t.district_map, criteria=criteria)
    return off.with_severity(ranked, criteria).select(
        "rank", "site_id", "total_failures", "total_contribution", "share_pct", "severity"
    )


def recent_national_offenders(contribution: DataFrame, as_of=AS_OF, limit: int = 1000) -> DataFrame:
    """Worst national sites over the three days ending ``as_of``, with severity."""
    as_of = dt.date.fromisoformat(str(as_of)[:10])
    ranked = off.site_offenders(contribution, start=as_of - dt.timedelta(days=2), end=as_of, limit=limit)
    return off.with_severity(ranked, "contribution").select(
        "rank", "site_id", "avg_failures", "total_failures", "avg_contribution", "total_contribution",
        "record_count", "share_pct", "severity",
    )


def national_offenders_recent(spark: SparkSession, root: str) -> DataFrame:
    """The sites that hurt the national index most in the three days up to 2025-04-01, with severity."""
    return recent_national_offenders(Tables(spark, root).contribution)


def worst_by_avg_failures(spark: SparkSession, root: str) -> DataFrame:
    """The ranked site with the highest average failures."""
    t = Tables(spark, root)
    return off.worst_by_avg_failures(off.site_offenders(t.contribution))


def submarket_offenders_all(spark: SparkSession, root: str) -> DataFrame:
    """Every submarket's offender ranking with severity, in one pass over the feed."""
    t = Tables(spark, root)
    return off.submarket_offenders_all(t.contribution, t.district_map)


def daily_offender_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Backfill every day's national ranking into a snapshot table and read it back."""
    from qualiscope.operators import snapshots
    from qualiscope.session import new_output_path

    path = new_output_path(spark, "offender_snapshots")
    snapshots.backfill_snapshots(Tables(spark, root).contribution, path)
    return snapshots.read_snapshots(spark, path)


def offender_page(
    contribution: DataFrame, district_map: DataFrame, submarket: str, districts=(), clusters=None, start=None, end=None,
    limit: int = 1000,
) -> tuple[DataFrame, DataFrame]:
    """A submarket's offenders by contribution and by failures side by side, and its actual trend.

    Both rankings and the trend read one stored copy of the sites' totals, so
    the feed is read once.
    """
    totals = off.site_totals(
        contribution, level=3, submarket=submarket, districts=list(districts), district_map=district_map,
        clusters=clusters, start=start, end=end,
    )
    totals = stored_copy(totals, "submarket_totals")
    rankings = {c: off.list_offenders(totals, district_map, criteria=c, limit=limit) for c in off.CRITERIA}
    return off.side_by_side(rankings), mk.market_actual_trend(rankings["contribution"])


def submarket_offender_report(
    spark: SparkSession, root: str, submarket: str = DEFAULT_SUBMARKET, districts=DEFAULT_DISTRICTS, folder: str | None = None
) -> DataFrame:
    """The offender page of a submarket's chosen districts.

    Its actual trend is written to ``folder`` as ``market_actual_trend``, by
    default under the shared work folder.
    """
    from qualiscope.session import new_output_path

    t = Tables(spark, root)
    offenders, trend = offender_page(t.contribution, t.district_map, submarket, districts)
    write_parts({"market_actual_trend": trend}, folder or new_output_path(spark, "submarket_offenders"))
    return offenders


def metric_correlation(spark: SparkSession, root: str) -> DataFrame:
    """How strongly the sites' mean failures of every two metrics go together."""
    return correlation.metric_correlation(Tables(spark, root).contribution)


def district_worklists(spark: SparkSession, root: str) -> DataFrame:
    """A worklist for every district: its worst sites for each metric, with the vendor to call."""
    t = Tables(spark, root)
    return off.district_worklists(t.contribution, t.district_map)
