"""Impact scorecard jobs over a data folder: each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from qualiscope.operators import scorecard as sc
from qualiscope.session import new_output_path
from qualiscope.sources.sinks import stored_copy, write_parts
from qualiscope.sources.tables import Tables

AS_OF = dt.date(2025, 4, 1)


def scorecard_impact(spark: SparkSession, root: str) -> DataFrame:
    """Every scorecard row with its impact recomputed from its value."""
    return sc.scorecard_impact(Tables(spark, root).scorecard)


def market_impact_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The twenty markets losing the most index points, with the loss per curve metric."""
    return sc.market_impact_ranking(Tables(spark, root).scorecard)


def market_detail(spark: SparkSession, root: str) -> DataFrame:
    """Each market's daily metric values, impacts and day total."""
    return sc.market_detail(Tables(spark, root).scorecard)


def metric_trend(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean value and mean impact of each metric across markets."""
    return sc.metric_trend(Tables(spark, root).scorecard)


def impact_summary(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard totals: rows, markets, total impact, impact per row and per metric."""
    return sc.impact_summary(Tables(spark, root).scorecard)


def worst_markets(spark: SparkSession, root: str) -> DataFrame:
    """The five markets with the largest summed impact."""
    return sc.worst_markets(Tables(spark, root).scorecard)


def scorecard_profile(spark: SparkSession, root: str) -> DataFrame:
    """Markets, metrics and labels, day range, row count and mean stored impact of the scorecard."""
    return sc.scorecard_profile(Tables(spark, root).scorecard)


def named_metric_facts(spark: SparkSession, root: str) -> DataFrame:
    """Metric vault facts joined to their metric names."""
    t = Tables(spark, root)
    return sc.named_metric_facts(t.metric_facts, t.metric_dim)


def metric_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Roll the metric vault up into the daily market scorecard and write it as a table."""
    t = Tables(spark, root)
    return stored_copy(sc.metric_rollup(t.metric_facts, t.metric_dim, AS_OF), "scorecard")


def vault_market_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The market impact ranking computed straight from the metric vault rollup."""
    t = Tables(spark, root)
    return sc.market_impact_ranking(sc.metric_rollup(t.metric_facts, t.metric_dim, AS_OF))


def index_status_series(spark: SparkSession, root: str) -> DataFrame:
    """Daily market-level overall index, its targets and traffic-light colour, last 90 days."""
    return sc.index_status_series(Tables(spark, root).index_status, AS_OF)


def scorecard_history(spark: SparkSession, root: str) -> DataFrame:
    """The scorecard for every period grain and reporting level, from the metric vault."""
    t = Tables(spark, root)
    return sc.scorecard_history(t.metric_facts, t.metric_dim)


def market_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Markets by how many more index points they lose than a month ago, with the metric behind it."""
    return sc.market_change_drivers(Tables(spark, root).scorecard, AS_OF)


def index_breaches(spark: SparkSession, root: str) -> DataFrame:
    """Alert list: runs of days on which an index stayed below its yellow target."""
    return sc.index_breaches(Tables(spark, root).index_status)


def impact_sheet(spark: SparkSession, root: str) -> DataFrame:
    """The analysts' daily sheet of lost points per market, straight from the metric vault."""
    t = Tables(spark, root)
    return sc.impact_sheet(sc.metric_rollup(t.metric_facts, t.metric_dim, AS_OF))


def impact_dashboard_report(
    spark: SparkSession, root: str, folder: str | None = None, *, start=None, end=None, market: str | None = None,
    metric: str | None = None, limit: int = 20,
) -> DataFrame:
    """The whole impact dashboard: the worst markets with every metric, and the tables behind its other panels.

    Those are written to ``folder`` as ``market_detail``, ``metric_trend``,
    ``impact_summary`` and ``worst_markets``, by default under the shared work folder.
    """
    scores = Tables(spark, root).scorecard
    panels = {
        "market_detail": sc.market_detail(scores, market, start, end),
        "metric_trend": sc.metric_trend(scores, metric, start, end),
        "impact_summary": sc.impact_summary(scores, start, end),
        "worst_markets": sc.worst_markets(scores, start, end),
    }
    write_parts(panels, folder or new_output_path(spark, "impact_dashboard"))
    return sc.impact_report(scores, start, end, market, metric, limit)


def scorecard_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Bring the stored scorecard up to date from the metric vault and write it as a new table."""
    t = Tables(spark, root)
    fresh = stored_copy(sc.metric_rollup(t.metric_facts, t.metric_dim, AS_OF), "vault_rollup")
    return stored_copy(sc.refreshed_scorecard(t.scorecard, fresh), "scorecard")
