"""5G cell jobs over a data folder: each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from qualiscope.operators import cells as c
from qualiscope.operators import forecast
from qualiscope.plans.report import report_sections
from qualiscope.sources.sinks import stored_copy
from qualiscope.sources.tables import Tables


def base(spark: SparkSession, root: str, bands=None, sectors=None, **scope) -> DataFrame:
    """The cell base for a scope, with the optional band and sector choice applied."""
    t = Tables(spark, root)
    return c.select_bands(c.cell_throughput(t.cell_counters, t.cell_dual_counters, **scope), bands, sectors)


def stored_base(spark: SparkSession, root: str) -> DataFrame:
    """The cell base, stored once, for reports that read it three times or more.

    Counters arrive about one row per cell and day, so the base is nearly as
    large as the raw counters: storing it pays off only for readers that
    would otherwise rebuild it three or more times (grids read it for their
    cells and each axis; page reports for every section).
    """
    return stored_copy(base(spark, root), "cell_base")


def cell_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Daily KPI table, written under the shared work folder and read back."""
    return stored_copy(c.cell_kpis(Tables(spark, root).cell_counters), "cell_kpis")


def dual_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Daily dual-connectivity throughputs per (ts, node, cell), ratios of summed counters."""
    return c.dual_kpis(Tables(spark, root).cell_dual_counters)


def cell_throughput(spark: SparkSession, root: str) -> DataFrame:
    """The cell base every 5G report reads: daily KPIs, dual-connectivity throughput, band, face and sector."""
    return base(spark, root)


def cell_throughput_band_77(spark: SparkSession, root: str) -> DataFrame:
    """The cell base with 'Band 77' chosen, which also selects the CBand and DOD carriers."""
    return base(spark, root, bands=["Band 77"])


def cell_radio_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Face, sector and band parsed from every distinct cell name."""
    return c.cell_radio_attributes(Tables(spark, root).cell_counters)


def throughput_summary(spark: SparkSession, root: str) -> DataFrame:
    """Headline numbers of the throughput report: rows, cells and mean bearer throughputs."""
    return c.throughput_summary(base(spark, root))


def throughput_trend(spark: SparkSession, root: str) -> DataFrame:
    """Daily plain means of bearer and cell throughput over the cell base."""
    return c.throughput_trend(base(spark, root))


def radio_facets(spark: SparkSession, root: str) -> DataFrame:
    """The bands and sectors present in the cell base, offered as filter choices."""
    # Both follow from a cell's name, and every counted cell is in the base.
    return c.radio_facets(c.cell_radio_attributes(Tables(spark, root).cell_counters))


def dormant_cells(spark: SparkSession, root: str) -> DataFrame:
    """Days with zero downlink bearer throughput per cell name, and whether the cell is ranked."""
    return c.dormant_cells(base(spark, root))


def slowest_cells(spark: SparkSession, root: str) -> DataFrame:
    """The ten cells with the lowest mean downlink bearer throughput, dormant cells left out."""
    return c.slowest_cells(base(spark, root))


def band_imbalance(spark: SparkSession, root: str) -> DataFrame:
    """The ten node sectors whose volume is most uneven across bands, one row per band."""
    return c.band_imbalance(base(spark, root))


def node_load_balance(spark: SparkSession, root: str) -> DataFrame:
    """The twenty nodes whose volume is most uneven over their cells, with each cell's share."""
    return c.node_load_balance(base(spark, root))


def face_load_balance(spark: SparkSession, root: str) -> DataFrame:
    """The twenty faces and sectors whose volume is most uneven over the nodes and bands serving them."""
    return c.face_load_balance(base(spark, root))


def node_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per node: distinct cells, total volume and mean bearer throughputs."""
    return c.node_summary(base(spark, root))


def node_traffic_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Sector-by-band volume matrix of every node, zero where nothing flows."""
    return c.node_traffic_matrix(base(spark, root))


def node_band_trends(spark: SparkSession, root: str) -> DataFrame:
    """Band-by-day mean throughput of every node, zero where a band has no row that day."""
    return c.node_band_trends(base(spark, root))


def throughput_report(cells_all: DataFrame, bands=None, sectors=None, top: int = 10) -> DataFrame:
    """Facets (before the band choice), summary, daily trend and slowest cells."""
    chosen = c.select_bands(cells_all, bands, sectors)
    return report_sections(
        {
            "facets": c.radio_facets(cells_all),
            "summary": c.throughput_summary(chosen),
            "trend": c.throughput_trend(chosen),
            "slowest_cells": c.slowest_cells(chosen, top),
        }
    )


def cell_throughput_report(spark: SparkSession, root: str) -> DataFrame:
    """The whole throughput page as one sectioned result: facets, summary, trend and slowest cells."""
    return throughput_report(stored_base(spark, root))


def node_report(cells_all: DataFrame, node: str | None = None, bands=None, sectors=None) -> DataFrame:
    """Facets, summary, sector x band traffic matrix and band trends of a node (or all nodes)."""
    chosen = c.select_bands(cells_all, bands, sectors)
    return report_sections(
        {
            "facets": c.radio_facets(cells_all if node is None else cells_all.filter(cells_all.node == node)),
            "summary": c.node_summary(chosen, node),
            "traffic_matrix": c.node_traffic_matrix(chosen, node),
            "band_trends": c.node_band_trends(chosen, node),
        }
    )


def node_detail_report(spark: SparkSession, root: str) -> DataFrame:
    """The whole node detail page as one sectioned result: facets, summary, matrix and band trends."""
    return node_report(stored_base(spark, root))


def cell_traffic_forecast(spark: SparkSession, root: str, as_of=dt.date(2025, 4, 1)) -> DataFrame:
    """Every cell's traffic in the coming week, and how well the last two weeks were predicted.

    The volumes are read for the level, the backtest and the forecast, so they are stored once.
    """
    volumes = forecast.daily_volumes(c.cell_kpis(Tables(spark, root).cell_counters), as_of)
    return forecast.cell_traffic_forecast(stored_copy(volumes, "cell_volumes"), as_of)
