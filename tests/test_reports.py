"""Each section of a page report, read back out of it, equals the job that computes that part alone."""

import os

import pytest

from qualiscope.plans import cell_jobs, lookup_jobs, site_jobs, target_jobs
from qualiscope.plans.report import section
from tests.compare import assert_same_rows

REPORTS = {
    site_jobs.site_detail_report: {
        "daily": site_jobs.site_daily,
        "stats": site_jobs.site_series_stats,
        "grid": site_jobs.site_failure_grid,
        "change": site_jobs.site_failure_change,
        "day_total": site_jobs.site_day_total,
        "top_metrics": site_jobs.site_top_metrics,
    },
    cell_jobs.cell_throughput_report: {
        "facets": cell_jobs.radio_facets,
        "summary": cell_jobs.throughput_summary,
        "trend": cell_jobs.throughput_trend,
        "slowest_cells": cell_jobs.slowest_cells,
    },
    cell_jobs.node_detail_report: {
        "facets": cell_jobs.radio_facets,
        "summary": cell_jobs.node_summary,
        "traffic_matrix": cell_jobs.node_traffic_matrix,
        "band_trends": cell_jobs.node_band_trends,
    },
    target_jobs.market_targets_report: {
        "weekly_targets": target_jobs.weekly_targets,
        "default_series": target_jobs.target_series_default,
        "target_stats": target_jobs.target_stats,
        "overall_targets": target_jobs.overall_targets,
        "latest_overall": target_jobs.latest_overall_targets,
        "target_grid": target_jobs.target_grid,
        "actual_trend": site_jobs.market_actual_trend,
        "actual_stats": site_jobs.market_actual_stats,
        "actual_grid": site_jobs.market_actual_grid,
        "hierarchy": target_jobs.geo_hierarchy,
    },
    lookup_jobs.dashboard_filters: {
        "dimension_values": lookup_jobs.dimension_values,
        "cluster_map": lookup_jobs.cluster_map_summary,
        "cluster_options": lookup_jobs.cluster_options,
        "unmapped_submarkets": lookup_jobs.unmapped_submarkets,
        "districts": lookup_jobs.district_list,
    },
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("report", list(REPORTS), ids=lambda f: f.__name__)
def test_sections_equal_their_jobs(spark, report, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    result = report(spark, folder)
    names = {r.section for r in result.select("section").distinct().collect()}
    assert set(REPORTS[report]) <= names
    for name, job in REPORTS[report].items():
        alone = job(spark, folder)
        part = section(result, name, alone.schema)
        assert part.columns == alone.columns, name
        assert_same_rows(part.collect(), alone.collect(), f"{report.__name__}.{name}")
