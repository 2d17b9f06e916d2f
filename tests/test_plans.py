"""Physical plans: no Python in any job, filters and pruning reach the scan, top-k without a global sort."""

import contextlib
import inspect
import io
import os
import re

import pytest

from qualiscope.plans import cell_jobs, lookup_jobs, offender_jobs, scorecard_jobs, site_jobs, target_jobs

MODULES = [offender_jobs, site_jobs, cell_jobs, scorecard_jobs, lookup_jobs, target_jobs]
PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonUDF")


def jobs():
    out = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "root"] and not name.startswith("_"):
                out[name] = fn
    return out


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted_plan(df) -> str:
    """The formatted explain output, which lists pushed filters and read schemas in full."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def smallest():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize("name", sorted(jobs()))
def test_no_python_in_any_job(spark, smallest, name):
    plan = plan_text(jobs()[name](spark, smallest))
    assert not PYTHON_NODES.search(plan), plan


def test_offender_filters_reach_the_scan(spark, smallest):
    plan = formatted_plan(offender_jobs.site_offenders(spark, smallest))
    assert "StringStartsWith(focus_level,0)" in plan
    assert "In(metric," in plan
    assert "TakeOrderedAndProject" in plan


def test_offender_totals_hash_aggregate_the_scan(spark, smallest):
    lines = plan_text(offender_jobs.site_offenders(spark, smallest)).splitlines()
    scan_at = next(i for i, line in enumerate(lines) if "Scan parquet" in line and "contribution" in line)
    # The aggregate nearest above the scan combines rows in a hash map, not by sorting them.
    nearest = [line for line in lines[:scan_at] if "Aggregate" in line][-1]
    assert "HashAggregate" in nearest and "SortAggregate" not in nearest, "\n".join(lines)


def test_two_column_job_reads_two_columns(spark, smallest):
    plan = formatted_plan(lookup_jobs.dimension_values(spark, smallest))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas, plan
    assert all(set(re.findall(r"(\w+):", s)) == {"submarket", "cluster"} for s in schemas), schemas


def test_top_k_has_no_global_sort(spark, smallest):
    for job in (offender_jobs.site_offenders, scorecard_jobs.market_impact_ranking, cell_jobs.slowest_cells):
        plan = plan_text(job(spark, smallest))
        assert "TakeOrderedAndProject" in plan, job.__name__
        assert "rangepartitioning" not in plan, job.__name__


def final_plan(df) -> str:
    """The adaptive plan as it ran, after exchange reuse was decided."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "job",
    [cell_jobs.band_imbalance, cell_jobs.slowest_cells, cell_jobs.node_load_balance, cell_jobs.face_load_balance],
    ids=lambda f: f.__name__,
)
def test_cell_counters_are_read_once(spark, smallest, job):
    plan = final_plan(job(spark, smallest))
    scans = [line for line in plan.splitlines() if "Scan parquet" in line and "cell_counters" in line]
    assert len(scans) == 1, plan


def test_per_group_top_k_limits_before_the_shuffle(spark, smallest):
    lines = plan_text(offender_jobs.submarket_offenders_all(spark, smallest)).splitlines()
    partial = next(i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Partial" in line)
    final = next(i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Final" in line)
    # Top-down plan text: the final limit sits above the exchange on submarket, the partial one below it.
    between = lines[final:partial]
    assert any("Exchange hashpartitioning(submarket" in line for line in between), "\n".join(lines)


def test_top_groups_limit_each_task_before_the_single_partition(spark, smallest):
    lines = plan_text(cell_jobs.node_load_balance(spark, smallest)).splitlines()
    partial = next(i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Partial" in line)
    final = next(i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Final" in line)
    assert any("SinglePartition" in line for line in lines[final:partial]), "\n".join(lines)


def test_cleaned_feed_prunes_by_level(spark, smallest):
    from pyspark.sql import functions as F

    plan = formatted_plan(site_jobs.contribution_clean(spark, smallest).filter(F.col("level") == 0))
    assert re.search(r"PartitionFilters: \[[^\]]*level", plan), plan


def test_offender_histories_cut_the_feed_before_aggregating(spark, smallest):
    lines = plan_text(site_jobs.top_offender_histories(spark, smallest)).splitlines()
    semi = next(i for i, line in enumerate(lines) if "LeftSemi" in line)
    daily = next(i for i, line in enumerate(lines) if "HashAggregate(keys=[site_id" in line and "metric" in line)
    # Top-down plan text: the daily aggregate sits above the semi-join that cuts the feed.
    assert daily < semi, "\n".join(lines)


def test_period_bounds_reach_the_scan(spark, smallest):
    plan = formatted_plan(offender_jobs.national_offenders_recent(spark, smallest))
    assert "GreaterThanOrEqual(period_start,2025-03-30T00:00)" in plan
    assert "LessThanOrEqual(period_end,2025-04-01T23:59:59)" in plan


def test_lookups_are_broadcast(spark, smallest):
    for job in (offender_jobs.site_offenders, lookup_jobs.site_districts, scorecard_jobs.named_metric_facts):
        plan = plan_text(job(spark, smallest))
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan, job.__name__


def test_changes_move_a_grid_once_and_never_join_it(spark, smallest):
    lines = plan_text(site_jobs.site_failure_change(spark, smallest)).splitlines()
    joins = [i for i, line in enumerate(lines) if "Join" in line]
    # The one join pairs the axes; its rows, the grid's, are dealt by series for the window above.
    assert len(joins) == 1, "\n".join(lines)
    moves = [line for line in lines[: joins[0]] if "Exchange" in line]
    assert len(moves) == 1 and "hashpartitioning(site_id" in moves[0] and "metric_label" in moves[0], "\n".join(lines)


def test_day_totals_add_up_a_grid_where_it_is_built(spark, smallest):
    lines = plan_text(site_jobs.site_day_total(spark, smallest)).splitlines()
    first_join = next(i for i, line in enumerate(lines) if "Join" in line)
    assert any("HashAggregate(keys=[site_id" in line for line in lines[:first_join]), "\n".join(lines)
    assert not any("Exchange" in line for line in lines[:first_join]), "\n".join(lines)
