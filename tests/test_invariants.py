"""Invariants that hold whatever the data: shares, distances, grid sizes, repartitioning."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from qualiscope.operators import cells, drilldown, offenders
from qualiscope.sources.tables import Tables
from tests.compare import assert_same_rows


def test_severity_shares_sum_to_100(spark, sf001):
    t = Tables(spark, sf001)
    graded = offenders.with_severity(offenders.site_offenders(t.contribution))
    total = graded.agg(F.sum("share_pct")).first()[0]
    assert abs(total - 100.0) < 1e-6


def test_per_submarket_shares_sum_to_100(spark, sf001):
    t = Tables(spark, sf001)
    graded = offenders.submarket_offenders_all(t.contribution)
    sums = graded.groupBy("submarket").agg(F.sum("share_pct").alias("s"), F.sum(F.abs("total_contribution")).alias("d"))
    for row in sums.collect():
        assert row.d == 0 or abs(row.s - 100.0) < 1e-6, row


def test_load_balance_distances_sum_to_zero(spark, sf001):
    t = Tables(spark, sf001)
    base = cells.cell_throughput(t.cell_counters, t.cell_dual_counters)
    balance = cells.node_load_balance(base)
    per_node = balance.groupBy("node").agg(
        F.sum("delta_from_equal").alias("d"), F.sum("percent_of_total").alias("p"), F.first("total_vol").alias("t")
    )
    for row in per_node.collect():
        assert abs(row.d) < 1e-6 * max(1.0, abs(row.t)), row
        assert row.t <= 0 or abs(row.p - 100.0) < 1e-6, row


def test_site_grid_is_the_product_of_its_axes(spark, sf001):
    daily = drilldown.site_daily(Tables(spark, sf001).contribution)
    grid = drilldown.site_failure_grid(daily)
    axes = daily.groupBy("site_id").agg(
        (F.countDistinct("metric_label") * F.countDistinct("day")).alias("cells")
    )
    sizes = grid.groupBy("site_id").count().join(axes, ["site_id"])
    assert sizes.filter(F.col("count") != F.col("cells")).count() == 0
    assert grid.count() == axes.agg(F.sum("cells")).first()[0]


def test_ranking_survives_repartitioning(spark, sf001):
    t = Tables(spark, sf001)
    shuffled = t.contribution.repartition(13, "metric")
    for criteria in ("contribution", "failures"):
        a = offenders.site_offenders(t.contribution, criteria=criteria).collect()
        b = offenders.site_offenders(shuffled, criteria=criteria).collect()
        assert_same_rows(a, b)


def test_odd_rows_rank_without_duplicates(spark):
    odd = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    ranked = offenders.site_offenders(odd.contribution, odd.district_map)
    assert ranked.count() == ranked.select("site_id").distinct().count()
    assert sorted(r["rank"] for r in ranked.collect()) == list(range(1, ranked.count() + 1))


def test_hot_site_totals_match_brute_force(spark):
    from qualiscope.sources.tables import SCHEMAS

    # Made-up feed: 90,000 national rows, a third of them on one hot site, over 24 tasks.
    n = 90_000
    rows = spark.range(0, n, numPartitions=24).select(
        F.when(F.col("id") % 3 == 0, F.lit("00000001")).otherwise(F.format_string("%08d", F.col("id") % 997 + 2)).alias("site_id"),
        F.lit("VOICE_CDR_RET_25").alias("metric"),
        F.lit("0-National").alias("focus_level"),
        F.lit(dt.datetime(2025, 3, 1)).alias("period_start"),
        F.lit(dt.datetime(2025, 3, 1, 23, 59, 59)).alias("period_end"),
        (F.col("id") % 7).cast("double").alias("extra_failures"),
        (-(F.col("id") % 5)).cast("double").alias("idx_contr"),
        F.lit(None).cast("double").alias("actual"),
        F.lit(None).cast("double").alias("target"),
        F.lit("SUB A").alias("submarket"),
        F.when(F.col("id") % 2 == 0, F.lit("C1")).otherwise(F.lit("C2")).alias("cluster"),
        F.lit("V").alias("vendor"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS["contribution"]])
    ranked = offenders.site_offenders(rows, limit=2000).toPandas().set_index("site_id")
    raw = rows.select("site_id", "extra_failures", "idx_contr").toPandas()
    want = raw.groupby("site_id").agg(
        total_failures=("extra_failures", "sum"), total_contribution=("idx_contr", "sum"), record_count=("idx_contr", "size")
    )
    assert len(ranked) == len(want)
    joined = ranked.join(want, rsuffix="_want")
    assert (joined.record_count == joined.record_count_want).all()
    assert ((joined.total_failures - joined.total_failures_want).abs() < 1e-6).all()
    assert ((joined.total_contribution - joined.total_contribution_want).abs() < 1e-6).all()
    assert ranked.loc["00000001", "record_count"] == n // 3
    assert ranked.loc["00000001", "cluster"] == "C2"


def test_export_round_trip_on_odd_rows(spark):
    from qualiscope.operators.reports import EXPORT_COLUMNS, offender_export_rows
    from qualiscope.plans.site_jobs import export_offenders

    odd = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    ranked = offenders.site_offenders(odd.contribution, odd.district_map)
    rows = offender_export_rows(ranked, districts=["North", 'Say "hi", east'])
    path = export_offenders(ranked, os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "csv"),
                            districts=["North", 'Say "hi", east'])
    back = (
        spark.read.option("header", True).option("escape", '"').option("multiLine", True)
        .schema(rows.schema).csv(path)
    )
    assert back.columns == EXPORT_COLUMNS
    assert_same_rows(back.collect(), rows.collect(), EXPORT_COLUMNS)


def test_vendor_layout_round_trip_on_odd_rows(spark):
    from qualiscope.operators.reports import VENDOR_EXPORT_COLUMNS, vendor_export_rows
    from qualiscope.plans.site_jobs import export_offenders

    odd = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    ranked = offenders.site_totals_all_levels(odd.contribution)
    # An empty field reads back as null, so the filter text is made non-empty here.
    rows = vendor_export_rows(ranked, districts=["North"])
    path = export_offenders(
        ranked, os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "csv"), districts=["North"], layout="vendor"
    )
    back = (
        spark.read.option("header", True).option("escape", '"').option("multiLine", True)
        .schema(rows.schema).csv(path)
    )
    assert back.columns == VENDOR_EXPORT_COLUMNS
    got = back.collect()
    assert_same_rows(got, rows.collect(), VENDOR_EXPORT_COLUMNS)
    assert {r.aggregation_type for r in got} == {"All Metrics"} and {r.district for r in got} == {"-"}


def test_snapshots_equal_the_single_day_ranking(spark, sf001):
    from qualiscope.operators import snapshots
    from qualiscope.plans.offender_jobs import recent_national_offenders

    feed = Tables(spark, sf001).contribution
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "snapshots")
    written = snapshots.backfill_snapshots(feed, path)
    stored = snapshots.read_snapshots(spark, path)
    for day in (written[2], written[len(written) // 2], written[-1]):
        got = stored.filter(F.col("as_of") == F.lit(day)).drop("as_of")
        want = recent_national_offenders(feed, as_of=day)
        assert_same_rows(got.collect(), want.select(*got.columns).collect(), got.columns)


def test_every_submarket_ranking_equals_the_single_submarket_one(spark, sf001):
    t = Tables(spark, sf001)
    everything = offenders.submarket_offenders_all(t.contribution, t.district_map)
    counts = everything.groupBy("submarket").count().orderBy(F.desc("count"), "submarket").collect()
    for submarket in (counts[0].submarket, counts[-1].submarket):
        got = everything.filter(F.col("submarket") == submarket).drop("submarket")
        single = offenders.with_severity(offenders.site_offenders(t.contribution, t.district_map, submarket=submarket))
        assert_same_rows(got.collect(), single.select(*got.columns).collect(), got.columns)
