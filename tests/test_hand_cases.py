"""Hand-computed cases for the rules that are easy to get wrong.

All inputs here are small rows made up for the test.
"""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from qualiscope.functions import labels, radio
from qualiscope.functions.impact import impact
from qualiscope.functions.numeric import clean_nonnegative, clean_signed, round_half_up
from qualiscope.functions.periods import week_label
from qualiscope.operators import cells, drilldown, lookups, offenders
from qualiscope.sources.tables import SCHEMAS

INF = float("inf")
NAN = float("nan")


def contribution(spark, rows):
    """Contribution rows from (site_id, metric, focus_level, day, failures, contribution) tuples."""
    full = []
    for site, metric, level, day, failures, contr in rows:
        start = dt.datetime.combine(day, dt.time())
        full.append((site, metric, level, start, start.replace(hour=23, minute=59, second=59), failures, contr,
                     88.0, 90.0, "SUB A", "CL1", "V1"))
    return spark.createDataFrame(full, SCHEMAS["contribution"])


def test_cell_name_parsing(spark):
    cases = [
        ("F1_N077A_1", "F1", "A", "CBand"), ("F1_N077B_2", "F1", "B", "DOD"), ("F1_N077C_3", "F1", "C", "Band 77"),
        ("F1_N077A_12", "F1", "A", "CBand"), ("F1_N005A_1", "F1", "A", "Band 5"), ("F1_N077_1", None, None, "Band 77"),
        ("F1_N077A_X", None, None, "Band 77"), ("F1_Z_N077A_1", None, None, "CBand"), ("F1_N077A", None, None, "Unknown"),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "cell string")
    got = {r.cell: (r.face, r.sector, r.band) for r in df.select(
        "cell", radio.face("cell").alias("face"), radio.sector("cell").alias("sector"), radio.band("cell").alias("band")
    ).collect()}
    assert got == {c[0]: c[1:] for c in cases}


def test_cleaning(spark):
    df = spark.createDataFrame([(None,), (NAN,), (INF,), (-3.0,), (2.5,)], "x double")
    rows = df.select(clean_nonnegative("x").alias("n"), clean_signed("x").alias("s")).collect()
    assert [r.n for r in rows] == [0.0, 0.0, 0.0, 0.0, 2.5]
    assert [r.s for r in rows] == [0.0, 0.0, 0.0, -3.0, 2.5]


def test_round_half_up(spark):
    df = spark.createDataFrame([(2.5,), (-2.5,), (0.125,), (1e300,), (NAN,)], "x double")
    rows = [r[0] for r in df.select(round_half_up("x", 0)).collect()]
    assert rows[:2] == [3.0, -2.0]
    assert rows[3] == 1e300 and math.isnan(rows[4])
    assert df.select(round_half_up("x", 2)).collect()[2][0] == 0.13


def test_offender_totals_clean_after_ranking(spark):
    day = dt.date(2025, 3, 31)
    rows = [
        ("S1", "VOICE_CDR_RET_25", "0-National", day, 10.0, -1.0),
        ("S1", "VOICE_CDR_RET_25", "0-National", day, -4.0, -1.0),
        ("S2", "VOICE_CDR_RET_25", "0-National", day, 1.0, 2.0),
        ("S3", "VOICE_CDR_RET_25", "0-National", day, 1.0, None),
        ("S4", "NOT_IN_CATALOG", "0-National", day, 1.0, -9.0),
        ("S5", "VOICE_CDR_RET_25", "3-Submarket", day, 1.0, -9.0),
    ]
    out = offenders.site_offenders(contribution(spark, rows)).orderBy("rank").collect()
    assert [r.site_id for r in out] == ["S1", "S2", "S3"]
    assert (out[0].total_failures, out[0].avg_failures) == (6.0, 3.0)
    assert out[2].avg_contribution == 0.0 and out[2].rank == 3


def test_severity_shares(spark):
    df = spark.createDataFrame(
        [(i + 1, f"S{i}", 0.0, t) for i, t in enumerate([-916.0, 50.0, -25.0, 5.0, 4.0])],
        "rank int, site_id string, total_failures double, total_contribution double",
    )
    out = offenders.with_severity(df).orderBy("rank").collect()
    assert [round(r.share_pct, 6) for r in out] == [91.6, 5.0, 2.5, 0.5, 0.4]
    assert [r.severity for r in out] == ["CRITICAL", "CRITICAL", "HIGH", "MEDIUM", "LOW"]


def test_district_filter_fails_open(spark):
    day = dt.date(2025, 3, 31)
    rows = contribution(spark, [("S1", "VOICE_CDR_RET_25", "3-Submarket", day, 1.0, 1.0)])
    dmap = spark.createDataFrame([("SUB A", 1, " S1 ", " North ")], SCHEMAS["district_map"])
    assert lookups.sites_in_districts(rows, dmap, "SUB A", ["Nowhere"]).count() == 1
    assert lookups.sites_in_districts(rows, dmap, "SUB A", ["Nowhere"], strict=True).count() == 0
    assert lookups.sites_in_districts(rows, dmap, "SUB A", ["North"]).count() == 1


def test_district_lookup_last_line_wins(spark):
    dmap = spark.createDataFrame(
        [("SUB A", 1, "S1", "East"), ("SUB A", 2, "S1 ", None), ("SUB A", 3, " S1", "  West "), ("SUB A", 4, "S2", "")],
        SCHEMAS["district_map"],
    )
    got = {(r.site_id, r.district) for r in lookups.district_lookup(dmap).collect()}
    assert got == {("S1", "West"), ("S2", "")}


def test_failure_grid_with_nulls_and_shared_labels(spark):
    one, two = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    daily = spark.createDataFrame(
        [
            ("S1", "A", one, 1.0), ("S1", "A", one, 2.0), ("S1", "B", two, 5.0), ("S1", None, one, 7.0),
            ("S1", "A", None, 9.0), (None, "A", one, 4.0), ("S2", "A", one, None), ("S2", "", two, 6.0),
        ],
        "site_id string, metric_label string, day date, avg_failures double",
    )
    grid = [tuple(r) for r in drilldown.site_failure_grid(daily).collect()]
    filled = {("S1", "A", one): 3.0, ("S1", "B", two): 5.0, ("S2", "", two): 6.0}
    cells = [("S1", a, b) for a in ("A", "B", None) for b in (one, two, None)]
    cells += [("S2", a, b) for a in ("A", "") for b in (one, two)]
    assert len(grid) == len(cells)
    assert {r[:3]: r[3] for r in grid} == {c: filled.get(c, 0.0) for c in cells}
    assert drilldown.site_failure_grid(daily.limit(0)).count() == 0


def test_failure_change(spark):
    grid = spark.createDataFrame(
        [("S1", "V-CDR", dt.date(2025, 1, d), v) for d, v in ((1, 10.0), (2, 0.0), (3, 5.0))],
        "site_id string, metric_label string, day date, failures double",
    )
    out = drilldown.site_failure_change(grid).orderBy("day").collect()
    assert [r.change for r in out] == [None, -10.0, 5.0]
    assert [r.pct_change for r in out] == [None, -100.0, 0.0]
    assert [r.direction for r in out] == [None, "down", "up"]


@pytest.mark.parametrize(
    "metric,value,expected",
    [
        ("LTE_IQI_NS_ESO_25", 0.01, 3.120245), ("LTE_IQI_QUALITY_25", 0.01, 0.548905),
        ("VOLTE_CDR_MOMT_ACC_25", 0.01, 1.388439), ("VOICE_CDR_RET_25", 0.01, 7.205691),
        ("VOLTE_RAN_ACBACC_25_ALL", 0.01, 3.421946), ("ALLRAT_UL_TPUT_25", 20.0, 4.802570),
        ("ALLRAT_DDR_25", 0.5, 0.0), ("ALLRAT_UL_TPUT_25", -1e6, 0.0),
    ],
)
def test_impact_curves(spark, metric, value, expected):
    df = spark.createDataFrame([(metric, value)], "metric string, value double")
    assert round(df.select(impact("metric", "value")).first()[0], 6) == expected


def test_ratio_of_sums(spark):
    ts = dt.datetime(2025, 3, 3)
    base = {c.name: None for c in SCHEMAS["cell_counters"]}
    rows = []
    for kbits, secs in ((1000.0, 1.0), (9000.0, 3.0)):
        r = dict(base, ts=ts, node="G1", cell="F1_N077A_1", dl_bearer_kbits=kbits, dl_bearer_secs=secs)
        rows.append(tuple(r[c.name] for c in SCHEMAS["cell_counters"]))
    out = cells.cell_kpis(spark.createDataFrame(rows, SCHEMAS["cell_counters"])).first()
    assert out.dl_bearer_mbps == 2.5
    assert out.ul_bearer_mbps == 0.0 and out.dl_nsa_mbps is None


def test_dormant_cut(spark):
    rows = [("A", 0.0)] * 4 + [("B", 0.0)] * 5 + [("B", 1.0)]
    df = spark.createDataFrame(rows, "cell string, dl_bearer_mbps double")
    got = {r.cell: (r.zero_days, r.kept) for r in cells.dormant_cells(df).collect()}
    assert got == {"A": (4, True), "B": (5, False)}


def test_node_load_balance(spark):
    df = spark.createDataFrame(
        [("N1", f"C{i}", "Band 5", v, 0.0, 10.0) for i, v in enumerate([60.0, 30.0, 0.0])],
        "node string, cell string, band string, dl_gb double, ul_gb double, dl_bearer_mbps double",
    )
    out = cells.node_load_balance(df).orderBy("cell").collect()
    assert {r.delta for r in out} == {60.0} and {r.equal_share for r in out} == {30.0}
    assert [r.delta_from_equal for r in out] == [30.0, 0.0, -30.0]


def test_week_labels(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 1),), (dt.date(2025, 1, 5),), (dt.date(2023, 1, 1),)], "d date")
    assert [r[0] for r in df.select(week_label("d")).collect()] == ["2025-W00", "2025-W01", "2023-W01"]


def test_report_labels(spark):
    df = spark.createDataFrame([(v,) for v in (-1.0, 999.5, 1234.0, 999999.0, 3000000.0, None)], "x double")
    got = [r[0] for r in df.select(labels.failures_label("x")).collect()]
    assert got == ["0", "1K", "1.2K", "1000K", "3M", "0"]
    contr = spark.createDataFrame([(v,) for v in (0.01234, -12.345, -2500.0, 0.0, NAN)], "x double")
    got = [r[0] for r in contr.select(labels.contribution_label("x")).collect()]
    assert got == ["0.0123", "-12.35", "-2.5K", "0.00", "0"]


def test_trim_removes_unicode_spaces(spark):
    from qualiscope.functions.util import strip_space

    # Made-up values with a no-break space, an ideographic space, tabs and inner blanks.
    df = spark.createDataFrame([("\u00a0 North\u3000Bay \t",), ("\u3000",), (None,)], "v string")
    assert [r[0] for r in df.select(strip_space("v")).collect()] == ["North\u3000Bay", "", None]


def test_market_trend_views_with_active_labels(spark):
    from qualiscope.operators import markets

    # Made-up trend points: two labels over two days, one zero value.
    trend = spark.createDataFrame(
        [(dt.date(2025, 3, 1), "V-CDR", 90.0, 2), (dt.date(2025, 3, 2), "V-CDR", 0.0, 1), (dt.date(2025, 3, 2), "NS/ESO", 80.0, 1)],
        "day date, metric string, value double, count bigint",
    )
    active = ["V-CDR", "D-ACC"]
    grid = {(r.metric, r.day): r.value for r in markets.market_actual_grid(trend, active).collect()}
    assert grid == {
        ("V-CDR", dt.date(2025, 3, 1)): 90.0, ("V-CDR", dt.date(2025, 3, 2)): None,
        ("D-ACC", dt.date(2025, 3, 1)): None, ("D-ACC", dt.date(2025, 3, 2)): None,
    }
    stats = markets.market_actual_stats(trend, active).first()
    assert (stats.avg_score, stats.latest_score, stats.metric_count, stats.point_count) == (45.0, 0.0, 2, 2)
    default = markets.market_actual_stats(trend).first()
    assert (default.avg_score, default.latest_score, default.metric_count, default.point_count) == (56.67, 80.0, 2, 3)


def test_ranking_order_with_nan_infinity_and_null(spark):
    day = dt.date(2025, 3, 31)
    # Made-up sites: one each with a negative, NaN, +infinity and null measure.
    rows = [
        ("S1", "VOICE_CDR_RET_25", "0-National", day, 5.0, -1.0),
        ("S2", "VOICE_CDR_RET_25", "0-National", day, NAN, NAN),
        ("S3", "VOICE_CDR_RET_25", "0-National", day, INF, INF),
        ("S4", "VOICE_CDR_RET_25", "0-National", day, None, None),
    ]
    feed = contribution(spark, rows)
    by_contribution = [r.site_id for r in offenders.site_offenders(feed).orderBy("rank").collect()]
    assert by_contribution == ["S1", "S3", "S2", "S4"]
    by_failures = offenders.site_offenders(feed, criteria="failures").orderBy("rank").collect()
    assert [r.site_id for r in by_failures] == ["S2", "S3", "S1", "S4"]
    assert [r.total_failures for r in by_failures] == [0.0, 0.0, 5.0, 0.0]


def test_failure_shares_round_the_part_not_the_whole(spark):
    df = spark.createDataFrame(
        [(1, "S1", 7.5, 0.0), (2, "S2", 2.5, 0.0)],
        "rank int, site_id string, total_failures double, total_contribution double",
    )
    out = offenders.with_severity(df, "failures").orderBy("rank").collect()
    assert [r.share_pct for r in out] == [80.0, 30.0]


def test_index_colours(spark):
    from qualiscope.operators.scorecard import index_status_series

    day = dt.date(2025, 3, 1)
    colours = ["GREEN", "LIGHTGREEN", "YELLOW", "RED", "green", "BLUE", None]
    df = spark.createDataFrame(
        [(day, day, 2, f"R,M{i},C", "CQI2025", 0.9, 0.95, 0.85, c) for i, c in enumerate(colours)],
        SCHEMAS["index_status"],
    )
    got = {r.market: r.color for r in index_status_series(df).collect()}
    assert [got[f"M{i}"] for i in range(len(colours))] == ["DARKGREEN", "LIGHTGREEN", "YELLOW", "RED", "RED", "RED", "RED"]


def test_target_window_holds_weeks_plus_one_sundays(spark):
    from qualiscope.operators import targets

    sundays = [dt.date(2024, 12, 29) + dt.timedelta(days=7 * i) for i in range(16)]
    rows = [(w, 3, "R,A,North Bay", "X_CQI25", "X_CQI25", "S", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0) for w in sundays]
    df = spark.createDataFrame(rows, SCHEMAS["targets"])
    on_sunday = targets.weekly_targets(df, "North Bay", weeks=12, as_of=dt.date(2025, 3, 30))
    assert on_sunday.count() == 13
    on_tuesday = targets.weekly_targets(df, "North Bay", weeks=12, as_of=dt.date(2025, 4, 1))
    assert on_tuesday.count() == 12
    assert targets.weekly_targets(df, "Bay", weeks=12).count() == 0


def test_latest_overall_targets_read_zero_as_missing(spark):
    from qualiscope.operators import targets

    overall = spark.createDataFrame(
        [(dt.date(2025, 3, 23), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0), (dt.date(2025, 3, 30), 0.0, 80.125, None, 90.0, 0.0, 0.0)],
        "week date, cqi_green double, cqi_yellow double, cqi_yoy double, cqg_green double, cqg_yellow double, cqg_yoy double",
    )
    r = targets.latest_overall_targets(overall).first()
    assert (r.week, r.green_target, r.yellow_target, r.yoy_target, r.latest_score) == (
        dt.date(2025, 3, 30), 90.0, 80.13, None, None,
    )


def test_default_series_skips_overall_scores_and_breaks_ties(spark):
    from qualiscope.operators import targets

    week = dt.date(2025, 3, 2)
    rows = [
        (week, 3, "R,A,S1", "CQI2025", "CQI2025"),
        (week, 3, "R,A,S1", "B_CQI25", None),
        (week, 3, "R,A,S1", "Z_CQI25", "C_CQI25"),
        (week + dt.timedelta(days=7), 3, "R,A,S1", "A_CQI25", "A_CQI25"),
        (week, 3, "R,A,S2", "CQG2025", ""),
    ]
    full = [r + ("S", None, None, None, None, None, None) for r in rows]
    weekly = targets.weekly_targets(spark.createDataFrame(full, SCHEMAS["targets"]), as_of=dt.date(2025, 4, 1))
    got = {r.submarket: (r.series, r.series_count) for r in targets.target_series_default(weekly).collect()}
    assert got == {"S1": ("C_CQI25", 4), "S2": (None, 1)}


def test_cluster_options_fall_back_to_every_observed_cluster(spark):
    day = dt.date(2025, 3, 31)
    feed = contribution(spark, [("S1", "VOICE_CDR_RET_25", "3-Submarket", day, 1.0, 1.0)]).unionByName(
        contribution(spark, [("S2", "VOICE_CDR_RET_25", "3-Submarket", day, 1.0, 1.0)])
        .withColumn("submarket", F.lit("SUB B")).withColumn("cluster", F.lit("CL9"))
    )
    cmap = spark.createDataFrame([(" SUB A ", "CLX"), ("SUB A", " "), (None, "CLY")], SCHEMAS["cluster_map"])
    got = {(r.submarket, r.cluster, r.mapped) for r in lookups.cluster_options(feed, cmap).collect()}
    assert got == {("SUB A", "CLX", True), ("SUB B", "CL1", False), ("SUB B", "CL9", False)}


def test_period_bounds_ignore_time_zones(spark):
    from qualiscope.functions.periods import day_last_second, day_start

    # Made-up rows right at the bounds, read in a session whose zone is far from UTC.
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        df = spark.createDataFrame(
            [(dt.datetime(2025, 3, 30, 0, 0, 0),), (dt.datetime(2025, 3, 29, 23, 59, 59),), (dt.datetime(2025, 4, 1, 23, 59, 59),)],
            "ts timestamp_ntz",
        )
        kept = df.filter((F.col("ts") >= day_start("2025-03-30")) & (F.col("ts") <= day_last_second("2025-04-01")))
        assert sorted(r.ts for r in kept.collect()) == [dt.datetime(2025, 3, 30), dt.datetime(2025, 4, 1, 23, 59, 59)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_district_choice_as_a_dataframe(spark):
    day = dt.date(2025, 3, 31)
    rows = contribution(spark, [(s, "VOICE_CDR_RET_25", "3-Submarket", day, 1.0, 1.0) for s in ("S1", "S2", "S3", "S4")])
    dmap = spark.createDataFrame(
        [("SUB A", 1, "S1", "North"), ("SUB A", 2, "S2", "South"), ("SUB B", 1, "S3", "North")], SCHEMAS["district_map"]
    )
    # Districts are matched within their own submarket, after trimming the choice.
    choice = spark.createDataFrame([("SUB A", " North "), ("SUB B", "North")], "submarket string, district string")
    kept = {r.site_id for r in lookups.sites_in_district_choice(rows, dmap, choice).collect()}
    assert kept == {"S1", "S3"}
    nothing = spark.createDataFrame([("SUB A", "West")], "submarket string, district string")
    assert lookups.sites_in_district_choice(rows, dmap, nothing).count() == 4
    assert lookups.sites_in_district_choice(rows, dmap, nothing, strict=True).count() == 0


def test_metric_by_code_or_label(spark):
    day = dt.date(2025, 3, 31)
    rows = contribution(spark, [
        ("S1", "VOICE_CDR_RET_25", "0-National", day, 1.0, -2.0),
        ("S1", "ALLRAT_DDR_25", "0-National", day, 9.0, -9.0),
        ("S2", "VOICE_CDR_RET_25", "0-National", day, 2.0, -1.0),
    ])
    by_code = offenders.site_offenders(rows, metric="VOICE_CDR_RET_25").orderBy("rank").collect()
    by_label = offenders.site_offenders(rows, metric="V-CDR").orderBy("rank").collect()
    assert [(r.site_id, r.metric, r.total_contribution) for r in by_code] == [("S1", "V-CDR", -2.0), ("S2", "V-CDR", -1.0)]
    assert by_label == by_code
    assert offenders.site_offenders(rows, metric="voice_cdr_ret_25").count() == 0
    assert offenders.site_offenders(rows, metric="Nothing").count() == 0
