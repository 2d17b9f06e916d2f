"""Two-step grouped totals against the plain one-step aggregate."""

import datetime as dt
import os

from pyspark.sql import functions as F

from qualiscope.operators.aggregates import keyed_totals
from qualiscope.operators.offenders import SITE_MEASURES
from qualiscope.sources.tables import SCHEMAS
from tests.compare import assert_same_rows

NAN, INF = float("nan"), float("inf")


def one_step(rows, keys, measures, labels):
    aggs = []
    for out, kind, column in measures:
        if kind == "rows":
            aggs.append(F.count(F.lit(1)).alias(out))
        else:
            aggs.append(getattr(F, kind)(column).alias(out))
    return rows.groupBy(*keys).agg(*aggs, *[F.max(label).alias(label) for label in labels])


def test_matches_one_step_on_made_up_rows(spark):
    # Made-up rows: nulls, NaN, infinities, a stale label and an all-null group.
    rows = spark.createDataFrame(
        [
            ("s1", "a", 1.0, dt.datetime(2025, 1, 1)),
            ("s1", "b", None, dt.datetime(2025, 1, 3)),
            ("s1", "a", 3.0, None),
            ("s2", None, NAN, dt.datetime(2025, 1, 2)),
            ("s2", "c", 1.0, dt.datetime(2025, 1, 2)),
            ("s3", "d", INF, dt.datetime(2025, 1, 5)),
            ("s3", "d", -INF, dt.datetime(2025, 1, 4)),
            ("s4", None, None, None),
        ],
        "site string, label string, x double, ts timestamp_ntz",
    )
    measures = [
        ("avg_x", "avg", "x"), ("sum_x", "sum", "x"), ("n_x", "count", "x"), ("rows", "rows", None),
        ("first", "min", "ts"), ("last", "max", "ts"),
    ]
    got = keyed_totals(rows, ["site"], measures, ["label"])
    want = one_step(rows, ["site"], measures, ["label"])
    assert_same_rows(got.select(*want.columns).collect(), want.collect(), want.columns)


def test_matches_one_step_on_odd_contribution_rows(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd", "contribution.parquet")
    rows = spark.read.schema(SCHEMAS["contribution"]).parquet(path)
    keys = ["site_id", "metric", F.to_date("period_start").alias("day")]
    labels = ["cluster", "submarket", "vendor"]
    got = keyed_totals(rows, keys, SITE_MEASURES, labels)
    want = one_step(rows, keys, SITE_MEASURES, labels)
    assert got.count() == want.count()
    assert_same_rows(got.select(*want.columns).collect(), want.collect(), want.columns)
