"""Property checks on random made-up rows: two-step totals, half-up rounding, declared schemas."""

import math
import os
from decimal import ROUND_FLOOR, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from qualiscope.functions.numeric import round_half_up
from qualiscope.operators.aggregates import keyed_totals
from qualiscope.sources.tables import read_table
from tests.compare import assert_same_rows

VALUES = st.one_of(
    st.none(),
    st.floats(allow_nan=True, allow_infinity=True, width=32),
    st.sampled_from([0.0, -1.5, 2.25, 1e6]),
)
ROWS = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", None]), st.sampled_from(["x", "y", None]), VALUES, VALUES),
    min_size=0,
    max_size=40,
)
SLOW = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(rows=ROWS)
def test_two_step_totals_equal_one_step(spark, rows):
    df = spark.createDataFrame(rows, "k string, label string, x double, y double")
    measures = [("sx", "sum", "x"), ("ax", "avg", "x"), ("ny", "count", "y"), ("n", "rows", None), ("lo", "min", "y"), ("hi", "max", "x")]
    got = keyed_totals(df, ["k"], measures, ["label"]).select("k", "sx", "ax", "ny", "n", "lo", "hi", "label")
    want = df.groupBy("k").agg(
        F.sum("x").alias("sx"), F.avg("x").alias("ax"), F.count("y").alias("ny"), F.count(F.lit(1)).alias("n"),
        F.min("y").alias("lo"), F.max("x").alias("hi"), F.max("label").alias("label"),
    )
    assert_same_rows(got.collect(), want.collect())


def unambiguous(v: Decimal) -> bool:
    """Three-decimal values whose two-place rounding does not depend on binary representation.

    A third decimal other than 5 lies far from any tie; a tie counts only
    when it is exact in binary (x.125, x.375, x.625, x.875).
    """
    last = abs(int(v * 1000)) % 10
    return last != 5 or (v * 8) == (v * 8).to_integral_value()


@SLOW
@given(values=st.lists(st.decimals(min_value=-10**6, max_value=10**6, places=3, allow_nan=False), min_size=1, max_size=30))
def test_half_up_rounding(spark, values):
    values = [v for v in values if unambiguous(v)]
    rows = [(float(v),) for v in values]
    got = [r[0] for r in spark.createDataFrame(rows, "x double").select(round_half_up("x", 2)).collect()] if rows else []
    for v, g in zip(values, got):
        # Half up means ties toward +infinity: 0.125 -> 0.13 and -0.125 -> -0.12.
        want = float((v * 100 + Decimal("0.5")).to_integral_value(rounding=ROUND_FLOOR) / 100)
        assert math.isclose(g, want, abs_tol=1e-9), (v, g, want)


def test_declared_schemas_keep_site_ids_as_text(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    df = read_table(spark, root, "contribution")
    assert dict(df.dtypes)["site_id"] == "string"
    assert dict(df.dtypes)["period_start"] == "timestamp_ntz"
    assert df.filter(F.col("site_id").startswith("0")).count() > 0
