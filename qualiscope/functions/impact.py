"""Scorecard penalty curves as one column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from qualiscope.catalog import IMPACT_CURVES, Curve
from qualiscope.functions.numeric import is_finite
from qualiscope.functions.util import col_of


def impact(metric, value, curves: dict[str, Curve] | None = None) -> Column:
    """Index points lost by ``value`` under its metric's curve.

    Metrics without a curve score 0, a non-finite result (overflow, NaN
    input) scores 0, and a null value has a null impact.
    """
    curves = IMPACT_CURVES if curves is None else curves
    metric, x = col_of(metric), col_of(value).cast("double")
    scored = None
    for code, curve in curves.items():
        decay = F.exp(F.lit(-curve.k) * x)
        points = F.lit(curve.scale) * ((F.lit(1.0) - decay) if curve.rising else decay)
        scored = F.when(metric == code, points) if scored is None else scored.when(metric == code, points)
    scored = F.lit(0.0) if scored is None else scored.otherwise(F.lit(0.0))
    return F.when(x.isNull(), F.lit(None).cast("double")).when(is_finite(scored), scored).otherwise(F.lit(0.0))
