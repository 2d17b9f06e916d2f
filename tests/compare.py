"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return _norm(tuple(v))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_tuple") and not isinstance(v, float):  # Decimal
        return float(v)
    return v


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (1, f"{v:.6g}")
    if isinstance(v, tuple):
        return (3, tuple(_key(x) for x in v))
    return (1, str(v))


def _same(a, b, rel=1e-6, abs_=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows, duck_rows, columns=None):
    left = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=lambda r: tuple(_key(x) for x in r))
    right = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=lambda r: tuple(_key(x) for x in r))
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs reference {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        assert _same(a, b), f"row {i} differs ({columns}):\n spark     {a}\n reference {b}"
