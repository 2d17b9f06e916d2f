"""Sites grouped by how they fail, against k-means run by hand, and contribution records that arrive as text."""

import datetime as dt
import json
import math
import re

import numpy as np
import pytest

from qualiscope.operators import site_groups
from qualiscope.plans import watch_jobs
from qualiscope.sources import files
from qualiscope.sources.tables import SCHEMAS, Tables

CODES = site_groups.CODES
DAY = dt.datetime(2025, 3, 1)


def feed(spark, rows):
    rows = [(site, metric, level, DAY, DAY, failures, *[None] * 6) for site, metric, failures, level in rows]
    return spark.createDataFrame(rows, SCHEMAS["contribution"])


def test_few_different_mixes_are_a_group_each(spark):
    national = "0-National"
    rows = [("1", CODES[0], 5.0, national), ("2", CODES[0], 1.0, national), ("2", CODES[0], 2.0, national)]
    rows += [("3", CODES[2], 4.0, national), ("3", CODES[1], 4.0, national), ("4", CODES[3], 0.0, national)]
    rows += [("1", CODES[4], math.inf, national), ("1", CODES[4], -3.0, national), ("1", CODES[4], None, national)]
    rows += [("1", "OTHER", 9.0, national), ("1", CODES[5], 9.0, "3-Submarket")]
    found = {r.site_id: r for r in site_groups.problem_groups(site_groups.failure_profiles(feed(spark, rows))).collect()}
    assert sorted(found) == ["1", "2", "3"]
    assert found["1"].group_id == found["2"].group_id != found["3"].group_id
    assert {r.group_id for r in found.values()} == {1, 2}
    assert [found[s].main_metric for s in "123"] == [CODES[0], CODES[0], CODES[1]]
    assert [found[s].total_failures for s in "123"] == [5.0, 3.0, 8.0]
    assert all(r.distance == 0 for r in found.values())


def test_no_failures_no_groups(spark):
    assert site_groups.problem_groups(site_groups.failure_profiles(feed(spark, []))).count() == 0


def least_squares(points, groups, seed):
    """The sum of squared distances that plain k-means from random points reaches."""
    means = points[np.random.default_rng(seed).choice(len(points), groups, replace=False)]
    for _ in range(100):
        squares = ((points[:, None] - means[None]) ** 2).sum(axis=2)
        nearest = squares.argmin(axis=1)
        means = np.array([points[nearest == g].mean(axis=0) if (nearest == g).any() else means[g] for g in range(groups)])
    return squares.min(axis=1).sum()


def test_groups_are_as_tight_as_those_of_plain_k_means(spark, sf001):
    profiles = {r.site_id: r.profile for r in site_groups.failure_profiles(Tables(spark, sf001).contribution).collect()}
    found = watch_jobs.site_problem_groups(spark, sf001).collect()
    assert sorted(r.site_id for r in found) == sorted(profiles)
    points, group = np.array([profiles[r.site_id] for r in found]), np.array([r.group_id for r in found])
    assert set(group) == set(range(1, 7))
    means = np.array([points[group == g].mean(axis=0) for g in range(1, 7)])
    apart = np.sqrt(((points[:, None] - means[None]) ** 2).sum(axis=2))
    own = apart[np.arange(len(found)), group - 1]
    assert np.allclose(own, [r.distance for r in found])
    assert (own <= apart.min(axis=1) + 1e-12).mean() >= 0.99
    assert [r.main_metric for r in found] == [CODES[means[g - 1].argmax()] for g in group]
    assert (own**2).sum() <= 1.2 * min(least_squares(points, 6, seed) for seed in range(10))


def test_measures_that_arrive_as_text(spark, tmp_path):
    # Made-up records: numbers between blanks, in odd spellings, and text that is no number.
    records = [
        {"site_id": "007", "period_start": "2025-03-01 00:00:00.000001", "extra_failures": " 12.5 ", "idx_contr": "-1.5e-05", "actual": "n/a", "target": "NaN"},
        {"site_id": "", "extra_failures": "-4", "idx_contr": "-Infinity", "actual": "1.5d", "target": ""},
        {"extra_failures": ".5", "idx_contr": "\t7.", "actual": "0x1p3", "target": "1 2"},
        {},
    ]
    (tmp_path / "feed.json").write_text("".join(json.dumps(r) + "\n" for r in records))
    found = files.read_contribution_records(spark, str(tmp_path))
    rows = [tuple(r) for r in found.select("site_id", "failures", "contribution", "actual", "target", "unreadable").collect()]
    assert rows == [("007", 12.5, -1.5e-05, 0.0, 0.0, 1), ("", 0.0, 0.0, 0.0, 0.0, 2), (None, 0.5, 7.0, 0.0, 0.0, 2), (None, 0.0, 0.0, 0.0, 0.0, 0)]
    assert found.first().period_start == dt.datetime(2025, 3, 1, 0, 0, 0, 1)


def test_no_contribution_records(spark, tmp_path):
    assert files.read_contribution_records(spark, str(tmp_path / "none")).count() == 0


def test_each_measure_is_parsed_once(spark, tmp_path):
    # A made-up record: the plan is the same for any.
    (tmp_path / "feed.json").write_text(json.dumps({"extra_failures": "1"}) + "\n")
    plan = files.read_contribution_records(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    for measure in ("extra_failures", "idx_contr", "actual", "target"):
        assert len(re.findall(rf"try_cast\({measure}#\d+ as double\)", plan)) == 1, plan
