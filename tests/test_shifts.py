"""Lasting load shifts against every possible way to cut a series."""

from __future__ import annotations

import itertools

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from logs import line
from sessionlens.operators.shifts import best_cuts, without_daily_rhythm
from sessionlens.plans.incidents import load_change_points


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(0, 40), min_size=1, max_size=9))
def test_cuts_are_the_cheapest(values):
    values = np.array(values, float)
    size = len(values)
    noise = np.mean(np.diff(values) ** 2) / 2 if size > 1 else 0
    ways = []
    for count in range(size):
        for cuts in itertools.combinations(range(1, size), count):
            cost = sum(((part - part.mean()) ** 2).sum() for part in np.split(values, cuts)) + 5 * noise * np.log(size) * count
            ways.append((round(cost, 6), count, cuts))
    assert tuple(best_cuts(values)) == min(ways)[2]


def test_planted_shifts_are_found_in_a_daily_rhythm():
    rng = np.random.default_rng(1)
    daily = np.tile(100 + 80 * np.sin(np.arange(24) / 24 * 2 * np.pi), 20)
    steady = daily + rng.normal(0, 3, len(daily))
    assert best_cuts(without_daily_rhythm(steady, 5)) == []
    shifted = steady + np.repeat([0, 30, -20], [240, 120, 120])
    assert best_cuts(without_daily_rhythm(shifted, 5)) == [240, 360]
    assert best_cuts(np.zeros(50)) == []


def test_balancers_are_cut_apart(spark, tmp_path):
    """Hours without lines count as 0, and so does the quiet balancer's gap."""
    rows = []
    for hour in range(40):
        for elb, count in (("up", 2 + hour % 2 + 20 * (hour >= 24)), ("even", 3), ("once", int(hour == 7))):
            for n in range(count):
                rows.append(("f", len(rows), line(f"2024-01-{1 + hour // 24:02d}T{hour % 24:02d}:{n:02d}:00Z", elb=elb, elb_status="503")))
    spark.createDataFrame(rows + rows[:9], "log_file string, line_no bigint, value string").write.parquet(f"{tmp_path}/lb_log_lines.parquet")
    found = load_change_points(spark, str(tmp_path)).collect()
    assert {row["elb"] for row in found} == {"up"}
    loads = np.array([2 + hour % 2 + 20 * (hour >= 24) for hour in range(40)], float)
    cuts = best_cuts(without_daily_rhythm(loads, 0))
    assert [24 * (row["shift_hour"].day - 1) + row["shift_hour"].hour for row in sorted(found, key=lambda row: row["shift_hour"])] == cuts
    assert {row["before_mean"] for row in found} == {part.mean() for part in np.split(loads, cuts)[:-1]}
