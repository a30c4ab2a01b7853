"""Approximate summaries against brute-force answers computed from the same hits."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from sessionlens.functions.parsing import truncate_to
from sessionlens.operators import sessions as ops
from sessionlens.plans import approx
from sessionlens.plans.inputs import hits


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_distinct_clients_per_hour_within_five_percent(spark, folder):
    got = {r.hour: (r.hits, r.approx_clients) for r in approx.approx_distinct_clients_per_hour(spark, folder).collect()}
    exact = (
        hits(spark, folder)
        .groupBy(truncate_to("hour", F.col("ts")).alias("hour"))
        .agg(F.count(F.lit(1)).alias("hits"), F.countDistinct("client_ip").alias("clients"))
        .collect()
    )
    assert set(got) == {r.hour for r in exact}
    for r in exact:
        n, est = got[r.hour]
        assert n == r.hits
        assert abs(est - r.clients) <= 0.05 * r.clients


def nearest_rank(values, p):
    k = max(1, math.ceil(p * len(values) - 1e-9))
    return values[k - 1]


def test_duration_quantiles_within_one_percent_of_rank(spark, folder):
    durations = sorted(r.duration_ms for r in ops.session_stats(hits(spark, folder)).collect())
    got = {r.q: r.duration_ms for r in approx.approx_session_duration_quantiles(spark, folder).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99]
    for q, value in got.items():
        low = nearest_rank(durations, max(q - 0.01, 0.0))
        high = nearest_rank(durations, min(q + 0.01, 1.0))
        assert low <= value <= high and value in durations


def test_top_urls_bounds(spark, folder):
    h = hits(spark, folder)
    total = h.count()
    counts = {r.url: r.n for r in h.groupBy("url").agg(F.count(F.lit(1)).alias("n")).collect()}
    top = approx.approx_top_urls(spark, folder).collect()
    assert [r.position for r in top] == list(range(1, min(20, len(counts)) + 1))
    for r in top:
        assert abs(r.est_hits - counts[r.url]) <= 0.001 * total
    twentieth = sorted(counts.values(), reverse=True)[min(20, len(counts)) - 1]
    listed = {r.url for r in top}
    assert all(u in listed for u, n in counts.items() if n > twentieth + 0.002 * total)


def test_frequent_items_error_bound_with_small_capacity(spark):
    from sessionlens.operators.sketches import frequent_items

    # A skewed made-up distribution: value i appears about 2000 / (i + 1) times.
    rows = [(f"v{i}",) for i in range(300) for _ in range(max(1, 2000 // (i + 1)))]
    df = spark.createDataFrame(rows, "url string").repartition(6)
    n = len(rows)
    capacity = 20
    est = {r.value: r.estimate for r in frequent_items(df, "url", capacity).collect()}
    truth = {}
    for (v,) in rows:
        truth[v] = truth.get(v, 0) + 1
    for v, t in truth.items():
        e = est.get(v, 0)
        assert t - n / (capacity + 1) <= e <= t
    assert max(est, key=est.get) == "v0"
