"""Properties of sessionization on random inputs, checked against a plain Python brute force."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sessionlens.operators import reports, sessions

GAP = 900_000
EPOCH = dt.datetime(1970, 1, 1)

# Offsets cluster around the gap so that exact-gap and near-gap cases are common.
steps = st.sampled_from([0, 1, 999, 60_000, GAP - 1, GAP, GAP + 1, 2 * GAP, 86_400_000])
hit_lists = st.lists(
    st.tuples(st.sampled_from(["10.0.0.1", "10.0.0.2", "2001:db8::7"]), steps, st.sampled_from(["/a", "/b", "/A"])),
    min_size=1,
    max_size=40,
)


def to_rows(hits):
    base = 1_704_067_200_000
    clock = {}
    rows = []
    for i, (ip, step, url) in enumerate(hits):
        clock[ip] = clock.get(ip, base) + step
        ms = clock[ip]
        rows.append(("f", i, ip, EPOCH + dt.timedelta(milliseconds=ms), ms, url))
    return rows


def brute_force(rows):
    """Sessions per client by walking its hits in time order."""
    out = {}
    by_ip = {}
    for _, _, ip, _, ms, _ in rows:
        by_ip.setdefault(ip, []).append(ms)
    for ip, times in by_ip.items():
        times.sort()
        sid, start, prev, count = 0, times[0], times[0], 0
        for t in times:
            if t - prev > GAP:
                out[(ip, sid)] = (count, prev - start)
                sid, start, count = sid + 1, t, 0
            prev, count = t, count + 1
        out[(ip, sid)] = (count, prev - start)
    return out


def frame(spark, rows, partitions):
    df = spark.createDataFrame(rows, "log_file string, line_no bigint, client_ip string, ts timestamp_ntz, ts_ms bigint, url string")
    shuffled = df.orderBy(F.rand(7)).repartition(partitions)
    return shuffled.withColumn("ts_raw", F.col("ts").cast("string"))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(hit_lists, st.integers(min_value=1, max_value=7))
def test_sessions_match_brute_force_in_any_order_and_partitioning(spark, hits, partitions):
    rows = to_rows(hits)
    df = frame(spark, rows, partitions)
    got = {(r.client_ip, r.session_id): (r.hit_count, r.duration_ms) for r in sessions.session_stats(df).collect()}
    assert got == brute_force(rows)
    counts = reports.session_url_counts(df).groupBy("client_ip", "session_id").agg(F.sum("hit_count").alias("n"))
    assert {(r.client_ip, r.session_id): r.n for r in counts.collect()} == {k: v[0] for k, v in got.items()}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(hit_lists)
def test_session_window_finds_the_same_sessions(spark, hits):
    rows = to_rows(hits)
    df = frame(spark, rows, 3)
    windowed = (
        df.groupBy("client_ip", F.session_window(F.timestamp_millis("ts_ms"), "15 minutes"))
        .agg(F.count(F.lit(1)).alias("n"), (F.max("ts_ms") - F.min("ts_ms")).alias("d"))
        .collect()
    )
    bucketed = sessions.session_stats(df).collect()
    assert sorted((r.client_ip, r.n, r.d) for r in windowed) == sorted(
        (r.client_ip, r.hit_count, r.duration_ms) for r in bucketed
    )


def test_gap_sweep_sessions_never_increase(spark, data_root):
    import os

    from sessionlens.plans.sessions import session_gap_sweep

    rows = sorted(session_gap_sweep(spark, os.path.join(data_root, "odd")).collect(), key=lambda r: r.gap_ms)
    counts = [r.sessions for r in rows]
    assert counts == sorted(counts, reverse=True)
    assert all(r.max_ms <= r.total_ms for r in rows)
