"""One client holding a third of all traffic: results stay exact and its summary stays small."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from logs import line, table
from sessionlens.operators import reports, sessions
from sessionlens.operators.parse import HIT_FILTER_COLUMNS, distinct_lines, parse_logs, successful_hits


def skewed_lines(n: int = 30_000, seed: int = 11) -> list[str]:
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        if i % 3 == 0:
            # The shared gateway: steady traffic over two days with a nightly pause.
            t = rnd.randrange(0, 2 * 86_400_000)
            if (t % 86_400_000) < 40 * 60_000:
                t += 40 * 60_000
            client = "10.255.0.1:1"
        else:
            t = rnd.randrange(0, 2 * 86_400_000)
            client = f"10.0.{rnd.randrange(50)}.{rnd.randrange(250)}:1"
        day, ms = divmod(t, 86_400_000)
        s, frac = divmod(ms, 1000)
        hh, rest = divmod(s, 3600)
        mm, ss = divmod(rest, 60)
        ts = f"2024-01-0{day + 1}T{hh:02d}:{mm:02d}:{ss:02d}.{frac:03d}Z"
        out.append(line(ts=ts, client=client, url=f"/p/{rnd.randrange(40)}"))
    return out


def test_hot_client_sessions_exact(spark):
    h = distinct_lines(successful_hits(parse_logs(table(spark, skewed_lines()), columns=HIT_FILTER_COLUMNS)))
    h = h.persist()
    w = Window.partitionBy("client_ip").orderBy("ts_ms")
    classic = (
        h.withColumn("n", F.when(F.col("ts_ms") - F.lag("ts_ms").over(w) > 900000, 1).otherwise(0))
        .withColumn("sid", F.sum("n").over(w))
        .groupBy("client_ip", "sid")
        .agg(F.count(F.lit(1)).alias("c"), (F.max("ts_ms") - F.min("ts_ms")).alias("d"))
    )
    want = sorted((r.client_ip, r.sid, r.c, r.d) for r in classic.collect())
    got = sorted((r.client_ip, r.session_id, r.hit_count, r.duration_ms) for r in sessions.session_stats(h).collect())
    assert got == want
    hot = [r for r in got if r[0] == "10.255.0.1"]
    assert sum(r[2] for r in hot) == 10_000 and len(hot) >= 2
    # Its summary has at most one row per 15-minute bucket, however many hits it has.
    summary = sessions.bucket_summary(h.select("client_ip", "ts_ms"), ("client_ip",))
    assert summary.where(F.col("client_ip") == "10.255.0.1").count() <= 2 * 96
    counts = reports.session_url_counts(h).where(F.col("client_ip") == "10.255.0.1")
    assert counts.agg(F.sum("hit_count")).first()[0] == 10_000
    h.unpersist()
