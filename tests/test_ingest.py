"""Restartable delivery ingest: each listed file counts once, whatever the stops and re-deliveries."""

from __future__ import annotations

import datetime as dt

from logs import line
from sessionlens.ingest import DeliveryIngest

UTC = dt.timezone.utc


def manifest(spark, rows):
    return spark.createDataFrame(
        [(i, f, t) for i, (f, t) in enumerate(rows, start=1)],
        "delivery_id bigint, log_file string, delivered_at timestamp",
    )


def test_restart_after_uncommitted_write(spark, scratch_dir):
    t = dt.datetime(2024, 3, 8, 1, 5, tzinfo=UTC)
    lines = spark.createDataFrame(
        [
            ("a.log", 1, line(ts="2024-03-08T00:00:00Z", client="10.0.0.1:1")),
            ("a.log", 1, line(ts="2024-03-08T00:00:00Z", client="10.0.0.1:1")),
            ("b.log", 1, line(ts="2024-03-08T00:10:00Z", client="10.0.0.1:1")),
            ("c.log", 1, line(ts="2024-03-08T03:00:00Z", client="10.0.0.1:1")),
            ("x.log", 1, line(ts="2024-03-08T00:05:00Z", client="10.0.0.1:1")),
        ],
        "log_file string, line_no bigint, value string",
    )
    files = manifest(
        spark,
        [("a.log", t), ("b.log", t + dt.timedelta(hours=1)), ("a.log", t + dt.timedelta(hours=2)),
         ("c.log", t + dt.timedelta(hours=3))],
    )
    state = f"{scratch_dir}/ingest"
    first = DeliveryIngest(spark, state)
    assert first.run(lines, files, until=t) == 1
    first.write_batches(lines, files)  # a stop: written, never committed
    again = DeliveryIngest(spark, state)
    assert again.run(lines, files) == 2
    assert again.run(lines, files) == 0
    rows = sorted((r.session_id, r.hit_count, r.duration_ms) for r in again.sessions().collect())
    # a.log once (not twice, though delivered twice and stored twice), b.log, c.log; x.log is unlisted.
    assert rows == [(0, 2, 600000), (1, 1, 0)]
