"""Streaming jobs over a few landed files, one per micro-batch; all lines are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from logs import line, table
from sessionlens.operators.history import fold_sessions
from sessionlens.sinks import session_table
from sessionlens.streaming import jobs


def test_second_delivery_in_a_later_batch_adds_nothing(spark, scratch_dir):
    first, rest = table(spark, [line()]), table(spark, [line(), line()]).where("line_no = 2")
    # The first delivery spans two batches; the second one brings all lines again.
    for n, (rows, delivery) in enumerate([(first, 1), (rest, 1), (first.union(rest), 2)]):
        arrived = F.lit(dt.datetime(2024, 1, 1, delivery))
        rows.withColumns({"delivery_id": F.lit(delivery).cast("long"), "delivered_at": arrived}).coalesce(1).write.parquet(
            f"{scratch_dir}/in/{n}"
        )
    schema = "log_file string, line_no bigint, value string, delivery_id bigint, delivered_at timestamp"
    stream = jobs.read_line_stream(spark, f"{scratch_dir}/in", schema, 1)
    jobs.run_partials(stream, jobs.minute_partial, f"{scratch_dir}/out", f"{scratch_dir}/progress", "twice")
    assert [row["requests"] for row in jobs.requests_per_minute(spark, f"{scratch_dir}/out").collect()] == [2]


def test_notes_on_deliveries_hold_only_the_files_of_their_batch(spark, scratch_dir):
    columns = "log_file string, line_no bigint, value string, delivery_id bigint, delivered_at timestamp"
    batches = [[("a.log", 1, 1)], [("b.log", 1, 2)], [("a.log", 1, 3), ("a.log", 2, 1), ("c.log", 1, 3)]]
    kept = []
    for n, rows in enumerate(batches):
        batch = spark.createDataFrame([(f, i, line(), d, dt.datetime(2024, 1, 1, d)) for f, i, d in rows], columns)
        kept.append({(r.log_file, r.delivery_id) for r in jobs.first_deliveries_only(batch, n, scratch_dir).collect()})
    assert kept == [{("a.log", 1)}, {("b.log", 2)}, {("a.log", 1), ("c.log", 3)}]
    notes = spark.read.parquet(f"{scratch_dir}/deliveries/batch={2:012d}").collect()
    assert {(r.log_file, r.delivery_id) for r in notes} == {("a.log", 1), ("c.log", 3)}


def test_newest_time_is_known_after_a_batch_without_valid_lines(spark, scratch_dir):
    columns = "log_file string, line_no bigint, value string, delivery_id bigint, delivered_at timestamp"
    partial = jobs.monitor_partial(scratch_dir)
    found = []
    for n, text in enumerate([line("2024-01-01T05:00:00Z"), line("2024-01-01T01:00:00Z"), "unreadable", line("2024-01-01T03:00:00Z")]):
        batch = spark.createDataFrame([(f"{n}.log", 1, text, n, dt.datetime(2024, 1, 1, n))], columns)
        partial(batch, n).write.parquet(f"{scratch_dir}/partials/batch={n:012d}")
        found += [(r.lines, r.late_lines, r.watermark and r.watermark.hour) for r in spark.read.parquet(f"{scratch_dir}/partials/batch={n:012d}").collect()]
    assert found == [(1, 0, None), (1, 1, 4), (0, 0, 4), (1, 1, 4)]


def test_watermark_closes_sessions_and_drops_late_lines(spark, scratch_dir):
    batches = [
        [line("2024-01-01T00:00:00Z", "10.0.0.1:1"), line("2024-01-01T00:10:00Z", "10.0.0.1:1")],
        [line("2024-01-01T03:00:00Z", "10.0.0.2:1")],
        [line("2024-01-01T03:01:00Z", "10.0.0.2:1")],
        [line("2024-01-01T00:05:00Z", "10.0.0.1:1"), line("2024-01-01T03:02:00Z", "10.0.0.2:1")],
    ]
    for n, texts in enumerate(batches):
        table(spark, texts, f"{n}.log").coalesce(1).write.parquet(f"{scratch_dir}/in/{n}")
    stream = jobs.read_line_stream(spark, f"{scratch_dir}/in", "log_file string, line_no bigint, value string", 1)
    jobs.watermarked_sessions(stream, f"{scratch_dir}/out", f"{scratch_dir}/progress")
    found = [tuple(row) for row in spark.read.parquet(f"{scratch_dir}/out").collect()]
    assert found == [("10.0.0.1", "2024-01-01T00:00:00Z", "2024-01-01T00:10:00Z", 600_000, 2)]


def test_watermarked_state_has_no_more_partitions_than_cores(spark, scratch_dir):
    table(spark, [line()]).coalesce(1).write.parquet(f"{scratch_dir}/in/0")
    cores, key = spark.sparkContext.defaultParallelism, "spark.sql.shuffle.partitions"
    configured = spark.conf.get(key)
    spark.conf.set(key, cores + 3)
    try:
        stream = jobs.read_line_stream(spark, f"{scratch_dir}/in", "log_file string, line_no bigint, value string", 1)
        jobs.watermarked_sessions(stream, f"{scratch_dir}/out", f"{scratch_dir}/progress")
        assert spark.conf.get(key) == str(cores + 3)
    finally:
        spark.conf.set(key, configured)
    partitions = [name for name in os.listdir(f"{scratch_dir}/progress/state/0") if name.isdigit()]
    assert len(partitions) == cores


def test_session_table_joins_sessions_across_batches(spark, scratch_dir):
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

    def at(minute):
        return start + dt.timedelta(minutes=minute)

    # Stored: one session that goes on, without known URLs, and one of another client.
    columns = "client_ip string, session_start timestamp, session_end timestamp, duration_ms bigint, hit_count bigint, "
    columns += "url_counts array<struct<url:string,hits:bigint>>, run_id bigint"
    rows = [("10.0.0.1", at(-5), at(-5), 0, 1, None, 1), ("10.0.0.3", at(-9), at(-9), 0, 1, [("/z", 1)], 1)]
    root, out = f"{scratch_dir}/table", f"{scratch_dir}/out"
    session_table.seed(spark, root, spark.createDataFrame(rows, columns))
    batches = [
        [("00:05", "10.0.0.1", "/a"), ("00:00", "10.0.0.2", "/a"), ("00:30", "10.0.0.2", "/b")],
        # A late line joins two sessions of 10.0.0.2.
        [("00:15", "10.0.0.2", "/a"), ("00:20", "10.0.0.1", "/b"), ("02:00", "10.0.0.1", "/c")],
    ]
    for n, hits in enumerate(batches):
        texts = [line(f"2024-01-01T{time}:00Z", f"{client}:1", url) for time, client, url in hits]
        table(spark, texts, f"{n}.log").coalesce(1).write.parquet(f"{scratch_dir}/in/{n}")
    stream = jobs.read_line_stream(spark, f"{scratch_dir}/in", "log_file string, line_no bigint, value string", 1)
    refresh = jobs.session_table_refresher(root, out, 2)
    jobs.run_partials(stream, jobs.session_url_partial, out, f"{scratch_dir}/progress", "table", refresh)

    def stored():
        found = session_table.read_version(spark, root).orderBy("client_ip", "session_start").collect()
        urls = [None if r.url_counts is None else [tuple(u) for u in r.url_counts] for r in found]
        return [(r.client_ip, r.session_start.astimezone(dt.timezone.utc), r.duration_ms // 60_000, r.hit_count, u, r.run_id) for r, u in zip(found, urls)]

    expected = [
        ("10.0.0.1", at(-5), 25, 3, None, 2),
        ("10.0.0.1", at(120), 0, 1, [("/c", 1)], 2),
        ("10.0.0.2", at(0), 30, 3, [("/a", 2), ("/b", 1)], 2),
        ("10.0.0.3", at(-9), 0, 1, [("/z", 1)], 1),
    ]
    assert stored() == expected
    refresh(spark, 1)
    assert stored() == expected


def test_lines_are_dealt_to_all_tasks_before_they_are_parsed(spark, scratch_dir):
    table(spark, [line()]).coalesce(1).write.parquet(f"{scratch_dir}/in/0")
    plans = []

    def partial(batch, batch_id):
        found = jobs.minute_partial(batch, batch_id)
        plans.append(found._jdf.queryExecution().executedPlan().toString())
        return found

    stream = jobs.read_line_stream(spark, f"{scratch_dir}/in", "log_file string, line_no bigint, value string", 1)
    jobs.run_partials(stream, partial, f"{scratch_dir}/out", f"{scratch_dir}/progress", "dealt")
    # Steps are listed from the last to the first.
    after, before = plans[0].split("hashpartitioning(log_file")
    assert "regexp_replace" in after and "regexp_replace" not in before


def test_batches_of_single_deliveries_pass_without_a_join(spark, scratch_dir):
    columns = "log_file string, line_no bigint, value string, delivery_id bigint, delivered_at timestamp"
    for n in range(2):
        batch = spark.createDataFrame([(f"{n}.log", i, line(), n, dt.datetime(2024, 1, 1, n)) for i in range(2)], columns)
        assert jobs.first_deliveries_only(batch, n, scratch_dir) is batch


def test_sliding_load_keeps_one_row_per_minute_and_client(spark, scratch_dir):
    hits = [[(1, "10.0.0.1"), (1, "10.0.0.1")], [(3, "10.0.0.1"), (3, "10.0.0.2")]]
    for n, batch in enumerate(hits):
        texts = [line(f"2024-01-01T01:0{minute}:30Z", f"{client}:1") for minute, client in batch]
        partial = jobs.sliding_partial(table(spark, texts, f"{n}.log"))
        assert partial.count() == len(set(batch))
        partial.write.parquet(f"{scratch_dir}/partials/batch={n}")
    found = {r.window_start: (r.window_end - r.window_start, r.requests, r.clients) for r in jobs.sliding_load(spark, scratch_dir).collect()}
    expected = {}
    for start in range(-3, 4):
        inside = [client for minute, client in hits[0] + hits[1] if start <= minute < start + 5]
        at = dt.datetime(2024, 1, 1, 1) + dt.timedelta(minutes=start)
        expected[at] = (dt.timedelta(minutes=5), len(inside), len(set(inside)))
    assert found == expected


def test_folded_sessions_are_joined_once_and_then_read_from_their_result(spark, scratch_dir):
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    for n, clients in enumerate([("10.0.0.1", "10.0.0.2"), ("10.0.0.1",)]):
        at = start + dt.timedelta(minutes=n)
        rows = [(client, at, at, 0, 1, [("/a", 1)], n) for client in clients]
        spark.createDataFrame(rows, session_table.STORED_SCHEMA).write.parquet(f"{scratch_dir}/{n}")
    stored, new = (spark.read.parquet(f"{scratch_dir}/{n}") for n in range(2))
    folded = fold_sessions(stored, new, 1)
    assert sorted((r.client_ip, r.duration_ms, r.hit_count, r.run_id) for r in folded.collect()) == [("10.0.0.1", 60_000, 2, 1), ("10.0.0.2", 0, 1, 0)]
    assert not set(folded.inputFiles()) & {*stored.inputFiles(), *new.inputFiles()}
