"""Landed tables: typed lines by day with quarantine, daily session overwrite, stored-session upsert."""

from __future__ import annotations

import datetime as dt
import os


from logs import line, table
from sessionlens.operators import history
from sessionlens.operators.parse import HIT_FILTER_COLUMNS, distinct_lines, parse_logs, successful_hits
from sessionlens.plans import tables
from sessionlens.sinks import session_table
from sessionlens.sinks.files import write_partitioned

UTC = dt.timezone.utc


def test_landing_puts_every_line_in_exactly_one_table(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "odd")
    tables.land_parsed_lines(spark, folder, f"{scratch_dir}/lines", f"{scratch_dir}/q")
    good = spark.read.parquet(f"{scratch_dir}/lines").select("log_file", "line_no")
    bad = spark.read.parquet(f"{scratch_dir}/q").select("log_file", "line_no")
    all_lines = spark.read.parquet(f"{folder}/lb_log_lines.parquet").select("log_file", "line_no").distinct()
    assert good.intersect(bad).count() == 0
    assert good.unionByName(bad).distinct().count() == all_lines.count() == good.count() + bad.count()
    # A rerun leaves the same table.
    before = sorted(spark.read.parquet(f"{scratch_dir}/lines").collect())
    tables.land_parsed_lines(spark, folder, f"{scratch_dir}/lines", f"{scratch_dir}/q")
    assert sorted(spark.read.parquet(f"{scratch_dir}/lines").collect()) == before


def test_daily_overwrite_replaces_only_written_days(spark, scratch_dir):
    path = f"{scratch_dir}/daily"
    first = spark.createDataFrame(
        [(dt.date(2024, 1, 1), "a", 1), (dt.date(2024, 1, 2), "b", 2)], "day date, client_ip string, n int"
    )
    write_partitioned(first, path, "day")
    write_partitioned(spark.createDataFrame([(dt.date(2024, 1, 2), "c", 3)], "day date, client_ip string, n int"), path, "day")
    rows = sorted((r.day, r.client_ip) for r in spark.read.parquet(path).collect())
    assert rows == [(dt.date(2024, 1, 1), "a"), (dt.date(2024, 1, 2), "c")]


def stored(spark, rows):
    return spark.createDataFrame(
        rows,
        "client_ip string, session_start timestamp, session_end timestamp, duration_ms bigint, hit_count bigint, "
        "url_counts array<struct<url:string,hits:bigint>>, run_id bigint",
    )


def test_upsert_extends_open_session_and_is_idempotent(spark, scratch_dir):
    t0 = dt.datetime(2024, 3, 7, 23, 50, tzinfo=UTC)
    hist = stored(
        spark,
        [
            ("10.0.0.1", t0, t0 + dt.timedelta(minutes=5), 300000, 2, [("/a", 2)], 7),
            ("10.0.0.1", t0 - dt.timedelta(hours=5), t0 - dt.timedelta(hours=5), 0, 1, [("/z", 1)], 7),
            ("10.0.0.2", t0, t0, 0, 1, None, 7),
        ],
    )
    values = [
        line(ts="2024-03-08T00:05:00Z", client="10.0.0.1:1", url="/a"),
        line(ts="2024-03-08T00:06:00Z", client="10.0.0.1:1", url="/b"),
        line(ts="2024-03-08T03:00:00Z", client="10.0.0.1:1", url="/c"),
        line(ts="2024-03-08T00:00:00Z", client="10.0.0.2:1", url="/d"),
    ]
    hits = distinct_lines(successful_hits(parse_logs(table(spark, values), columns=HIT_FILTER_COLUMNS)))
    root = f"{scratch_dir}/sessions"
    session_table.seed(spark, root, hist)
    new_rows = history.new_session_rows(hits, 12)
    result = session_table.upsert_run(spark, root, new_rows, 12)
    got = {(r.client_ip, r.session_start.astimezone(UTC)): r for r in result.collect()}
    merged = got[("10.0.0.1", t0)]
    assert merged.hit_count == 4 and merged.run_id == 12
    assert merged.duration_ms == 16 * 60 * 1000
    assert [(e.url, e.hits) for e in merged.url_counts] == [("/a", 3), ("/b", 1)]
    assert got[("10.0.0.1", t0 - dt.timedelta(hours=5))].run_id == 7
    assert got[("10.0.0.2", t0)].url_counts is None and got[("10.0.0.2", t0)].hit_count == 2
    assert got[("10.0.0.1", dt.datetime(2024, 3, 8, 3, tzinfo=UTC))].hit_count == 1
    assert len(got) == 4
    again = session_table.upsert_run(spark, root, new_rows, 12)
    assert sorted(again.collect()) == sorted(result.collect())


def test_history_check_flags(spark):
    t0 = dt.datetime(2024, 3, 7, 10, tzinfo=UTC)
    rows = [
        ("a", t0, t0 + dt.timedelta(seconds=1), 1000, 1, [("/x", 1)], 7),
        ("a", t0, t0 + dt.timedelta(seconds=1), 1000, 1, [("/x", 1)], 7),
        ("b", t0, t0 + dt.timedelta(seconds=1), 999, 1, None, 7),
        ("c", t0, t0, 0, 2, [("/x", 1)], 7),
    ]
    out = {r.client_ip: (r.copies, r.consistent) for r in history.history_check(stored(spark, rows)).collect()}
    assert out == {"a": (2, True), "b": (1, False), "c": (1, False)}


def test_upsert_rewrites_only_recent_days(spark, scratch_dir):
    t0 = dt.datetime(2024, 3, 7, 23, 50, tzinfo=UTC)
    old = dt.datetime(2024, 2, 1, 12, 0, tzinfo=UTC)
    hist = stored(
        spark,
        [
            ("10.0.0.1", t0, t0 + dt.timedelta(minutes=5), 300000, 2, [("/a", 2)], 7),
            ("10.0.0.3", old, old, 0, 1, [("/o", 1)], 7),
        ],
    )
    values = [line(ts="2024-03-08T00:05:00Z", client="10.0.0.1:1", url="/a")]
    hits = distinct_lines(successful_hits(parse_logs(table(spark, values), columns=HIT_FILTER_COLUMNS)))
    root = f"{scratch_dir}/sessions"
    session_table.seed(spark, root, hist)
    before = session_table._manifest(spark, root)
    session_table.upsert_run(spark, root, history.new_session_rows(hits, 12), 12)
    after = session_table._manifest(spark, root)
    assert after["2024-02-01"] == before["2024-02-01"]
    assert after["2024-03-08"] != before.get("2024-03-07")
    assert "2024-03-07" not in after
    rows = {r.client_ip: r for r in session_table.read_version(spark, root).collect()}
    assert rows["10.0.0.1"].hit_count == 3 and rows["10.0.0.3"].run_id == 7
