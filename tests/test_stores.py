"""Stores that answer questions without the log: daily client bitmaps, the index of clients' lines."""

from __future__ import annotations

import datetime as dt
import glob
import random
from urllib.parse import unquote

import pytest

from logs import line
from sessionlens import client_days, client_index
from sessionlens.operators.nearest import latest_session_before
from sessionlens.plans.visitors import return_time_curve


def test_ranges_of_days(spark, scratch_dir):
    """Days come in any order, late and twice; more clients than one bitmap holds."""
    rng = random.Random(1)
    active = {day: set(rng.sample(range(70_000), 15_000)) for day in (1, 2, 3, 5)}
    late = {2: set(range(69_000, 70_500)), 4: {1, 2, 80_000}}

    def add(days):
        rows = [(dt.datetime(2024, 1, day, 5), f"c{client}") for day, clients in days.items() for client in clients]
        client_days.add_days(spark, scratch_dir, spark.createDataFrame(rows, "ts timestamp_ntz, client_ip string"))

    add({3: active[3], 5: active[5]})
    add({1: active[1], 2: active[2]})
    add(late)
    add(late)
    for day, clients in late.items():
        active[day] = active.get(day, set()) | clients
    found = {(row[0].day, row[1].day): row[2] for row in client_days.active_clients_by_range(spark, scratch_dir).collect()}
    assert found == {
        (first, last): len(set().union(*(active[day] for day in range(first, last + 1)))) for first in active for last in active if first <= last
    }
    assert client_days.active_clients(spark, scratch_dir, dt.date(2024, 1, 2), dt.date(2024, 1, 4)) == found[2, 4]
    assert client_days.active_clients(spark, scratch_dir, dt.date(2023, 1, 2), dt.date(2023, 1, 4)) == 0


def test_no_days(spark, scratch_dir):
    client_days.add_days(spark, scratch_dir, spark.createDataFrame([], "ts timestamp_ntz, client_ip string"))
    assert client_days.active_clients_by_range(spark, scratch_dir).count() == 0


def test_only_files_with_the_client_are_read(spark, scratch_dir):
    def lines(name, clients):
        values = [line(client=f"{client}:1", elb_status="500") for client in clients] + ["not a log line"]
        return [(name, n, value) for n, value in enumerate(values)]

    many = [f"10.1.{n // 250}.{n % 250}" for n in range(7000)]
    old = lines("a/1.log", ["10.0.0.3", "10.0.0.30"]) + lines("a/2.log", ["10.0.0.30"]) + lines("a/3.log", many) + lines("a/4.log", [])
    schema = "log_file string, line_no bigint, value string"
    client_index.add_files(spark, scratch_dir, spark.createDataFrame(old + old[:1], schema))
    # Whoever reads the other files now fails.
    for path in glob.glob(f"{scratch_dir}/lines/*/*.parquet"):
        if "a/1.log" not in unquote(path):
            with open(path, "wb") as file:
                file.write(b"not a table")
    found = client_index.lines_of(spark, scratch_dir, ["10.0.0.3", "10.9.9.9"]).collect()
    assert [(row["log_file"], row["line_no"], row["client_ip"]) for row in found] == [("a/1.log", 0, "10.0.0.3")]
    with pytest.raises(Exception, match="(?i)parquet"):
        client_index.lines_of(spark, scratch_dir, ["10.0.0.30"]).collect()
    # A second call reads none of the old files, skips those given again and adds the new one.
    client_index.add_files(spark, scratch_dir, spark.createDataFrame(old + lines("b.log", ["10.0.0.3", many[5]]), schema))
    found = client_index.lines_of(spark, scratch_dir, ["10.0.0.3"]).collect()
    assert sorted(row["log_file"] for row in found) == ["a/1.log", "b.log"]
    assert all("a/3.log" in client_index.files_with(spark, scratch_dir, [client]) for client in many[::500])


def test_nearest_earlier_session(spark):
    rng = random.Random(5)
    at = lambda minute: dt.datetime(2024, 1, 1) + dt.timedelta(minutes=minute)
    sessions = [(f"c{rng.randrange(4)}", at(end - rng.randrange(9)), at(end)) for end in (rng.randrange(6000) for _ in range(150))]
    sessions += [("c1", at(100), at(200)), ("c1", at(150), at(200))]
    requests = [(n, f"c{rng.randrange(5)}", at(minute), minute * 60_000) for n, minute in enumerate([200, 201, *(rng.randrange(7000) for _ in range(800))])]
    found = latest_session_before(
        spark.createDataFrame(requests, "n int, client_ip string, at timestamp, ts_ms long"),
        spark.createDataFrame(sessions, "client_ip string, session_start timestamp, session_end timestamp").distinct(),
    ).collect()
    assert len(found) == len(requests)
    for row in found:
        ended = [(end, start) for client, start, end in sessions if client == row["client_ip"] and end < row["at"]]
        assert (row["session_end"], row["session_start"]) == max(ended, default=(None, None))


def test_return_times_with_clients_still_away(spark, tmp_path):
    """Four clients: back after 1 hour, back after 3, seen last 2 hours before the end, seen last at the end.

    After one hour 1 of 3 at risk is back; the third leaves the risk before the other comes back, alone at risk.
    """
    visits = {"1": [0, 1], "2": [0, 3], "3": [1], "4": [3]}
    values = [line(f"2024-01-01T0{hour}:00:00Z", f"10.0.0.{client}:1") for client, hours in visits.items() for hour in hours]
    rows = [("f", n, value) for n, value in enumerate(values)]
    spark.createDataFrame(rows, "log_file string, line_no bigint, value string").write.parquet(f"{tmp_path}/lb_log_lines.parquet")
    found = sorted(map(tuple, return_time_curve(spark, str(tmp_path)).collect()))
    assert [row[:3] for row in found] == [(1, 3, 1), (3, 1, 1)]
    assert [row[3] for row in found] == pytest.approx([1 / 3, 1.0])


def test_filters_are_built_in_bounded_tasks(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(client_index, "CLIENTS_PER_TASK", 5, raising=False)
    rows = [(f"{n}.log", m, line(client=f"10.0.{n}.{m}:1")) for n in range(12) for m in range(5)]
    client_index.add_files(spark, scratch_dir, spark.createDataFrame(rows, "log_file string, line_no bigint, value string"))
    index = spark.read.parquet(f"{scratch_dir}/index")
    assert index.count() == 12 and len(index.inputFiles()) > 3
    assert [r.log_file for r in client_index.lines_of(spark, scratch_dir, ["10.0.7.3"]).collect()] == ["7.log"]
