"""The fixed-point merge of per-file session pieces gives the same sessions as the direct plan."""

from __future__ import annotations

import os

import pytest

from compare import _norm
from logs import line
from sessionlens.operators.merge import file_pieces, merge_pieces, merged_sessions
from sessionlens.operators.parse import HIT_FILTER_COLUMNS, distinct_lines, parse_logs, successful_hits
from sessionlens.operators.sessions import session_durations
from sessionlens.plans import sessions


def rows(df, drop_last=False):
    return sorted(tuple(_norm(x) for x in (r[:-1] if drop_last else r)) for r in df.collect())


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_fixpoint_equals_direct_sessions(spark, data_root, name):
    folder = os.path.join(data_root, name)
    merged = sessions.session_merge_fixpoint(spark, folder)
    assert len({r.iterations for r in merged.collect()}) == 1
    assert rows(merged, drop_last=True) == rows(sessions.session_durations(spark, folder))


def test_pieces_from_interleaved_files_merge(spark):
    # Two files of one client alternate every 10 minutes; each file alone has 20-minute gaps.
    values = []
    for i in range(12):
        f = "a.log" if i % 2 == 0 else "b.log"
        values.append((f, i + 1, line(ts=f"2024-01-01T{i // 6:02d}:{(i % 6) * 10:02d}:00Z", url=f"/{i}")))
    df = spark.createDataFrame(values, "log_file string, line_no bigint, value string")
    hits = distinct_lines(successful_hits(parse_logs(df, columns=HIT_FILTER_COLUMNS)))
    merged = merged_sessions(hits).collect()
    assert [(r.session_id, r.duration_ms, r.hit_count) for r in merged] == [(0, 110 * 60 * 1000, 12)]
    assert merged[0].iterations >= 2
    direct = session_durations(hits).collect()
    assert [(r.duration_ms, r.hit_count) for r in direct] == [(110 * 60 * 1000, 12)]


def test_pieces_of_a_session_become_one(spark):
    # Forty files of one client, each with one hit, 15 minutes apart; then another session and another client.
    values = [(f"{i}.log", line(ts=f"2024-01-01T{i // 4:02d}:{i % 4 * 15:02d}:00Z")) for i in range(40)]
    values += [("0.log", line(ts="2024-01-01T10:00:01Z")), ("1.log", line(ts="2024-01-01T00:00:00Z", client="10.0.0.2:1"))]
    df = spark.createDataFrame([(f, n, text) for n, (f, text) in enumerate(values)], "log_file string, line_no bigint, value string")
    merged, rounds = merge_pieces(file_pieces(successful_hits(parse_logs(df, columns=HIT_FILTER_COLUMNS))))
    minutes = sorted((r.client_ip, (r.last_ms - r.first_ms) / 60_000, r.hits) for r in merged.collect())
    assert minutes == [("10.0.0.1", 0, 1), ("10.0.0.1", 585, 40), ("10.0.0.2", 0, 1)] and rounds == 3
