"""Results do not depend on the session time zone."""

from __future__ import annotations

import os

import pytest

from compare import compare
from sessionlens.plans import lines, models, quality, sessions, tables, traffic
from sessionlens.plans import plain_sql as sql

CASES = [
    (lines.parse_log_lines, sql.PARSE_LOG_LINES_SQL),
    (sessions.daily_active_clients, sql.DAILY_ACTIVE_CLIENTS_SQL),
    (sessions.concurrent_sessions_by_minute, sql.CONCURRENT_SESSIONS_BY_MINUTE_SQL),
    (traffic.requests_per_minute, sql.REQUESTS_PER_MINUTE_SQL),
    (traffic.unregistered_balancer_lines, sql.UNREGISTERED_BALANCER_LINES_SQL),
    (quality.late_lines_report, sql.LATE_LINES_REPORT_SQL),
    (tables.clients_vs_history, sql.CLIENTS_VS_HISTORY_SQL),
    (tables.incremental_session_upsert, sql.INCREMENTAL_SESSION_UPSERT_SQL),
]


@pytest.fixture()
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("query, text", CASES, ids=[f.__name__ for f, _ in CASES])
def test_same_result_in_another_zone(new_york, data_root, query, text):
    folder = os.path.join(data_root, "sf0.001")
    ok, msg = compare(query(new_york, folder), folder, text)
    assert ok, msg


def test_prediction_split_ignores_zone(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")

    def split():
        rows = models.session_features(spark, folder).select("client_ip", "session_id", "is_train").collect()
        return sorted(tuple(r) for r in rows)

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        in_utc = split()
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        in_kolkata = split()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert in_utc == in_kolkata and any(r[2] for r in in_utc) and not all(r[2] for r in in_utc)
