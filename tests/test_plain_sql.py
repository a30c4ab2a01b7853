"""Every query with plain SQL gives the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from compare import compare
from sessionlens.plans import approx, incidents, lines, pages, quality, sessions, tables, traffic, upkeep, visitors
from sessionlens.plans import plain_sql as sql

CASES = [
    (lines.parse_log_lines, sql.PARSE_LOG_LINES_SQL),
    (lines.log_event_time, sql.LOG_EVENT_TIME_SQL),
    (lines.request_url, sql.REQUEST_URL_SQL),
    (lines.typed_hits, sql.TYPED_HITS_SQL),
    (lines.successful_hit_rows, sql.SUCCESSFUL_HITS_SQL),
    (lines.drop_malformed_lines, sql.DROP_MALFORMED_LINES_SQL),
    (lines.reject_reason_counts, sql.REJECT_REASON_COUNTS_SQL),
    (lines.dedupe_redelivered_lines, sql.DEDUPE_REDELIVERED_LINES_SQL),
    (lines.duplicate_request_lines, sql.DUPLICATE_REQUEST_LINES_SQL),
    (sessions.sessionize_hits, sql.SESSIONIZE_HITS_SQL),
    (sessions.session_durations, sql.SESSION_DURATIONS_SQL),
    (sessions.session_bounds, sql.SESSION_BOUNDS_SQL),
    (sessions.session_records, sql.SESSION_RECORDS_SQL),
    (sessions.session_url_hits, sql.SESSION_URL_HITS_SQL),
    (sessions.session_url_report, sql.SESSION_URL_REPORT_SQL),
    (sessions.session_report_csv, sql.SESSION_REPORT_CSV_SQL),
    (sessions.session_url_counts, sql.SESSION_URL_COUNTS_SQL),
    (sessions.total_session_time, sql.TOTAL_SESSION_TIME_SQL),
    (sessions.client_time_ranking, sql.CLIENT_TIME_RANKING_SQL),
    (sessions.ranking_lines, sql.RANKING_LINES_SQL),
    (sessions.top_clients_by_session_time, sql.TOP_CLIENTS_SQL),
    (sessions.client_rank_positions, sql.CLIENT_RANK_POSITIONS_SQL),
    (sessions.client_session_stats, sql.CLIENT_SESSION_STATS_SQL),
    (sessions.longest_session_per_client, sql.LONGEST_SESSION_PER_CLIENT_SQL),
    (sessions.average_session_time, sql.AVERAGE_SESSION_TIME_SQL),
    (sessions.unique_urls_per_session, sql.UNIQUE_URLS_PER_SESSION_SQL),
    (sessions.hits_per_session_distribution, sql.HITS_PER_SESSION_DISTRIBUTION_SQL),
    (sessions.session_duration_histogram, sql.SESSION_DURATION_HISTOGRAM_SQL),
    (sessions.landing_exit_pages, sql.LANDING_EXIT_PAGES_SQL),
    (sessions.bounce_rate_by_landing_url, sql.BOUNCE_RATE_BY_LANDING_URL_SQL),
    (sessions.url_transitions, sql.URL_TRANSITIONS_SQL),
    (sessions.url_popularity, sql.URL_POPULARITY_SQL),
    (sessions.session_gap_sweep, sql.SESSION_GAP_SWEEP_SQL),
    (sessions.concurrent_sessions_by_minute, sql.CONCURRENT_SESSIONS_BY_MINUTE_SQL),
    (sessions.daily_active_clients, sql.DAILY_ACTIVE_CLIENTS_SQL),
    (sessions.returning_clients, sql.RETURNING_CLIENTS_SQL),
    (sessions.client_session_lookup, sql.CLIENT_SESSION_LOOKUP_SQL),
    (sessions.events_table_sessions, sql.EVENTS_TABLE_SESSIONS_SQL),
    (sessions.inter_hit_gap_histogram, sql.INTER_HIT_GAP_HISTOGRAM_SQL),
    (sessions.client_session_percentiles, sql.CLIENT_SESSION_PERCENTILES_SQL),
    (traffic.requests_per_minute, sql.REQUESTS_PER_MINUTE_SQL),
    (traffic.hourly_lb_rollup, sql.HOURLY_LB_ROLLUP_SQL),
    (traffic.method_status_cube, sql.METHOD_STATUS_CUBE_SQL),
    (traffic.backend_latency_percentiles, sql.BACKEND_LATENCY_PERCENTILES_SQL),
    (traffic.slow_requests, sql.SLOW_REQUESTS_SQL),
    (traffic.error_rate_by_backend, sql.ERROR_RATE_BY_BACKEND_SQL),
    (traffic.bytes_by_client, sql.BYTES_BY_CLIENT_SQL),
    (traffic.status_code_summary, sql.STATUS_CODE_SUMMARY_SQL),
    (traffic.unregistered_balancer_lines, sql.UNREGISTERED_BALANCER_LINES_SQL),
    (quality.delivery_reconciliation, sql.DELIVERY_RECONCILIATION_SQL),
    (quality.late_lines_report, sql.LATE_LINES_REPORT_SQL),
    (quality.out_of_order_lines, sql.OUT_OF_ORDER_LINES_SQL),
    (tables.history_dedupe_check, sql.HISTORY_DEDUPE_CHECK_SQL),
    (tables.clients_vs_history, sql.CLIENTS_VS_HISTORY_SQL),
    (tables.quarantine_bad_lines, sql.QUARANTINE_BAD_LINES_SQL),
    (tables.parsed_log_table_write, sql.PARSED_LOG_TABLE_WRITE_SQL),
    (tables.session_table_daily_overwrite, sql.SESSION_TABLE_DAILY_OVERWRITE_SQL),
    (tables.analyze_access_logs, sql.CLIENT_TIME_RANKING_SQL),
    (approx.approx_distinct_urls_per_client, sql.APPROX_DISTINCT_URLS_PER_CLIENT_SQL),
    (tables.incremental_session_upsert, sql.INCREMENTAL_SESSION_UPSERT_SQL),
    (visitors.session_exit_funnel, sql.SESSION_EXIT_FUNNEL_SQL),
    (visitors.time_on_page, sql.TIME_ON_PAGE_SQL),
    (visitors.user_agent_breakdown, sql.USER_AGENT_BREAKDOWN_SQL),
    (visitors.crawler_detection, sql.CRAWLER_DETECTION_SQL),
    (incidents.service_incidents, sql.SERVICE_INCIDENTS_SQL),
    (upkeep.session_corrections, sql.SESSION_CORRECTIONS_SQL),
    (upkeep.erase_client_records, sql.ERASE_CLIENT_RECORDS_SQL),
    (upkeep.quarantine_repair, sql.QUARANTINE_REPAIR_SQL),
    (pages.url_templates, sql.URL_TEMPLATES_SQL),
    (visitors.active_clients_any_range, sql.ACTIVE_CLIENTS_ANY_RANGE_SQL),
    (visitors.return_time_curve, sql.RETURN_TIME_CURVE_SQL),
    (tables.client_line_index, sql.CLIENT_LINE_INDEX_SQL),
    (tables.hits_stored_by_client, sql.SESSION_DURATIONS_SQL),
    (tables.nearest_earlier_session, sql.NEAREST_EARLIER_SESSION_SQL),
]

# The odd copy has nulls, repeated rows and repeated keys; the core ones run on it too.
ODD_CASES = {
    "parse_log_lines", "sessionize_hits", "session_durations", "session_url_counts", "client_time_ranking",
    "delivery_reconciliation", "history_dedupe_check", "duplicate_request_lines", "events_table_sessions",
    "url_transitions", "backend_latency_percentiles", "incremental_session_upsert", "session_report_csv",
    "time_on_page", "crawler_detection", "service_incidents", "session_corrections", "erase_client_records", "quarantine_repair",
    "url_templates", "active_clients_any_range", "return_time_curve", "client_line_index", "nearest_earlier_session",
}


@pytest.mark.parametrize("query, text", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_plain_sql(spark, data_root, query, text):
    folder = os.path.join(data_root, "sf0.001")
    ok, msg = compare(query(spark, folder), folder, text)
    assert ok, msg


@pytest.mark.parametrize(
    "query, text",
    [c for c in CASES if c[0].__name__ in ODD_CASES],
    ids=[f.__name__ for f, _ in CASES if f.__name__ in ODD_CASES],
)
def test_matches_plain_sql_on_odd_rows(spark, data_root, query, text):
    folder = os.path.join(data_root, "odd")
    ok, msg = compare(query(spark, folder), folder, text)
    assert ok, msg
