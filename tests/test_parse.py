"""Line parsing: layout, event time, URL, status codes and reject reasons."""

from __future__ import annotations

import pytest

from logs import BASE, line, table
from sessionlens.operators.parse import PARSED_COLUMNS, parse_logs


def parse_one(spark, text):
    return parse_logs(table(spark, [text])).collect()[0]


@pytest.mark.parametrize(
    "text",
    [
        "",
        BASE + " extra",
        BASE + " ",
        BASE.replace("lb-1 ", "lb-1  "),
        BASE.replace("10.1.0.1:80", "-"),
        BASE.replace("agent/1.0", 'ag"ent'),
        BASE + "\n",
        " " + BASE,
    ],
)
def test_bad_layout(spark, text):
    row = parse_one(spark, text)
    assert row.reject_reason == "bad_format"
    assert all(row[c] is None for c in PARSED_COLUMNS if c != "reject_reason")


def test_valid_base_line(spark):
    row = parse_one(spark, BASE)
    assert row.reject_reason is None
    assert (row.client_ip, row.client_port, row.backend_ip, row.backend_port) == ("10.0.0.1", 1024, "10.1.0.1", 80)
    assert (row.elb_status_code, row.backend_status_code, row.url) == (200, 200, "/a")
    assert row.user_agent == "agent/1.0 (test; x)"
    assert row.ts_ms == 1704067200000


def test_empty_user_agent_and_ipv6_client(spark):
    assert parse_one(spark, line(user_agent="")).reject_reason is None
    row = parse_one(spark, line(client="2001:db8::1:443"))
    assert (row.client_ip, row.client_port, row.reject_reason) == ("2001:db8::1", 443, None)


def test_junk_in_unused_fields_is_null(spark):
    row = parse_one(spark, line(times="abc 0.02 0.00002", sent="x"))
    assert row.reject_reason is None
    assert row.request_processing_time is None and row.sent_bytes is None


@pytest.mark.parametrize(
    "ts", ["junk", "2015", "2015-07-22", "2015-02-30T09:00:28Z", "2015-07-22T24:00:00Z", "2015-07-22T09:61:00Z",
           "1709900000", "-", "2024-03-08T12"]
)
def test_bad_timestamp(spark, ts):
    assert parse_one(spark, line(ts=ts)).reject_reason == "bad_timestamp"


@pytest.mark.parametrize(
    "ts, ms",
    [
        ("2015-07-22T09:00Z", 1437555600000),
        ("2015-07-22T09:00:28", 1437555628000),
        ("2015-07-22T09:00:28+05:30", 1437555628000),
        ("2015-07-22T09:00:28.019999999Z", 1437555628019),
        ("1969-12-31T23:59:59.9995Z", -1),
    ],
)
def test_event_time(spark, ts, ms):
    row = parse_one(spark, line(ts=ts))
    assert row.reject_reason is None
    assert row.ts_ms == ms


def test_microseconds_kept(spark):
    row = parse_one(spark, line(ts="2015-07-22T09:00:28.019999999Z"))
    assert row.ts.microsecond == 19999


@pytest.mark.parametrize("request_text", ["GET", "GET  /a", "GET ", ""])
def test_bad_request(spark, request_text):
    assert parse_one(spark, line(request=request_text)).reject_reason == "bad_request"


def test_urls_kept_verbatim(spark):
    assert parse_one(spark, line(request="- - - ")).url == "-"
    assert parse_one(spark, line(request="POST /a?x=1,2 HTTP/1.1")).url == "/a?x=1,2"
    assert parse_one(spark, line(url="https://SHOP.example.com:443/Cart/é")).url == "https://SHOP.example.com:443/Cart/é"


@pytest.mark.parametrize("status", ["-", "200.0", "2e2", "99999999999"])
def test_bad_status(spark, status):
    assert parse_one(spark, line(elb_status=status)).reject_reason == "bad_status"


def test_status_sign_and_zeros(spark):
    row = parse_one(spark, line(elb_status="+200", backend_status="0200"))
    assert (row.elb_status_code, row.backend_status_code, row.reject_reason) == (200, 200, None)


def test_reason_order(spark):
    # A bad timestamp wins over a bad request and a bad status.
    assert parse_one(spark, line(ts="x", request="GET", elb_status="-")).reject_reason == "bad_timestamp"
    assert parse_one(spark, line(request="GET", elb_status="-")).reject_reason == "bad_request"


def test_session_time_zone_does_not_matter(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = parse_one(spark, line(ts="2024-03-10T02:30:00Z"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.ts_ms == 1710037800000
