"""Sessionization, session reports and the ranking on hand-made logs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logs import line, table
from sessionlens.operators import reports, sessions
from sessionlens.operators.parse import HIT_FILTER_COLUMNS, distinct_lines, parse_logs, successful_hits

GOLDEN = [
    line(ts="2015-07-22T09:00:28.019143Z", client="1.1.1.1:80", url="/1"),
    line(ts="2015-07-22T09:01:28.019143Z", client="1.1.1.1:80", url="/2"),
    line(ts="2015-07-22T09:16:28.019143Z", client="1.1.1.1:80", url="/3"),
    line(ts="2015-07-22T10:00:28.019143Z", client="1.1.1.1:80", url="/4"),
    line(ts="2015-07-23T10:00:28.019143Z", client="9.9.9.9:80", url="/5"),
]


def hits_of(spark, values):
    parsed = parse_logs(table(spark, values), columns=HIT_FILTER_COLUMNS)
    return distinct_lines(successful_hits(parsed))


def durations(spark, values, gap_ms=sessions.DEFAULT_GAP_MS):
    rows = sessions.session_durations(hits_of(spark, values), gap_ms=gap_ms).collect()
    return sorted((r.client_ip, r.session_id, r.duration_ms, r.hit_count) for r in rows)


def test_golden_sessions(spark):
    assert durations(spark, GOLDEN) == [
        ("1.1.1.1", 0, 960000, 3),
        ("1.1.1.1", 1, 0, 1),
        ("9.9.9.9", 0, 0, 1),
    ]


def test_golden_report_records(spark):
    report = reports.session_url_report(hits_of(spark, GOLDEN))
    got = sorted(r.value for r in reports.report_lines(report).collect())
    assert got == sorted(
        [
            '1.1.1.1,2015-07-22T09:00:28.019143Z,2015-07-22T09:16:28.019143Z,"/1---1\n/2---1\n/3---1","/1\n/2\n/3"',
            '1.1.1.1,2015-07-22T10:00:28.019143Z,2015-07-22T10:00:28.019143Z,"/4---1","/4"',
            '9.9.9.9,2015-07-23T10:00:28.019143Z,2015-07-23T10:00:28.019143Z,"/5---1","/5"',
        ]
    )


def test_golden_ranking(spark):
    ranked = sessions.rank_clients(sessions.total_session_time(hits_of(spark, GOLDEN)))
    lines = [r.value for r in ranked.select(reports.ranking_line().alias("value")).collect()]
    assert lines == ["(960000,1.1.1.1)", "(0,9.9.9.9)"]


def at(hms: str, day: str = "2024-01-01") -> str:
    return f"{day}T{hms}Z"


@pytest.mark.parametrize(
    "times, expected",
    [
        (["00:00:00.000000", "00:15:00.000000"], [900000]),
        (["00:00:00.000000", "00:15:00.000999"], [900000]),
        (["00:00:00.000999", "00:15:00.001000"], [0, 0]),
        (["00:00:00", "00:10:00", "00:20:00", "00:30:00"], [1800000]),
    ],
)
def test_gap_rule(spark, times, expected):
    got = durations(spark, [line(ts=at(t)) for t in times])
    assert [d for _, _, d, _ in got] == expected


def test_failed_request_does_not_bridge(spark):
    values = [line(ts=at("00:00:00")), line(ts=at("00:10:00"), elb_status="500"), line(ts=at("00:20:00"))]
    assert [d for _, _, d, _ in durations(spark, values)] == [0, 0]


def test_key_is_ip_without_port(spark):
    values = [line(ts=at("00:00:00"), client="10.0.0.1:1"), line(ts=at("00:05:00"), client="10.0.0.1:2")]
    assert durations(spark, values) == [("10.0.0.1", 0, 300000, 2)]


def test_repeated_requests_all_count(spark):
    dup = line(ts=at("01:00:00"), url="/x")
    values = [line(ts=at("00:00:00")), dup, dup]
    assert [(d, n) for _, _, d, n in durations(spark, values)] == [(0, 1), (0, 2)]
    counts = reports.session_url_counts(hits_of(spark, values)).where(F.col("url") == "/x").collect()
    assert [r.hit_count for r in counts] == [2]


def test_redelivered_copies_count_once(spark):
    df = spark.createDataFrame(
        [("f", 1, line(ts=at("00:00:00"))), ("f", 1, line(ts=at("00:00:00"))), ("f", 2, line(ts=at("00:01:00")))],
        "log_file string, line_no bigint, value string",
    )
    hits = distinct_lines(successful_hits(parse_logs(df, columns=HIT_FILTER_COLUMNS)))
    rows = sessions.session_durations(hits).collect()
    assert [(r.duration_ms, r.hit_count) for r in rows] == [(60000, 2)]


def test_unordered_input_true_bounds(spark):
    values = [line(ts=at("10:00:00"), url="/a"), line(ts=at("10:10:00"), url="/c"), line(ts=at("10:05:00"), url="/b")]
    h = hits_of(spark, values)
    row = sessions.session_durations(h).collect()[0]
    assert (row.session_start, row.session_end, row.duration_ms) == (at("10:00:00"), at("10:10:00"), 600000)
    assert reports.session_url_hits(h).collect()[0].urls == ["/a", "/b", "/c"]


def test_tied_times_pick_smallest_and_largest_text(spark):
    values = [line(ts="2024-01-01T00:00:00Z", url="/b"), line(ts="2024-01-01T00:00:00.000000Z", url="/a")]
    row = sessions.session_durations(hits_of(spark, values)).collect()[0]
    assert (row.session_start, row.session_end) == ("2024-01-01T00:00:00.000000Z", "2024-01-01T00:00:00Z")


def test_no_calendar_or_file_boundary(spark):
    values = [("a.log", line(ts=at("23:55:00"))), ("b.log", line(ts=at("00:05:00", "2024-01-02")))]
    assert [d for _, _, d, _ in durations(spark, values)] == [600000]


def test_daylight_saving_gap_ignored(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = durations(spark, [line(ts=at("02:55:00", "2024-03-10")), line(ts=at("03:05:00", "2024-03-10"))])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [d for _, _, d, _ in got] == [600000]


def test_ranking_is_by_sum_and_ties_by_ip(spark):
    values = [
        line(ts=at("00:00:00"), client="10.0.0.9:1"), line(ts=at("00:10:00"), client="10.0.0.9:1"),
        line(ts=at("01:00:00"), client="10.0.0.9:1"), line(ts=at("01:10:00"), client="10.0.0.9:1"),
        line(ts=at("00:00:00"), client="10.0.0.2:1"), line(ts=at("00:15:00"), client="10.0.0.2:1"),
        line(ts=at("00:00:00"), client="10.0.0.1:1"), line(ts=at("00:15:00"), client="10.0.0.1:1"),
    ]
    ranked = sessions.rank_clients(sessions.total_session_time(hits_of(spark, values))).collect()
    assert [(r.client_ip, r.total_session_ms) for r in ranked] == [
        ("10.0.0.9", 1200000), ("10.0.0.1", 900000), ("10.0.0.2", 900000)
    ]


def test_no_valid_lines_gives_empty_outputs(spark):
    h = hits_of(spark, ["junk", line(elb_status="500")])
    assert sessions.total_session_time(h).count() == 0
    assert reports.report_lines(reports.session_url_report(h)).count() == 0


def test_bucket_plan_matches_classic_window(spark):
    """The bucketed sessionizer gives the same sessions as lag + running sum over a whole client."""
    from pyspark.sql import Window

    import random

    rnd = random.Random(7)
    values, t = [], 0
    for _ in range(400):
        t += rnd.choice([0, 1, 999, 60_000, 899_999, 900_000, 900_001, 3_600_000])
        s, ms = divmod(t, 1000)
        hh, rest = divmod(s, 3600)
        mm, ss = divmod(rest, 60)
        values.append(line(ts=f"2024-01-0{1 + hh // 24}T{hh % 24:02d}:{mm:02d}:{ss:02d}.{ms:03d}Z",
                           client=rnd.choice(["10.0.0.1:1", "10.0.0.2:1"])))
    h = hits_of(spark, values)
    w = Window.partitionBy("client_ip").orderBy("ts_ms")
    classic = (
        h.withColumn("n", F.when(F.col("ts_ms") - F.lag("ts_ms").over(w) > 900000, 1).otherwise(0))
        .withColumn("sid", F.sum("n").over(w))
        .groupBy("client_ip", "sid")
        .agg(F.count(F.lit(1)).alias("c"), (F.max("ts_ms") - F.min("ts_ms")).alias("d"))
    )
    want = sorted((r.client_ip, r.sid, r.c, r.d) for r in classic.collect())
    got = sorted(
        (r.client_ip, r.session_id, r.hit_count, r.duration_ms) for r in sessions.session_stats(h).collect()
    )
    assert got == want
