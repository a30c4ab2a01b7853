"""Session queries over the successful hits of the log-line table.

All of them start from :func:`inputs.hits` and the bucketed sessionizer in
:mod:`sessionlens.operators.sessions`, so no query gathers one client's
traffic in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import workspace
from ..functions.parsing import ntz_from_millis, utc_date
from ..operators import merge, reports, sessions
from ..operators.ranking import descending_ranks
from ..operators.sessions import DEFAULT_GAP_MS
from ..sinks.files import read_ranking, read_session_report, write_ranking, write_session_report
from ..sources.tables import events
from .inputs import TEXT_COLUMNS, TIME_COLUMNS, URL_COLUMNS, hits

# Lower bounds (ms) of the session-duration histogram buckets; the last is open.
DURATION_BUCKETS_MS = (0, 1, 60_000, 300_000, 900_000, 1_800_000, 3_600_000, 14_400_000)

# Inactivity gaps compared by the gap sweep (ms).
SWEEP_GAPS_MS = (300_000, 600_000, 900_000, 1_800_000, 3_600_000)

# Client looked up by the support query.
LOOKUP_IP = "10.255.0.1"


def sessionize_hits(spark: SparkSession, folder: str, gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """Every successful hit with the 0-based number of its client's session."""
    out = sessions.sessionize(hits(spark, folder), ("client_ip",), gap_ms)
    return out.select("log_file", "line_no", "client_ip", "ts_raw", "ts", "ts_ms", "url", "session_id")


def session_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per session: duration and every hit ``(ts, url, ts_raw)`` in time order."""
    return reports.session_records(hits(spark, folder))


def session_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Start and end text, duration and hit count of every session."""
    return sessions.session_durations(hits(spark, folder, columns=TEXT_COLUMNS))


def session_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest and latest hit of every session, as text and as time."""
    return sessions.session_bounds(hits(spark, folder, columns=TEXT_COLUMNS))


def session_url_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hits of each distinct URL within each session (long form)."""
    return reports.session_url_counts(hits(spark, folder, columns=URL_COLUMNS))


def session_url_hits(spark: SparkSession, folder: str) -> DataFrame:
    """The URL of every hit of each session, ordered by time then URL."""
    return reports.session_url_hits(hits(spark, folder))


def session_url_report(spark: SparkSession, folder: str) -> DataFrame:
    """Typed session report: start and end text, URL counts map, every URL hit in order."""
    return reports.typed_report(reports.session_url_report(hits(spark, folder)))


def session_report_csv(spark: SparkSession, folder: str, single_file: bool = False) -> DataFrame:
    """Write the session report as five-field text records and return the records written."""
    path = workspace.fresh_dir(spark, "session-report")
    write_session_report(reports.report_lines(reports.session_url_report(hits(spark, folder))), path, single_file)
    return read_session_report(spark, path)


def total_session_time(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of session durations and number of sessions per client, unordered."""
    return sessions.total_session_time(hits(spark, folder, columns=TIME_COLUMNS))


def client_time_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Every client by total session time, longest first, ties by IP text."""
    return sessions.rank_clients(sessions.total_session_time(hits(spark, folder, columns=TIME_COLUMNS)))


def ranking_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ranking as ``(total,ip)`` lines and return the lines written, in rank order."""
    path = workspace.fresh_dir(spark, "client-ranking")
    write_ranking(sessions.total_session_time(hits(spark, folder, columns=TIME_COLUMNS)), path)
    return read_ranking(spark, path).select(reports.ranking_line().alias("value"))


def top_clients_by_session_time(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` clients with the largest total session time, with their position."""
    top = sessions.rank_clients(sessions.total_session_time(hits(spark, folder, columns=TIME_COLUMNS))).limit(k)
    w = Window.orderBy(F.desc("total_session_ms"), F.asc("client_ip"))
    # The window runs over at most k rows that TakeOrderedAndProject already chose.
    return top.select(F.row_number().over(w).cast("int").alias("position"), "client_ip", "total_session_ms")


def client_rank_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Competition and dense rank of every client by total session time, and its share.

    Ranks come from range-partitioned prefix counts over the distinct totals
    (see :mod:`sessionlens.operators.ranking`), not from a global window.
    """
    totals = sessions.total_session_time(hits(spark, folder, columns=TIME_COLUMNS)).select("client_ip", "total_session_ms")
    grand = totals.agg(F.sum("total_session_ms")).first()[0] or 0
    share = F.col("total_session_ms") / F.lit(grand) if grand != 0 else F.lit(None).cast("double")
    return descending_ranks(totals, "total_session_ms").select(
        "client_ip", "total_session_ms", "rank", "dense_rank", share.alias("share")
    )


def client_session_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per client: sessions, hits, total/max/average duration, multi-hit sessions, first and last hit."""
    stats = sessions.session_stats(hits(spark, folder, columns=TIME_COLUMNS))
    return stats.groupBy("client_ip").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("hit_count").cast("bigint").alias("hits"),
        F.sum("duration_ms").cast("bigint").alias("total_ms"),
        F.max("duration_ms").alias("max_ms"),
        F.avg("duration_ms").alias("avg_ms"),
        F.count(F.when(F.col("hit_count") >= 2, 1)).alias("multi_hit_sessions"),
        F.min("start_ts").alias("first_ts"),
        F.max("end_ts").alias("last_ts"),
    )


def longest_session_per_client(spark: SparkSession, folder: str) -> DataFrame:
    """Each client's longest session (earliest on ties) next to its total session time."""
    stats = sessions.session_stats(hits(spark, folder, columns=TEXT_COLUMNS), with_text=True)
    best = F.min(F.struct((-F.col("duration_ms")).alias("neg"), F.col("start_ts"), F.col("session_start")))
    return stats.groupBy("client_ip").agg(
        F.max("duration_ms").alias("longest_session_ms"),
        best["session_start"].alias("longest_start"),
        F.sum("duration_ms").cast("bigint").alias("total_session_ms"),
    )


def average_session_time(spark: SparkSession, folder: str) -> DataFrame:
    """Number of sessions, total and average duration, and the average over multi-hit sessions."""
    stats = sessions.session_stats(hits(spark, folder, columns=TIME_COLUMNS))
    return stats.agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("duration_ms").cast("bigint").alias("total_ms"),
        (F.sum("duration_ms") / F.count(F.lit(1))).cast("double").alias("avg_session_ms"),
        F.avg(F.when(F.col("hit_count") >= 2, F.col("duration_ms"))).alias("avg_multi_hit_ms"),
    )


def unique_urls_per_session(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct URLs and hits of each session."""
    counts = reports.session_url_counts(hits(spark, folder, columns=URL_COLUMNS))
    return counts.groupBy("client_ip", "session_id").agg(
        F.count(F.lit(1)).alias("unique_urls"), F.sum("hit_count").cast("bigint").alias("hit_count")
    )


def hits_per_session_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How many sessions (and distinct clients) have exactly n hits."""
    stats = sessions.session_stats(hits(spark, folder, columns=TIME_COLUMNS))
    return stats.groupBy(F.col("hit_count").alias("hits")).agg(
        F.count(F.lit(1)).alias("sessions"), F.countDistinct("client_ip").alias("clients")
    )


def session_duration_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions and hits per fixed duration bucket, empty buckets included."""
    stats = sessions.session_stats(hits(spark, folder, columns=TIME_COLUMNS))
    lower = F.lit(DURATION_BUCKETS_MS[0])
    for bound in DURATION_BUCKETS_MS[1:]:
        lower = F.when(F.col("duration_ms") >= bound, F.lit(bound)).otherwise(lower)
    counted = stats.groupBy(lower.cast("bigint").alias("lower_ms")).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("hit_count").cast("bigint").alias("hits")
    )
    bounds = spark.createDataFrame([(b,) for b in DURATION_BUCKETS_MS], "lower_ms bigint")
    return bounds.join(F.broadcast(counted), "lower_ms", "left").select(
        "lower_ms",
        F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
        F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"),
    )


def _session_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Per session: entry URL (first hit by ts, url), exit URL (last by ts, url) and hit count."""
    h = hits(spark, folder, columns=("client_ip", "ts_ms", "ts", "url"))
    summary = sessions.bucket_summary(
        h.select("client_ip", "ts_ms", "ts", "url"),
        ("client_ip",),
        DEFAULT_GAP_MS,
        extra=[F.min(F.struct("ts", "url")).alias("_in"), F.max(F.struct("ts", "url")).alias("_out")],
    )
    numbered = sessions.number_buckets(summary, ("client_ip",))
    return numbered.groupBy("client_ip", "session_id").agg(
        F.min("_in")["url"].alias("entry_url"),
        F.max("_out")["url"].alias("exit_url"),
        F.sum("hits").alias("hit_count"),
    )


def landing_exit_pages(spark: SparkSession, folder: str) -> DataFrame:
    """How often each URL opens a session, closes one, or is a one-hit session."""
    edges = _session_edges(spark, folder)
    single = F.when(F.col("hit_count") == 1, 1).otherwise(0)
    entries = edges.select(F.col("entry_url").alias("url"), F.lit(1).alias("e"), F.lit(0).alias("x"), single.alias("s"))
    exits = edges.select(F.col("exit_url").alias("url"), F.lit(0).alias("e"), F.lit(1).alias("x"), F.lit(0).alias("s"))
    return entries.unionByName(exits).groupBy("url").agg(
        F.sum("e").cast("bigint").alias("entries"),
        F.sum("x").cast("bigint").alias("exits"),
        F.sum("s").cast("bigint").alias("single_hit"),
    )


def bounce_rate_by_landing_url(spark: SparkSession, folder: str) -> DataFrame:
    """Per entry URL: sessions started there, one-hit sessions and their share."""
    edges = _session_edges(spark, folder)
    return (
        edges.groupBy(F.col("entry_url").alias("url"))
        .agg(F.count(F.lit(1)).alias("sessions"), F.count(F.when(F.col("hit_count") == 1, 1)).alias("bounces"))
        .withColumn("bounce_rate", F.col("bounces") / F.col("sessions"))
    )


def url_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of consecutive URL pairs within sessions, and the sessions holding each pair.

    Hits are ordered by ``(ts, url, log_file, line_no)``. One window over
    each ``(client, time bucket)`` yields the pairs inside the bucket; the
    same windowed rows give each bucket's first and last hit, and pairs that
    cross buckets join the last hit of a bucket to the first of the client's
    next non-empty bucket when both lie in the same session. Both branches
    read the one windowed stage, so the lines are parsed once.
    """
    h = hits(spark, folder, columns=("client_ip", "ts_ms", "ts", "url")).select(
        "client_ip", "ts_ms", "ts", "url", "log_file", "line_no"
    )
    order = ["ts", "url", "log_file", "line_no"]
    w = Window.partitionBy("client_ip", "bucket").orderBy(*order)
    ordered = sessions.with_bucket(h, DEFAULT_GAP_MS).select(
        "client_ip",
        "bucket",
        "ts_ms",
        F.struct(*order).alias("k"),
        F.col("url").alias("from_url"),
        F.lead("url").over(w).alias("to_url"),
    )
    inner = (
        ordered.where(F.col("to_url").isNotNull())
        .groupBy("client_ip", "bucket", "from_url", "to_url")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    summary = ordered.groupBy("client_ip", "bucket").agg(
        F.min("ts_ms").alias("first_ms"),
        F.max("ts_ms").alias("last_ms"),
        F.min("k").alias("_in"),
        F.max("k").alias("_out"),
    )
    numbered = sessions.number_buckets(summary, ("client_ip",))
    wb = Window.partitionBy("client_ip").orderBy("bucket")
    crossing = (
        numbered.select(
            "client_ip",
            "bucket",
            "session_id",
            F.lag("_out").over(wb)["url"].alias("from_url"),
            F.col("_in")["url"].alias("to_url"),
            F.lag("session_id").over(wb).alias("_prev_session"),
        )
        .where(F.col("_prev_session") == F.col("session_id"))
        .select("client_ip", "session_id", "from_url", "to_url", F.lit(1).cast("bigint").alias("n"))
    )
    mapping = numbered.select("client_ip", "bucket", "session_id")
    inside = inner.join(mapping, ["client_ip", "bucket"], "inner").select(
        "client_ip", "session_id", "from_url", "to_url", "n"
    )
    per_session = inside.unionByName(crossing).groupBy("client_ip", "session_id", "from_url", "to_url").agg(
        F.sum("n").alias("n")
    )
    return per_session.groupBy("from_url", "to_url").agg(
        F.sum("n").cast("bigint").alias("transitions"), F.count(F.lit(1)).alias("sessions")
    )


def url_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Per URL: successful hits, distinct clients and sessions with a hit on it."""
    counts = reports.session_url_counts(hits(spark, folder, columns=URL_COLUMNS))
    return counts.groupBy("url").agg(
        F.sum("hit_count").cast("bigint").alias("hits"),
        F.countDistinct("client_ip").alias("clients"),
        F.count(F.lit(1)).alias("sessions"),
    )


def session_gap_sweep(spark: SparkSession, folder: str, gaps=SWEEP_GAPS_MS) -> DataFrame:
    """Sessions, multi-hit sessions, total and longest duration for several inactivity gaps.

    Buckets as wide as the smallest gap serve every gap, so the hits are
    summarised once and only the small summary is re-numbered per gap.
    """
    finest = min(gaps)
    summary = sessions.bucket_summary(
        hits(spark, folder, columns=("client_ip", "ts_ms")).select("client_ip", "ts_ms"), ("client_ip",), finest
    )
    out = None
    for gap in gaps:
        per_session = (
            sessions.number_buckets(summary, ("client_ip",), gap)
            .groupBy("client_ip", "session_id")
            .agg(F.sum("hits").alias("hits"), (F.max("last_ms") - F.min("first_ms")).alias("duration_ms"))
        )
        row = per_session.agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count(F.when(F.col("hits") >= 2, 1)).alias("multi_hit_sessions"),
            F.sum("duration_ms").cast("bigint").alias("total_ms"),
            F.max("duration_ms").alias("max_ms"),
        ).select(F.lit(gap).cast("bigint").alias("gap_ms"), "*")
        out = row if out is None else out.unionByName(row)
    return out


def concurrent_sessions_by_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions and distinct clients active in each UTC minute (first to last hit, both included)."""
    stats = sessions.session_stats(hits(spark, folder, columns=TIME_COLUMNS))
    minute_ms = 60_000
    first = F.expr(f"(first_ms - pmod(first_ms, {minute_ms})) div {minute_ms}")
    last = F.expr(f"(last_ms - pmod(last_ms, {minute_ms})) div {minute_ms}")
    active = stats.select("client_ip", F.explode(F.sequence(first, last)).alias("m"))
    return active.groupBy("m").agg(
        F.count(F.lit(1)).alias("active_sessions"), F.countDistinct("client_ip").alias("active_clients")
    ).select(ntz_from_millis(F.col("m") * minute_ms).alias("minute"), "active_sessions", "active_clients")


def daily_active_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: distinct clients with a hit, hits, and sessions started that day."""
    h = hits(spark, folder, columns=TIME_COLUMNS)
    per_client_day = h.groupBy(utc_date(F.col("ts")).alias("day"), "client_ip").agg(F.count(F.lit(1)).alias("n"))
    days = per_client_day.groupBy("day").agg(
        F.count(F.lit(1)).alias("clients"), F.sum("n").cast("bigint").alias("hits")
    )
    started = (
        sessions.session_stats(h)
        .groupBy(utc_date(F.col("start_ts")).alias("day"))
        .agg(F.count(F.lit(1)).alias("sessions_started"))
    )
    return days.join(started, "day", "left").select(
        "day", "clients", "hits", F.coalesce("sessions_started", F.lit(0)).cast("bigint").alias("sessions_started")
    )


def returning_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: active clients, those back the next day, new ones and one-day-only ones."""
    client_days = hits(spark, folder, columns=("client_ip", "ts")).select(
        "client_ip", utc_date(F.col("ts")).alias("day")
    ).distinct()
    w = Window.partitionBy("client_ip").orderBy("day")
    flagged = client_days.select(
        "day",
        (F.lead("day").over(w) == F.date_add("day", 1)).alias("returned"),
        F.lag("day").over(w).isNull().alias("is_new"),
        (F.count(F.lit(1)).over(Window.partitionBy("client_ip")) == 1).alias("only"),
    )
    return flagged.groupBy("day").agg(
        F.count(F.lit(1)).alias("active"),
        F.count(F.when(F.col("returned"), 1)).alias("returned"),
        F.count(F.when(F.col("is_new"), 1)).alias("new_clients"),
        F.count(F.when(F.col("only"), 1)).alias("one_day_only"),
    )


def client_session_lookup(spark: SparkSession, folder: str, ip: str = LOOKUP_IP) -> DataFrame:
    """All sessions of one client IP (exact text), computed over all its hits.

    Only lines whose text contains the address go through the line parser.
    """
    # A valid line of this client holds " <ip>:" (the client field follows a
    # single space and ends at the port colon), so cheaper text matching can
    # skip the line regex for every other line.
    candidate = F.col("value").contains(f" {ip}:")
    own = hits(spark, folder, columns=TEXT_COLUMNS, line_filter=candidate).where(F.col("client_ip") == F.lit(ip))
    return sessions.session_durations(own)


def events_table_sessions(spark: SparkSession, folder: str, gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """The same inactivity sessionization over a generic event table, keyed by user."""
    from ..functions.parsing import epoch_millis

    ev = events(spark, folder).where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    ev = ev.select("user_id", F.col("ts").cast("timestamp_ntz").alias("ts"), "event_type")
    ev = ev.withColumn("ts_ms", epoch_millis(F.col("ts")))
    summary = sessions.bucket_summary(
        ev,
        ("user_id",),
        gap_ms,
        extra=[
            F.min("ts").alias("_min_ts"),
            F.max("ts").alias("_max_ts"),
            F.collect_set("event_type").alias("_types"),
        ],
    )
    numbered = sessions.number_buckets(summary, ("user_id",), gap_ms)
    return numbered.groupBy("user_id", "session_id").agg(
        F.min("_min_ts").alias("start_ts"),
        F.max("_max_ts").alias("end_ts"),
        (F.max("last_ms") - F.min("first_ms")).alias("duration_ms"),
        F.sum("hits").cast("bigint").alias("events"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_types")))).cast("bigint").alias("event_types"),
    )


def _power_of_two_floor(gap: Column) -> Column:
    """Largest power of two at or below ``gap`` (0 for 0); exact, since 2**k is exact in a double for k <= 52."""

    def two_to(k: Column) -> Column:
        return F.pow(F.lit(2.0), k).cast("bigint")

    k = F.floor(F.log2(gap)).cast("int")
    k = F.when(two_to(k + 1) <= gap, k + 1).otherwise(k)
    k = F.when(two_to(k) > gap, k - 1).otherwise(k)
    return F.when(gap == 0, F.lit(0).cast("bigint")).otherwise(two_to(k))


def inter_hit_gap_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps between a client's consecutive successful requests, counted per power-of-two bucket (ms).

    Shows where the inactivity threshold falls in the data. Gaps inside a
    time bucket come from a window over that bucket; gaps between buckets
    from the first and last hit of consecutive non-empty buckets.
    """
    h = sessions.with_bucket(hits(spark, folder, columns=("client_ip", "ts_ms")).select("client_ip", "ts_ms"), DEFAULT_GAP_MS)
    w = Window.partitionBy("client_ip", "bucket").orderBy("ts_ms")
    inner = h.select("client_ip", (F.col("ts_ms") - F.lag("ts_ms").over(w)).alias("gap")).where(F.col("gap").isNotNull())
    summary = sessions.bucket_summary(h.select("client_ip", "ts_ms"), ("client_ip",), DEFAULT_GAP_MS)
    wb = Window.partitionBy("client_ip").orderBy("bucket")
    crossing = summary.select("client_ip", (F.col("first_ms") - F.lag("last_ms").over(wb)).alias("gap")).where(
        F.col("gap").isNotNull()
    )
    gaps = inner.unionByName(crossing)
    return gaps.groupBy(_power_of_two_floor(F.col("gap")).alias("lower_ms")).agg(
        F.count(F.lit(1)).alias("gaps"), F.countDistinct("client_ip").alias("clients")
    )


def session_merge_fixpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions built per delivered file, then merged across files until nothing merges."""
    return merge.merged_sessions(hits(spark, folder, columns=TEXT_COLUMNS))


def client_session_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per client: sessions, and the median and 90th percentile of its session durations (ms).

    Percentiles interpolate linearly between neighbouring durations. A
    client's sessions are bounded by its time span divided by the gap, so
    the exact per-client percentile stays small however busy the client is.
    """
    stats = sessions.session_stats(hits(spark, folder, columns=TIME_COLUMNS))
    return stats.groupBy("client_ip").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.percentile(F.col("duration_ms").cast("double"), 0.5).alias("median_ms"),
        F.percentile(F.col("duration_ms").cast("double"), 0.9).alias("p90_ms"),
    )
