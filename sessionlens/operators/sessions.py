"""Inactivity-gap sessionization that never gathers one client in one task.

A client's hits split into sessions wherever two consecutive hits are more
than ``gap_ms`` apart. The classic plan (window partitioned by client,
ordered by time) sends every hit of a client to one task, which fails when
one shared IP holds a large share of all traffic.

Here time is cut into buckets of width ``gap_ms``: two hits in one bucket are
less than ``gap_ms`` apart, so a bucket never splits a session. Each
``(key, bucket)`` is first reduced to a summary row (hit count, first and
last time) by a hash aggregate that combines map-side, so hot keys shrink
before any shuffle. Sessions then follow from the summaries alone: a bucket
opens a new session when its first hit is more than ``gap_ms`` after the last
hit of the client's previous non-empty bucket. That window runs over at most
one row per client and bucket (a few hundred per client per day), however
busy the client is. Session-level figures are combined from bucket figures;
per-hit session ids come from joining hits to the small bucket-to-session
map, where adaptive execution splits hot keys or broadcasts the map when it
is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_GAP_MS = 900_000


def bucket_width(gap_ms: int) -> int:
    """Bucket width for a gap: any width up to ``gap_ms`` keeps a bucket inside one session."""
    if gap_ms < 0:
        raise ValueError("gap_ms must not be negative")
    return max(int(gap_ms), 1)


def time_bucket(ts_ms: str, gap_ms: int) -> Column:
    """Index of the ``gap_ms``-wide bucket holding ``ts_ms`` (floor division, exact)."""
    width = bucket_width(gap_ms)
    return F.expr(f"(`{ts_ms}` - pmod(`{ts_ms}`, {width})) div {width}")


def with_bucket(hits: DataFrame, gap_ms: int, ts_ms: str = "ts_ms") -> DataFrame:
    """Add the ``bucket`` column."""
    return hits.withColumn("bucket", time_bucket(ts_ms, gap_ms))


def bucket_summary(
    hits: DataFrame,
    keys: Sequence[str],
    gap_ms: int = DEFAULT_GAP_MS,
    ts_ms: str = "ts_ms",
    extra: Sequence[Column] = (),
) -> DataFrame:
    """One row per ``(keys, bucket)``: ``hits``, ``first_ms``, ``last_ms`` and any ``extra`` aggregates."""
    return (
        with_bucket(hits, gap_ms, ts_ms)
        .groupBy(*keys, "bucket")
        .agg(
            F.count(F.lit(1)).alias("hits"),
            F.min(ts_ms).alias("first_ms"),
            F.max(ts_ms).alias("last_ms"),
            *extra,
        )
    )


def number_buckets(summary: DataFrame, keys: Sequence[str], gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """Add ``session_id`` (0, 1, 2 ... in time order per key) to a bucket summary.

    A bucket starts a session when its ``first_ms`` exceeds the previous
    bucket's ``last_ms`` by more than ``gap_ms``; a difference of exactly
    ``gap_ms`` stays in the session.
    """
    w = Window.partitionBy(*keys).orderBy("bucket")
    gap = F.col("first_ms") - F.lag("last_ms").over(w)
    flagged = summary.withColumn("_new", F.when(gap > F.lit(gap_ms), 1).otherwise(0))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return flagged.withColumn("session_id", F.sum("_new").over(running).cast("bigint")).drop("_new")


def bucket_sessions(
    hits: DataFrame, keys: Sequence[str], gap_ms: int = DEFAULT_GAP_MS, ts_ms: str = "ts_ms"
) -> DataFrame:
    """Map ``(keys, bucket) -> session_id``; small, one row per non-empty bucket."""
    summary = bucket_summary(hits.select(*keys, ts_ms), keys, gap_ms, ts_ms)
    return number_buckets(summary, keys, gap_ms).select(*keys, "bucket", "session_id")


def sessionize(
    hits: DataFrame, keys: Sequence[str] = ("client_ip",), gap_ms: int = DEFAULT_GAP_MS, ts_ms: str = "ts_ms"
) -> DataFrame:
    """Every hit with its ``session_id``.

    Hits with equal time always share a session; input order, files and
    partitioning do not matter. Duplicate rows are all kept, so remove
    re-delivered copies before calling this.
    """
    mapping = bucket_sessions(hits, keys, gap_ms, ts_ms)
    return (
        with_bucket(hits, gap_ms, ts_ms)
        .join(mapping, [*keys, "bucket"], "inner")
        .drop("bucket")
    )


def session_stats(
    hits: DataFrame,
    keys: Sequence[str] = ("client_ip",),
    gap_ms: int = DEFAULT_GAP_MS,
    ts_ms: str = "ts_ms",
    with_text: bool = False,
) -> DataFrame:
    """One row per session from bucket summaries, without a per-hit join.

    Columns: ``keys, session_id, hit_count, first_ms, last_ms, duration_ms,
    bucket_count, start_ts, end_ts``; with ``with_text`` also
    ``session_start, session_end``, the ``ts_raw`` texts of a hit at
    the earliest and latest ``ts`` (smallest text for the start and largest
    for the end among ties). Without text every aggregate is fixed-width, so
    Spark uses its fast hash aggregation throughout.
    """
    extra: list[Column] = [F.min("ts").alias("_min_ts"), F.max("ts").alias("_max_ts")]
    if with_text:
        extra += [
            F.min(F.struct("ts", "ts_raw")).alias("_first"),
            F.max(F.struct("ts", "ts_raw")).alias("_last"),
        ]
        cols = [*keys, ts_ms, "ts", "ts_raw"]
    else:
        cols = [*keys, ts_ms, "ts"]
    summary = number_buckets(bucket_summary(hits.select(*cols), keys, gap_ms, ts_ms, extra), keys, gap_ms)
    aggs = [
        F.sum("hits").alias("hit_count"),
        F.min("first_ms").alias("first_ms"),
        F.max("last_ms").alias("last_ms"),
        F.count(F.lit(1)).alias("bucket_count"),
        F.min("_min_ts").alias("start_ts"),
        F.max("_max_ts").alias("end_ts"),
    ]
    if with_text:
        aggs += [F.min("_first").alias("_first"), F.max("_last").alias("_last")]
    out = summary.groupBy(*keys, "session_id").agg(*aggs)
    out = out.withColumn("duration_ms", F.col("last_ms") - F.col("first_ms"))
    if with_text:
        out = out.select(
            "*",
            F.col("_first.ts_raw").alias("session_start"),
            F.col("_last.ts_raw").alias("session_end"),
        ).drop("_first", "_last")
    return out


def session_durations(
    hits: DataFrame, keys: Sequence[str] = ("client_ip",), gap_ms: int = DEFAULT_GAP_MS
) -> DataFrame:
    """``keys, session_id, session_start, session_end, duration_ms, hit_count`` per session."""
    stats = session_stats(hits, keys, gap_ms, with_text=True)
    return stats.select(*keys, "session_id", "session_start", "session_end", "duration_ms", "hit_count")


def session_bounds(
    hits: DataFrame, keys: Sequence[str] = ("client_ip",), gap_ms: int = DEFAULT_GAP_MS
) -> DataFrame:
    """True earliest and latest hit of each session, as text and as time."""
    stats = session_stats(hits, keys, gap_ms, with_text=True)
    return stats.select(*keys, "session_id", "session_start", "session_end", "start_ts", "end_ts")


def total_session_time(
    hits: DataFrame, keys: Sequence[str] = ("client_ip",), gap_ms: int = DEFAULT_GAP_MS
) -> DataFrame:
    """Sum of session durations and number of sessions per key; zero totals stay."""
    stats = session_stats(hits, keys, gap_ms)
    return stats.groupBy(*keys).agg(
        F.sum("duration_ms").cast("bigint").alias("total_session_ms"),
        F.count(F.lit(1)).alias("sessions"),
    )


def rank_clients(totals: DataFrame, key: str = "client_ip") -> DataFrame:
    """All keys by ``total_session_ms`` descending, ties by key ascending (binary, i.e. code-point order)."""
    return totals.select(key, "total_session_ms").orderBy(F.desc("total_session_ms"), F.asc(key))
