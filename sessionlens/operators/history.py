"""The stored session table: compaction, checks, and merging a run's new sessions into it.

Stored rows are ``client_ip, session_start, session_end, duration_ms,
hit_count, url_counts ARRAY<STRUCT<url, hits>>, run_id`` with TIMESTAMP
instants. New sessions computed from log lines carry UTC wall-clock times
(TIMESTAMP_NTZ); conversions go through epoch microseconds so the session
time zone never matters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import workspace
from ..functions.parsing import instant_from_ntz
from .reports import session_url_counts
from .sessions import DEFAULT_GAP_MS, bucket_summary, number_buckets

STORED_COLUMNS = ("client_ip", "session_start", "session_end", "duration_ms", "hit_count", "url_counts", "run_id")


def _millis(ts: Column) -> Column:
    """Epoch milliseconds of a TIMESTAMP instant, floored."""
    us = F.unix_micros(ts)
    return F.floor(us / F.lit(1000)).cast("bigint")


def compact_history(history: DataFrame) -> DataFrame:
    """One row per stored session with ``copies``, the number of times it was written.

    Rows sharing ``(client_ip, session_start)`` are identical copies, so a
    hash aggregate over all columns both de-duplicates and counts them.
    """
    cols = history.columns
    return history.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def consistent(stored: DataFrame) -> Column:
    """True when duration matches the bounds, the end is not before the start and URL hits add up."""
    url_total = F.aggregate("url_counts", F.lit(0).cast("bigint"), lambda acc, e: acc + e["hits"])
    return (
        (F.col("duration_ms") == _millis(F.col("session_end")) - _millis(F.col("session_start")))
        & (F.col("session_end") >= F.col("session_start"))
        & (F.col("url_counts").isNull() | (url_total == F.col("hit_count")))
    )


def history_check(history: DataFrame) -> DataFrame:
    """Compacted stored sessions with ``copies`` and a ``consistent`` flag."""
    compact = compact_history(history)
    return compact.withColumn("consistent", F.coalesce(consistent(compact), F.lit(False)))


def new_session_rows(
    hits: DataFrame, run_id: int, keys: Sequence[str] = ("client_ip",), gap_ms: int = DEFAULT_GAP_MS
) -> DataFrame:
    """This run's sessions in stored form, plus ``session_id``, ``start_ms`` and ``end_ms``.

    URLs are counted per client, bucket and URL before any shuffle; no hit is
    collected.
    """
    bounds = [F.min("ts").alias("_first"), F.max("ts").alias("_last")]
    numbered = number_buckets(bucket_summary(hits.select(*keys, "ts_ms", "ts"), keys, gap_ms, extra=bounds), keys, gap_ms)
    stats = numbered.groupBy(*keys, "session_id").agg(
        F.min("_first").alias("start_ts"),
        F.max("_last").alias("end_ts"),
        F.min("first_ms").alias("start_ms"),
        F.max("last_ms").alias("end_ms"),
        F.sum("hits").cast("bigint").alias("hit_count"),
    )
    counts = (
        session_url_counts(hits, keys, gap_ms)
        .withColumnRenamed("hit_count", "hits")
        .groupBy(*keys, "session_id")
        .agg(F.array_sort(F.collect_list(F.struct("url", "hits"))).alias("url_counts"))
    )
    return stats.join(counts, [*keys, "session_id"], "inner").select(
        *keys,
        "session_id",
        instant_from_ntz(F.col("start_ts")).alias("session_start"),
        instant_from_ntz(F.col("end_ts")).alias("session_end"),
        (F.col("end_ms") - F.col("start_ms")).alias("duration_ms"),
        "hit_count",
        "url_counts",
        F.lit(run_id).cast("bigint").alias("run_id"),
        "start_ms",
        "end_ms",
    )


def upsert_sessions(
    history: DataFrame, new_rows: DataFrame, run_id: int, gap_ms: int = DEFAULT_GAP_MS
) -> DataFrame:
    """Merge a run's new sessions into the stored table; returns the whole table.

    A client's first new session merges into its latest stored session when
    it starts at most ``gap_ms`` after that session's end (truncated
    milliseconds): the start comes from the stored row, the end from the new
    session, hits and per-URL counts add up. Other new sessions are inserted;
    untouched stored rows keep all their values. Exact repeats in the stored
    table count once.
    """
    stored = history.select(*STORED_COLUMNS).distinct()
    latest = stored.groupBy("client_ip").agg(
        F.max_by(F.struct(*STORED_COLUMNS), F.col("session_start")).alias("_h")
    ).select("_h.*")
    first_new = new_rows.where(F.col("session_id") == 0)
    candidates = latest.alias("h").join(first_new.alias("n"), "client_ip", "inner")
    merges = candidates.where(
        F.col("n.start_ms") - _millis(F.col("h.session_end")) <= F.lit(gap_ms)
    ).select(
        "client_ip",
        F.col("h.session_start").alias("h_start"),
        F.col("h.hit_count").alias("h_hits"),
        F.col("h.url_counts").alias("h_urls"),
        F.col("n.session_id").alias("n_session"),
        F.col("n.session_end").alias("n_end"),
        F.col("n.end_ms").alias("n_end_ms"),
        F.col("n.hit_count").alias("n_hits"),
        F.col("n.url_counts").alias("n_urls"),
    )
    # Per-URL sums for merged sessions: explode both lists and re-aggregate,
    # so long URL lists are combined by a shuffle rather than inside one row.
    both = merges.select("client_ip", F.explode("h_urls").alias("e")).unionByName(
        merges.select("client_ip", F.explode("n_urls").alias("e"))
    )
    summed = (
        both.groupBy("client_ip", F.col("e.url").alias("url"))
        .agg(F.sum("e.hits").cast("bigint").alias("hits"))
        .groupBy(F.col("client_ip").alias("_cip"))
        .agg(F.array_sort(F.collect_list(F.struct("url", "hits"))).alias("_summed"))
    )
    merged = merges.join(summed, merges["client_ip"] == summed["_cip"], "left").select(
        "client_ip",
        F.col("h_start").alias("session_start"),
        F.col("n_end").alias("session_end"),
        (F.col("n_end_ms") - _millis(F.col("h_start"))).alias("duration_ms"),
        (F.col("h_hits") + F.col("n_hits")).alias("hit_count"),
        F.when(F.col("h_urls").isNotNull(), F.col("_summed")).alias("url_counts"),
        F.lit(run_id).cast("bigint").alias("run_id"),
    )
    merged_keys = merges.select("client_ip", F.col("h_start").alias("session_start"))
    merged_new = merges.select("client_ip", F.col("n_session").alias("session_id"))
    inserted = new_rows.join(merged_new, ["client_ip", "session_id"], "left_anti").select(*STORED_COLUMNS)
    untouched = stored.join(merged_keys, ["client_ip", "session_start"], "left_anti")
    return untouched.unionByName(merged).unionByName(inserted)


def fold_sessions(
    stored: DataFrame, new_rows: DataFrame, run_id: int, gap_ms: int = DEFAULT_GAP_MS
) -> DataFrame:
    """Merge new sessions into stored ones wherever they lie in time; returns the whole table.

    Unlike :func:`upsert_sessions`, new sessions may come before stored ones or
    join two of them, as late lines do. Sessions at most ``gap_ms`` apart become
    one if any of them is new; all others keep their values. URL counts that are
    unknown for a part stay unknown for the whole. ``stored`` holds no row twice.
    """
    rows = stored.select(*STORED_COLUMNS).withColumn("_new", F.lit(False))
    rows = rows.unionByName(new_rows.select(*STORED_COLUMNS).withColumn("_new", F.lit(True)))
    # Only bounds pass through the window by client, never lists of URLs.
    in_order = Window.partitionBy("client_ip").orderBy("session_start", "session_end", "_new")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    apart = _millis(F.col("session_start")) - F.max(_millis(F.col("session_end"))).over(before) > gap_ms
    chains = (
        rows.select("client_ip", "session_start", "session_end", "_new")
        .withColumn("_opens", F.when(F.coalesce(apart, F.lit(True)), F.col("session_start")))
        .withColumn("_chain", F.max("_opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    )
    joined = chains.groupBy("client_ip", "_chain").agg(F.count("*").alias("_parts"), F.max("_new").alias("_changed"))
    members = chains.join(joined.where("_parts > 1 AND _changed"), ["client_ip", "_chain"]).select(
        "client_ip", "session_start", "_new", "_chain"
    )
    key = ["client_ip", "session_start", "_new"]
    # Rows carry their lists of URLs through one join; what joins and what stays is read from its result.
    marked = workspace.stored(rows.join(members, key, "left"), "marked-sessions")
    parts = marked.where(F.col("_chain").isNotNull())
    counts = (
        parts.select("client_ip", "_chain", F.explode("url_counts").alias("e"))
        .groupBy("client_ip", "_chain", F.col("e.url").alias("url"))
        .agg(F.sum("e.hits").cast("bigint").alias("hits"))
        .groupBy("client_ip", "_chain")
        .agg(F.array_sort(F.collect_list(F.struct("url", "hits"))).alias("_counts"))
    )
    whole = parts.groupBy("client_ip", "_chain").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("hit_count").cast("bigint").alias("hit_count"),
        F.bool_and(F.col("url_counts").isNotNull()).alias("_known"),
    )
    merged = whole.join(counts, ["client_ip", "_chain"], "left").select(
        "client_ip",
        "session_start",
        "session_end",
        (_millis(F.col("session_end")) - _millis(F.col("session_start"))).alias("duration_ms"),
        "hit_count",
        F.when(F.col("_known"), F.col("_counts")).alias("url_counts"),
        F.lit(run_id).cast("bigint").alias("run_id"),
    )
    return marked.where(F.col("_chain").isNull()).select(*STORED_COLUMNS).unionByName(merged)


def clients_vs_history(hits: DataFrame, history: DataFrame) -> DataFrame:
    """Per client with a hit: first hit (ms), stored sessions, and time since the last stored end."""
    first = hits.groupBy("client_ip").agg(F.min("ts_ms").alias("first_ts_ms"))
    stored = history.select("client_ip", "session_start", "session_end").groupBy("client_ip").agg(
        F.countDistinct("session_start").alias("history_sessions"), F.max("session_end").alias("_last_end")
    )
    return first.join(stored, "client_ip", "left").select(
        "client_ip",
        "first_ts_ms",
        F.coalesce("history_sessions", F.lit(0)).cast("bigint").alias("history_sessions"),
        (F.col("first_ts_ms") - _millis(F.col("_last_end"))).alias("gap_ms"),
    )
