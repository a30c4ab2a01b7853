"""Per-session URL analytics and the text forms of the job's two outputs.

URL counts are aggregated per ``(client, bucket, url)`` first (combining
map-side) and only then mapped to sessions, so the shuffle carries one row
per distinct URL and bucket rather than one per hit. Ordered hit lists are
sorted per bucket and concatenated in bucket order, so the sort work is
spread over buckets; only the final concatenation holds a whole session,
which is inherent to a one-row-per-session output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .sessions import DEFAULT_GAP_MS, bucket_sessions, with_bucket


def session_url_counts(
    hits: DataFrame, keys: Sequence[str] = ("client_ip",), gap_ms: int = DEFAULT_GAP_MS
) -> DataFrame:
    """``keys, session_id, url, hit_count``: hits of each distinct URL in each session."""
    mapping = bucket_sessions(hits, keys, gap_ms)
    per_bucket = (
        with_bucket(hits.select(*keys, "ts_ms", "url"), gap_ms)
        .groupBy(*keys, "bucket", "url")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_bucket.join(mapping, [*keys, "bucket"], "inner")
        .groupBy(*keys, "session_id", "url")
        .agg(F.sum("n").cast("bigint").alias("hit_count"))
    )


def bucket_lists(
    hits: DataFrame,
    keys: Sequence[str] = ("client_ip",),
    gap_ms: int = DEFAULT_GAP_MS,
    fields: Sequence[str] = ("ts", "url", "ts_raw"),
) -> DataFrame:
    """Per ``(keys, bucket)``: bounds, first/last ``(ts, ts_raw)``, and hits as structs of ``fields``, sorted.

    Numbered into sessions. The numbering looks at narrow bucket rows only; the
    lists join it on key and bucket, so a busy client's hits stay spread out.
    """
    cols = list(dict.fromkeys([*keys, "ts_ms", "ts", "ts_raw", *fields]))
    lists = (
        with_bucket(hits.select(*cols), gap_ms)
        .groupBy(*keys, "bucket")
        .agg(
            F.min("ts_ms").alias("first_ms"),
            F.max("ts_ms").alias("last_ms"),
            F.min(F.struct("ts", "ts_raw")).alias("_first"),
            F.max(F.struct("ts", "ts_raw")).alias("_last"),
            F.array_sort(F.collect_list(F.struct(*fields))).alias("part"),
        )
    )
    return lists.join(bucket_sessions(hits, keys, gap_ms), [*keys, "bucket"], "inner")


def lists_by_session(numbered: DataFrame, keys: Sequence[str] = ("client_ip",)) -> DataFrame:
    """``keys, session_id, hits`` (concatenated bucket lists, in order), bounds and texts per session."""
    return numbered.groupBy(*keys, "session_id").agg(
        F.array_sort(F.collect_list(F.struct("bucket", "part"))).alias("_parts"),
        (F.max("last_ms") - F.min("first_ms")).alias("duration_ms"),
        F.min("_first")["ts_raw"].alias("session_start"),
        F.max("_last")["ts_raw"].alias("session_end"),
    ).select(
        *keys,
        "session_id",
        "duration_ms",
        "session_start",
        "session_end",
        F.flatten(F.transform("_parts", lambda p: p["part"])).alias("hits"),
    )


def session_hit_lists(
    hits: DataFrame,
    keys: Sequence[str] = ("client_ip",),
    gap_ms: int = DEFAULT_GAP_MS,
    fields: Sequence[str] = ("ts", "url", "ts_raw"),
) -> DataFrame:
    """``keys, session_id, hits``: every hit of a session as a struct of ``fields``, sorted by them.

    Repeats are kept; the list is as long as the session's hit count. Each
    bucket's list is sorted where it is built; sessions concatenate them in
    bucket order.
    """
    return lists_by_session(bucket_lists(hits, keys, gap_ms, fields), keys).select(*keys, "session_id", "hits")


def session_records(
    hits: DataFrame, keys: Sequence[str] = ("client_ip",), gap_ms: int = DEFAULT_GAP_MS
) -> DataFrame:
    """``keys, session_id, duration_ms, hits`` with hits ``(ts, url, ts_raw)`` in time order."""
    lists = lists_by_session(bucket_lists(hits, keys, gap_ms, ("ts", "url", "ts_raw")), keys)
    return lists.select(*keys, "session_id", "duration_ms", "hits")


def session_url_hits(
    hits: DataFrame, keys: Sequence[str] = ("client_ip",), gap_ms: int = DEFAULT_GAP_MS
) -> DataFrame:
    """``keys, session_id, urls``: the URL of every hit, ordered by time then URL."""
    lists = session_hit_lists(hits, keys, gap_ms, ("ts", "url"))
    return lists.select(*keys, "session_id", F.transform("hits", lambda h: h["url"]).alias("urls"))


def session_url_entries(
    hits: DataFrame, keys: Sequence[str] = ("client_ip",), gap_ms: int = DEFAULT_GAP_MS
) -> DataFrame:
    """``keys, session_id, entries``: ``(url, hit_count)`` structs ordered by URL (code points)."""
    counts = session_url_counts(hits, keys, gap_ms)
    return counts.groupBy(*keys, "session_id").agg(
        F.array_sort(F.collect_list(F.struct("url", "hit_count"))).alias("entries")
    )


def session_url_report(
    hits: DataFrame, keys: Sequence[str] = ("client_ip",), gap_ms: int = DEFAULT_GAP_MS
) -> DataFrame:
    """Typed session report, keeping the URL entries for exact text output.

    ``keys, session_id, session_start, session_end, entries, all_urls``.
    """
    lists = lists_by_session(bucket_lists(hits, keys, gap_ms, ("ts", "url")), keys)
    counts = session_url_entries(hits, keys, gap_ms)
    return lists.join(counts, [*keys, "session_id"], "inner").select(
        *keys,
        "session_id",
        "session_start",
        "session_end",
        "entries",
        F.transform("hits", lambda h: h["url"]).alias("all_urls"),
    )


def typed_report(report: DataFrame, key: str = "client_ip") -> DataFrame:
    """``client_ip, session_start, session_end, url_counts MAP<STRING,BIGINT>, all_urls``."""
    return report.select(
        key,
        "session_start",
        "session_end",
        F.map_from_entries("entries").alias("url_counts"),
        "all_urls",
    )


def report_record(report: DataFrame, key: str = "client_ip") -> Column:
    """Five-field text record: ``ip,start,end,"url---n<LF>...","url<LF>..."``.

    Both lists are always quoted, the first three fields never are, and
    nothing is escaped (a URL cannot hold a double quote).
    """
    counts = F.array_join(
        F.transform("entries", lambda e: F.concat(e["url"], F.lit("---"), e["hit_count"].cast("string"))),
        "\n",
    )
    urls = F.array_join("all_urls", "\n")
    return F.concat(
        F.col(key), F.lit(","), F.col("session_start"), F.lit(","), F.col("session_end"),
        F.lit(',"'), counts, F.lit('","'), urls, F.lit('"'),
    )


def report_lines(report: DataFrame, key: str = "client_ip") -> DataFrame:
    """``value``: one text record per session, as the report sink writes it."""
    return report.select(report_record(report, key).alias("value"))


def ranking_line(total: str = "total_session_ms", key: str = "client_ip") -> Column:
    """``(total,ip)``: the ranking's text form."""
    return F.concat(F.lit("("), F.col(total).cast("string"), F.lit(","), F.col(key), F.lit(")"))
