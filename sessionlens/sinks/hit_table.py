"""Hits stored in Spark buckets by client and time, to sessionize them without moving them again."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.sessions import DEFAULT_GAP_MS, number_buckets, with_bucket
from ..workspace import fresh_dir

#: Width of the stored time buckets, and so the shortest gap that can end a session.
SHORTEST_GAP_MS = 300_000


def write_hits(hits: DataFrame, name: str | None = None, files: int | None = None) -> str:
    """Save hits (``client_ip, ts_ms, ts, ts_raw``) as a table bucketed by client and time; returns its name.

    ``files`` is the number of files, by default that of shuffle partitions. A busy
    client is spread over all of them, since its hits differ in time.
    """
    spark = hits.sparkSession
    name = name or f"hits_{uuid.uuid4().hex}"
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = ("client_ip", "bucket")
    # Dealt out like the buckets, so each task writes one file.
    rows = with_bucket(hits, SHORTEST_GAP_MS).repartition(files, *keys)
    rows.write.bucketBy(files, *keys).sortBy(*keys).option("path", fresh_dir(spark, name)).saveAsTable(name)
    return name


def stored_session_durations(spark: SparkSession, name: str, gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """``client_ip, session_id, session_start, session_end, duration_ms, hit_count`` of a table from :func:`write_hits`.

    Hits are summarised where they lie; only one row per client and time bucket is moved.
    """
    if gap_ms < SHORTEST_GAP_MS:
        raise ValueError(f"stored hits only form sessions with gaps of {SHORTEST_GAP_MS} ms or more")
    text = F.struct("ts", "ts_raw")
    summary = spark.table(name).groupBy("client_ip", "bucket").agg(
        F.count("*").alias("hits"), F.min("ts_ms").alias("first_ms"), F.max("ts_ms").alias("last_ms"), F.min(text).alias("first"), F.max(text).alias("last")
    )
    sessions = number_buckets(summary, ("client_ip",), gap_ms).groupBy("client_ip", "session_id")
    return sessions.agg(
        F.min("first")["ts_raw"].alias("session_start"),
        F.max("last")["ts_raw"].alias("session_end"),
        (F.max("last_ms") - F.min("first_ms")).alias("duration_ms"),
        F.sum("hits").alias("hit_count"),
    )
