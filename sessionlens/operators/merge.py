"""Sessions assembled from per-file pieces by merging until nothing merges.

Each delivered file is sessionized on its own, giving *pieces*. Two pieces
of one client qualify for merging when their ``[first, last]`` ranges
overlap or lie at most ``gap_ms`` apart. In each round the pieces of a client
that start in the same stretch of time are sorted by start, and every chain of
qualifying neighbours becomes one piece. Stretches are ``gap_ms`` long at first
and eight times longer in each further round, until one stretch covers all
times and no two pieces can qualify any more. A busy client's many pieces thus
merge in many tasks; what later rounds bring together is at most one piece per
earlier stretch and session, however many hits or files there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import work_root
from .sessions import DEFAULT_GAP_MS, bucket_summary, bucket_width, number_buckets

# How much longer the stretches of time get from round to round.
STRETCH_GROWTH = 8


def file_pieces(hits: DataFrame, key: str = "client_ip", gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """Sessions formed within each ``log_file`` separately, one row per piece.

    ``key, log_file, piece, first_ms, last_ms, hits, _first, _last`` where
    ``_first``/``_last`` are ``(ts, ts_raw)`` of the earliest and latest hit.
    """
    keys = (key, "log_file")
    summary = bucket_summary(
        hits.select(*keys, "ts_ms", "ts", "ts_raw"),
        keys,
        gap_ms,
        extra=[F.min(F.struct("ts", "ts_raw")).alias("_first"), F.max(F.struct("ts", "ts_raw")).alias("_last")],
    )
    return (
        number_buckets(summary, keys, gap_ms)
        .groupBy(*keys, F.col("session_id").alias("piece"))
        .agg(
            F.min("first_ms").alias("first_ms"),
            F.max("last_ms").alias("last_ms"),
            F.sum("hits").alias("hits"),
            F.min("_first").alias("_first"),
            F.max("_last").alias("_last"),
        )
    )


def _merge_round(pieces: DataFrame, key: str, gap_ms: int, start_ms: int, stretch_ms: int) -> DataFrame:
    """Merge qualifying pieces that start in the same stretch, counted from ``start_ms``."""
    placed = pieces.withColumn("_stretch", F.floor((F.col("first_ms") - F.lit(start_ms)) / F.lit(stretch_ms)))
    w = Window.partitionBy(key, "_stretch").orderBy("first_ms")
    reach = F.max("last_ms").over(w.rowsBetween(Window.unboundedPreceding, -1)) + F.lit(gap_ms)
    opens = placed.withColumn("_opens", F.when(F.col("first_ms") > reach, 1).otherwise(0))
    chained = opens.withColumn("_chain", F.sum("_opens").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    merged = chained.groupBy(key, "_stretch", "_chain").agg(
        F.min("first_ms").alias("first_ms"),
        F.max("last_ms").alias("last_ms"),
        F.sum("hits").alias("hits"),
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
    )
    return merged.drop("_stretch", "_chain")


def merge_pieces(pieces: DataFrame, key: str = "client_ip", gap_ms: int = DEFAULT_GAP_MS) -> tuple[DataFrame, int]:
    """Merge pieces to a fixed point; returns (merged pieces, rounds used).

    ``pieces`` are those of :func:`file_pieces`. Merged ones lack ``log_file`` and ``piece``.
    """
    start, end = pieces.agg(F.min("first_ms"), F.max("first_ms")).first()
    if start is None:
        start = end = 0
    stretch, rounds = bucket_width(gap_ms), 1
    merged = _merge_round(pieces, key, gap_ms, start, stretch)
    while end - start >= stretch:
        stretch, rounds = stretch * STRETCH_GROWTH, rounds + 1
        merged = _merge_round(merged, key, gap_ms, start, stretch)
    return merged, rounds


def merged_sessions(
    hits: DataFrame, key: str = "client_ip", gap_ms: int = DEFAULT_GAP_MS, checkpoint: bool = True
) -> DataFrame:
    """Sessions from per-file pieces merged to a fixed point, with ``iterations``.

    ``key, session_id, session_start, session_end, duration_ms, hit_count, iterations``.
    """
    if checkpoint:
        work_root(hits.sparkSession)
    pieces = file_pieces(hits, key, gap_ms)
    if checkpoint:
        pieces = pieces.checkpoint()
    merged, rounds = merge_pieces(pieces, key, gap_ms)
    w = Window.partitionBy(key).orderBy("first_ms")
    return merged.select(
        key,
        (F.row_number().over(w) - 1).cast("bigint").alias("session_id"),
        F.col("_first.ts_raw").alias("session_start"),
        F.col("_last.ts_raw").alias("session_end"),
        (F.col("last_ms") - F.col("first_ms")).alias("duration_ms"),
        F.col("hits").cast("bigint").alias("hit_count"),
        F.lit(rounds).cast("int").alias("iterations"),
    )


__all__: Sequence[str] = ("file_pieces", "merge_pieces", "merged_sessions")
