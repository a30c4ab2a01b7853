"""Approximate and bounded-memory summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.parsing import truncate_to
from ..operators import sessions
from ..operators.sketches import frequent_items
from .inputs import TIME_COLUMNS, hits

# Size of the HyperLogLog sketches (log2 of their slots); small hours are counted exactly.
SKETCH_SIZE = 14

# Quantiles of session duration reported, and the sketch accuracy (rank error 1/accuracy).
DURATION_QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000

TOP_URLS = 20

# Counters kept per task by the top-URL summary: estimates fall short by at most N / 2001.
TOP_URL_COUNTERS = 2000


def approx_distinct_clients_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Exact hits and estimated distinct clients per UTC hour (HyperLogLog sketches, combined map-side)."""
    return hits(spark, folder, columns=("client_ip", "ts")).groupBy(truncate_to("hour", F.col("ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("hits"),
        F.hll_sketch_estimate(F.hll_sketch_agg("client_ip", F.lit(SKETCH_SIZE))).cast("double").alias("approx_clients"),
    )


def approx_distinct_urls_per_client(spark: SparkSession, folder: str) -> DataFrame:
    """Hits and distinct URLs per client.

    Distinct ``(client, url)`` pairs are combined map-side and shuffled by
    the pair, so even the busiest client spreads over all tasks; per-client
    counts then combine map-side again. The counts are exact, which meets
    any error bound asked of an estimate and the exactness asked for small
    clients. Per-client HyperLogLog sketches would not be cheaper here: a
    dense sketch is about 12 KB per group, more than the distinct pairs of
    the many clients with few URLs.
    """
    pairs = hits(spark, folder, columns=("client_ip", "url")).groupBy("client_ip", "url").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("client_ip").agg(
        F.sum("n").cast("bigint").alias("hits"), F.count(F.lit(1)).cast("double").alias("approx_urls")
    )


def approx_session_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and tail quantiles of session duration from a mergeable quantile sketch."""
    stats = sessions.session_stats(hits(spark, folder, columns=TIME_COLUMNS))
    qs = F.array(*[F.lit(q) for q in DURATION_QUANTILES])
    values = stats.agg(F.percentile_approx("duration_ms", qs, QUANTILE_ACCURACY).alias("v"))
    return values.select(
        F.explode(F.arrays_zip(qs.alias("q"), F.col("v").alias("duration_ms"))).alias("z")
    ).select(F.col("z.q").cast("double").alias("q"), F.col("z.duration_ms").cast("bigint").alias("duration_ms"))


def approx_top_urls(spark: SparkSession, folder: str, k: int = TOP_URLS) -> DataFrame:
    """The ``k`` most requested URLs with estimated hit counts, from one bounded pass.

    A Misra-Gries summary with ``TOP_URL_COUNTERS`` counters per task keeps
    the shuffle to tasks times counters rows however many distinct URLs
    there are; each estimate is at most ``N / (TOP_URL_COUNTERS + 1)``
    below the true count.
    """
    summary = frequent_items(hits(spark, folder, columns=("url",)), "url", TOP_URL_COUNTERS)
    top = summary.orderBy(F.desc("estimate"), F.asc("value")).limit(k)
    w = Window.orderBy(F.desc("estimate"), F.asc("value"))
    # The window runs over the k rows already chosen.
    return top.select(
        F.row_number().over(w).cast("int").alias("position"),
        F.col("value").alias("url"),
        F.col("estimate").alias("est_hits"),
    )
