"""Traffic queries over every valid request, whatever its status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.parsing import ntz_from_instant, request_method, truncate_to
from ..sources.tables import load_balancers
from .inputs import valid_rows

# Exact percentiles reported per balancer and hour, as integer percentages.
LATENCY_PERCENTILES = (50, 95, 99)

# Backend time (seconds) above which a request counts as slow.
SLOW_THRESHOLD_S = 1.0


def requests_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, 200/200 requests and bytes sent per balancer and UTC minute."""
    v = valid_rows(spark, folder, ("elb", "ts", "elb_status_code", "backend_status_code", "sent_bytes"))
    return minute_load(v)


def minute_load(valid: DataFrame) -> DataFrame:
    """``elb, minute, requests, ok_requests, sent_bytes`` from valid lines."""
    ok = (F.col("elb_status_code") == 200) & (F.col("backend_status_code") == 200)
    return valid.groupBy("elb", truncate_to("minute", F.col("ts")).alias("minute")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(ok, 1)).alias("ok_requests"),
        F.coalesce(F.sum("sent_bytes"), F.lit(0)).cast("bigint").alias("sent_bytes"),
    )


def hourly_lb_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, distinct clients and 5xx errors per balancer and hour, per balancer, and overall.

    Lines are first reduced to one row per (balancer, hour, client), combining
    map-side; only those rows are expanded over the three grouping sets for
    the distinct-client counts.
    """
    v = valid_rows(spark, folder, ("elb", "ts", "client_ip", "elb_status_code"))
    per_client = v.groupBy("elb", truncate_to("hour", F.col("ts")).alias("hour"), "client_ip").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("elb_status_code") >= 500, 1)).alias("e"),
    )
    return per_client.rollup("elb", "hour").agg(
        F.sum("n").cast("bigint").alias("requests"),
        F.countDistinct("client_ip").alias("clients"),
        F.sum("e").cast("bigint").alias("errors"),
    )


def method_status_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Requests across HTTP method and status class with every subtotal."""
    v = valid_rows(spark, folder, ("request", "elb_status_code"))
    status_class = F.concat(F.substring(F.col("elb_status_code").cast("string"), 1, 1), F.lit("xx"))
    return v.cube(request_method(F.col("request")).alias("method"), status_class.alias("status_class")).agg(
        F.count(F.lit(1)).alias("requests")
    )


def backend_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact nearest-rank median, p95 and p99 of backend time per balancer and hour.

    Values are first counted per ``(elb, hour, value)``, which combines map-side.
    Counts per millisecond then tell in which milliseconds the wanted ranks lie, and
    only the values inside these are put in order, each millisecond on its own.
    Comparisons use integer arithmetic, so no rounding can shift a rank.
    """
    v = valid_rows(spark, folder, ("elb", "ts", "backend_processing_time")).where(
        F.col("backend_processing_time").isNotNull() & (F.col("backend_processing_time") >= 0)
    )
    hour = truncate_to("hour", F.col("ts")).alias("hour")
    counted = v.groupBy("elb", hour, F.col("backend_processing_time").alias("s")).agg(F.count(F.lit(1)).alias("n"))
    # Times beyond a day share the last range.
    counted = counted.withColumn("ms", F.floor(F.least(F.col("s"), F.lit(86_400.0)) * 1000))
    group = Window.partitionBy("elb", "hour")
    before = group.orderBy("ms").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counted.groupBy("elb", "hour", "ms").agg(F.sum("n").alias("n"), F.max("s").alias("s")).select(
        "elb",
        "hour",
        "ms",
        "n",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"),
        F.sum("n").over(group).alias("total"),
        F.max("s").over(group).alias("max_s"),
    )
    holds_rank = F.lit(False)
    for p in LATENCY_PERCENTILES:
        wanted = F.col("total") * p
        holds_rank |= (F.col("before") * 100 < wanted) & ((F.col("before") + F.col("n")) * 100 >= wanted)
    running = Window.partitionBy("elb", "hour", "ms").orderBy("s").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.join(ranges.where(holds_rank).drop("n"), ["elb", "hour", "ms"]).withColumn(
        "upto", F.col("before") + F.sum("n").over(running)
    )
    values = [F.min(F.when(F.col("upto") * 100 >= F.col("total") * p, F.col("s"))).alias(f"p{p}") for p in LATENCY_PERCENTILES]
    return ranked.groupBy("elb", "hour").agg(F.max("total").alias("requests"), *values, F.max("max_s").alias("max_s"))


def slow_requests(spark: SparkSession, folder: str, threshold_s: float = SLOW_THRESHOLD_S) -> DataFrame:
    """Requests whose backend time is strictly above ``threshold_s`` seconds."""
    cols = ("ts", "client_ip", "elb", "backend_ip", "url", "backend_processing_time", "elb_status_code")
    return valid_rows(spark, folder, cols).where(F.col("backend_processing_time") > F.lit(threshold_s))


def error_rate_by_backend(spark: SparkSession, folder: str) -> DataFrame:
    """Share of failed requests (backend status missing or 5xx, or balancer 5xx) per backend host."""
    v = valid_rows(spark, folder, ("backend_ip", "elb_status_code", "backend_status_code"))
    failed = (
        F.col("backend_status_code").isNull()
        | (F.col("backend_status_code") >= 500)
        | (F.col("elb_status_code") >= 500)
    )
    return (
        v.groupBy("backend_ip")
        .agg(F.count(F.lit(1)).alias("requests"), F.count(F.when(failed, 1)).alias("failures"))
        .withColumn("failure_rate", F.col("failures") / F.col("requests"))
    )


def bytes_by_client(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, distinct ports and bytes received and sent per client IP."""
    v = valid_rows(spark, folder, ("client_ip", "client_port", "received_bytes", "sent_bytes"))
    return v.groupBy("client_ip").agg(
        F.count(F.lit(1)).alias("requests"),
        F.countDistinct("client_port").alias("ports"),
        F.coalesce(F.sum("received_bytes"), F.lit(0)).cast("bigint").alias("received_bytes"),
        F.coalesce(F.sum("sent_bytes"), F.lit(0)).cast("bigint").alias("sent_bytes"),
    )


def status_code_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and distinct clients per (balancer status, backend status) pair."""
    v = valid_rows(spark, folder, ("elb_status_code", "backend_status_code", "client_ip"))
    return v.groupBy("elb_status_code", "backend_status_code").agg(
        F.count(F.lit(1)).alias("requests"), F.countDistinct("client_ip").alias("clients")
    )


def unregistered_balancer_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines from a balancer missing from the registry, or written after it was retired.

    The registry holds one row per balancer; Spark broadcasts it if its files are small.
    """
    v = valid_rows(spark, folder, ("elb", "ts"))
    registry = load_balancers(spark, folder).select(
        F.col("lb_name").alias("elb"), ntz_from_instant(F.col("retired_at")).alias("retired")
    )
    joined = v.join(registry.withColumn("known", F.lit(True)), "elb", "left")
    reason = (
        F.when(F.col("known").isNull(), F.lit("unknown"))
        .when(F.col("retired").isNotNull() & (F.col("ts") >= F.col("retired")), F.lit("retired"))
    )
    return (
        joined.select("elb", "ts", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("elb", "reason")
        .agg(F.count(F.lit(1)).alias("lines"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    )
