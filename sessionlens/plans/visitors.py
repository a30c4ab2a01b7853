"""What visitors do and who they are: exit funnel, time on page, user agents, crawlers, returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import client_days, workspace
from ..functions.labels import agent_family, page_kind
from ..functions.parsing import truncate_to
from ..operators import sessions
from ..operators.sessions import DEFAULT_GAP_MS
from .inputs import hits, valid_rows

# Width of the time slices in which consecutive hits are paired; a slice is one window group.
SLICE_MS = 60_000

HOUR_MS = 3_600_000

# What makes a client look like a crawler.
FAST_REQUESTS_PER_HOUR = 60
WIDE_REQUESTS, WIDE_SPREAD = 10, 0.8
DECLARED_SHARE = 0.5
DECLARED_NAMES = "bot|crawler|spider"


def session_exit_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per kind of landing page, the sessions that went on to the cart or checkout page.

    Each time bucket is reduced to its earliest hit and its numbers of cart and
    checkout hits. The landing hit itself is taken off these numbers, so only later
    hits count as reaching a page.
    """
    h = hits(spark, folder, columns=("client_ip", "ts_ms", "ts", "url"))
    paged = h.select("client_ip", "ts_ms", "ts", "url", page_kind(F.col("url")).alias("kind"))
    extra = [
        F.min(F.struct("ts", "url", "kind")).alias("_landing"),
        F.count(F.when(F.col("kind") == "cart", 1)).alias("_cart"),
        F.count(F.when(F.col("kind") == "checkout", 1)).alias("_checkout"),
    ]
    buckets = sessions.number_buckets(sessions.bucket_summary(paged, ("client_ip",), extra=extra), ("client_ip",))
    per_session = buckets.groupBy("client_ip", "session_id").agg(
        F.min("_landing")["kind"].alias("landing_kind"), F.sum("_cart").alias("_cart"), F.sum("_checkout").alias("_checkout")
    )
    cart = F.col("_cart") > (F.col("landing_kind") == "cart").cast("int")
    checkout = F.col("_checkout") > (F.col("landing_kind") == "checkout").cast("int")
    return (
        per_session.groupBy("landing_kind")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count(F.when(cart, 1)).alias("reached_cart"),
            F.count(F.when(checkout, 1)).alias("reached_checkout"),
            F.count(F.when(cart | checkout, 1)).alias("reached_either"),
        )
        .withColumn("reach_share", F.col("reached_either") / F.col("sessions"))
    )


def time_on_page(spark: SparkSession, folder: str) -> DataFrame:
    """Per URL: views, session exits, and the time until the visitor's next request.

    Hits are ordered by ``(ts, url, log_file, line_no)``. One window per client and
    minute pairs hits within the minute; the last hit of a minute is paired with
    the first of the client's next active minute if the session goes on until then.
    """
    h = hits(spark, folder, columns=("client_ip", "ts_ms", "ts", "url"))
    within = Window.partitionBy("client_ip", "bucket").orderBy("ts", "url", "log_file", "line_no")
    ordered = sessions.with_bucket(h, SLICE_MS).select(
        "client_ip", "bucket", "ts", "ts_ms", "url", (F.lead("ts_ms").over(within) - F.col("ts_ms")).alias("stay")
    )
    inside = ordered.select("url", F.lit(1).alias("view"), F.lit(0).alias("exit"), "stay")
    slices = ordered.groupBy("client_ip", "bucket").agg(
        F.min("ts_ms").alias("first_ms"), F.max("ts_ms").alias("last_ms"), F.max(F.struct("ts", "url"))["url"].alias("url")
    )
    following = Window.partitionBy("client_ip").orderBy("bucket")
    wait = F.lead("first_ms").over(following) - F.col("last_ms")
    edges = slices.select("url", wait.alias("wait")).select(
        "url",
        F.lit(0).alias("view"),
        F.when(F.col("wait") <= DEFAULT_GAP_MS, 0).otherwise(1).alias("exit"),
        F.when(F.col("wait") <= DEFAULT_GAP_MS, F.col("wait")).alias("stay"),
    )
    return (
        inside.unionByName(edges)
        .groupBy("url")
        .agg(
            F.sum("view").alias("views"),
            F.sum("exit").alias("exits"),
            F.coalesce(F.sum("stay"), F.lit(0)).cast("bigint").alias("total_ms"),
        )
        .withColumn("avg_ms", F.col("total_ms") / F.nullif(F.col("views") - F.col("exits"), F.lit(0)))
    )


def user_agent_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Hits, sessions and clients of each user-agent family.

    Sessions belong to the client alone, so one may count for several families.
    Hits are counted per client, time bucket and family before anything is joined.
    """
    h = hits(spark, folder, columns=("client_ip", "ts_ms", "user_agent"))
    named = h.select("client_ip", "ts_ms", agent_family(F.col("user_agent")).alias("family"))
    counted = sessions.bucket_summary(named, ("client_ip", "family"))
    buckets = counted.groupBy("client_ip", "bucket").agg(F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"))
    mapping = sessions.number_buckets(buckets, ("client_ip",)).select("client_ip", "bucket", "session_id")
    return (
        counted.join(mapping, ["client_ip", "bucket"])
        .groupBy("family", "client_ip", "session_id")
        .agg(F.sum("hits").alias("hits"))
        .groupBy("family", "client_ip")
        .agg(F.sum("hits").alias("hits"), F.count(F.lit(1)).alias("sessions"))
        .groupBy("family")
        .agg(F.sum("hits").alias("hits"), F.sum("sessions").alias("sessions"), F.count(F.lit(1)).alias("clients"))
    )


def crawler_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Clients with at least two signs of a crawler: fast, wide-ranging, or named as one.

    Requests are counted per client, hour and URL once; the busiest hour and the
    number of URLs both come from these counts.
    """
    rows = valid_rows(spark, folder, ("client_ip", "ts", "url", "user_agent"))
    bot = F.lower("user_agent").rlike(DECLARED_NAMES)
    counted = rows.groupBy("client_ip", truncate_to("hour", F.col("ts")).alias("hour"), "url").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(bot, 1)).alias("bots")
    )
    hourly = counted.groupBy("client_ip", "hour").agg(F.sum("n").alias("n"), F.sum("bots").alias("bots"))
    load = hourly.groupBy("client_ip").agg(
        F.sum("n").alias("requests"), F.max("n").alias("peak_hour_requests"), F.sum("bots").alias("bots")
    )
    urls = counted.select("client_ip", "url").distinct().groupBy("client_ip").agg(F.count(F.lit(1)).alias("distinct_urls"))
    figures = load.join(urls, "client_ip").select(
        "client_ip",
        "requests",
        "peak_hour_requests",
        "distinct_urls",
        (F.col("distinct_urls") / F.col("requests")).alias("url_spread"),
        (F.col("bots") / F.col("requests")).alias("bot_share"),
    )
    signs = {
        "fast": F.col("peak_hour_requests") >= FAST_REQUESTS_PER_HOUR,
        "wide": (F.col("requests") >= WIDE_REQUESTS) & (F.col("url_spread") >= WIDE_SPREAD),
        "declared": F.col("bot_share") >= DECLARED_SHARE,
    }
    return figures.withColumns(signs).where(sum(F.col(sign).cast("int") for sign in signs) >= 2)


def active_clients_any_range(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct clients for every range of days, from a store of each day's clients."""
    root = workspace.fresh_dir(spark, "client-days")
    client_days.add_days(spark, root, hits(spark, folder, columns=("client_ip", "ts")))
    return client_days.active_clients_by_range(spark, root)


def return_time_curve(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that a new client has come back within so many hours (a Kaplan-Meier estimate).

    Clients that haven't come back yet are followed to the end of the log and count as at
    risk until then, so the curve isn't too low because many clients are recent.
    """
    found = sessions.session_stats(hits(spark, folder, columns=("client_ip", "ts_ms", "ts")))
    clients = found.groupBy("client_ip").agg(
        F.max(F.when(F.col("session_id") == 0, F.col("last_ms"))).alias("left_ms"),
        F.min(F.when(F.col("session_id") == 1, F.col("first_ms"))).alias("back_ms"),
        F.max("last_ms").alias("last_ms"),
    )
    log_end = F.broadcast(clients.agg(F.max("last_ms").alias("end_ms")))
    wait = F.coalesce("back_ms", "end_ms") - F.col("left_ms")
    # From here on there is one row per hour of the log at most.
    waits = clients.crossJoin(log_end).groupBy(F.floor(wait / HOUR_MS).alias("hour")).agg(
        F.count("*").alias("clients"), F.count("back_ms").alias("returned")
    )
    later = Window.orderBy("hour").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    risk = waits.select("hour", F.sum("clients").over(later).alias("at_risk"), "returned").where("returned > 0")
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return risk.withColumn("return_share", 1 - F.product(1 - F.col("returned") / F.col("at_risk")).over(earlier))
