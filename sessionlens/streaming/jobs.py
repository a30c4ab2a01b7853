"""Structured Streaming jobs over arriving log lines.

Every job here follows one pattern: each micro-batch is reduced to a small,
mergeable *partial* (counts per minute, per-bucket session summaries, ...)
that ``foreachBatch`` writes into ``<out>/partials/batch=<id>``. The folder
is named by the batch id and overwritten on replay, so a batch re-run after
a failure replaces its own output instead of adding to it; together with
the query's checkpoint this gives exactly-once results. Final answers merge
the partials with ordinary batch aggregations, so late lines still count
and no streaming state grows with event-time lateness.

Input streams carry ``log_file, line_no, value``. With ``delivery_id`` and
``delivered_at`` as well, only the first delivery of each log file counts, in
whatever batches its lines and those of later deliveries arrive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from .. import workspace
from ..functions.parsing import epoch_micros, truncate_to
from ..operators.parse import HIT_FILTER_COLUMNS, distinct_lines, parse_logs, successful_hits, valid_lines
from ..operators.sessions import DEFAULT_GAP_MS, number_buckets, with_bucket
from ..sinks import session_table

LINE_KEY = ("log_file", "line_no")

# Lines with an event time more than this far behind the newest line seen
# in earlier deliveries count as late for the delivery monitor.
MONITOR_LATENESS = "1 hour"

SLIDING_WINDOW = "5 minutes"
SLIDING_STEP = "1 minute"


def read_line_stream(
    spark: SparkSession, landing_dir: str, schema: str, max_files_per_trigger: int = 100
) -> DataFrame:
    """A stream of the Parquet files landing in ``landing_dir``, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )


def first_deliveries_only(batch: DataFrame, batch_id: int, out_dir: str) -> DataFrame:
    """The lines of a batch that belong to their log file's first delivery.

    Each batch notes which delivery counts for each of its files below
    ``<out>/deliveries``, overwritten on replay like the partials, and whether
    the batch has lines of other deliveries of that file. Only then are lines
    joined with the notes; mostly a batch passes as it is.
    """
    notes, schema = f"{out_dir}/deliveries", "log_file string, delivery_id bigint"
    # Names and numbers only, so that repeats are dropped before they are compared.
    arrived = batch.select("log_file", "delivered_at", F.col("delivery_id").cast("bigint").alias("delivery_id")).distinct()
    mixed = (F.count("delivery_id") != 1) | (F.count(F.lit(1)) != 1) | F.col("log_file").isNull()
    found = arrived.groupBy("log_file").agg(
        F.min(F.struct("delivered_at", "delivery_id"))["delivery_id"].alias("delivery_id"), mixed.alias("mixed")
    )
    spark = batch.sparkSession
    if workspace.exists(spark, notes):
        known = spark.read.schema(f"{schema}, batch bigint").parquet(notes).where(F.col("batch") < batch_id)
        here = found.withColumn("batch", F.lit(batch_id).cast("bigint"))
        noted = here.unionByName(known.withColumn("mixed", F.lit(False))).groupBy("log_file").agg(
            F.min_by("delivery_id", "batch").alias("delivery_id"),
            F.max_by("delivery_id", "batch").alias("_here"),
            F.max("mixed").alias("mixed"),
            F.max("batch").alias("_last"),
        )
        found = noted.where(F.col("_last") == batch_id).select(
            "log_file", "delivery_id", (F.col("mixed") | ~F.col("delivery_id").eqNullSafe(F.col("_here"))).alias("mixed")
        )
    own = f"{notes}/batch={batch_id:012d}"
    found.write.mode("overwrite").parquet(own)
    counted = spark.read.schema(f"{schema}, mixed boolean").parquet(own)
    if counted.where("mixed").isEmpty():
        return batch
    return batch.join(counted.drop("mixed"), ["log_file", "delivery_id"], "left_semi")


def run_partials(
    stream: DataFrame,
    partial: Callable[[DataFrame, int], DataFrame],
    out_dir: str,
    checkpoint_dir: str,
    name: str,
    after_batch: Callable[[SparkSession, int], None] | None = None,
) -> StreamingQuery:
    """Process everything available, writing ``partial(batch, batch_id)`` per micro-batch.

    ``after_batch`` runs once a batch's partial is written (e.g. to refresh a
    table from all partials). Returns the finished query. Restarting with the
    same ``checkpoint_dir`` continues after the last committed batch.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        if {"delivery_id", "delivered_at"} <= set(batch.columns):
            batch = first_deliveries_only(batch, batch_id, out_dir)
        # Dealt by line before parsing, so that large files are parsed by all tasks; dropping copies needs no further shuffle.
        partial(batch.repartition(*LINE_KEY), batch_id).write.mode("overwrite").parquet(f"{out_dir}/partials/batch={batch_id:012d}")
        if after_batch is not None:
            after_batch(batch.sparkSession, batch_id)

    query = (
        stream.writeStream.queryName(name)
        .foreachBatch(each)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def read_partials(spark: SparkSession, out_dir: str, schema: str | None = None) -> DataFrame:
    """All committed partials of a job (empty with ``schema`` when none exist yet)."""
    path = f"{out_dir}/partials"
    if not workspace.exists(spark, path):
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)


# Per-minute load ---------------------------------------------------------------

MINUTE_SCHEMA = "elb string, minute timestamp_ntz, requests bigint, ok_requests bigint, sent_bytes bigint"


def minute_partial(batch: DataFrame, batch_id: int = 0) -> DataFrame:
    """Requests, 200/200 requests and bytes sent per balancer and minute in one batch."""
    cols = ("elb", "ts", "elb_status_code", "backend_status_code", "sent_bytes", "reject_reason")
    parsed = parse_logs(batch.select(*LINE_KEY, "value"), columns=cols, keep=LINE_KEY)
    v = distinct_lines(valid_lines(parsed).drop("reject_reason"))
    # ``ok_requests`` counts the lines both the balancer and the backend answered with 200.
    ok = (F.col("elb_status_code") == 200) & (F.col("backend_status_code") == 200)
    return v.groupBy("elb", truncate_to("minute", F.col("ts")).alias("minute")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(ok, 1)).alias("ok_requests"),
        F.coalesce(F.sum("sent_bytes"), F.lit(0)).cast("bigint").alias("sent_bytes"),
    )


def requests_per_minute(spark: SparkSession, out_dir: str) -> DataFrame:
    """Merged per-minute load of every batch processed so far."""
    parts = read_partials(spark, out_dir, MINUTE_SCHEMA)
    return parts.groupBy("elb", "minute").agg(
        F.sum("requests").cast("bigint").alias("requests"),
        F.sum("ok_requests").cast("bigint").alias("ok_requests"),
        F.sum("sent_bytes").cast("bigint").alias("sent_bytes"),
    )


# Sliding five-minute load --------------------------------------------------------

SLIDING_SCHEMA = "minute timestamp_ntz, client_ip string, requests bigint"


def sliding_partial(batch: DataFrame, batch_id: int = 0) -> DataFrame:
    """Requests per minute and client in one batch (clients stay exact when merged)."""
    parsed = parse_logs(batch.select(*LINE_KEY, "value"), columns=("ts", "client_ip", "reject_reason"), keep=LINE_KEY)
    v = distinct_lines(valid_lines(parsed).drop("reject_reason"))
    return v.groupBy(truncate_to("minute", F.col("ts")).alias("minute"), "client_ip").agg(F.count(F.lit(1)).alias("requests"))


def sliding_load(spark: SparkSession, out_dir: str) -> DataFrame:
    """Requests and distinct clients per five-minute window starting at every minute."""
    parts = read_partials(spark, out_dir, SLIDING_SCHEMA)
    # Windows start at whole minutes, so all lines of a minute lie in the same five.
    w = F.window("minute", SLIDING_WINDOW, SLIDING_STEP)
    per_client = parts.groupBy(w.alias("w"), "client_ip").agg(F.sum("requests").alias("n"))
    return per_client.groupBy("w").agg(F.sum("n").cast("bigint").alias("requests"), F.count(F.lit(1)).alias("clients")).select(
        F.col("w.start").cast("timestamp_ntz").alias("window_start"),
        F.col("w.end").cast("timestamp_ntz").alias("window_end"),
        "requests",
        "clients",
    )


# Sessions ----------------------------------------------------------------------------

BUCKET_SCHEMA = (
    "client_ip string, bucket bigint, hits bigint, first_ms bigint, last_ms bigint, "
    "min_ts timestamp_ntz, max_ts timestamp_ntz, "
    "first struct<ts:timestamp_ntz,ts_raw:string>, last struct<ts:timestamp_ntz,ts_raw:string>"
)


def session_partial(
    batch: DataFrame,
    batch_id: int = 0,
    gap_ms: int = DEFAULT_GAP_MS,
    extra_keys: tuple[str, ...] = (),
    status: int = 200,
    urls: bool = False,
) -> DataFrame:
    """Per ``(extra_keys, client, bucket)`` summary of successful hits, with per-URL counts if ``urls``.

    Successful means both statuses equal ``status``.
    """
    keep = (*LINE_KEY, *extra_keys)
    parsed = parse_logs(batch.select(*keep, "value"), columns=HIT_FILTER_COLUMNS, keep=keep)
    ok = valid_lines(parsed).where((F.col("elb_status_code") == status) & (F.col("backend_status_code") == status))
    h = with_bucket(distinct_lines(ok.select(*keep, "client_ip", "ts_raw", "ts", "ts_ms", "url")), gap_ms)
    group = (*extra_keys, "client_ip", "bucket")
    summary = h.groupBy(*group).agg(
        F.count(F.lit(1)).alias("hits"),
        F.min("ts_ms").alias("first_ms"),
        F.max("ts_ms").alias("last_ms"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
        F.min(F.struct("ts", "ts_raw")).alias("first"),
        F.max(F.struct("ts", "ts_raw")).alias("last"),
    )
    if not urls:
        return summary
    per_url = h.groupBy(*group, "url").agg(F.count(F.lit(1)).alias("n"))
    counts = per_url.groupBy(*group).agg(F.collect_list(F.struct("url", F.col("n").alias("hits"))).alias("urls"))
    return summary.join(counts, list(group), "inner")


def session_url_partial(batch: DataFrame, batch_id: int = 0) -> DataFrame:
    """:func:`session_partial` with URL counts, for the stored session table."""
    return session_partial(batch, batch_id, urls=True)


def merged_buckets(spark: SparkSession, out_dir: str) -> DataFrame:
    """Bucket summaries of all batches merged per ``(client, bucket)``, numbered into sessions."""
    return merge_bucket_partials(read_partials(spark, out_dir, BUCKET_SCHEMA))


def merge_bucket_partials(parts: DataFrame) -> DataFrame:
    """Merge per-batch bucket summaries per ``(client, bucket)`` and number them into sessions."""
    merged = parts.groupBy("client_ip", "bucket").agg(
        F.sum("hits").alias("hits"),
        F.min("first_ms").alias("first_ms"),
        F.max("last_ms").alias("last_ms"),
        F.min("min_ts").alias("min_ts"),
        F.max("max_ts").alias("max_ts"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    return number_buckets(merged, ("client_ip",))


def streamed_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Sessions over everything processed so far: start and end text, duration, hit count."""
    return sessions_from_buckets(merged_buckets(spark, out_dir))


def sessions_from_buckets(buckets: DataFrame) -> DataFrame:
    """Session rows from numbered bucket summaries."""
    per_session = buckets.groupBy("client_ip", "session_id").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        (F.max("last_ms") - F.min("first_ms")).alias("duration_ms"),
        F.sum("hits").cast("bigint").alias("hit_count"),
        F.min("min_ts").alias("start_ts"),
        F.max("max_ts").alias("end_ts"),
        F.min("first_ms").alias("start_ms"),
        F.max("last_ms").alias("end_ms"),
    )
    return per_session.select(
        "client_ip",
        "session_id",
        F.col("first.ts_raw").alias("session_start"),
        F.col("last.ts_raw").alias("session_end"),
        "duration_ms",
        "hit_count",
        "start_ts",
        "end_ts",
        "start_ms",
        "end_ms",
    )


def stored_session_rows(parts: DataFrame, run_id: int) -> DataFrame:
    """Sessions of the given :func:`session_url_partial` rows in stored form, with per-URL counts."""
    buckets = merge_bucket_partials(parts)
    url_rows = parts.select("client_ip", "bucket", F.explode("urls").alias("u"))
    counts = (
        url_rows.join(buckets.select("client_ip", "bucket", "session_id"), ["client_ip", "bucket"], "inner")
        .groupBy("client_ip", "session_id", F.col("u.url").alias("url"))
        .agg(F.sum("u.hits").cast("bigint").alias("hits"))
        .groupBy("client_ip", "session_id")
        .agg(F.array_sort(F.collect_list(F.struct("url", "hits"))).alias("url_counts"))
    )
    sess = sessions_from_buckets(buckets)
    return sess.join(counts, ["client_ip", "session_id"], "inner").select(
        "client_ip",
        "session_id",
        F.timestamp_micros(epoch_micros(F.col("start_ts"))).alias("session_start"),
        F.timestamp_micros(epoch_micros(F.col("end_ts"))).alias("session_end"),
        "duration_ms",
        "hit_count",
        "url_counts",
        F.lit(run_id).cast("bigint").alias("run_id"),
        "start_ms",
        "end_ms",
    )


def session_table_refresher(
    table_root: str, out_dir: str, run_id: int, gap_ms: int = DEFAULT_GAP_MS
) -> Callable[[SparkSession, int], None]:
    """An ``after_batch`` hook that merges the batch's sessions into the session table.

    It needs the partials of :func:`session_url_partial`. Each batch reads its own
    partial and the table's recent days only. A session split across batches is
    stored once, and replaying a batch leaves the table as it is.
    """

    def refresh(spark: SparkSession, batch_id: int) -> None:
        parts = spark.read.parquet(f"{out_dir}/partials/batch={batch_id:012d}")
        session_table.upsert_batch(spark, table_root, stored_session_rows(parts, run_id), run_id, batch_id, gap_ms)

    return refresh


# Delivery lateness monitor -----------------------------------------------------------

MONITOR_SCHEMA = "delivery_id bigint, delivered_at timestamp, lines bigint, max_ts timestamp_ntz, late_lines bigint, watermark timestamp_ntz"


def _ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal from a collected wall-clock value (text cast, no time zone involved)."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def newest_line_time(spark: SparkSession, out_dir: str, batch_id: int):
    """The newest valid line time before a batch, from the last earlier partial that knows one (else None).

    A partial's watermarks carry the newest time of all batches before it.
    """
    before = F.max(F.col("watermark") + F.expr(f"INTERVAL {MONITOR_LATENESS}"))
    for name in reversed(workspace.list_names(spark, f"{out_dir}/partials")):
        if name.startswith("batch=") and int(name.split("=", 1)[1]) < batch_id:
            done = spark.read.schema(MONITOR_SCHEMA).parquet(f"{out_dir}/partials/{name}")
            newest = done.agg(F.greatest(F.max("max_ts"), before)).first()[0]
            if newest is not None:
                return newest
    return None


def monitor_partial(out_dir: str) -> Callable[[DataFrame, int], DataFrame]:
    """Per delivery in a batch (every delivery bringing a line): valid lines, the watermark and lines behind it.

    The watermark of a delivery is the newest valid line time of all earlier
    deliveries (earlier batches, then earlier deliveries of this batch in
    ``delivered_at, delivery_id`` order) minus one hour.
    """

    def partial(batch: DataFrame, batch_id: int) -> DataFrame:
        parsed = parse_logs(
            batch.select(*LINE_KEY, "value", "delivery_id", "delivered_at"),
            columns=("ts", "reject_reason"),
            keep=(*LINE_KEY, "delivery_id", "delivered_at"),
        )
        rows = distinct_lines(
            parsed.select(*LINE_KEY, "delivery_id", "delivered_at", F.when(F.col("reject_reason").isNull(), F.col("ts")).alias("ts"))
        )
        # Read twice below; the lines are parsed once.
        rows = workspace.stored(rows.select("delivery_id", "delivered_at", "ts"), "arrived-lines")
        per_delivery = rows.groupBy("delivery_id", "delivered_at").agg(F.max("ts").alias("max_ts"))
        prior = newest_line_time(batch.sparkSession, out_dir, batch_id)
        w = Window.orderBy("delivered_at", "delivery_id").rowsBetween(Window.unboundedPreceding, -1)
        # One row per delivery of this batch: a small window.
        marks = per_delivery.select(
            "delivery_id",
            "delivered_at",
            "max_ts",
            F.greatest(F.max("max_ts").over(w), _ntz_literal(prior)).alias("_seen"),
        )
        marks = marks.withColumn("watermark", F.col("_seen") - F.expr(f"INTERVAL {MONITOR_LATENESS}")).drop("_seen")
        counted = rows.join(marks.select("delivery_id", "watermark"), "delivery_id", "inner").groupBy("delivery_id").agg(
            F.count("ts").alias("lines"),
            F.count(F.when(F.col("ts") < F.col("watermark"), 1)).alias("late_lines"),
        )
        return marks.join(counted, "delivery_id", "inner").select(
            "delivery_id", "delivered_at", "lines", "max_ts", "late_lines", "watermark"
        )

    return partial


def late_line_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """``delivery_id, lines, late_lines, watermark`` for every delivery processed so far."""
    return read_partials(spark, out_dir, MONITOR_SCHEMA).select("delivery_id", "lines", "late_lines", "watermark")


# Watermarked sessions ----------------------------------------------------------------

def start_with_state_per_core(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a stream whose state has at most one partition per core.

    A stream copies the session's settings when it starts, and one that goes on from
    a checkpoint keeps its number of partitions. The session's own setting is put back.
    """
    key = "spark.sql.shuffle.partitions"
    configured = spark.conf.get(key)
    spark.conf.set(key, min(int(configured), spark.sparkContext.defaultParallelism))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, configured)


def watermarked_sessions(
    stream: DataFrame,
    out_path: str,
    checkpoint_dir: str,
    lateness: str = "1 hour",
    gap: str = "15 minutes",
) -> StreamingQuery:
    """Sessions with a lateness limit, appended to ``out_path`` as each session window closes.

    Lines whose event time is behind the watermark (newest time seen minus
    ``lateness``) are dropped, and a session is emitted once the watermark
    passes its end plus the gap, so state stays bounded. Spark begins to drop
    lines one micro-batch after the watermark has moved. Event time is
    truncated to milliseconds first, so the gap rule matches the batch job
    (a gap of exactly ``gap`` stays in the session). Sessions still open
    when the input ends are not emitted.

    Each micro-batch saves files for every partition of the state, however
    little it holds. So a new stream has at most one partition per core.
    """
    # Dealt by line before parsing, so that large files are parsed by all tasks; dropping copies needs no further shuffle.
    lines = stream.select(*LINE_KEY, "value").repartition(*LINE_KEY)
    parsed = parse_logs(lines, columns=HIT_FILTER_COLUMNS, keep=LINE_KEY)
    hits = successful_hits(parsed).withColumn("event_time", F.timestamp_millis(F.col("ts_ms")))
    deduped = hits.withWatermark("event_time", lateness).dropDuplicatesWithinWatermark(list(LINE_KEY))
    sessions = deduped.groupBy(F.session_window("event_time", gap).alias("w"), "client_ip").agg(
        F.count(F.lit(1)).alias("hit_count"),
        F.min("ts_ms").alias("first_ms"),
        F.max("ts_ms").alias("last_ms"),
        F.min(F.struct("ts", "ts_raw")).alias("first"),
        F.max(F.struct("ts", "ts_raw")).alias("last"),
    )
    out = sessions.select(
        "client_ip",
        F.col("first.ts_raw").alias("session_start"),
        F.col("last.ts_raw").alias("session_end"),
        (F.col("last_ms") - F.col("first_ms")).alias("duration_ms"),
        "hit_count",
    )
    writer = (
        out.writeStream.outputMode("append")
        .format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
    )
    query = start_with_state_per_core(stream.sparkSession, writer)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query
