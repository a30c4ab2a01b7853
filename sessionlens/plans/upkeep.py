"""Jobs that correct, repair, share or erase what is already stored."""

from __future__ import annotations

import re
import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import workspace
from ..functions.labels import pseudonym, without_query
from ..functions.parsing import epoch_millis, ntz_from_instant, utc_date
from ..operators import sessions
from ..operators.parse import PARSED_COLUMNS, parse_logs, valid_lines
from ..sinks.files import write_table
from ..sources.tables import log_files, log_lines, session_history
from .inputs import LINE_KEY, hits, valid_rows
from .tables import land_parsed_lines

SESSION_KEY = ["client_ip", "start_ms"]

# Sessions published so far, and when: those begun before a day that was closed two hours later.
PUBLISHED_AT, CLOSED_DAY = "2024-03-10 02:00:00", "2024-03-10 00:00:00"

# Clients that asked to be forgotten.
ERASED_CLIENTS = ("10.254.0.1", "10.255.0.1")


def _written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new table and read it back, so later steps don't repeat its work."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def arrived_buckets(spark: SparkSession, folder: str, published_at: str) -> DataFrame:
    """Hits per client and time bucket, those that arrived after ``published_at`` apart as ``late``.

    A file's lines arrive with its first delivery; files missing from the manifest never do.
    """
    arrivals = log_files(spark, folder).groupBy("log_file").agg(ntz_from_instant(F.min("delivered_at")).alias("at"))
    late = (F.col("at") > F.lit(published_at).cast("timestamp_ntz")).alias("late")
    arrived = hits(spark, folder, columns=("client_ip", "ts_ms")).join(arrivals.select("log_file", late), "log_file")
    return sessions.bucket_summary(arrived.select("client_ip", "late", "ts_ms"), ("client_ip", "late"))


def sessions_of_buckets(buckets: DataFrame, closed_day: str) -> DataFrame:
    """``client_ip, start_ms, end_ms, hits`` of the sessions that begin before ``closed_day``."""
    whole = buckets.groupBy("client_ip", "bucket").agg(
        F.sum("hits").alias("hits"), F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms")
    )
    found = sessions.number_buckets(whole, ("client_ip",)).groupBy("client_ip", "session_id").agg(
        F.min("first_ms").alias("start_ms"), F.max("last_ms").alias("end_ms"), F.sum("hits").alias("hits")
    )
    return found.drop("session_id").where(F.col("start_ms") < epoch_millis(F.lit(closed_day).cast("timestamp_ntz")))


def session_changes(published: DataFrame, buckets: DataFrame, closed_day: str) -> DataFrame:
    """What late hits change in the published sessions: one row per session added, changed or removed.

    Only clients with late hits are worked out again.
    """
    touched = buckets.where("late").select("client_ip").distinct()
    old = published.join(touched, "client_ip", "left_semi").select(
        *SESSION_KEY, F.col("end_ms").alias("old_end_ms"), F.col("hits").alias("old_hits")
    )
    new = sessions_of_buckets(buckets.join(touched, "client_ip", "left_semi"), closed_day).select(
        *SESSION_KEY, F.col("end_ms").alias("new_end_ms"), F.col("hits").alias("new_hits")
    )
    change = (
        F.when(F.col("old_hits").isNull(), "added")
        .when(F.col("new_hits").isNull(), "removed")
        .when((F.col("old_end_ms") != F.col("new_end_ms")) | (F.col("old_hits") != F.col("new_hits")), "changed")
    )
    both = old.join(new, SESSION_KEY, "full_outer").withColumn("change", change).where(F.col("change").isNotNull())
    return both.select(*SESSION_KEY, "change", "old_end_ms", "new_end_ms", "old_hits", "new_hits")


def apply_changes(published: DataFrame, changes: DataFrame) -> DataFrame:
    """The published sessions with the rows of :func:`session_changes` applied; applying them twice changes nothing more."""
    current = changes.where("change <> 'removed'").select(
        *SESSION_KEY, F.col("new_end_ms").alias("end_ms"), F.col("new_hits").alias("hits")
    )
    return published.join(changes.select(*SESSION_KEY), SESSION_KEY, "left_anti").unionByName(current)


def session_corrections(
    spark: SparkSession, folder: str, published_at: str = PUBLISHED_AT, closed_day: str = CLOSED_DAY, out_dir: str | None = None
) -> DataFrame:
    """Publish the sessions known at ``published_at``, correct them by what arrived later, and list the changes.

    Writes the tables ``published``, ``changes`` and ``corrected`` below ``out_dir``.
    """
    out = out_dir or workspace.fresh_dir(spark, "session-corrections")
    buckets = _written(arrived_buckets(spark, folder, published_at), f"{out}/buckets")
    published = _written(sessions_of_buckets(buckets.where("NOT late"), closed_day), f"{out}/published")
    changes = _written(session_changes(published, buckets, closed_day), f"{out}/changes")
    _written(apply_changes(published, changes), f"{out}/corrected")
    return changes


def pseudonymized_log_release(
    spark: SparkSession, folder: str, secret: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Write a copy of the log that can be shared: pseudonyms for client addresses, URLs without queries.

    The same ``secret`` gives the same pseudonyms, so releases can be linked by
    whoever has them. By default each release has a new random one that nobody keeps.
    """
    rows = valid_rows(spark, folder, ("client_ip", "ts", "ts_ms", "elb", "elb_status_code", "backend_status_code", "url"))
    released = rows.select(
        *LINE_KEY,
        pseudonym(F.col("client_ip"), secret or secrets.token_hex(32)).alias("client_key"),
        "ts", "ts_ms", "elb", "elb_status_code", "backend_status_code",
        without_query(F.col("url")).alias("url"),
    )
    return _written(released, out_dir or workspace.fresh_dir(spark, "log-release"))


def erase_clients(lines: DataFrame, history: DataFrame, clients: Sequence[str], out_dir: str) -> DataFrame:
    """Write ``lines`` and ``history`` without the given clients; returns where rows were erased, and how many.

    A line goes if it names an address anywhere, also in a malformed line, unless a
    digit beside it makes it another address. All other rows stay, repeats included.
    """
    named = F.col("value").rlike("(?<![0-9])(?:" + "|".join(map(re.escape, clients)) + ")(?![0-9])")
    stores = []
    for store, table, place, erased in (
        ("lb_log_lines", lines, F.col("log_file"), named),
        ("session_history", history, F.lit(None).cast("string"), F.col("client_ip").isin(*clients)),
    ):
        gone = F.coalesce(erased, F.lit(False))
        write_table(table.where(~gone), f"{out_dir}/{store}.parquet")
        counts = table.groupBy(place.alias("log_file")).agg(
            F.count(F.lit(1)).alias("rows_before"), F.count(F.when(gone, 1)).alias("rows_erased")
        )
        stores.append(counts.where("rows_erased > 0").select(F.lit(store).alias("store"), "*"))
    return stores[0].unionByName(stores[1])


def erase_client_records(
    spark: SparkSession, folder: str, clients: Sequence[str] = ERASED_CLIENTS, out_dir: str | None = None
) -> DataFrame:
    """Erase clients from the stored log lines and sessions; the new tables lie in ``out_dir``."""
    out = out_dir or workspace.fresh_dir(spark, "erased")
    return erase_clients(log_lines(spark, folder), session_history(spark, folder), clients, out)


def repaired_lines(rejected: DataFrame) -> DataFrame:
    """Those of ``log_file, line_no, value, reject_reason`` that are valid once stray spaces are gone, parsed."""
    spaced = F.btrim(F.regexp_replace("value", " +", " "), F.lit(" "))
    renamed = rejected.select(*LINE_KEY, "value", F.col("reject_reason").alias("old_reason"), spaced.alias("repaired_value"))
    keep = (*LINE_KEY, "value", "repaired_value", "old_reason")
    return valid_lines(parse_logs(renamed, columns=PARSED_COLUMNS, value="repaired_value", keep=keep)).drop("reject_reason")


def repair_quarantine(spark: SparkSession, table_dir: str, quarantine_dir: str, out_dir: str) -> DataFrame:
    """Move the lines that can be repaired from quarantine to the typed table; returns them.

    Lines that the table already holds aren't added again, so the job can be
    repeated after a stop. The lines left in quarantine form the new table
    ``quarantine`` below ``out_dir``.
    """
    rejected = spark.read.parquet(quarantine_dir)
    repaired = _written(repaired_lines(rejected), f"{out_dir}/repaired")
    held = spark.read.schema("log_file string, line_no bigint").parquet(table_dir)
    rows = repaired.join(held, list(LINE_KEY), "left_anti").select(
        utc_date(F.col("ts")).alias("day"), *LINE_KEY, *[c for c in PARSED_COLUMNS if c != "reject_reason"]
    )
    rows.write.mode("append").partitionBy("day").parquet(table_dir)
    _written(rejected.join(repaired.select(*LINE_KEY), list(LINE_KEY), "left_anti"), f"{out_dir}/quarantine")
    return repaired


def quarantine_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Land the log, then recover the rejected lines that only stray spaces spoil."""
    root = workspace.fresh_dir(spark, "repair")
    land_parsed_lines(spark, folder, f"{root}/lines", f"{root}/rejected")
    repaired = repair_quarantine(spark, f"{root}/lines", f"{root}/rejected", f"{root}/after")
    return repaired.select(
        *LINE_KEY, "value", "repaired_value", "old_reason", "client_ip", "ts", "url", "elb_status_code", "backend_status_code"
    )
