"""Queries that land data: the job, the typed line table, quarantine, session tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import client_index, workspace
from ..functions.parsing import instant_from_ntz, utc_date
from ..job import analyze_lines
from ..operators import history as hist
from ..operators import sessions
from ..operators.nearest import latest_session_before
from ..operators.parse import PARSED_COLUMNS
from ..sinks import hit_table, session_table
from ..sinks.files import write_partitioned, write_table
from ..sources.tables import log_lines, session_history
from .inputs import LINE_KEY, TEXT_COLUMNS, hits, parsed_lines, valid_rows

# Clients whose lines the index looks up.
INDEXED_CLIENTS = ("10.254.0.3", "10.254.0.11")

# Run id given to sessions merged into the stored table by this run.
UPSERT_RUN_ID = 20240312


def analyze_access_logs(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The whole job over the line table: writes the report and the ranking, returns the ranking."""
    out = out_dir or workspace.fresh_dir(spark, "analysis")
    return analyze_lines(spark, log_lines(spark, folder), out)


def land_parsed_lines(spark: SparkSession, folder: str, table_dir: str, quarantine_dir: str) -> None:
    """Write valid lines as a typed table partitioned by UTC day, and rejected lines to quarantine.

    Every distinct line lands in exactly one of the two. The parsed lines are
    persisted for the two writes; a rerun replaces the same day partitions
    and rewrites the quarantine, leaving the same tables.
    """
    parsed = parsed_lines(spark, folder, PARSED_COLUMNS, keep_value=True).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        valid = parsed.where(F.col("reject_reason").isNull()).select(
            utc_date(F.col("ts")).alias("day"), *LINE_KEY, *[c for c in PARSED_COLUMNS if c != "reject_reason"]
        )
        write_partitioned(valid, table_dir, "day")
        rejected = parsed.where(F.col("reject_reason").isNotNull()).select(*LINE_KEY, "value", "reject_reason")
        write_table(rejected, quarantine_dir)
    finally:
        parsed.unpersist()


def parsed_log_table_write(spark: SparkSession, folder: str) -> DataFrame:
    """Land the typed line table and the quarantine, then read the typed table back."""
    root = workspace.fresh_dir(spark, "landed")
    land_parsed_lines(spark, folder, f"{root}/lines", f"{root}/quarantine")
    back = spark.read.parquet(f"{root}/lines")
    return back.select("day", *LINE_KEY, *[c for c in PARSED_COLUMNS if c != "reject_reason"])


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write every rejected line with its reason to a quarantine table and read it back."""
    root = workspace.fresh_dir(spark, "quarantine")
    parsed = parsed_lines(spark, folder, ("reject_reason",), keep_value=True)
    write_table(parsed.where(F.col("reject_reason").isNotNull()).select(*LINE_KEY, "value", "reject_reason"), root)
    return spark.read.parquet(root)


def daily_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Session durations with ``day``, the UTC date of each session's first hit."""
    stats = sessions.session_stats(hits(spark, folder, columns=TEXT_COLUMNS), with_text=True)
    return stats.select(
        utc_date(F.col("start_ts")).alias("day"),
        "client_ip", "session_id", "session_start", "session_end", "duration_ms", "hit_count",
    )


def session_table_daily_overwrite(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """Write sessions partitioned by start day; a rerun replaces only the days it produces."""
    path = table_dir or workspace.fresh_dir(spark, "daily_sessions")
    write_partitioned(daily_sessions(spark, folder), path, "day")
    back = spark.read.parquet(path)
    return back.select("day", "client_ip", "session_id", "session_start", "session_end", "duration_ms", "hit_count")


def history_dedupe_check(spark: SparkSession, folder: str) -> DataFrame:
    """Stored sessions once each, with how often they were stored and whether their figures agree."""
    return hist.history_check(session_history(spark, folder))


def clients_vs_history(spark: SparkSession, folder: str) -> DataFrame:
    """Returning versus new clients against the stored sessions."""
    return hist.clients_vs_history(hits(spark, folder, columns=("client_ip", "ts_ms")), session_history(spark, folder))


def incremental_session_upsert(
    spark: SparkSession, folder: str, run_id: int = UPSERT_RUN_ID, table_root: str | None = None
) -> DataFrame:
    """Merge this run's sessions into the stored session table and return the whole table.

    The stored table is seeded from the previous run's sessions when
    ``table_root`` has no version yet; rerunning the same run id yields the
    same table.
    """
    root = table_root or workspace.fresh_dir(spark, "session_table")
    if session_table.read_version(spark, root) is None:
        session_table.seed(spark, root, session_history(spark, folder))
    new_rows = hist.new_session_rows(hits(spark, folder), run_id)
    return session_table.upsert_run(spark, root, new_rows, run_id).select(*hist.STORED_COLUMNS)


def client_line_index(spark: SparkSession, folder: str, clients: Sequence[str] = INDEXED_CLIENTS) -> DataFrame:
    """Every line of the given clients, found by an index that tells which log files to read."""
    root = workspace.fresh_dir(spark, "client-index")
    client_index.add_files(spark, root, log_lines(spark, folder))
    return client_index.lines_of(spark, root, clients)


def nearest_earlier_session(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid line with its client's latest stored session that was over by then, and how long ago that ended.

    Tells first visits, quick returns and late returns apart.
    """
    lines = valid_rows(spark, folder, ("client_ip", "ts", "ts_ms")).withColumn("at", instant_from_ntz(F.col("ts")))
    matched = latest_session_before(lines, incremental_session_upsert(spark, folder))
    away = F.col("ts_ms") - F.floor(F.unix_micros("session_end") / 1000)
    return matched.select("log_file", "line_no", "client_ip", "ts", "session_start", "session_end", away.alias("away_ms"))


def hits_stored_by_client(spark: SparkSession, folder: str) -> DataFrame:
    """Session durations from hits that are stored in the order in which sessions are formed.

    Worth it where the same hits are sessionized again and again, as with several gaps:
    only the first write moves them.
    """
    name = hit_table.write_hits(hits(spark, folder, columns=TEXT_COLUMNS))
    return hit_table.stored_session_durations(spark, name)
