"""The log analysis job: raw lines in, session report and client ranking out.

Lines are parsed, labelled with a reject reason, filtered to successful
requests, de-duplicated (for tables whose rows carry ``line_no``) and
sessionized once; the hits are persisted for the two outputs and released
afterwards. The output folder must not exist: a rerun never mixes with or
silently replaces earlier results.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from . import workspace
from .operators import reports, sessions
from .operators.parse import HIT_FILTER_COLUMNS, distinct_lines, parse_logs, successful_hits
from .operators.sessions import DEFAULT_GAP_MS
from .plans.inputs import spread_lines
from .sinks.files import read_ranking, write_ranking, write_session_report
from .sources.logfiles import read_log_files

REPORT_DIR = "session_report"
RANKING_DIR = "client_ranking"


def analyze_lines(
    spark: SparkSession,
    lines: DataFrame,
    out_dir: str,
    gap_ms: int = DEFAULT_GAP_MS,
    status: int = 200,
    single_file: bool = False,
) -> DataFrame:
    """Run the job over ``lines`` (``log_file``, optional ``line_no``, ``value``); returns the ranking.

    Writes ``<out_dir>/session_report`` (one text record per session) and
    ``<out_dir>/client_ranking`` (``(total,ip)`` lines in rank order).
    """
    if workspace.exists(spark, out_dir):
        raise FileExistsError(f"output folder already exists: {out_dir}")
    keys = tuple(c for c in ("log_file", "line_no") if c in lines.columns)
    parsed = parse_logs(spread_lines(lines), columns=HIT_FILTER_COLUMNS, keep=keys)
    hits = successful_hits(parsed, status=status, keys=keys)
    if "line_no" in keys:
        hits = distinct_lines(hits)
    hits = hits.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        report = reports.session_url_report(hits, ("client_ip",), gap_ms)
        write_session_report(reports.report_lines(report), f"{out_dir}/{REPORT_DIR}", single_file)
        totals = sessions.total_session_time(hits, ("client_ip",), gap_ms)
        write_ranking(totals, f"{out_dir}/{RANKING_DIR}", single_file)
    finally:
        hits.unpersist()
    return read_ranking(spark, f"{out_dir}/{RANKING_DIR}")


def analyze_log_files(
    spark: SparkSession, input_root: str, out_dir: str, gap_ms: int = DEFAULT_GAP_MS, status: int = 200,
    single_file: bool = False,
) -> DataFrame:
    """Run the job over a folder of plain or gzip-compressed log files."""
    return analyze_lines(spark, read_log_files(spark, input_root), out_dir, gap_ms, status, single_file)
