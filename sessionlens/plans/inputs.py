"""Shared starting points of the queries: raw lines, parsed lines, valid lines, hits.

Re-delivered copies (rows sharing ``log_file`` and ``line_no``) are removed
once, as late as possible: after parsing, filtering and narrowing, so the
de-duplicating shuffle carries only the columns a query reads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.parse import (
    HIT_COLUMNS,
    PARSED_COLUMNS,
    distinct_lines,
    parse_logs,
    valid_lines,
)
from ..sources.tables import log_lines

LINE_KEY = ("log_file", "line_no")


# Session setting that asks for :func:`spread_lines`; off by default.
SPREAD_SETTING = "spark.sessionlens.spreadLines"


def spread_lines(lines: DataFrame) -> DataFrame:
    """Spread lines over the cluster if the session sets ``spark.sessionlens.spreadLines=true``.

    Few large Parquet row groups or gzip files leave the line regex to a
    handful of tasks. With a line key the lines are hash-partitioned on it,
    which already satisfies the later de-duplicating aggregate (its grouping
    columns include the key), so the shuffle replaces rather than adds one;
    without one (raw files) they are spread round-robin. Worth it only for inputs
    with far fewer splits than the cluster has cores.
    """
    if lines.sparkSession.conf.get(SPREAD_SETTING, "false") != "true":
        return lines
    cores = lines.sparkSession.sparkContext.defaultParallelism
    if all(c in lines.columns for c in LINE_KEY):
        return lines.repartition(cores, *LINE_KEY)
    return lines.repartition(cores)


def line_input(spark: SparkSession, folder: str) -> DataFrame:
    """The raw line table, spread over the cluster if the session asks for it."""
    return spread_lines(log_lines(spark, folder))


def unique_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``log_file, line_no, value`` once per distinct line."""
    return distinct_lines(line_input(spark, folder))


def parsed_lines(
    spark: SparkSession, folder: str, columns: Sequence[str] = PARSED_COLUMNS, keep_value: bool = False
) -> DataFrame:
    """Every distinct line parsed into ``columns`` (all lines, valid or not)."""
    keep = LINE_KEY + (("value",) if keep_value else ())
    return parse_logs(unique_lines(spark, folder), columns=tuple(columns), keep=keep)


def valid_rows(spark: SparkSession, folder: str, columns: Sequence[str]) -> DataFrame:
    """``log_file, line_no`` and ``columns`` of every distinct valid line."""
    cols = tuple(dict.fromkeys([*columns, "reject_reason"]))
    parsed = parse_logs(line_input(spark, folder), columns=cols, keep=LINE_KEY)
    return distinct_lines(valid_lines(parsed).select(*LINE_KEY, *columns))


# Column sets of hits that queries ask for; the de-duplicating shuffle carries only these.
TIME_COLUMNS = ("client_ip", "ts_ms", "ts")
TEXT_COLUMNS = ("client_ip", "ts_ms", "ts", "ts_raw")
URL_COLUMNS = ("client_ip", "ts_ms", "url")


def hits(
    spark: SparkSession,
    folder: str,
    status: int = 200,
    columns: Sequence[str] = HIT_COLUMNS,
    line_filter: Column | None = None,
) -> DataFrame:
    """Successful requests (both statuses equal ``status``), once per distinct line.

    ``log_file, line_no`` plus ``columns`` (default all of ``client_ip,
    ts_raw, ts, ts_ms, url``). Catalyst cannot prune columns through a
    ``distinct``, so asking only for the columns a query reads keeps the
    de-duplicating shuffle narrow. ``line_filter`` is applied to the raw
    lines before parsing; it must keep every line the caller's later
    filters would keep (it only saves regex work).
    """
    wanted = tuple(dict.fromkeys(columns))
    parse_cols = tuple(dict.fromkeys([*wanted, "elb_status_code", "backend_status_code", "reject_reason"]))
    raw = line_input(spark, folder)
    if line_filter is not None:
        raw = raw.where(line_filter)
    parsed = parse_logs(raw, columns=parse_cols, keep=LINE_KEY)
    ok = valid_lines(parsed).where(
        (F.col("elb_status_code") == status) & (F.col("backend_status_code") == status)
    )
    return distinct_lines(ok.select(*LINE_KEY, *wanted))
