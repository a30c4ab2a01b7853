"""Line-level queries: parsing, time and URL extraction, rejects, de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.parse import HIT_COLUMNS, PARSED_COLUMNS, valid_lines
from ..sources.tables import log_lines
from .inputs import LINE_KEY, hits, parsed_lines, unique_lines, valid_rows


def parse_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct line split into its 17 typed fields, event time, URL and reject reason."""
    return parsed_lines(spark, folder).select(*LINE_KEY, *PARSED_COLUMNS)


def log_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Event time of every line with a valid layout: text as written, TIMESTAMP_NTZ and epoch ms."""
    parsed = parsed_lines(spark, folder, ("ts_raw", "ts", "ts_ms", "reject_reason"))
    return parsed.where(F.col("reject_reason").isNull() | (F.col("reject_reason") != "bad_format")).select(
        *LINE_KEY, "ts_raw", "ts", "ts_ms"
    )


def request_url(spark: SparkSession, folder: str) -> DataFrame:
    """The quoted request of every line with a valid layout and the URL taken from it."""
    parsed = parsed_lines(spark, folder, ("request", "url", "reject_reason"))
    return parsed.where(F.col("reject_reason").isNull() | (F.col("reject_reason") != "bad_format")).select(
        *LINE_KEY, "request", "url"
    )


def typed_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid line narrowed to the hit fields and both status codes, whatever the status."""
    return valid_rows(spark, folder, (*HIT_COLUMNS, "elb_status_code", "backend_status_code"))


def successful_hit_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines answered 200 by both the balancer and the backend."""
    return hits(spark, folder)


def drop_malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that parse fully, with their original text."""
    parsed = parsed_lines(spark, folder, ("reject_reason",), keep_value=True)
    return valid_lines(parsed).select(*LINE_KEY, "value")


def rejected_with_reason(spark: SparkSession, folder: str) -> DataFrame:
    """``log_file, line_no, value, reject_reason`` of every distinct rejected line."""
    parsed = parsed_lines(spark, folder, ("reject_reason",), keep_value=True)
    return parsed.where(F.col("reject_reason").isNotNull()).select(*LINE_KEY, "value", "reject_reason")


def reject_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines and the files they came from, per reason."""
    parsed = parsed_lines(spark, folder, ("reject_reason",))
    return (
        parsed.where(F.col("reject_reason").isNotNull())
        .groupBy("reject_reason")
        .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("log_file").alias("files"))
    )


def dedupe_redelivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct ``(log_file, line_no)``; equal text elsewhere stays."""
    return unique_lines(spark, folder)


def duplicate_request_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Identical text at two or more positions of one file (byte-for-byte comparison).

    Re-delivered rows share a position and are counted once via the distinct
    count of positions, which Spark plans as a single shuffle.
    """
    return (
        log_lines(spark, folder)
        .groupBy("log_file", "value")
        .agg(F.countDistinct("line_no").alias("copies"), F.min("line_no").alias("first_line_no"))
        .where(F.col("copies") >= 2)
    )


__all__ = [
    "parse_log_lines",
    "log_event_time",
    "request_url",
    "typed_hits",
    "successful_hit_rows",
    "drop_malformed_lines",
    "rejected_with_reason",
    "reject_reason_counts",
    "dedupe_redelivered_lines",
    "duplicate_request_lines",
]
