"""Parse raw access-log lines into typed rows, label bad ones, keep hits.

``parse_logs`` is a narrow (shuffle-free) transformation: every executor
parses its own share of lines. The line regex runs once per line; a
``Generate`` (explode of a one-element array) sits above the derived columns
so that later filters on ``reject_reason`` or statuses cannot be pushed
below it and re-run the regexes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import (
    FIELD_NAMES,
    epoch_millis,
    event_time,
    line_field,
    request_url,
    rewrite_line,
    split_rewritten,
    status_code,
)

REJECT_REASONS = ("bad_format", "bad_timestamp", "bad_request", "bad_status")

# Parsed columns in output order (the 17 fields, then derived ones).
PARSED_COLUMNS = FIELD_NAMES + ("ts", "ts_ms", "url", "reject_reason")

# The fields of a hit that session analysis uses.
HIT_COLUMNS = ("client_ip", "ts_raw", "ts", "ts_ms", "url")

# What the hit filters read: hit fields, both statuses and the reject reason.
HIT_FILTER_COLUMNS = HIT_COLUMNS + ("elb_status_code", "backend_status_code", "reject_reason")

_TYPES = {
    "client_port": "int",
    "backend_port": "int",
    "request_processing_time": "double",
    "backend_processing_time": "double",
    "response_processing_time": "double",
    "received_bytes": "bigint",
    "sent_bytes": "bigint",
}


def _typed_field(name: str) -> Column:
    raw = line_field(F.col("_f"), name)
    if name in ("elb_status_code", "backend_status_code"):
        return status_code(raw).alias(name)
    if name in _TYPES:
        # Junk in a field the analysis does not need gives NULL, never a rejection.
        return raw.try_cast(_TYPES[name]).alias(name)
    return raw.alias(name)


def parse_logs(
    lines: DataFrame,
    columns: tuple[str, ...] | list[str] = PARSED_COLUMNS,
    value: str = "value",
    keep: tuple[str, ...] | list[str] | None = None,
) -> DataFrame:
    """Parse each line into the requested ``columns`` of :data:`PARSED_COLUMNS`.

    ``keep`` names input columns carried through unchanged (default: all but
    ``value``). ``reject_reason`` is the first failing check among
    ``bad_format`` (layout), ``bad_timestamp``, ``bad_request`` (no URL) and
    ``bad_status`` (a status that is not an integer), else NULL. All parsed
    fields of a ``bad_format`` line are NULL. Asking only for the columns a
    job uses lets Catalyst drop the work for the others.
    """
    if keep is None:
        keep = [c for c in lines.columns if c != value]
    unknown = set(columns) - set(PARSED_COLUMNS)
    if unknown:
        raise ValueError(f"unknown parsed columns: {sorted(unknown)}")
    passthrough = [F.col(c) for c in lines.columns]
    rewritten = lines.select(*passthrough, rewrite_line(F.col(value)).alias("_rw"))
    matched = rewritten.select(
        *passthrough, split_rewritten(F.col("_rw"), F.col(value)).alias("_f")
    )
    fields = matched.select(
        *passthrough,
        F.col("_f").isNotNull().alias("_layout_ok"),
        *[_typed_field(name) for name in FIELD_NAMES],
    )
    derived = fields.select(
        "*",
        event_time(F.col("ts_raw")).alias("ts"),
        request_url(F.col("request")).alias("url"),
    )
    reason = (
        F.when(~F.col("_layout_ok"), F.lit("bad_format"))
        .when(F.col("ts").isNull(), F.lit("bad_timestamp"))
        .when(F.col("url").isNull(), F.lit("bad_request"))
        .when(F.col("elb_status_code").isNull() | F.col("backend_status_code").isNull(), F.lit("bad_status"))
    )
    computed = {c: F.col(c) for c in FIELD_NAMES + ("ts", "url")}
    computed["ts_ms"] = epoch_millis(F.col("ts"))
    computed["reject_reason"] = reason
    wanted = [c for c in PARSED_COLUMNS if c in columns and c not in keep]
    row = F.struct(*[computed[c].alias(c) for c in wanted])
    # Kept columns pass through the Generate unchanged, so a partitioning on
    # them (e.g. by line key) stays known to the planner above it.
    barrier = derived.select(*[F.col(c) for c in keep], F.explode(F.array(row)).alias("_p"))
    return barrier.select(*[F.col(c) for c in keep], *[F.col("_p")[c].alias(c) for c in wanted])


def valid_lines(parsed: DataFrame) -> DataFrame:
    """Lines that parsed fully (``reject_reason`` is NULL)."""
    return parsed.where(F.col("reject_reason").isNull())


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Lines with a reject reason."""
    return parsed.where(F.col("reject_reason").isNotNull())


def typed_hits(parsed: DataFrame, keys: tuple[str, ...] = ("log_file", "line_no")) -> DataFrame:
    """Valid lines narrowed to the hit fields plus both status codes."""
    return valid_lines(parsed).select(
        *keys, *HIT_COLUMNS, "elb_status_code", "backend_status_code"
    )


def successful_hits(
    parsed: DataFrame, status: int = 200, keys: tuple[str, ...] = ("log_file", "line_no")
) -> DataFrame:
    """Valid lines whose balancer and backend status both equal ``status``.

    Applied before sessions are formed, so a failed request never bridges a gap.
    """
    return (
        valid_lines(parsed)
        .where((F.col("elb_status_code") == status) & (F.col("backend_status_code") == status))
        .select(*keys, *HIT_COLUMNS)
    )


def distinct_lines(df: DataFrame) -> DataFrame:
    """Keep one copy of rows delivered more than once.

    Rows sharing ``(log_file, line_no)`` are identical copies, so a plain
    ``distinct`` over the (already narrowed) columns equals de-duplicating on
    that key; unlike ``dropDuplicates`` it plans a hash aggregate with no
    string aggregation buffer. Equal text at other positions stays.
    """
    return df.distinct()
