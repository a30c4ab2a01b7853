"""A stored session table kept as committed versions of day partitions.

Layout under ``root``::

    runs/<attempt>/new/                   a run's own sessions, written first
    runs/<attempt>/end_day=<d>/           rewritten day partitions
    _commits/<run>-<seq>                  commit marker: JSON {"days": {day: folder}}

Rows are partitioned by the UTC day their session *ends*. A run can only
merge into a stored session that ends at most ``gap_ms`` before its earliest
new session, so it reads just the days from that point on, rewrites them,
and lists every older day folder of the previous version unchanged in its
own marker. Creating the marker is the atomic step: a crash before it
leaves the previous version in force. A run is always applied to the newest
version committed by an *earlier* run, so rerunning a run id recomputes the
same table rather than applying it twice, and no earlier version is removed.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import workspace
from ..functions.parsing import ntz_from_instant, utc_date
from ..operators.history import STORED_COLUMNS, fold_sessions, upsert_sessions
from ..operators.sessions import DEFAULT_GAP_MS

STORED_SCHEMA = (
    "client_ip string, session_start timestamp, session_end timestamp, duration_ms bigint, hit_count bigint, "
    "url_counts array<struct<url:string,hits:bigint>>, run_id bigint"
)


def _commits(spark: SparkSession, root: str) -> list[tuple[int, int, str]]:
    out = []
    for name in workspace.list_names(spark, f"{root}/_commits"):
        run, _, seq = name.partition("-")
        if run.isdigit() and seq.isdigit():
            out.append((int(run), int(seq), name))
    return sorted(out)


def _manifest(spark: SparkSession, root: str, before_run: int | None = None) -> dict[str, str] | None:
    commits = [c for c in _commits(spark, root) if before_run is None or c[0] < before_run]
    if not commits:
        return None
    return json.loads(workspace.read_marker(spark, f"{root}/_commits/{commits[-1][2]}"))["days"]


def _commit(spark: SparkSession, root: str, run_id: int, days: dict[str, str]) -> None:
    seq = 1 + max((s for r, s, _ in _commits(spark, root) if r == run_id), default=-1)
    _publish(spark, root, run_id, seq, days)


def _publish(spark: SparkSession, root: str, run_id: int, seq: int, days: dict[str, str]) -> None:
    workspace.write_marker(spark, f"{root}/_commits/{run_id}-{seq}", json.dumps({"days": days}, sort_keys=True))


def _first_day(new_rows: DataFrame, gap_ms: int) -> str | None:
    """The earliest day on which a stored session can end that ``new_rows`` extend; None without rows."""
    earliest = new_rows.agg(F.min("start_ms")).first()[0]
    if earliest is None:
        return None
    reach = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(earliest) - gap_ms)
    return reach.date().isoformat()


def _write_days(spark: SparkSession, root: str, attempt: str, rows: DataFrame) -> dict[str, str]:
    """Write rows partitioned by end day under ``runs/<attempt>``; returns day -> folder."""
    folder = f"{root}/runs/{attempt}/days"
    end_day = utc_date(ntz_from_instant(F.col("session_end"))).cast("string")
    rows.select(*STORED_COLUMNS, end_day.alias("end_day")).write.mode("errorifexists").partitionBy("end_day").parquet(
        folder
    )
    days = {}
    for name in workspace.list_names(spark, folder):
        if name.startswith("end_day="):
            days[name.split("=", 1)[1]] = f"runs/{attempt}/days/{name}"
    return days


def _read(spark: SparkSession, root: str, days: dict[str, str], keep=lambda day: True) -> DataFrame:
    paths = [f"{root}/{p}" for d, p in sorted(days.items()) if keep(d)]
    if not paths:
        return spark.createDataFrame([], STORED_SCHEMA)
    return spark.read.schema(STORED_SCHEMA).parquet(*paths).select(*STORED_COLUMNS)


def read_version(spark: SparkSession, root: str, before_run: int | None = None) -> DataFrame | None:
    """Newest committed table (of a run earlier than ``before_run`` when given), or None."""
    days = _manifest(spark, root, before_run)
    return None if days is None else _read(spark, root, days)


def seed(spark: SparkSession, root: str, history: DataFrame) -> None:
    """Start a table from an existing session table, committed under its largest run id."""
    run = history.agg(F.max("run_id")).first()[0]
    attempt = uuid.uuid4().hex
    _commit(spark, root, int(run or 0), _write_days(spark, root, attempt, history.select(*STORED_COLUMNS).distinct()))


def upsert_run(
    spark: SparkSession, root: str, new_rows: DataFrame, run_id: int, gap_ms: int = DEFAULT_GAP_MS
) -> DataFrame:
    """Merge a run's sessions into the newest earlier version, commit, and return the table.

    ``new_rows`` (see :func:`sessionlens.operators.history.new_session_rows`)
    is written once under the attempt and read back, so the lines behind it
    are processed a single time.
    """
    base = _manifest(spark, root, before_run=run_id)
    if base is None:
        raise ValueError(f"no table version older than run {run_id} under {root}")
    attempt = uuid.uuid4().hex
    staged = f"{root}/runs/{attempt}/new"
    new_rows.write.mode("errorifexists").parquet(staged)
    fresh = spark.read.parquet(staged)
    cutoff = _first_day(fresh, gap_ms)
    recent = _read(spark, root, base, keep=lambda d: cutoff is not None and d >= cutoff)
    rewritten = upsert_sessions(recent, fresh, run_id, gap_ms)
    days = {d: p for d, p in base.items() if cutoff is None or d < cutoff}
    days.update(_write_days(spark, root, attempt, rewritten))
    _commit(spark, root, run_id, days)
    return read_version(spark, root)


def upsert_batch(
    spark: SparkSession, root: str, new_rows: DataFrame, run_id: int, batch_id: int, gap_ms: int = DEFAULT_GAP_MS
) -> None:
    """Merge the sessions of one micro-batch of a run into the newest version.

    The commit marker carries the batch id, so a replayed batch that is in the
    table already changes nothing. Batch ids count up within one stream
    checkpoint; a stream that starts over needs a new ``run_id``.
    """
    if _manifest(spark, root, before_run=run_id) is None:
        raise ValueError(f"no table version older than run {run_id} under {root}")
    if f"{run_id}-{batch_id}" in workspace.list_names(spark, f"{root}/_commits"):
        return
    base = _manifest(spark, root)
    attempt = uuid.uuid4().hex
    staged = f"{root}/runs/{attempt}/new"
    new_rows.write.mode("errorifexists").parquet(staged)
    fresh = spark.read.parquet(staged)
    cutoff = _first_day(fresh, gap_ms)
    if cutoff is None:
        return
    recent = _read(spark, root, base, keep=lambda d: d >= cutoff)
    days = {d: p for d, p in base.items() if d < cutoff}
    days.update(_write_days(spark, root, attempt, fold_sessions(recent, fresh, run_id, gap_ms)))
    _publish(spark, root, run_id, batch_id, days)
