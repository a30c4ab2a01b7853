"""Incremental, restartable ingest of delivered log files into sessions.

Work is tracked per log file and grouped into batches by the hour of each
file's first delivery. One run processes every pending file in a single
pass over the lines: per-``(batch, client, bucket)`` session summaries (the
same mergeable partial the streaming jobs use) and the list of files are
written to a fresh attempt folder, partitioned by batch. Only then is one
commit marker created per batch, in delivery order; creating a marker is
the atomic step. After a stop, batches without a marker are processed
again and committed ones are skipped, so no line counts twice, even for a
file delivered twice or seen by two runs. Lines of files missing from the
manifest are never processed. File lists stay in Spark tables; only batch
keys reach the driver.

Layout under ``state_dir``::

    attempts/<uuid>/files/batch=<hour>/     the files of each batch
    attempts/<uuid>/summary/batch=<hour>/   their session summaries
    commits/<seq>                           JSON {"attempt": ..., "batch": ...}
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from . import workspace
from .operators.sessions import DEFAULT_GAP_MS
from .streaming.jobs import BUCKET_SCHEMA, merge_bucket_partials, session_partial, sessions_from_buckets

# Files whose first delivery falls in the same hour form one batch.
BATCH_SECONDS = 3600


def first_deliveries(manifest: DataFrame) -> DataFrame:
    """``log_file, delivered_at, delivery_id``: each listed file's first delivery."""
    w = Window.partitionBy("log_file").orderBy("delivered_at", "delivery_id")
    first = manifest.select("log_file", "delivered_at", "delivery_id").withColumn("_r", F.row_number().over(w))
    return first.where(F.col("_r") == 1).drop("_r")


class DeliveryIngest:
    """Restartable processing of delivered files into session summaries."""

    def __init__(self, spark: SparkSession, state_dir: str, gap_ms: int = DEFAULT_GAP_MS):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.gap_ms = gap_ms

    def _commits(self) -> list[dict]:
        names = workspace.list_names(self.spark, f"{self.state_dir}/commits")
        return [json.loads(workspace.read_marker(self.spark, f"{self.state_dir}/commits/{n}")) for n in names]

    def _paths(self, kind: str) -> list[str]:
        return [f"{self.state_dir}/attempts/{c['attempt']}/{kind}/batch={c['batch']}" for c in self._commits()]

    def committed_files(self) -> DataFrame:
        paths = self._paths("files")
        if not paths:
            return self.spark.createDataFrame([], "log_file string")
        return self.spark.read.parquet(*paths).select("log_file")

    def pending(self, manifest: DataFrame, until: dt.datetime | None = None) -> DataFrame:
        """First deliveries of files not yet committed (delivered at or before ``until``, UTC if naive)."""
        firsts = first_deliveries(manifest)
        if until is not None:
            if until.tzinfo is None:
                until = until.replace(tzinfo=dt.timezone.utc)
            firsts = firsts.where(F.col("delivered_at") <= F.lit(until))
        batch = F.floor(F.unix_seconds(F.col("delivered_at")) / F.lit(BATCH_SECONDS)).cast("bigint")
        return firsts.join(self.committed_files(), "log_file", "left_anti").withColumn("batch", batch)

    def write_batches(
        self, lines: DataFrame, manifest: DataFrame, until: dt.datetime | None = None
    ) -> tuple[str, list[int]]:
        """Summarise every pending file in one pass; returns the attempt and its batches in order."""
        attempt = uuid.uuid4().hex
        root = f"{self.state_dir}/attempts/{attempt}"
        files = self.pending(manifest, until).select("log_file", "batch")
        files.write.mode("errorifexists").partitionBy("batch").parquet(f"{root}/files")
        batches = sorted(
            int(n.split("=", 1)[1]) for n in workspace.list_names(self.spark, f"{root}/files") if n.startswith("batch=")
        )
        if not batches:
            return attempt, []
        chosen = self.spark.read.parquet(f"{root}/files")
        labelled = lines.join(chosen, "log_file", "inner")
        summary = session_partial(labelled, 0, self.gap_ms, extra_keys=("batch",))
        summary.write.mode("errorifexists").partitionBy("batch").parquet(f"{root}/summary")
        return attempt, batches

    def commit_batches(self, attempt: str, batches: list[int]) -> None:
        """Record each batch as done, in order (one atomic marker each)."""
        for b in batches:
            seq = len(workspace.list_names(self.spark, f"{self.state_dir}/commits"))
            body = json.dumps({"attempt": attempt, "batch": b})
            workspace.write_marker(self.spark, f"{self.state_dir}/commits/{seq:09d}", body)

    def run(self, lines: DataFrame, manifest: DataFrame, until: dt.datetime | None = None) -> int:
        """Process every pending file; returns the number of batches committed."""
        attempt, batches = self.write_batches(lines, manifest, until)
        self.commit_batches(attempt, batches)
        return len(batches)

    def sessions(self) -> DataFrame:
        """Sessions over all committed batches: start and end text, duration, hit count."""
        paths = [
            p for p in self._paths("summary") if workspace.exists(self.spark, p)
        ]
        if paths:
            parts = self.spark.read.schema(BUCKET_SCHEMA).parquet(*paths)
        else:
            parts = self.spark.createDataFrame([], BUCKET_SCHEMA)
        return sessions_from_buckets(merge_bucket_partials(parts)).select(
            "client_ip", "session_id", "session_start", "session_end", "duration_ms", "hit_count"
        )
