"""Match each request with the latest session that ended before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .sessions import time_bucket

#: Width of the time slices by which requests and sessions are joined.
SLICE_MS = 3_600_000


def latest_session_before(requests: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add ``session_start, session_end`` to requests: those of the client's last session that ended before ``at``.

    ``requests`` have ``client_ip, at, ts_ms``. Both new columns are null if there is no
    such session. Of sessions with the same end, the one that started later counts.

    A session is the latest from its end until the next one ends. Clients have few
    sessions, so these spans are first met with the slices in which a client is active.
    Requests are then joined by client and slice: each meets a few spans, of which one
    fits, and a busy client's requests are spread over as many tasks as it has slices.
    """
    by_end = Window.partitionBy("client_ip").orderBy("session_end", "session_start")
    spans = sessions.select("client_ip", "session_start", "session_end", F.lead("session_end").over(by_end).alias("until"))
    sliced = requests.withColumn("slice", time_bucket("ts_ms", SLICE_MS))
    active = sliced.groupBy("client_ip", "slice").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    open_end = F.col("until").isNull()
    met = active.join(spans, "client_ip").where((F.col("session_end") < F.col("last")) & (open_end | (F.col("until") >= F.col("first"))))
    met = met.select(F.col("client_ip").alias("_client"), F.col("slice").alias("_slice"), "session_start", "session_end", "until")
    same = (F.col("client_ip") == F.col("_client")) & (F.col("slice") == F.col("_slice"))
    fits = (F.col("session_end") < F.col("at")) & (open_end | (F.col("until") >= F.col("at")))
    return sliced.join(met, same & fits, "left").select(*requests.columns, "session_start", "session_end")
