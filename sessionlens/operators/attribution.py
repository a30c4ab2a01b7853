"""What each page type contributes to a goal, by the steps that visitors take.

Visitors are modelled as a Markov chain: from each page they take every next step with
the share it has among all steps from there. A page's effect is how much less likely the
goal gets if every visit to the page ends the session instead.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .paths import SLICE_MS
from .sessions import DEFAULT_GAP_MS, number_buckets, with_bucket

#: How a session's steps end.
SUCCESS, FAILURE = "success", "failure"


def goal_steps(hits: DataFrame, page: str, goal: str, gap_ms: int = DEFAULT_GAP_MS) -> tuple[DataFrame, DataFrame]:
    """Steps of all sessions up to their first hit with ``goal``, and how many sessions visit each page before it.

    Steps are ``source, target, end, steps``. The first step of a session has a null
    source; the last has a null target and an ``end``, :data:`SUCCESS` or :data:`FAILURE`.
    Hits are ordered by ``(ts, url, log_file, line_no)`` within slices of time, so a busy
    client's hits are never put together: slices are linked by their first and last hits only.
    """
    in_order = Window.partitionBy("client_ip", "bucket").orderBy("ts", "url", "log_file", "line_no")
    step = F.struct(F.when(~F.col("goal"), F.col("page")).alias("page"), F.lit(SUCCESS).alias("end"))
    hit = with_bucket(hits, SLICE_MS).select(
        "client_ip", "bucket", "ts_ms", "ts", "url", "log_file", "line_no", F.col(page).alias("page"), F.col(goal).alias("goal")
    )
    hit = hit.select(
        "client_ip", "bucket", "ts_ms", "page", "goal",
        F.row_number().over(in_order).alias("n"),
        F.lead(step).over(in_order).alias("next"),
        F.coalesce(F.max("goal").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(False)).alias("over"),
    )
    slices = hit.groupBy("client_ip", "bucket").agg(
        F.min("ts_ms").alias("first_ms"),
        F.max("ts_ms").alias("last_ms"),
        F.min(F.struct("n", step.alias("step")))["step"].alias("first"),
        F.max(F.struct("n", "page"))["page"].alias("last"),
        F.max("goal").alias("reached"),
    )
    numbered = number_buckets(slices, ("client_ip",), gap_ms)
    own = Window.partitionBy("client_ip", "session_id").orderBy("bucket")
    linked = numbered.select(
        "client_ip", "bucket", "session_id", "first", "last", "reached",
        F.lag("last").over(own).alias("before"),
        F.lead("bucket").over(own).isNull().alias("ends"),
        F.coalesce(F.max("reached").over(own.rowsBetween(Window.unboundedPreceding, -1)), F.lit(False)).alias("over"),
    ).where("NOT over")

    # Steps within a slice are counted before they are joined to their session.
    inner = hit.where("NOT over AND NOT goal").groupBy("client_ip", "bucket", "page", "next").agg(F.count("*").alias("steps"))
    inner = inner.join(linked.select("client_ip", "bucket", "session_id"), ["client_ip", "bucket"])
    failure = F.struct(F.lit(None).cast("string").alias("page"), F.lit(FAILURE).alias("end"))
    steps = (
        inner.where("next IS NOT NULL").select(F.col("page").alias("source"), "next", "steps")
        .unionByName(linked.select(F.col("before").alias("source"), F.col("first").alias("next"), F.lit(1).cast("bigint").alias("steps")))
        .unionByName(linked.where("ends AND NOT reached").select(F.col("last").alias("source"), failure.alias("next"), F.lit(1).cast("bigint").alias("steps")))
    )
    end = F.when(F.col("next.page").isNull(), F.col("next.end"))
    counted = steps.groupBy("source", F.col("next.page").alias("target"), end.alias("end")).agg(F.sum("steps").alias("steps"))
    visits = inner.select("client_ip", "session_id", "page").distinct().groupBy("page").agg(F.count("*").alias("sessions"))
    return counted, visits


def removal_effects(steps: list[tuple[str | None, str | None, str | None, int]]) -> tuple[float, dict[str, float]]:
    """The chance of success from the start, and by how much of it each page's removal lowers it.

    ``steps`` are ``(source, target, end, count)``; a null source is the start. With the
    expected visits ``N`` between pages, a page is ever reached with the chance
    ``N[start, page] / N[page, page]``, and what is lost is that times the chance of
    success from there. So one matrix solution serves all pages.
    """
    out: dict[str | None, int] = defaultdict(int)
    for source, *_, count in steps:
        out[source] += count
    place = {page: n for n, page in enumerate(sorted(page for page in out if page is not None), start=1)}
    place[None] = 0
    moves, success = np.zeros((len(place), len(place))), np.zeros(len(place))
    for source, target, end, count in steps:
        if end is None:
            moves[place[source], place[target]] += count / out[source]
        elif end == SUCCESS:
            success[place[source]] += count / out[source]
    visits = np.linalg.inv(np.eye(len(place)) - moves)
    chances = visits @ success
    lost = visits[0] / np.diag(visits) * chances
    return float(chances[0]), {page: float(lost[n] / chances[0]) for page, n in place.items() if page is not None and chances[0] > 0}
