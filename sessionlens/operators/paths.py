"""Paths that many sessions follow: the pages they visit in order, whatever lies between.

A path is common if enough sessions hold it as a subsequence. Spark's PrefixSpan finds
such paths, but wants each session in one row. A shared address can make a session of
any length, so long sessions are shortened first, in slices of time and without losing
any path that could be common: :func:`shortened` drops visits that no such path needs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import stored
from .sessions import DEFAULT_GAP_MS, number_buckets, with_bucket

#: Width of the time slices in which a client's hits are put in order.
SLICE_MS = 60_000


def shortened(visits: Sequence[str], longest: int) -> list[str]:
    """Leave out visits that no subsequence of at most ``longest`` visits needs.

    ``head`` is the length of the shortest subsequence that can't end before a visit, and
    ``tail`` that of the shortest that can't start after it. A subsequence that has to use
    the visit holds one of each, which share it. If that makes more than ``longest`` visits,
    the visit can go. The rest has the same subsequences up to that length, also where it
    is only a part of a longer session (it stays congruent in the sense of Simon).
    """

    def lengths(pages, spared):
        least: dict[str, int] = {}  # per page, the lowest length since its last visit
        for place, page in enumerate(pages):
            length = least.get(page, 0) + 1
            if spared(place, length):
                continue
            yield page, length
            for other, known in least.items():
                if known > length:
                    least[other] = length
            least[page] = length

    heads = [length for _, length in lengths(visits, lambda place, length: False)][::-1]
    return [page for page, _ in lengths(visits[::-1], lambda place, tail: heads[place] + tail > longest + 1)][::-1]


def _shorten(visits: Column, longest: int) -> Column:
    @F.arrow_udf("array<string>")
    def rest(lists: pa.Array) -> pa.Array:
        return pa.array([shortened(one, longest) for one in lists.to_pylist()], pa.list_(pa.string()))

    return F.when(F.size(visits) <= longest, visits).otherwise(rest(F.when(F.size(visits) > longest, visits).otherwise(F.array())))


def session_pages(hits: DataFrame, page: str, gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """Per client and time slice: ``session_id`` and ``pages``, the pages visited in order.

    Hits are ordered by ``(ts, url, log_file, line_no)``. Visits to the same page in
    direct succession count once, also across slices of one session.
    """
    in_order = Window.partitionBy("client_ip", "bucket").orderBy("ts", "url", "log_file", "line_no")
    visits = with_bucket(hits, SLICE_MS).select(
        "client_ip", "bucket", "ts_ms", F.col(page).alias("page"),
        F.row_number().over(in_order).alias("n"), F.lag(page).over(in_order).alias("before"),
    )
    new = F.when(F.col("before").isNull() | (F.col("before") != F.col("page")), F.struct("n", "page"))
    slices = visits.groupBy("client_ip", "bucket").agg(
        F.min("ts_ms").alias("first_ms"), F.max("ts_ms").alias("last_ms"), F.array_sort(F.collect_list(new))["page"].alias("pages")
    )
    following = Window.partitionBy("client_ip", "session_id").orderBy("bucket")
    numbered = number_buckets(slices, ("client_ip",), gap_ms).withColumn("last", F.lag(F.element_at("pages", -1)).over(following))
    again = F.coalesce(F.col("last") == F.col("pages")[0], F.lit(False))
    pages = F.when(again, F.slice("pages", 2, F.size("pages"))).otherwise(F.col("pages"))
    return numbered.select("client_ip", "session_id", "bucket", pages.alias("pages"))


def common_paths(slices: DataFrame, percent: int) -> DataFrame:
    """``pages, sessions`` of each path of two or more pages that ``percent`` of all sessions hold.

    ``slices`` is from :func:`session_pages`.
    """
    spark = slices.sparkSession
    slices = stored(slices, "page-slices")
    sizes = slices.groupBy("client_ip", "session_id").agg(F.sum(F.size("pages")).alias("visits"))
    # Half the share leaves room for the error of the quantile, so no common path can be longer.
    share = percent / 100
    total, longest = sizes.agg(F.count("*"), F.percentile_approx("visits", 1 - share / 2, math.ceil(10 / share))).first()
    if not total:
        return spark.createDataFrame([], "pages array<string>, sessions bigint")
    parts = F.array_sort(F.collect_list(F.struct("bucket", _shorten(F.col("pages"), longest).alias("pages"))))
    whole = slices.groupBy("client_ip", "session_id").agg(F.flatten(parts["pages"]).alias("pages"))
    sessions = stored(whole.select(F.transform(_shorten(F.col("pages"), longest), lambda page: F.array(page)).alias("sequence")), "session-paths")
    # PrefixSpan rounds up the share times the number of sessions; half a session less keeps that exact.
    least = -(-total * percent // 100)
    found = PrefixSpan(minSupport=(least - 0.5) / total, maxPatternLength=longest).findFrequentSequentialPatterns(sessions)
    return found.where(F.size("sequence") > 1).select(F.flatten("sequence").alias("pages"), F.col("freq").alias("sessions"))
