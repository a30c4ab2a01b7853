"""Bounded-memory frequent-item summaries (Misra-Gries), built per partition and merged by Spark.

Each task keeps at most ``capacity`` counters for the values it reads:
counts of a new Arrow batch are added to the counters, and whenever more
than ``capacity`` remain, the ``(capacity + 1)``-th largest count is
subtracted from all of them and the largest ``capacity`` stay, also at zero, so
that a flat distribution still has candidates. Each task
then emits at most ``capacity`` rows, which Spark shuffles and sums per
value. The merged estimate of a value never exceeds its true count and
falls short of it by at most ``N / (capacity + 1)`` for ``N`` input rows
(mergeable summaries: Agarwal, Cormode, Huang, Phillips, Wei, Yi, 2012), so
the shuffle is bounded by tasks times capacity however many distinct
values there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _prune(counts: pd.Series, capacity: int) -> pd.Series:
    if len(counts) <= capacity:
        return counts
    ordered = counts.sort_values(ascending=False, kind="stable")
    cut = ordered.iloc[capacity]
    return ordered.iloc[:capacity] - cut


def frequent_items(df: DataFrame, column: str, capacity: int) -> DataFrame:
    """``value, estimate``: a Misra-Gries summary of ``column`` (NULLs ignored), merged over all tasks."""

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        for batch in batches:
            values = batch[column].dropna()
            if values.empty:
                continue
            counts = counts.add(values.value_counts(), fill_value=0).astype("int64")
            counts = _prune(counts, capacity)
        yield pd.DataFrame({"value": counts.index.astype(str), "estimate": counts.values.astype("int64")})

    partial = df.select(F.col(column).cast("string").alias(column)).mapInPandas(
        summarise, "value string, estimate long"
    )
    return partial.groupBy("value").agg(F.sum("estimate").cast("bigint").alias("estimate"))
