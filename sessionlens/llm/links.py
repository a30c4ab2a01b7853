"""Turn links between things into groups: within one task with numpy, and across the cluster."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.scratch import stored


def runs(*keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys ends, for each row of sorted ``keys``."""
    change = np.zeros(len(keys[0]), bool)
    for key in keys:
        change[1:] |= key[1:] != key[:-1]
    ends = np.append(np.flatnonzero(change), len(change))
    return ends[np.cumsum(change)]


def pairs_within(ends: np.ndarray, most: int = 1 << 16) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows of the same run, about ``most`` at a time. ``ends`` is from :func:`runs`."""
    later = ends - np.arange(len(ends)) - 1
    total = np.concatenate([[0], np.cumsum(later)])
    low = 0
    while low < len(ends):
        high = max(low + 1, int(np.searchsorted(total, total[low] + most, "right")) - 1)
        count = later[low:high]
        left = np.repeat(np.arange(low, high), count)
        yield left, left + 1 + np.arange(len(left)) - np.repeat(total[low:high] - total[low], count)
        low = high


def local_groups(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``size`` rows the first row that it is connected with by the given links."""
    first = np.arange(size)
    while True:
        low = np.minimum(first[left], first[right])
        new = first.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        np.minimum.at(new, first[left], low)
        np.minimum.at(new, first[right], low)
        new = new[new]
        if (new == first).all():
            return first
        first = new


def connected(links: DataFrame) -> DataFrame:
    """``node, root``: the smallest node that each linked node can reach by ``links`` (``a, b``).

    A root isn't listed itself. Each round hangs every node's larger neighbours, then
    its smaller ones, on the smallest; rounds end when all nodes hang on their root.
    Neighbours are never collected: a round takes minima and joins them back, so a
    node may have any number of them. Minima are written out before they are joined;
    only then can Spark broadcast them or split the links of a node with very many.
    """

    def state(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())

    tree = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(),
        "links",
    )
    before = state(tree)
    while before[0]:
        both = tree.unionByName(tree.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = stored(both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("low")), "lowest")
        larger = both.join(lowest, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        larger = stored(larger.distinct(), "links")
        lowest = stored(larger.groupBy("node").agg(F.min("root").alias("low")), "lowest")
        smaller = larger.join(lowest, "node").where("root > low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        tree = stored(smaller.unionByName(lowest.withColumnRenamed("low", "root")).distinct(), "links")
        after = state(tree)
        if after == before:
            break
        before = after
    return tree
