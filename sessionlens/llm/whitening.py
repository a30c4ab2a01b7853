"""Whiten embeddings: uncorrelated components of unit variance, fitted over all vectors.

Entries are put on a grid of whole numbers, so that equal vectors can be grouped and
sums are exact. Each distinct vector is then worked on once, with its number of copies
as its weight: the covariance adds up weighted products of centred blocks, one small
matrix per partition, and the components are its eigenvectors. Every row gets the result
of its vector by a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.scratch import stored

#: Grid steps per unit, and the number that keeps usual entries positive.
STEPS, SHIFT = 1024, 100_000
#: Entries beyond this many units are as good as infinite; sums over a table stay exact below it.
LARGEST = float(1 << 20)
#: Vectors with at least this share of all rows are joined by broadcast: there are at most a thousand.
COMMON_SHARE = 1000


@dataclass(frozen=True)
class Whitening:
    """Sums of the grid vectors, and one column of ``axes`` per component, scaled to give unit variance."""

    rows: int
    sums: np.ndarray
    axes: np.ndarray
    explained: np.ndarray

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.rows) @ self.axes

    def deviations(self, x: np.ndarray) -> list[int]:
        """The squared distance of ``rows * x`` from the sums, exactly."""
        apart = self.rows * x.astype(np.int64) - self.sums
        if (apart.astype(float) ** 2).sum(axis=1).max(initial=0) > 2.0**62:
            apart = apart.astype(object)
        return (apart**2).sum(axis=1).tolist()


def on_grid(embedding: Column) -> Column:
    """``array<int>``: the entries as whole numbers; null if the vector or an entry is null or not finite."""
    entries = embedding.cast("array<double>")
    usable = F.forall(entries, lambda c: F.coalesce(F.abs(c) <= LARGEST, F.lit(False)))
    return F.when(usable & (F.size(entries) > 0), F.transform(entries, lambda c: (F.floor(c * STEPS) + SHIFT).cast("int")))


def _matrix(column: pa.Array) -> np.ndarray:
    """A list column without nulls, all of one length, as one row per list."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(table: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over all batches: one array per partition, added up in a tree on the executors."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                total = part(batch) if total is None else total + part(batch)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary()), pa.array([total.dtype.str])], ["sum", "kind"])

    sums = table.mapInArrow(add, "sum binary, kind string").rdd.map(lambda row: np.frombuffer(row["sum"], row["kind"]))
    return sums.treeReduce(np.add, depth=3)


def _sums(table: DataFrame, column: str) -> tuple[np.ndarray, int]:
    """The weighted sum of a list column, and the sum of the weights."""

    def part(batch: pa.RecordBatch) -> np.ndarray:
        weights = batch.column("weight").to_numpy()
        return np.append(weights @ _matrix(batch.column(column)), weights.sum())

    sums = _summed(table.select(column, "weight"), part)
    return sums[:-1], int(sums[-1])


def _covariance(table: DataFrame, column: str, sums: np.ndarray, rows: int) -> np.ndarray:
    """The weighted covariance of a list column, centred before it is multiplied."""
    mean = sums / rows

    def part(batch: pa.RecordBatch) -> np.ndarray:
        centred = _matrix(batch.column(column)) - mean
        return (centred * batch.column("weight").to_numpy()[:, None]).T @ centred

    return _summed(table.select(column, "weight"), part).reshape(len(sums), -1) / rows


def fit(vectors: DataFrame, components: int) -> Whitening:
    """Fit on the vectors ``x``, each counted ``weight`` times.

    Components are ordered by falling variance. Those without any are left out, so
    there are fewer than asked for if the vectors fill fewer dimensions.
    """
    sums, rows = _sums(vectors, "x")
    variance, axes = np.linalg.eigh(_covariance(vectors, "x", sums, rows))
    total = variance.sum()
    order = [n for n in np.argsort(-variance, kind="stable")[:components] if variance[n] > 1e-12 * total]
    variance, axes = variance[order], axes[:, order]
    # Of both directions, take the one whose largest entry is positive.
    axes = axes * np.sign(np.take_along_axis(axes, np.abs(axes).argmax(axis=0)[None], axis=0))
    return Whitening(rows, sums, axes / np.sqrt(variance), variance / total)


def whiten(
    vectors: DataFrame, components: int = 8, count_copies: bool = True, id_col: str = "vec_id", column: str = "embedding"
) -> DataFrame:
    """One row per vector and component: ``id, component, n, deviation, whitened, explained, identity_error``.

    ``n`` is the number of vectors fitted on: all of them, or each distinct one once if
    ``count_copies`` is false. ``deviation`` is the exact squared distance of ``n * x`` from
    the sums. ``explained`` is the component's share of the variance. ``identity_error``
    tells how far the covariance of all results is from the identity at most.

    Vectors that are null or empty, hold a null or an entry that is not finite or beyond
    :data:`LARGEST`, or have another length than most, are left out. Rows with a repeated or
    null id stay, each with its own result, and other columns are ignored. Where the
    vectors fill fewer dimensions than ``components``, the missing ones have a null
    ``whitened`` and explain 0. An empty table gives an empty result.
    """
    # Two hashes with different seeds make a key of 128 bits, so no two vectors share one.
    keys = [F.xxhash64("x").alias("k1"), F.xxhash64(F.lit(1), "x").alias("k2")]
    rows = vectors.select(F.col(id_col).alias("id"), on_grid(F.col(column)).alias("x")).where("x IS NOT NULL").select("id", "x", *keys)
    distinct = stored(rows.groupBy("k1", "k2", "x").agg(F.count("*").alias("copies")), "distinct-vectors")
    lengths = distinct.groupBy(F.size("x").alias("length")).agg(F.sum("copies").alias("rows"))
    usual = lengths.orderBy(F.desc("rows"), F.desc("length")).first()
    kind = vectors.schema[id_col].dataType.simpleString()
    if usual is None:
        none = f"{id_col} {kind}, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
        return vectors.sparkSession.createDataFrame([], none)
    distinct = distinct.where(F.size("x") == usual["length"])
    distinct = distinct.withColumn("weight", F.col("copies") if count_copies else F.lit(1).cast("bigint"))
    model = fit(distinct, components)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"))
            results = model.apply(x)
            offsets = np.arange(len(x) + 1, dtype=np.int32) * results.shape[1]
            columns = [batch.column(name) for name in ("k1", "k2", "copies", "weight")]
            columns.append(pa.array(model.deviations(x), pa.decimal128(38, 0)))
            columns.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(results.ravel())))
            yield pa.RecordBatch.from_arrays(columns, ["k1", "k2", "copies", "weight", "deviation", "results"])

    schema = "k1 bigint, k2 bigint, copies bigint, weight bigint, deviation decimal(38,0), results array<double>"
    results = stored(distinct.mapInArrow(apply, schema), "whitened")
    error = 0.0
    if len(model.explained):
        identity = _covariance(results, "results", *_sums(results, "results"))
        error = float(np.abs(identity - np.eye(len(identity))).max())

    own = rows.select("id", "k1", "k2")
    common = F.col("copies") * COMMON_SHARE >= usual["rows"]
    often = F.broadcast(results.where(common))
    found = own.join(often, ["k1", "k2"]).unionByName(
        own.join(often.select("k1", "k2"), ["k1", "k2"], "left_anti").join(results.where(~common), ["k1", "k2"])
    )
    parts = [
        F.struct(
            F.lit(n + 1).alias("component"),
            F.get("results", F.lit(n)).alias("whitened"),
            F.lit(float(model.explained[n]) if n < len(model.explained) else 0.0).alias("explained"),
        )
        for n in range(min(components, usual["length"]))
    ]
    return found.select("id", "deviation", F.inline(F.array(*parts))).select(
        F.col("id").alias(id_col),
        "component",
        F.lit(model.rows).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        "explained",
        F.lit(error).alias("identity_error"),
    )
