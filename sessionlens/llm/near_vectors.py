"""Find near-duplicate embeddings by hashing them to points of the E8 lattice.

In each of several tables, random projections take a vector to eight dimensions,
where the nearest points of the E8 lattice, the densest packing there, name its cell.
Vectors also probe the neighbouring cells that they are closest to. Only vectors
that meet in a cell are compared, by their exact cosine. A link is counted in the
first cell in which its two vectors meet, so links need not be listed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.links import connected, local_groups, pairs_within, runs
from sessionlens.llm.scratch import stored
from sessionlens.llm.textbytes import mixed


def _shortest() -> np.ndarray:
    """The 240 shortest vectors of E8: two entries of 1 or -1, or eight halves with an even number of minus signs."""
    found = []
    for i in range(8):
        for j in range(i):
            for a in (1, -1):
                for b in (1, -1):
                    vector = np.zeros(8)
                    vector[i], vector[j] = a, b
                    found.append(vector)
    signs = 1 - 2 * ((np.arange(256)[:, None] >> np.arange(8)) & 1)
    return np.concatenate([found, signs[signs.prod(axis=1) == 1] / 2])


SHORTEST = _shortest()


def nearest_lattice_point(points: np.ndarray) -> np.ndarray:
    """The nearest E8 point: the nearer of the nearest whole and half-whole point with an even sum."""

    def even(points: np.ndarray) -> np.ndarray:
        whole = np.rint(points)
        gap = points - whole
        worst = np.abs(gap).argmax(axis=1)
        odd = np.flatnonzero(whole.sum(axis=1) % 2)
        whole[odd, worst[odd]] += np.where(gap[odd, worst[odd]] < 0, -1, 1)
        return whole

    one, other = even(points), even(points - 0.5) + 0.5
    closer = ((points - one) ** 2).sum(axis=1) <= ((points - other) ** 2).sum(axis=1)
    return np.where(closer[:, None], one, other)


def lattice_cells(vectors: np.ndarray, labels: np.ndarray, tables: int, points: int, probes: int, width: float) -> np.ndarray:
    """Hashes of each vector's own cell and of the ``probes`` neighbouring cells it is closest to, in each table.

    A cell is a combination of ``points`` lattice points, and a neighbour differs in
    one of them. ``vectors`` have length 1. The result has the shape (vector, table, 1 + probes).
    """
    size = vectors.shape[1]
    cells = np.zeros((len(vectors), tables, 1 + probes), np.uint64)
    for table in range(tables):
        rng = np.random.default_rng([table, size])
        own, gains = [], []
        for _ in range(points):
            turn = np.linalg.qr(rng.normal(size=(max(size, 8), 8)))[0][:size]
            place = vectors @ turn * np.sqrt(max(size, 8) / 8) / width + rng.uniform(0, 2, 8)
            own.append(nearest_lattice_point(place))
            gains.append((place - own[-1]) @ SHORTEST.T)
        closest = np.argpartition(-np.concatenate(gains, axis=1), probes, axis=1)[:, :probes]
        point, step = np.divmod(closest, len(SHORTEST))
        home = np.stack(own, axis=1)
        row = np.arange(len(vectors))[:, None]
        codes = _point_codes(home, np.arange(points))
        cell = codes.sum(axis=1)[:, None]
        near = cell - codes[row, point] + _point_codes(home[row, point] + SHORTEST[step], point)
        group = mixed(labels.astype(np.uint64) + np.uint64(table << 40 | size << 48))[:, None]
        cells[:, table] = mixed(group + np.concatenate([cell, near], axis=1))
    return cells


def _point_codes(points: np.ndarray, position: np.ndarray) -> np.ndarray:
    """Hashes of lattice points (last axis) that also depend on the point's ``position`` in its cell."""
    code = np.broadcast_to(position.astype(np.uint64), points.shape[:-1])
    for entry in np.moveaxis((2 * points).astype(np.int64), -1, 0):
        code = mixed(code * np.uint64(3) + entry.astype(np.uint64))
    return code


def points_per_cell(vectors: int) -> int:
    """How many lattice points make a cell: two up to a million vectors, one more for each factor of a thousand.

    Each further point parts unlike vectors several hundred times as finely, so the
    vectors that one is compared with don't grow along with the table.
    """
    return max(2, math.ceil(round(math.log(max(vectors, 1), 1000), 9)))


def _matrix(column: pa.ChunkedArray | pa.Array, kind: type) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def link_vectors(
    rows: DataFrame,
    least_cosine: float = 0.98,
    probes: int = 4,
    width: float = 0.6,
    block: int = 1024,
    id_col: str = "vec_id",
) -> DataFrame:
    """One row per vector: ``id, n_links, component_id, kept``.

    Vectors of the same ``label`` whose cosine is at least ``least_cosine`` are
    linked; ``n_links`` counts the other vectors that one is linked with,
    ``component_id`` is the smallest id reachable by links, and the vector with
    that id is ``kept``. A vector links with nothing if its id, label or
    ``embedding`` is null or the embedding is all zeros or holds a null, an
    infinity or no number; vectors of different lengths never link. Equal
    vectors are compared once for all; each repeated row counts. Cells with more than
    ``block`` vectors are compared block by block.

    Cells get finer as the table grows (:func:`points_per_cell`), and there are as many
    tables as the square of their points. So a pair just at a cosine of 0.98 is found
    with a probability of 0.99 or more at any size; for a lower ``least_cosine``, raise
    ``width``.
    """
    numbers = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = F.col(id_col).isNotNull() & F.col("label").isNotNull() & numbers & F.exists("embedding", lambda x: x != 0)
    vectors = rows.select(
        F.col(id_col).alias("_id"),
        F.when(F.coalesce(usable, F.lit(False)), F.col("label").cast("long")).alias("_label"),
        F.xxhash64(F.lit(1), "embedding").alias("_k1"),
        F.xxhash64(F.lit(2), "embedding").alias("_k2"),
        F.col("embedding").cast("array<double>").alias("_vector"),
    )
    distinct = stored(
        vectors.where("_label IS NOT NULL")
        .groupBy("_label", "_k1", "_k2")
        .agg(F.min("_id").alias("_node"), F.count("*").alias("_copies"), F.first("_vector").alias("_vector")),
        "vectors",
    )
    points = points_per_cell(distinct.count())
    tables = points**2

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("_vector").value_lengths().to_numpy()
            for size in np.unique(length):
                part = batch.filter(pa.array(length == size))
                labels = part.column("_label").to_numpy()
                cells = lattice_cells(_unit(_matrix(part.column("_vector"), float)), labels, tables, points, probes, width)
                lists = pa.FixedSizeListArray.from_arrays(cells.astype(np.int64).ravel(), tables * (1 + probes))
                yield pa.RecordBatch.from_arrays([part.column("_node"), lists.cast(pa.list_(pa.int64()))], ["_node", "_cells"])

    kind = distinct.schema["_node"].dataType.simpleString()
    located = stored(
        distinct.select("_node", "_label", "_vector").mapInArrow(locate, f"_node {kind}, _cells array<bigint>"), "cells"
    )
    visits = located.select("_node", F.posexplode("_cells").alias("_at", "_cell")).withColumn(
        "_own", F.col("_at") % (1 + probes) == 0
    )
    shared = stored(
        visits.groupBy("_cell")
        .agg(F.count("*").alias("_size"), F.max("_own").alias("_lived_in"))
        .where("_size > 1 AND _lived_in")
        .select(F.col("_cell"), F.ceil(F.col("_size") / block).cast("int").alias("_blocks")),
        "shared-cells",
    )
    # In a cell of several blocks, each block meets itself and every other one.
    mine = F.pmod(F.xxhash64("_node"), F.col("_blocks")).cast("int")
    meetings = stored(
        visits.join(shared, "_cell")
        .withColumn("_mine", mine)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .select("_node", "_own", "_cell", "_mine", F.least("_mine", "_other").alias("_i"), F.greatest("_mine", "_other").alias("_j")),
        "meetings",
    )
    bins = max(1, meetings.count() // 10_000)
    placed = meetings.withColumn("_bin", F.pmod(F.xxhash64("_cell", "_i", "_j"), F.lit(bins)))
    met = placed.join(distinct.select("_node", "_copies", "_vector"), "_node").join(located, "_node")

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([(name, "ascending") for name in ("_cell", "_i", "_j", "_node")])
        column = {name: table.column(name).to_numpy() for name in ("_node", "_own", "_cell", "_mine", "_i", "_j", "_copies")}
        own, mine, across = column["_own"].astype(bool), column["_mine"], column["_i"] != column["_j"]
        sizes = table.column("_vector").combine_chunks().value_lengths().to_numpy()
        vectors = np.zeros((len(sizes), sizes.max()))
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            vectors[at, :size] = _unit(_matrix(table.column("_vector").take(pa.array(at)), float))
        cells = _matrix(table.column("_cells"), np.int64)
        found = []
        for a, b in pairs_within(runs(column["_cell"], column["_i"], column["_j"])):
            able = (own[a] | own[b]) & (~across[a] | (mine[a] != mine[b]))
            a, b = a[able], b[able]
            linked = np.einsum("ij,ij->i", vectors[a], vectors[b]) >= least_cosine
            found.append((a[linked], b[linked]))
        a, b = (np.concatenate(side) for side in zip(*found))
        first = np.concatenate(
            [_first_meeting(cells[a[n : n + 50_000]], cells[b[n : n + 50_000]], 1 + probes) for n in range(0, len(a), 50_000)]
            or [np.zeros(0, np.int64)]
        )
        counts = first == column["_cell"][a]
        links = np.bincount(a[counts], column["_copies"][b[counts]], len(own)) + np.bincount(
            b[counts], column["_copies"][a[counts]], len(own)
        )
        linked = np.unique(np.concatenate([a, b]))
        root = local_groups(len(own), a, b)[linked]
        return pa.table({
            "_node": table.column("_node").take(pa.array(linked)),
            "_root": table.column("_node").take(pa.array(root)),
            "_links": links[linked].astype(np.int64),
        })

    found = stored(met.groupBy("_bin").applyInArrow(compare, f"_node {kind}, _root {kind}, _links bigint"), "vector-links")
    roots = connected(found.select(F.col("_node").alias("a"), F.col("_root").alias("b")))
    groups = (
        distinct.select("_label", "_k1", "_k2", "_node", "_copies")
        .join(found.groupBy("_node").agg(F.sum("_links").alias("_links")), "_node", "left")
        .join(roots.withColumnRenamed("node", "_node"), "_node", "left")
        .select(
            "_label", "_k1", "_k2",
            (F.col("_copies") - 1 + F.coalesce("_links", F.lit(0))).alias("_links"),
            F.coalesce("root", "_node").alias("_root"),
        )
    )
    component = F.coalesce("_root", "_id")
    return vectors.drop("_vector").join(stored(groups, "vector-groups"), ["_label", "_k1", "_k2"], "left").select(
        F.col("_id").alias(id_col),
        F.coalesce("_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.col("_id").eqNullSafe(component).alias("kept"),
    )


def _first_meeting(a: np.ndarray, b: np.ndarray, per_table: int) -> np.ndarray:
    """The first cell, by table, in which one vector of a pair lives and the other lives or probes."""
    first = np.zeros(len(a), np.int64)
    open_ = np.ones(len(a), bool)
    for own in range(0, a.shape[1], per_table):
        for home, visitor in ((a, b), (b, a)):
            meets = open_ & (home[:, own, None] == visitor[:, own : own + per_table]).any(axis=1)
            first[meets] = home[meets, own]
            open_ &= ~meets
    return first
