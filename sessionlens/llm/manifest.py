"""A Merkle manifest of a table: one root digest for all rows, and a short proof for each.

Rows are hashed to leaves. Within each group (say, a language) leaves are put in order,
and every two consecutive digests are hashed to one until one is left; the groups'
digests are joined in the same way. The manifest stores what each digest was made of.
To prove a row, its request starts at the root and follows the digits of the row's rank
down to the leaf, taking along the digests beside its way. Whoever holds the row and
these can compute the root again, and any change to the row gives another one.

Trees are cut into segments of a few levels. A segment is built, and descended, by one
task, so no task grows with the table and few rounds are needed.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sessionlens.llm.scratch import stored

#: How many digests are hashed to one.
FAN_OUT = 2
#: The tree that joins all groups; groups are numbered from 0.
TOP = -1

_RECORD = "tree bigint, segment bigint, size bigint, digest string, children array<string>, top boolean"
_PATH = "array<struct<before:string,after:string>>"
_STEP = pa.struct([("before", pa.string()), ("after", pa.string())])


def digest(*values: Column) -> Column:
    """Lowercase hex SHA-256 of values: each as its number of UTF-8 bytes, a colon and its text, or ``-`` if null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _joined(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode("ascii")).hexdigest()


def _ranked(rows: DataFrame) -> DataFrame:
    """Add ``tree`` (the number of ``by``), ``rank`` in it by ``id``, and its ``size``.

    Rows are sorted across partitions by range; a row's rank is its place in its
    partition plus the rows before that. Only these counts are ranked in one task:
    one row per partition and group that meet.
    """
    order = [F.asc_nulls_first("by"), F.asc_nulls_first("id"), F.asc("leaf"), F.asc("row")]
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    placed = stored(placed.withColumn("part", F.shiftright("place", 33)), "ordered-leaves")
    runs = placed.groupBy("by", "part").agg(F.count("*").alias("rows"), F.min("place").alias("first"))
    own = Window.partitionBy("by")
    earlier = own.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        F.col("by").alias("_by"),
        F.col("part").alias("_part"),
        (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("rows").over(own).alias("size"),
        (F.dense_rank().over(Window.orderBy(F.asc_nulls_first("by"))) - 1).cast("bigint").alias("tree"),
    )
    met = placed["by"].eqNullSafe(F.col("_by")) & (placed["part"] == F.col("_part"))
    return placed.join(stored(runs, "leaf-runs"), met).select("tree", (F.col("place") + F.col("shift")).alias("rank"), "size", "leaf", "own")


def _segment(nodes: pa.Table, levels: int) -> pa.Table:
    """What every digest of one segment was made of. Its top is marked."""
    width = FAN_OUT**levels
    nodes = nodes.sort_by("rank")
    tree, segment, size = (nodes[name][0].as_py() for name in ("tree", "segment", "size"))
    level, records = nodes["digest"].to_pylist(), []
    height = 0
    while height < levels if size > width else len(level) > 1:
        runs = [level[n : n + FAN_OUT] for n in range(0, len(level), FAN_OUT)]
        level, height = list(map(_joined, runs)), height + 1
        records += zip(level, runs)
    records = records or [(level[0], [])]
    made, children = zip(*records)
    count = len(records)
    columns = [[tree] * count, [segment] * count, [-(-size // width)] * count, made, children, [False] * (count - 1) + [True]]
    names = ["tree", "segment", "size", "digest", "children", "top"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.string()), pa.bool_()]
    return pa.table([pa.array(column, kind) for column, kind in zip(columns, kinds)], names)


def _in_segments(nodes: DataFrame, levels: int) -> DataFrame:
    return nodes.withColumn("segment", F.expr(f"rank div {FAN_OUT**levels}"))


def _grow(nodes: DataFrame, levels: int) -> tuple[list[DataFrame], DataFrame]:
    """Build trees over ``tree, rank, size, digest``: tables of records from the leaves up, and the last tops."""
    layers, largest = [], nodes.agg(F.max("size")).first()[0]
    while not layers or largest > 1:
        grouped = _in_segments(nodes, levels).groupBy("tree", "segment")
        layers.append(stored(grouped.applyInArrow(lambda segment: _segment(segment, levels), _RECORD), "manifest"))
        nodes = layers[-1].where("top").select("tree", F.col("segment").alias("rank"), "size", "digest")
        largest = -(-largest // FAN_OUT**levels)
    return layers, nodes


@dataclass(frozen=True)
class Manifest:
    """The root digest, the ordered leaves, and the records of the groups' trees and of the tree above them."""

    root: str | None
    leaves: DataFrame
    groups: list[DataFrame]
    above: list[DataFrame]
    levels: int


def build(table: DataFrame, leaf: Column, by: str, id_col: str, levels: int = 12) -> Manifest:
    """Hash a table to one root. Groups are ordered by ``by`` and rows by ``id_col``, nulls first.

    Rows with equal ids are ordered by their leaf. All columns of ``table`` are kept
    with the leaves, in the struct ``own``; select those you need. An empty table has no root.
    A task works on segments of ``levels`` levels, which changes no digest.
    """
    row = F.monotonically_increasing_id().alias("row")
    rows = table.select(F.col(by).alias("by"), F.col(id_col).alias("id"), leaf.alias("leaf"), row, F.struct(*table.columns).alias("own"))
    leaves = stored(_ranked(stored(rows, "leaves")), "ranked-leaves")
    if leaves.isEmpty():
        return Manifest(None, leaves, [], [], levels)
    groups, roots = _grow(leaves.select("tree", "rank", "size", F.col("leaf").alias("digest")), levels)
    count = F.lit(roots.count()).cast("bigint")
    top = F.lit(TOP).cast("bigint").alias("tree")
    above, root = _grow(roots.select(top, F.col("tree").alias("rank"), count.alias("size"), "digest"), levels)
    return Manifest(root.first()["digest"], leaves, groups, above, levels)


def _descend(requests: pa.Table, records: pa.Table) -> pa.Table:
    """Lead the requests of one segment from its top down to their leaves.

    One row of ``records`` holds the path from the segment's top up to the root.
    """
    before, after, offsets, reached, group, above = [], [], [0], [], None, []
    children_of, top = {}, None
    for record in records.to_pylist():
        if record["digest"] is None:
            above, group = record["path"], record["subroot"]
        else:
            children_of[record["digest"]] = record["children"]
            top = record["digest"] if record["top"] else top
    height, node = 0, top
    while children_of.get(node):
        height, node = height + 1, children_of[node][0]
    above_before, above_after = [step["before"] for step in above], [step["after"] for step in above]
    for rank in requests["rank"].to_pylist():
        node, left, right = top, [], []
        for level in reversed(range(height)):
            digit = rank // FAN_OUT**level % FAN_OUT
            children = children_of[node]
            left.append("".join(children[:digit]))
            right.append("".join(children[digit + 1 :]))
            node = children[digit]
        before += left[::-1] + above_before
        after += right[::-1] + above_after
        offsets.append(len(before))
        reached.append(node)
    steps = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], fields=list(_STEP))
    paths = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), steps)
    found = {"digest": pa.array(reached, pa.string()), "subroot": pa.array([group] * len(reached), pa.string()), "path": paths}
    return reduce(lambda table, name: table.append_column(name, found[name]), found, requests.drop_columns("segment"))


def _follow(requests: DataFrame, records: DataFrame, paths: DataFrame, levels: int) -> DataFrame:
    """Requests (``tree, rank``) with the ``digest`` they reach in a layer, its ``subroot`` and ``path`` to the root."""
    schema = StructType([*requests.schema, *StructType.fromDDL(f"digest string, subroot string, path {_PATH}")])
    ways = paths.select("tree", F.col("rank").alias("segment"), "subroot", "path")
    known = records.select("tree", "segment", "digest", "children", "top").unionByName(ways, allowMissingColumns=True)
    asked = _in_segments(requests, levels).groupBy("tree", "segment")
    return asked.cogroup(known.groupBy("tree", "segment")).applyInArrow(_descend, schema)


def prove(manifest: Manifest, leaves: DataFrame | None = None) -> DataFrame:
    """Proofs of all leaves of a manifest, or of some: ``leaf, subroot, path, own``.

    ``path`` runs from the leaf to the root. Each step holds the digests before and
    after the own one in its run, as one text each; ``subroot`` is the group's digest.
    """
    leaves = manifest.leaves if leaves is None else leaves
    spark = leaves.sparkSession
    if manifest.root is None:
        return leaves.select("leaf", F.lit(None).cast("string").alias("subroot"), F.lit(None).cast(_PATH).alias("path"), "own")
    layers = manifest.groups + manifest.above
    asked = [leaves.select("tree", "rank", "own")]
    for number in range(1, len(layers)):
        segments = _in_segments(asked[-1], manifest.levels).select("tree", F.col("segment").alias("rank")).distinct()
        if number == len(manifest.groups):
            segments = segments.select(F.lit(TOP).cast("bigint").alias("tree"), F.col("tree").alias("rank"))
        asked.append(stored(segments, "asked-segments"))
    paths = spark.createDataFrame([(TOP, 0, None, [])], f"tree bigint, rank bigint, subroot string, path {_PATH}")
    for number in reversed(range(1, len(layers))):
        paths = stored(_follow(asked[number], layers[number], paths, manifest.levels), "proof-paths")
        if number == len(manifest.groups):
            paths = paths.select(F.col("rank").alias("tree"), F.lit(0).cast("bigint").alias("rank"), F.col("digest").alias("subroot"), "path")
    return _follow(asked[0], layers[0], paths, manifest.levels).select(F.col("digest").alias("leaf"), "subroot", "path", "own")


def proof_digest(path: Column) -> Column:
    """SHA-256 of all digests beside a path, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the digests beside its path."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))
