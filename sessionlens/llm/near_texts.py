"""Find near-duplicate texts with a chosen-path similarity join.

A text is the set of its shingles, and its minwise tokens are the smallest of them
under several hash functions. Several trees branch independently: each node picks a
few of the hash functions, and a text goes down to one child for each of its tokens
under them, so similar texts are likely to stay together. Nodes with few texts are
compared exhaustively; larger ones branch again. Texts that look alike by their
tokens form loose clusters, and within these the links are confirmed on full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.llm.links import connected, local_groups, pairs_within, runs
from sessionlens.llm.scratch import stored
from sessionlens.llm.textbytes import in_slices, mixed, shingles

#: Minwise tokens of each text, and the odd factors that make as many hash functions of one.
TOKENS = 64
_FACTORS = np.random.default_rng(8).integers(0, 1 << 62, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _signatures(docs: DataFrame, words: int) -> DataFrame:
    """``_id, _size`` of the shingle set, ``_k1, _k2`` that stand for it, its ``_tokens``, and their last bytes, ``_short``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, tokens = [], [], []
            for data, offsets in in_slices(batch.column(1)):
                hashes, first = shingles(data, offsets, words)
                filled = np.flatnonzero(np.diff(first))
                sizes.append(np.diff(first))
                key = np.zeros((len(first) - 1, 2), np.uint64)
                token = np.zeros((len(first) - 1, TOKENS), np.uint32)
                if len(filled):
                    for n, salt in enumerate((1, 2)):
                        key[filled, n] = np.add.reduceat(mixed(hashes + np.uint64(salt)), first[filled])
                    for n, factor in enumerate(_FACTORS):
                        token[filled, n] = np.minimum.reduceat(hashes * factor, first[filled]) >> np.uint64(32)
                keys.append(key)
                tokens.append(token)
            if sizes:
                key, token = np.concatenate(keys).astype(np.int64), np.concatenate(tokens).view(np.int32)
                lists = pa.FixedSizeListArray.from_arrays(token.ravel(), TOKENS).cast(pa.list_(pa.int32()))
                size = pa.array(np.concatenate(sizes).astype(np.int64))
                short = pa.array([row.tobytes() for row in token.astype(np.uint8)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), size, pa.array(key[:, 0].copy()), pa.array(key[:, 1].copy()), lists, short],
                    ["_id", "_size", "_k1", "_k2", "_tokens", "_short"],
                )

    kind = docs.schema["_id"].dataType.simpleString()
    return docs.mapInArrow(sign, f"_id {kind}, _size bigint, _k1 bigint, _k2 bigint, _tokens array<int>, _short binary")


def _children(path: Column) -> Column:
    """Two children of a tree node: its path goes on with a chosen hash function and the text's token under it."""
    one = F.pmod(F.xxhash64(F.lit("branch"), path), F.lit(TOKENS))
    other = F.pmod(one + 1 + F.pmod(F.xxhash64(F.lit("other"), path), F.lit(TOKENS - 1)), F.lit(TOKENS))
    return F.explode(F.array(*[F.xxhash64(path, n, F.get("_tokens", n.cast("int"))) for n in (one, other)]))


def _alike(texts: DataFrame, trees: int, limit: int, deepest: int, at_least: float) -> DataFrame:
    """Links ``a, b`` between texts of the trees' nodes that have about ``at_least`` of their tokens in common.

    A large node that keeps more than half of its parent's texts, or is ``deepest``,
    holds texts that branching doesn't part; they are linked as they are, unseen.
    """
    roots = F.explode(F.array(*[F.lit(n).cast("long") for n in range(trees)]))
    level = texts.select("_node", "_tokens", roots.alias("_path"), F.lit(None).cast("long").alias("_from"))
    leaves, links = [], []
    for depth in range(1, deepest + 1):
        members = stored(level.select("_node", "_from", _children(F.col("_path")).alias("_path")), "tree-level")
        sizes = stored(
            members.groupBy("_path")
            .agg(F.count("*").alias("_size"), F.min("_node").alias("_first"), F.max("_from").alias("_from"))
            .where("_size > 1"),
            "tree-nodes",
        )
        members = members.drop("_from")
        leaves.append(members.join(sizes.where(F.col("_size") <= limit), "_path").select("_path", "_node"))
        large = sizes.where(F.col("_size") > limit)
        parting = F.coalesce(2 * F.col("_size") <= F.col("_from"), F.lit(True)) & F.lit(depth < deepest)
        links.append(members.join(large.where(~parting), "_path").select(F.col("_node").alias("a"), F.col("_first").alias("b")))
        large = large.where(parting)
        if large.isEmpty():
            break
        level = members.join(large.select("_path", F.col("_size").alias("_from")), "_path").join(texts, "_node")
    compared = reduce(DataFrame.unionByName, leaves)
    compared = stored(compared, "tree-leaves")
    bins = max(1, compared.count() // 10_000)

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("_path", "ascending"), ("_node", "ascending")])
        tokens = np.frombuffer(b"".join(table.column("_short").to_pylist()), np.uint8).reshape(-1, TOKENS)
        found = []
        for a, b in pairs_within(runs(table.column("_path").to_numpy()), 1 << 15):
            close = (tokens[a] == tokens[b]).sum(axis=1) >= at_least * TOKENS
            found.append((a[close], b[close]))
        a, b = (np.concatenate(side) for side in zip(*found))
        root = local_groups(len(tokens), a, b)
        linked = np.unique(np.concatenate([a, b]))
        node = table.column("_node")
        return pa.table({"a": node.take(pa.array(linked)), "b": node.take(pa.array(root[linked]))})

    kind = texts.schema["_node"].dataType.simpleString()
    near = (
        compared.withColumn("_bin", F.pmod(F.xxhash64("_path"), F.lit(bins)))
        .join(texts.select("_node", "_short"), "_node")
        .groupBy("_bin")
        .applyInArrow(compare, f"a {kind}, b {kind}")
    )
    return reduce(DataFrame.unionByName, links, near)


def _confirmed(parts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a, b`` that connect what full sets connect, within each ``_cluster, _i, _j`` of ``_node, _text``."""
    bins = max(1, parts.count() // 500)

    def confirm(table: pa.Table) -> pa.Table:
        table = table.sort_by([(name, "ascending") for name in ("_cluster", "_i", "_j", "_node")])
        ends = runs(*[table.column(name).to_numpy() for name in ("_cluster", "_i", "_j")])
        texts = table.column("_text").combine_chunks()
        roots, start = np.arange(len(ends)), 0
        while start < len(ends):
            part = texts.slice(start, ends[start] - start)
            sets = [(hashes, np.diff(first)) for hashes, first in (shingles(*piece, words) for piece in in_slices(part))]
            both = _common(np.concatenate([s[0] for s in sets]), np.concatenate([s[1] for s in sets]))
            size = both.diagonal()
            linked = (100 * both >= percent * (size[:, None] + size - both)) & (size > 0)
            roots[start : ends[start]] = start + local_groups(len(part), *np.nonzero(np.triu(linked, 1)))
            start = ends[start]
        linked = np.flatnonzero(roots != np.arange(len(roots)))
        node = table.column("_node")
        return pa.table({"a": node.take(pa.array(linked)), "b": node.take(pa.array(roots[linked]))})

    kind = parts.schema["_node"].dataType.simpleString()
    placed = parts.withColumn("_bin", F.pmod(F.xxhash64("_cluster", "_i", "_j"), F.lit(bins)))
    return placed.groupBy("_bin").applyInArrow(confirm, f"a {kind}, b {kind}")


def _through_first(members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links of clusters of ``_node, _text, _cluster, _blocks``, where each block also holds the cluster's first text."""
    every = F.sequence(F.lit(0), F.col("_blocks") - 1)
    held = F.when(F.col("_node") == F.col("_cluster"), every).otherwise(F.array(_block()))
    blocks = members.withColumn("_i", F.explode(held))
    return stored(_confirmed(blocks.withColumn("_j", F.col("_i")), words, percent), "text-links")


def _block() -> Column:
    return F.pmod(F.xxhash64("_node"), F.col("_blocks")).cast("int")


def _unsettled(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The ``_cluster`` of several blocks whose texts aren't all in one of the ``groups``."""
    large = members.where("_blocks > 1").select("_node", "_cluster").join(groups, F.col("_node") == F.col("node"), "left")
    root = F.coalesce("root", "_node")
    return large.groupBy("_cluster").agg(F.min(root).alias("_a"), F.max(root).alias("_b")).where("_a < _b").select("_cluster")


def _clusters(links: DataFrame, block: int) -> DataFrame:
    """``_node, _cluster, _blocks``: what ``links`` connect, with the number of blocks of each cluster."""
    near = connected(links)
    clusters = near.select(F.col("node").alias("_node"), F.col("root").alias("_cluster")).unionByName(
        near.select(F.col("root").alias("_node"), F.col("root").alias("_cluster")).distinct()
    )
    sizes = stored(clusters.groupBy("_cluster").agg(F.ceil(F.count("*") / block).cast("int").alias("_blocks")), "cluster-sizes")
    # Clusters grow with the corpus, so they are never sent whole to where the texts are.
    return clusters.join(sizes, "_cluster").hint("merge")


def _rare_links(members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a, b`` that connect the texts of each ``_cluster`` that have a rare shingle in common.

    Two sets can only be ``percent`` alike if they share one of the shingles that are
    left when each set puts aside ``percent`` of its own, the most frequent first. So no
    link is lost, and passages that many texts contain connect nothing.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for data, offsets in in_slices(batch.column(2)):
                hashes, first = shingles(data, offsets, words)
                size = np.diff(first)
                text = np.repeat(np.arange(len(size)), size)
                row = pa.array(start + text)
                start += len(size)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(row), batch.column(1).take(row), pa.array(hashes.view(np.int64)), pa.array(size[text])],
                    ["_cluster", "_node", "_shingle", "_size"],
                )

    kind = members.schema["_node"].dataType.simpleString()
    held = stored(
        members.select("_cluster", "_node", "_text").mapInArrow(spread, f"_cluster {kind}, _node {kind}, _shingle bigint, _size bigint"),
        "cluster-shingles",
    )
    shared = stored(held.groupBy("_cluster", "_shingle").agg(F.count("*").alias("_texts")).where("_texts > 1"), "shared-shingles")
    own = Window.partitionBy("_cluster", "_node")
    # Shingles that no other text has are the rarest; they come before all of these.
    place = F.row_number().over(own.orderBy("_texts", "_shingle")) + F.col("_size") - F.count("*").over(own)
    rare = stored(
        held.join(shared, ["_cluster", "_shingle"])
        .withColumn("_place", place)
        .where(F.col("_place") <= F.col("_size") - F.ceil(F.col("_size") * percent / 100) + 1)
        .select("_cluster", "_shingle", "_node"),
        "rare-shingles",
    )
    first = stored(rare.groupBy("_cluster", "_shingle").agg(F.min("_node").alias("b")), "rare-holders")
    return rare.join(first, ["_cluster", "_shingle"]).select(F.col("_node").alias("a"), "b")


def _common(hashes: np.ndarray, sizes: np.ndarray, width: int = 4096) -> np.ndarray:
    """How many hashes each two sets have in common; ``sizes`` of the sets, one after another."""
    _, column, count = np.unique(hashes, return_inverse=True, return_counts=True)
    both = np.diag(sizes.astype(float))
    shared = count > 1
    column = np.where(shared[column], np.cumsum(shared)[column] - 1, -1)
    row = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    for low in range(0, int(shared.sum()), width):
        here = slice(*np.searchsorted(column, [low, low + width]))
        holds = np.zeros((len(sizes), width), np.float32)
        holds[row[here], column[here] - low] = 1
        product = (holds @ holds.T).astype(float)
        np.fill_diagonal(product, 0)
        both += product
    return both


def link_texts(
    docs: DataFrame,
    percent: int = 75,
    words: int = 5,
    trees: int = 4,
    limit: int = 200,
    deepest: int = 5,
    block: int = 400,
    id_col: str = "doc_id",
) -> DataFrame:
    """One row per document: ``id, n_shingles, component_id, kept``.

    Documents are linked if at least ``percent`` of all shingles of the two are
    common to both; a shingle is ``words`` words, lower case for A-Z. ``component_id``
    is the smallest id reachable by links, and that document is ``kept``. Two
    documents just at the limit are missed with a probability of at most
    ``0.12 ** trees``. Documents without words, or without an id, link with nothing.
    Rows that share an id count as one document. Other columns are ignored.

    Documents with equal sets are compared once for all. A cluster larger than
    ``block`` is confirmed in blocks that all hold its first document, which mostly
    connects them. If not, as with documents that only have boilerplate in common, it
    is parted by rare shingles first; only parts that are still large and not connected
    are compared block by block.
    """
    source = docs.select(F.col(id_col).alias("_id"), F.coalesce("text", F.lit("")).alias("_text"))
    sets = stored(_signatures(source, words), "shingle-sets")
    texts = stored(
        sets.where("_size > 0 AND _id IS NOT NULL")
        .groupBy("_k1", "_k2")
        .agg(F.min("_id").alias("_node"), F.first("_tokens").alias("_tokens"), F.first("_short").alias("_short")),
        "distinct-sets",
    )
    clustered = _clusters(_alike(texts.select("_node", "_tokens", "_short"), trees, limit, deepest, 0.5), block)
    members = stored(source.join(clustered, F.col("_id") == F.col("_node")).drop("_id"), "cluster-texts")
    links = _through_first(members, words, percent)
    groups = connected(links)
    split = stored(_unsettled(members, groups), "split-clusters")
    if not split.isEmpty():
        apart = members.join(split, "_cluster")
        finer = _clusters(_rare_links(apart, words, percent), block)
        members = stored(apart.select("_node", "_text").join(finer, "_node"), "cluster-texts")
        links = links.unionByName(_through_first(members, words, percent))
        groups = connected(links)
        split = stored(_unsettled(members, groups), "split-clusters")
    if not split.isEmpty():
        every = F.sequence(F.lit(0), F.col("_blocks") - 1)
        two = members.join(split, "_cluster").withColumn("_mine", _block()).withColumn("_other", F.explode(every))
        two = two.withColumn("_i", F.least("_mine", "_other")).withColumn("_j", F.greatest("_mine", "_other"))
        more = _confirmed(stored(two.drop("_mine", "_other"), "cluster-blocks"), words, percent)
        groups = connected(links.unionByName(stored(more, "text-links")))
    roots = texts.select("_k1", "_k2", "_node").join(groups, F.col("_node") == F.col("node"), "left")
    roots = stored(roots.select("_k1", "_k2", F.coalesce("root", "_node").alias("_root")), "text-groups")
    component = F.when((F.col("_size") > 0) & F.col("_id").isNotNull(), F.col("_root")).otherwise(F.col("_id"))
    return sets.select("_id", "_size", "_k1", "_k2").join(roots, ["_k1", "_k2"], "left").select(
        F.col("_id").alias(id_col),
        F.col("_size").alias("n_shingles"),
        component.alias("component_id"),
        F.col("_id").eqNullSafe(component).alias("kept"),
    )
