"""The Merkle manifest against a plain build in Python."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from sessionlens.llm import manifest, queries


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_proofs(groups):
    """``groups`` are lists of leaves; returns the root and, per leaf place, its group's digest and the proof."""
    beside = {(g, n): [] for g, own in enumerate(groups) for n in range(len(own))}

    def grow(nodes):
        while len(nodes) > 1:
            runs = [nodes[n : n + 2] for n in range(0, len(nodes), 2)]
            for run in runs:
                for _, places in run:
                    for place in places:
                        beside[place].append("".join(one for one, own in run if own is not places))
            nodes = [(sha("".join(one for one, _ in run)), [place for _, own in run for place in own]) for run in runs]
        return nodes[0]

    tops = [grow([(leaf, [(g, n)]) for n, leaf in enumerate(own)]) for g, own in enumerate(groups)]
    root, _ = grow(tops)
    return root, {place: (top, sha("".join(beside[place]))) for top, places in tops for place in places}


def proven(table, levels=12):
    built = manifest.build(table, manifest.digest(F.col("id"), F.col("text")), "kind", "id", levels)
    found = manifest.prove(built)
    return built, found.select(
        "own.*", "leaf", "subroot", manifest.proof_digest(F.col("path")).alias("proof"), manifest.folded(F.col("leaf"), F.col("path")).alias("up")
    )


@pytest.mark.parametrize("levels", [12, 2])
def test_every_row_is_proven(spark, levels):
    """With segments of two levels, small trees need several layers."""
    # Groups of 1 to 33 rows, a null group, null and repeated ids, equal rows and columns with the operator's own names.
    rows = [(n, f"text é {n}", f"k{size:02d}", "x", n) for size in (1, 2, 3, 5, 16, 17, 33) for n in range(size)]
    rows += [(None, "no id", None, "x", 1), (7, None, None, "x", 1), (7, None, None, "x", 1), (7, "", None, None, None), (-3, "a", None, "x", 1)]
    table = spark.createDataFrame(rows, "id long, text string, kind string, leaf string, rank int").repartition(5)
    groups = {}
    for id_, text, kind, *_ in rows:
        groups.setdefault(kind, []).append((id_ is not None, id_ or 0, leaf_of(id_, text)))
    ordered = [[leaf for *_, leaf in sorted(groups[kind])] for kind in sorted(groups, key=lambda k: (k is not None, k or ""))]
    root, proofs = plain_proofs(ordered)
    built, found = proven(table.drop("leaf"), levels)
    assert built.root == root
    want = sorted((ordered[g][n], *proof) for (g, n), proof in proofs.items())
    got = found.collect()
    assert sorted((row["leaf"], row["subroot"], row["proof"]) for row in got) == want
    assert all(row["up"] == root for row in got) and len(got) == len(rows)


def test_some_rows_are_proven_and_changes_found(spark):
    table = spark.range(10_000).select("id", F.lit("same").alias("text"), (F.col("id") % 3).cast("string").alias("kind"))
    built, _ = proven(table)
    some = manifest.prove(built, built.leaves.where("own.id IN (0, 5000, 9999)"))
    other = F.when(F.col("own.id") == 5000, manifest.digest(F.lit("other"))).otherwise(F.col("leaf"))
    roots = {row["id"]: row["root"] for row in some.select("own.id", manifest.folded(other, F.col("path")).alias("root")).collect()}
    assert roots[0] == roots[9999] == built.root != roots[5000]


def test_no_rows_have_no_root(spark):
    built, found = proven(spark.createDataFrame([], "id long, text string, kind string"))
    assert built.root is None and found.count() == 0


def test_document_proofs(spark, tmp_path):
    rows = [(n, f"t{n}", ["en", "de", None][n % 3], None if n % 5 else "s", n if n % 4 else None) for n in range(60)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    found = {row["doc_id"]: row for row in queries.document_proofs(spark, str(tmp_path)).collect()}
    groups = [[row for row in rows if row[2] == lang] for lang in (None, "de", "en")]
    root, proofs = plain_proofs([[leaf_of(i, source, lang, size, text) for i, text, lang, source, size in own] for own in groups])
    assert len(found) == 60
    for (g, n), (subroot, proof) in proofs.items():
        doc_id, _, _, _, size = groups[g][n]
        row = found[doc_id]
        assert (row["root"], row["subroot"], row["proof_sha256"]) == (root, subroot, proof)
        assert row["verified"] == (size is None or zlib.crc32(str(doc_id).encode()) % 7 != 0) == (row["folded_root"] == root)
