"""Drop lines that an earlier document already holds, batch after batch.

The hashes of all lines seen so far lie in sorted runs. A new batch is merged with
the runs: lines found there were seen before, the others form a new run. As in a
log-structured merge tree, runs of one level are merged into one of the next when
there are enough of them, so a batch meets few runs and a hash is rewritten only a
few times. All work is DataFrame operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.scratch import stored

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LAST_ID = (1 << 63) - 1


def line_key(line: Column) -> Column:
    """What makes two lines the same: the line without ASCII white space at its ends, a-z for A-Z."""
    trimmed = F.btrim(line, F.lit(" \t\n\v\f\r"))
    # lower() is faster, but also changes letters beyond ASCII.
    plain = F.octet_length(trimmed) == F.length(trimmed)
    return F.when(plain, F.lower(trimmed)).otherwise(F.translate(trimmed, _UPPER, _UPPER.lower()))


class SeenLines:
    """Sorted runs of the hashes of all lines seen, in levels."""

    def __init__(self, runs_per_level: int = 3):
        self.runs_per_level = runs_per_level
        self.levels: list[list[DataFrame]] = []

    def all(self) -> DataFrame | None:
        runs = [run for level in self.levels for run in level]
        return reduce(DataFrame.unionByName, runs) if runs else None

    def add(self, hashes: DataFrame) -> None:
        """Add a run of new hashes; merge levels that are full."""
        run = stored(hashes.sortWithinPartitions("_h1", "_h2"), "line-run")
        for level in self.levels:
            level.append(run)
            if len(level) < self.runs_per_level:
                return
            merged = reduce(DataFrame.unionByName, level).repartition("_h1", "_h2").sortWithinPartitions("_h1", "_h2")
            run = stored(merged, "line-run")
            level.clear()
        self.levels.append([run])


def drop_repeated_lines(
    docs: DataFrame, min_length: int = 10, batches: int = 4, id_col: str = "doc_id"
) -> DataFrame:
    """``docs`` without the lines that a document with a smaller id holds.

    Lines count as the same by :func:`line_key`; keys shorter than ``min_length``
    stay. All lines remain in the first document that holds them, also if they
    repeat there. Returns all columns, with the new ``text`` and the numbers
    ``n_lines`` (before) and ``n_dropped``, in place of columns of these names. A
    null text counts as one empty line. A null id comes after all others; rows with
    the same id count as one document. An empty table gives an empty result.

    Documents are taken in ``batches`` by rising id, as they would arrive. A job
    that gets its batches one by one keeps a :class:`SeenLines` and calls
    :func:`drop_seen_lines` for each.
    """
    ident = F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST_ID))
    marks = docs.agg(F.percentile_approx(ident, [n / batches for n in range(1, batches)], 1000)).first()[0] or []
    edges = [None, *sorted(set(marks)), None]
    seen, kept = SeenLines(), []
    for after, upto in zip(edges, edges[1:]):
        batch = docs if after is None else docs.where(ident > after)
        kept.append(drop_seen_lines(batch if upto is None else batch.where(ident <= upto), seen, min_length, id_col))
    return reduce(DataFrame.unionByName, kept)


def drop_seen_lines(docs: DataFrame, seen: SeenLines, min_length: int = 10, id_col: str = "doc_id") -> DataFrame:
    """One batch of :func:`drop_repeated_lines`: drop lines in ``seen`` or in a smaller id, add the others."""
    rows = docs.select(
        F.struct(*docs.columns).alias("_row"),
        F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST_ID)).alias("_id"),
        F.coalesce("text", F.lit("")).alias("_text"),
    ).withColumn("_hash", F.xxhash64("_text"))
    key = line_key(F.col("_line"))
    lines = stored(
        rows.select("_id", "_hash", F.posexplode(F.split("_text", "\n")).alias("_at", "_line"))
        .select("_id", "_hash", "_at", key.alias("_key"))
        .where(F.length("_key") >= min_length)
        .select("_id", "_hash", "_at", F.xxhash64(F.lit(1), "_key").alias("_h1"), F.xxhash64(F.lit(2), "_key").alias("_h2")),
        "lines",
    )
    held = lines.groupBy("_h1", "_h2").agg(F.min("_id").alias("_first"), F.max("_id").alias("_last"))
    before = seen.all()
    if before is None:
        held = held.withColumn("_old", F.lit(False))
    else:
        held = held.join(before.withColumn("_old", F.lit(True)), ["_h1", "_h2"], "left")
        held = held.withColumn("_old", F.coalesce("_old", F.lit(False)))
    held = stored(held, "line-holders")
    seen.add(held.where(~F.col("_old")).select("_h1", "_h2"))
    repeated = held.where(F.col("_old") | (F.col("_first") < F.col("_last"))).select(
        "_h1", "_h2", F.when(~F.col("_old"), F.col("_first")).alias("_holder")
    )
    gone = (
        lines.join(repeated, ["_h1", "_h2"])
        .where(~F.col("_id").eqNullSafe(F.col("_holder")))
        .groupBy("_id", "_hash")
        .agg(F.sort_array(F.collect_set("_at")).alias("_gone"))
    )
    counted = rows.join(gone, ["_id", "_hash"], "left").select(
        "_row",
        F.when(F.col("_gone").isNull(), F.col("_text")).otherwise(_without("_text", "_gone")).alias("_text"),
        (F.octet_length("_text") - F.octet_length(F.translate("_text", "\n", "")) + 1).cast("long").alias("_lines"),
        F.coalesce(F.size("_gone"), F.lit(0)).cast("long").alias("_dropped"),
    )
    columns = [name for name in docs.columns if name not in ("n_lines", "n_dropped")]
    return counted.select(
        *[F.col("_text" if name == "text" else f"_row.`{name}`").alias(name) for name in columns],
        F.col("_lines").alias("n_lines"),
        F.col("_dropped").alias("n_dropped"),
    )


def _without(text: str, gone: str) -> Column:
    """The lines of ``text`` between the sorted positions in ``gone``."""

    def between(lines: Column) -> Column:
        ends = F.concat(F.array(F.lit(-1)), F.col(gone), F.array(F.size(lines)))
        gaps = F.arrays_zip(F.slice(ends, 1, F.size(gone) + 1).alias("after"), F.slice(ends, 2, F.size(gone) + 1).alias("upto"))
        return F.array_join(
            F.flatten(F.transform(gaps, lambda gap: F.slice(lines, gap["after"] + 2, gap["upto"] - gap["after"] - 1))), "\n"
        )

    # Inside transform() the text is split once, not once for each gap.
    return F.transform(F.array(F.split(text, "\n")), between)[0]
