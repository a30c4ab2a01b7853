"""Mix text sources to target weights without sorting any documents.

Each source gets a share of the corpus by weight; a source asked for more words
than it has is repeated, up to a limit. Whole repeats apply to all of a source's
documents. The rest of its budget goes to the documents whose hash lies below a
threshold. To find it, words are summed by source and hash bucket, and only the
bucket in which the budget runs out is summed again, in finer buckets. There the
budgets nest: what is left where a fine bucket doesn't fit is spent on later ones
that do, so one long document at the edge leaves no gap.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.llm.scratch import stored

WORD = r"[^\x20\x09-\x0D]+"

#: Hash buckets of the first histogram, and fine buckets in each of these.
BUCKETS, FINE = 1 << 10, 1 << 12


def word_count(text: Column) -> Column:
    """Number of words in a text, split at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), most_repeats: int = 3
) -> DataFrame:
    """Add each source's ``target`` to ``source, source_size`` (one row per source).

    Sources in code-point order, null last, take the ``weights`` in turn, and
    share the sum of all sizes by weight. No target exceeds ``most_repeats``
    times its source's size; the excess is shared again among the others. All
    targets are thus ``min(most_repeats * size, level * weight)`` for one level,
    which a running sum over the sources, ordered by when they fill up, finds.
    Windows without a key see one row per source, never documents.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), turn % len(weights))
    everyone = Window.partitionBy()
    filling = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onwards = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (
        F.sum("source_size").over(everyone) - F.coalesce(F.sum("_most").over(before), F.lit(0.0))
    ) / F.sum("_weight").over(onwards)
    return (
        sizes.withColumn("_weight", weight)
        .withColumn("_most", F.col("source_size") * F.lit(float(most_repeats)))
        .withColumn("_full_at", F.col("_most") / F.col("_weight"))
        .withColumn("_level", level)
        .withColumn("_level", F.max(F.when(F.col("_level") <= F.col("_full_at"), F.col("_level"))).over(everyone))
        .withColumn(
            "target",
            F.least("_most", F.coalesce(F.col("_level") * F.col("_weight"), F.col("_most"))),
        )
        .select("source", "source_size", "target")
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    most_repeats: int = 3,
    id_col: str = "doc_id",
) -> DataFrame:
    """How often the mix takes each document: ``id, size, source_size, target, copies, taken``.

    ``size`` counts words, ``taken`` is ``copies * size``. Each source's taken
    words stay below its target by less than a short document. The choice depends
    on ids and texts alone, so reruns agree. Rows alike in both are taken or left
    together, a null source is a source of its own, documents without words have
    size 0, and other columns are ignored. An empty table gives an empty result.
    """
    sized = stored(
        docs.select(
            F.col(id_col),
            F.col("source"),
            word_count(F.col("text")).alias("size"),
            F.pmod(F.xxhash64(F.col(id_col), F.col("text")), F.lit(BUCKETS * FINE)).cast("int").alias("_hash"),
        ),
        "mix-sizes",
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    wanted = F.round("target").cast("long")
    repeats = F.when(F.col("source_size") > 0, F.floor(wanted / F.col("source_size"))).otherwise(0)
    targets = stored(
        source_targets(totals, weights, most_repeats)
        .withColumn("_repeats", repeats)
        .withColumn("_left", wanted - F.col("_repeats") * F.col("source_size"))
        .withColumnRenamed("source", "_source"),
        "mix-targets",
    )
    cuts = stored(_thresholds(sized, targets), "mix-thresholds")
    plan = targets.join(cuts, F.col("_source").eqNullSafe(F.col("_cut_source")), "left")
    chosen = (F.col("_hash") < F.col("_below")) | F.array_contains("_also", F.col("_hash"))
    return (
        sized.join(plan, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("copies", F.col("_repeats") + F.coalesce(chosen, F.lit(False)).cast("long"))
        .withColumn("taken", F.col("copies") * F.col("size"))
        .select(id_col, "size", "source_size", "target", "copies", "taken")
    )


def _thresholds(sized: DataFrame, targets: DataFrame, spread: int = 256) -> DataFrame:
    """Per source, the hash ``_below`` which all documents are taken, and later hashes ``_also`` taken.

    The second histogram covers the bucket in which the budget runs out and, for
    small sources, the next ones up to about ``spread`` documents, so that there
    are short documents to fill the last gap with.
    """
    bucket = F.floor(F.col("_hash") / FINE)
    so_far = Window.partitionBy("_source").orderBy("_bucket")
    edge = (
        sized.groupBy(F.col("source").alias("_source"), bucket.alias("_bucket"))
        .agg(F.sum("size").alias("_words"), F.count("*").alias("_docs"))
        .withColumn("_words_before", F.sum("_words").over(so_far) - F.col("_words"))
        .withColumn("_docs_before", F.sum("_docs").over(so_far) - F.col("_docs"))
        .withColumnRenamed("_source", "_of")
        .join(targets, F.col("_of").eqNullSafe(F.col("_source")))
        .where((F.col("_left") > 0) & (F.col("_words_before") + F.col("_words") > F.col("_left")))
        .withColumn("_edge_docs", F.min("_docs_before").over(Window.partitionBy("_source")))
        .where(F.col("_docs_before") <= F.col("_edge_docs") + spread)
        .groupBy("_source")
        .agg(
            F.min("_bucket").alias("_first"),
            F.max("_bucket").alias("_last"),
            (F.first("_left") - F.min("_words_before")).alias("_spare"),
        )
    )
    fine = (
        sized.join(edge, F.col("source").eqNullSafe(F.col("_source")))
        .where(bucket.between(F.col("_first"), F.col("_last")))
        .groupBy("_source", "_first", "_spare", "_hash")
        .agg(F.sum("size").alias("_words"))
    )

    def fill(buckets: pd.DataFrame) -> pd.DataFrame:
        buckets = buckets.sort_values("_hash")
        spare, below, also = int(buckets["_spare"].iloc[0]), None, []
        for at, words in zip(buckets["_hash"].tolist(), buckets["_words"].tolist()):
            if words <= spare:
                spare -= words
                if below is not None:
                    also.append(at)
            elif below is None:
                below = at
        source = buckets["_source"].iloc[0]
        return pd.DataFrame({"_cut_source": [source], "_below": [below], "_also": [also]})

    return fine.groupBy("_source").applyInPandas(fill, "_cut_source string, _below int, _also array<int>")
