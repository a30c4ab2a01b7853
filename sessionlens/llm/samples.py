"""Bounded samples of labelled rows, to fit small models on the Spark driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.llm.scratch import stored


def id_fold(ident: Column, folds: int) -> Column:
    """A number from 0 to ``folds - 1`` that depends on the id alone (null counts as an empty id)."""
    return F.crc32(F.coalesce(ident.cast("string"), F.lit(""))) % folds


def labelled_sample(rows: DataFrame, ident: str, label: str, per_label: int, longest: int, size: str = "n_chars") -> DataFrame:
    """About ``per_label`` rows of each label, or all it has, chosen by a hash of the id.

    Labels are counted over all rows first; each label's rows are then kept at
    the rate that gives the wanted number, so a rare label isn't lost beside a
    common one. The same table gives the same sample.

    Texts of up to ``longest`` characters (column ``size``) come first. Only a
    label with too few of them gets longer ones, the shorter of these first, until
    its texts have about ``per_label * longest`` characters in all. A label with
    long texts only gets its shortest one in any case.
    """
    level = F.greatest(F.ceil(F.log2(F.col(size) / longest)), F.lit(0))
    shorter = Window.partitionBy("_label").orderBy("_level").rowsBetween(Window.unboundedPreceding, -1)
    rows_left = per_label - F.coalesce(F.sum("_rows").over(shorter), F.lit(0))
    room = per_label * longest - F.coalesce(F.sum("_chars").over(shorter), F.lit(0))
    first = F.sum("_rows").over(shorter).isNull() & (F.col("_level") > 0)
    rates = stored(
        rows.groupBy(F.col(label).alias("_label"), level.alias("_level"))
        .agg(F.count("*").alias("_rows"), F.sum(size).alias("_chars"), F.min(F.struct(size, ident)).alias("_least"))
        .select(
            "_label",
            "_level",
            room.alias("_room"),
            F.least(rows_left / F.col("_rows"), room / F.greatest("_chars", F.lit(1))).alias("_rate"),
            F.when(first, F.col("_least")[ident]).alias("_always"),
        ),
        "sample-rates",
    )
    point = F.pmod(F.xxhash64(F.lit("sample"), F.col(ident)), F.lit(1 << 30)) / float(1 << 30)
    chosen = ((point < F.col("_rate")) & (F.col(size) <= F.col("_room"))) | (F.col(ident) == F.col("_always"))
    return (
        rows.join(rates, (F.col(label) == F.col("_label")) & (level == F.col("_level")))
        .where(chosen)
        .drop("_label", "_level", "_room", "_rate", "_always")
    )
