"""Competition and dense ranks over a large table without a single-task window.

A global ``rank()`` window sends every row to one task. Here rows are first
reduced to distinct values with their multiplicity. The values are numbered
inside ranges of a fixed width and shifted by the totals of all higher ranges.
Only one row per range is ordered globally. Ranges depend on the values alone, so
ranks don't depend on how Spark splits or repeats the work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Width of the ranges: about 17 minutes of session time in milliseconds.
RANGE_WIDTH = 1 << 20


def descending_ranks(df: DataFrame, value: str, width: int = RANGE_WIDTH) -> DataFrame:
    """Add ``rank`` (1 + rows with a larger value) and ``dense_rank`` (1 + larger distinct values) of whole numbers."""
    per_value = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    spread = per_value.withColumn("_range", F.floor(F.col(value) / F.lit(width)))
    inside = Window.partitionBy("_range").orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    local = spread.select(
        value,
        "_range",
        F.coalesce(F.sum("_n").over(inside), F.lit(0)).alias("_rows_before"),
        F.count(F.lit(1)).over(inside).alias("_values_before"),
    )
    totals = spread.groupBy("_range").agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_values"))
    higher = Window.orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_range",
        F.coalesce(F.sum("_rows").over(higher), F.lit(0)).alias("_row_offset"),
        F.coalesce(F.sum("_values").over(higher), F.lit(0)).alias("_value_offset"),
    )
    ranks = local.join(offsets, "_range", "inner").select(
        value,
        (F.col("_row_offset") + F.col("_rows_before") + 1).cast("int").alias("rank"),
        (F.col("_value_offset") + F.col("_values_before") + 1).cast("int").alias("dense_rank"),
    )
    return df.join(ranks, value, "inner")
