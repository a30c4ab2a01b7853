"""Delivery-quality queries: manifest reconciliation, late and out-of-order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.parsing import epoch_micros, ntz_from_instant
from ..sources.tables import log_files, log_lines
from .inputs import valid_rows


def delivery_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Each delivered or listed file against the manifest: ok, short, over, missing or unlisted.

    Only line keys are read from the line table; copies are counted per
    ``(log_file, line_no)`` first, so the per-file step sees one row per line.
    """
    per_line = log_lines(spark, folder).groupBy("log_file", "line_no").agg(F.count(F.lit(1)).alias("n"))
    observed = per_line.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("observed_lines"), F.sum("n").alias("_rows")
    )
    manifest = log_files(spark, folder).groupBy("log_file").agg(
        F.count(F.lit(1)).alias("deliveries"), F.max("declared_lines").alias("declared_lines")
    )
    joined = manifest.join(observed, "log_file", "full_outer")
    deliveries = F.coalesce("deliveries", F.lit(0)).cast("bigint")
    observed_lines = F.coalesce("observed_lines", F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("deliveries").isNull(), F.lit("unlisted"))
        .when(observed_lines == 0, F.lit("missing"))
        .when(F.col("declared_lines").isNotNull() & (observed_lines < F.col("declared_lines")), F.lit("short"))
        .when(observed_lines > F.col("declared_lines"), F.lit("over"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        "log_file",
        deliveries.alias("deliveries"),
        "declared_lines",
        observed_lines.alias("observed_lines"),
        (F.coalesce("_rows", F.lit(0)) - observed_lines).cast("bigint").alias("repeated_rows"),
        status.alias("status"),
    )


def file_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """``log_file, interval_start, interval_end`` (UTC wall clock) once per listed file."""
    return log_files(spark, folder).groupBy("log_file").agg(
        ntz_from_instant(F.min("interval_start")).alias("interval_start"),
        ntz_from_instant(F.min("interval_end")).alias("interval_end"),
    )


def late_lines_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per listed file: valid lines, lines timed before or after its hour, and the largest lateness."""
    v = valid_rows(spark, folder, ("ts",))
    joined = v.join(file_intervals(spark, folder), "log_file", "inner")
    late = F.col("ts") < F.col("interval_start")
    lateness_ms = (epoch_micros(F.col("interval_start")) - epoch_micros(F.col("ts"))) / F.lit(1000)
    return joined.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("valid_lines"),
        F.count(F.when(late, 1)).alias("late_lines"),
        F.count(F.when(F.col("ts") >= F.col("interval_end"), 1)).alias("early_lines"),
        F.max(F.when(late, F.floor(lateness_ms))).cast("bigint").alias("max_late_ms"),
    )


def out_of_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: valid lines, lines timed before an earlier line, and the largest step back (ms).

    The window is per file; files are hourly per balancer node, so each is
    bounded in size however much data there is in total.
    """
    v = valid_rows(spark, folder, ("ts",))
    w = Window.partitionBy("log_file").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    prev_max = F.max("ts").over(w)
    stepped = v.select("log_file", "ts", prev_max.alias("prev_max"))
    back = F.when(F.col("prev_max") > F.col("ts"), epoch_micros(F.col("prev_max")) - epoch_micros(F.col("ts")))
    return stepped.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("valid_lines"),
        F.count(back).alias("out_of_order"),
        F.coalesce(F.max(F.floor(back / F.lit(1000))), F.lit(0)).cast("bigint").alias("max_backstep_ms"),
    )
