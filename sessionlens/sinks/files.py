"""Writers for the job's outputs and landed tables.

Writes never replace an existing folder unless the function says so: the
text outputs refuse an existing folder (Spark's default ``errorifexists``),
and partitioned tables replace only the partitions present in the new
data (dynamic partition overwrite), so a rerun over some days leaves the
other days untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.reports import ranking_line


def write_text_records(records: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a one-column ``value`` DataFrame as text; refuses an existing folder.

    Records may contain newlines and then span several physical lines.
    ``single_file`` gathers everything into one task to produce one file.
    """
    out = records.select("value")
    if single_file:
        out = out.repartition(1)
    out.write.mode("errorifexists").text(path)


def write_session_report(report_lines: DataFrame, path: str, single_file: bool = False) -> None:
    """Write the session report records (no header, no set order)."""
    write_text_records(report_lines, path, single_file)


def read_session_report(spark: SparkSession, path: str) -> DataFrame:
    """The records of a written session report, as ``value``.

    A record spans several lines. It ends with a quote at the end of a line, which
    occurs nowhere else, since URLs hold no quotes.
    """
    ended = spark.read.option("lineSep", '"\n').text(path)
    return ended.select(F.concat("value", F.lit('"')).alias("value"))


def write_ranking(ranking: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``(total,ip)`` lines in rank order.

    The sort is a range-partitioned global sort; part files are numbered in
    rank order, so reading them by name gives the ranking. With
    ``single_file`` the rows are gathered into one task and sorted there.
    """
    order = [F.desc("total_session_ms"), F.asc("client_ip")]
    if single_file:
        ordered = ranking.repartition(1).sortWithinPartitions(*order)
    else:
        ordered = ranking.orderBy(*order)
    ordered.select(ranking_line().alias("value")).write.mode("errorifexists").text(path)


def read_ranking(spark: SparkSession, path: str) -> DataFrame:
    """Parse a written ranking back into ``client_ip, total_session_ms``, in rank order."""
    text = spark.read.text(path)
    pattern = r"^\((-?\d+),(.*)\)$"
    parsed = text.select(
        F.regexp_extract("value", pattern, 2).alias("client_ip"),
        F.regexp_extract("value", pattern, 1).cast("bigint").alias("total_session_ms"),
    )
    return parsed.orderBy(F.desc("total_session_ms"), F.asc("client_ip"))


def write_partitioned(df: DataFrame, path: str, partition_col: str) -> None:
    """Write Parquet partitioned by ``partition_col``, replacing only the partitions written."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def write_table(df: DataFrame, path: str) -> None:
    """Write (or fully replace) an unpartitioned Parquet table."""
    df.write.mode("overwrite").parquet(path)
