"""Scan folders of raw access-log files, plain or gzip-compressed.

``spark.read.text`` decompresses ``.gz`` files on the executors by their
extension, so no temporary uncompressed copy is ever written. A gzip file
cannot be split, so parallelism comes from the number of files; callers with
few very large files should ``repartition`` the lines before parsing.
A corrupt compressed file fails the job (``ignoreCorruptFiles`` stays off).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _root_path(spark: SparkSession, root: str) -> str:
    """Absolute, decoded path part of ``root`` (no scheme or authority), ending in a slash."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(root)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(hadoop_path).toUri().getPath()).rstrip("/") + "/"


def relative_path(file_uri: Column, root_path: str) -> Column:
    """Path of a scanned file relative to ``root_path``.

    Spark reports file locations as percent-encoded URIs that keep ``+``
    literal, so ``+`` is protected before decoding; scheme and authority
    are dropped before the root is cut off.
    """
    decoded = F.url_decode(F.replace(file_uri, F.lit("+"), F.lit("%2B")))
    path = F.regexp_replace(decoded, r"^[A-Za-z][A-Za-z0-9+.\-]*:(//[^/]*)?", "")
    return F.when(path.startswith(root_path), F.substring(path, len(root_path) + 1, 1 << 30)).otherwise(path)


def read_log_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per physical line of every file below ``root``: ``log_file, value``.

    ``log_file`` is the path relative to ``root``. Lines are split on ``\\n``
    only, so any other byte, ``\\r`` included, stays in ``value``; empty lines
    are rows with an empty value.
    """
    lines = (
        spark.read.option("recursiveFileLookup", "true")
        .option("lineSep", "\n")
        .text(root)
    )
    return lines.select(
        relative_path(F.col("_metadata.file_path"), _root_path(spark, root)).alias("log_file"), "value"
    )
