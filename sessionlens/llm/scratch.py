"""Intermediate tables of the corpus jobs, kept in the folder all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionlens.workspace import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared work folder and read it back.

    This cuts the lineage: a later loss of an executor repeats reads of the
    written files, not the work that made them. Spark also knows the size of
    the files, so it can choose broadcast joins by size alone.
    """
    spark: SparkSession = df.sparkSession
    path = fresh_dir(spark, name)
    schema = df.schema
    df.write.parquet(path)
    return spark.read.schema(schema).parquet(path)
