"""A store of each day's clients as bitmaps, for exact distinct counts over any range of days.

Layout under ``root``::

    clients/    client_ip, number: every client once, with the number of its bit
    days/day=<d>/    bucket, bits: which clients of a bucket were active that day

Distinct counts of single days can't be added up, but their bitmaps can: a client active on
several days has the same bit in each. A day takes one bit per known client at most, so
ranges are counted without going back to the log.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import workspace
from .functions.parsing import utc_date


def add_days(spark: SparkSession, root: str, hits: DataFrame) -> None:
    """Add the clients of ``hits`` (``client_ip, ts``) to the store.

    Only the list of known clients is read, no stored day. Hits may come late or
    again: a day's bitmaps are united when they are read, so nothing counts twice.
    Calls must not run at the same time.
    """
    active = workspace.stored(hits.select(utc_date(F.col("ts")).alias("day"), "client_ip").distinct(), "active-clients")
    known = f"{root}/clients"
    new, last = active.select("client_ip").distinct(), 0
    if workspace.exists(spark, known):
        numbers = spark.read.parquet(known)
        new, last = new.join(numbers, "client_ip", "left_anti"), numbers.agg(F.max("number")).first()[0] or 0
    # Dense numbers: a row's place in its partition, after the rows of earlier partitions.
    placed = workspace.stored(new.withColumn("id", F.monotonically_increasing_id()).withColumn("part", F.shiftright("id", 33)), "new-clients")
    shifts = []
    for row in placed.groupBy("part").count().orderBy("part").collect():
        shifts.append((row["part"], last + 1 - (row["part"] << 33)))
        last += row["count"]
    shifted = placed.join(F.broadcast(spark.createDataFrame(shifts, "part bigint, shift bigint")), "part")
    shifted.select("client_ip", (F.col("id") + F.col("shift")).alias("number")).write.mode("append").parquet(known)
    bits = active.join(spark.read.parquet(known), "client_ip").groupBy("day", F.bitmap_bucket_number("number").alias("bucket"))
    united = bits.agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits"))
    united.write.mode("append").partitionBy("day").parquet(f"{root}/days")


def _days(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema("bucket bigint, bits binary, day date").parquet(f"{root}/days")


def active_clients(spark: SparkSession, root: str, first: dt.date, last: dt.date) -> int:
    """Distinct clients from day ``first`` through ``last``; only these days are read."""
    bits = _days(spark, root).where(F.col("day").between(first, last)).groupBy("bucket").agg(F.bitmap_or_agg("bits").alias("bits"))
    return bits.agg(F.sum(F.bitmap_count("bits"))).first()[0] or 0


def active_clients_by_range(spark: SparkSession, root: str) -> DataFrame:
    """``first_day, last_day, clients`` for every pair of stored days.

    Each bucket of clients is counted on its own, for all ranges at once: from each
    first day on, days are united one by one. A task holds one bitmap of 4 KB per day.
    """
    stored = _days(spark, root).groupBy("bucket", "day").agg(F.bitmap_or_agg("bits").alias("bits"))
    days = sorted(row["day"] for row in _days(spark, root).select("day").distinct().collect())
    first, last = np.triu_indices(len(days))

    def count(bucket: pa.Table) -> pa.Table:
        bits = np.zeros((len(days), 4096), np.uint8)
        for day, own in zip(bucket["day"].to_pylist(), bucket["bits"].to_pylist()):
            bits[days.index(day)] = np.frombuffer(own, np.uint8)
        ranges = [np.bitwise_count(np.bitwise_or.accumulate(bits[n:], axis=0)).sum(axis=1, dtype=np.int64) for n in range(len(days))]
        columns = [pa.array(first, pa.int32()), pa.array(last, pa.int32()), pa.array(np.concatenate(ranges))]
        return pa.table(columns, ["first", "last", "clients"])

    counts = stored.groupBy("bucket").applyInArrow(count, "first int, last int, clients bigint").groupBy("first", "last").agg(F.sum("clients").alias("clients"))
    day = F.array(*[F.lit(one) for one in days]) if days else F.array().cast("array<date>")
    return counts.select(F.get(day, F.col("first")).alias("first_day"), F.get(day, F.col("last")).alias("last_day"), "clients")
