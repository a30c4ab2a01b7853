"""Log lines stored by log file, with an index that tells which files can hold a client.

Layout under ``root``::

    lines/log_file=<name>/    line_no, value
    index/                    log_file, blocks, block, bits: a Bloom filter per log file

A filter never misses a client of its file; about one in a hundred other files is read in
vain. It takes some 10 bits per client and file, however many lines the client has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import workspace
from .operators.parse import parse_logs

#: Clients per block of a filter (one Spark bitmap of 32,768 bits) and bits set for each.
BLOCK_CLIENTS, BITS_PER_CLIENT = 3000, 5

#: Clients, counted once per log file, that one task puts into filters.
CLIENTS_PER_TASK = 200_000


def _block(client: Column, blocks: Column) -> Column:
    return F.pmod(F.xxhash64(client), blocks)


def _positions(client: Column) -> Column:
    """The bits of a client in its block."""
    return F.array(*[F.pmod(F.xxhash64(F.lit(n), client), F.lit(32_768)) for n in range(BITS_PER_CLIENT)])


def _is_set(bits: Column, position: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, (position % 8).cast("int")) == 1


def _index(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema("log_file string, blocks bigint, block bigint, bits binary").parquet(f"{root}/index")


def add_files(spark: SparkSession, root: str, lines: DataFrame) -> None:
    """Store and index the lines (``log_file, line_no, value``) of new log files.

    Files that are in the index already are skipped and never read again. A file
    counts as added once it is indexed, so a stopped call can be repeated.
    """
    lines = lines.select("log_file", "line_no", "value")
    if workspace.exists(spark, f"{root}/index"):
        lines = lines.join(_index(spark, root).select("log_file").distinct(), "log_file", "left_anti")
    # Rebalancing gives each log file few stored files, but splits a file with very many lines.
    lines.hint("rebalance", "log_file").write.mode("append").partitionBy("log_file").parquet(f"{root}/lines")
    clients = workspace.stored(parse_logs(lines, ("client_ip",), keep=("log_file",)).distinct(), "file-clients")
    # Tasks follow the number of clients, so that each sorts a bounded number of them and of their bits.
    tasks = clients.count() // CLIENTS_PER_TASK + 1
    clients = clients.repartition(tasks, "log_file")
    sizes = clients.groupBy("log_file").agg((F.floor(F.count("client_ip") / BLOCK_CLIENTS) + 1).alias("blocks"))
    placed = clients.join(sizes, "log_file").select(
        "log_file", "blocks", _block(F.col("client_ip"), F.col("blocks")).alias("block"), "client_ip"
    )
    # A log file with very many clients is shared by several tasks.
    placed = placed.repartition(tasks, "log_file", "block")
    positions = placed.select("log_file", "blocks", "block", F.explode(_positions(F.col("client_ip"))).alias("position"))
    filters = positions.groupBy("log_file", "blocks", "block").agg(F.bitmap_construct_agg("position").alias("bits"))
    filters.write.mode("append").parquet(f"{root}/index")


def files_with(spark: SparkSession, root: str, clients: Sequence[str]) -> list[str]:
    """Names of the log files that can hold one of ``clients``."""
    asked = F.broadcast(spark.createDataFrame([(client,) for client in clients], "client_ip string"))
    index = _index(spark, root)
    met = index.join(asked, _block(F.col("client_ip"), F.col("blocks")) == F.col("block"))
    held = F.forall(_positions(F.col("client_ip")), lambda position: _is_set(F.col("bits"), position))
    return [row["log_file"] for row in met.where(held).select("log_file").distinct().collect()]


def lines_of(spark: SparkSession, root: str, clients: Sequence[str]) -> DataFrame:
    """Every stored line of ``clients`` (exact addresses): ``log_file, line_no, client_ip, ts, value``.

    Lines need a readable layout, whatever their status; ``ts`` is null if the time
    is unreadable. Only the folders of files that can hold a client are read.
    """
    stored = spark.read.schema("line_no bigint, value string, log_file string").parquet(f"{root}/lines")
    lines = stored.where(F.col("log_file").isin(files_with(spark, root, clients)))
    parsed = parse_logs(lines, ("client_ip", "ts"), keep=("log_file", "line_no", "value"))
    return parsed.where(F.col("client_ip").isin(list(clients))).select("log_file", "line_no", "client_ip", "ts", "value").distinct()
