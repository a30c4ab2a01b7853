"""Readers for the tables the jobs run on, stored as Parquet in one folder.

``lb_log_lines`` holds raw access-log lines as delivered (``log_file``,
``line_no``, ``value``); ``lb_log_files`` is the delivery manifest,
``session_history`` the sessions stored by the previous daily run and
``load_balancers`` the balancer registry.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

LOG_LINES = "lb_log_lines"
LOG_FILES = "lb_log_files"
SESSION_HISTORY = "session_history"
LOAD_BALANCERS = "load_balancers"
EVENTS = "events"


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(folder, name))


def log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw log lines: ``log_file, line_no, value``."""
    return read_table(spark, folder, LOG_LINES).select("log_file", "line_no", "value")


def log_files(spark: SparkSession, folder: str) -> DataFrame:
    """The delivery manifest."""
    return read_table(spark, folder, LOG_FILES)


def session_history(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions stored by the previous run."""
    return read_table(spark, folder, SESSION_HISTORY)


def load_balancers(spark: SparkSession, folder: str) -> DataFrame:
    """The load-balancer registry (a handful of rows)."""
    return read_table(spark, folder, LOAD_BALANCERS)


def events(spark: SparkSession, folder: str) -> DataFrame:
    """A generic event table (``user_id``, ``ts``, ``event_type`` ...)."""
    return read_table(spark, folder, EVENTS)
