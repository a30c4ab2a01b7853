"""Outages of load balancers and lasting shifts of their load."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.parsing import ntz_from_millis
from ..operators.parse import distinct_lines, parse_logs
from ..operators.sessions import time_bucket
from ..operators.shifts import best_cuts, without_daily_rhythm
from .inputs import LINE_KEY, line_input, valid_rows

WINDOW_MS, HOUR_MS = 300_000, 3_600_000
# A window is bad if at least one request in so many failed.
ONE_IN = 10

# A request that reached no backend has a bare hyphen for the backend's address.
_NO_BACKEND = r"^(\S++ \S++ \S++ )- "


def service_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Unbroken runs of five-minute windows in which a tenth or more of a balancer's requests failed.

    Requests that no backend answered count too, though other queries reject their
    lines. Requests are counted per balancer, window and client first; runs are
    found among the windows, a few hundred rows per balancer and day.
    """
    lines = line_input(spark, folder)
    addressed = lines.withColumn("value", F.regexp_replace("value", _NO_BACKEND, "$1-:- "))
    parsed = parse_logs(addressed, columns=("elb", "client_ip", "elb_status_code", "ts", "ts_ms"), keep=LINE_KEY)
    requests = distinct_lines(
        parsed.where(F.col("ts").isNotNull() & F.col("elb_status_code").isNotNull()).select(
            *LINE_KEY, "elb", "client_ip", "ts_ms", (F.col("elb_status_code") >= 500).alias("failed")
        )
    )
    counted = requests.groupBy("elb", time_bucket("ts_ms", WINDOW_MS).alias("slot"), "client_ip").agg(
        F.count(F.lit(1)).alias("requests"), F.count(F.when(F.col("failed"), 1)).alias("failures")
    )
    windows = counted.groupBy("elb", "slot").agg(F.sum("requests").alias("_all"), F.sum("failures").alias("_failed"))
    bad = windows.where(F.col("_failed") * ONE_IN >= F.col("_all"))
    # In a run without gaps, the slot number and the row number rise together.
    run = F.col("slot") - F.row_number().over(Window.partitionBy("elb").orderBy("slot"))
    runs = bad.select("elb", "slot", run.alias("run"), (F.col("_failed") / F.col("_all")).alias("share"))
    per_client = (
        counted.join(runs, ["elb", "slot"])
        .groupBy("elb", "run", "client_ip")
        .agg(
            F.min("slot").alias("first"),
            F.max("slot").alias("last"),
            F.sum("requests").alias("requests"),
            F.sum("failures").alias("failures"),
            F.max("share").alias("share"),
        )
    )
    return per_client.groupBy("elb", "run").agg(
        ntz_from_millis(F.min("first") * WINDOW_MS).alias("start_ts"),
        ntz_from_millis((F.max("last") + 1) * WINDOW_MS).alias("end_ts"),
        F.sum("requests").alias("requests"),
        F.sum("failures").alias("failures"),
        F.count(F.lit(1)).alias("clients"),
        F.max("share").alias("worst_share"),
    ).drop("run")


def load_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """When each balancer's normal number of requests per hour shifted, and its level before and after.

    Lines are counted per balancer and hour by Spark. What is left is one short series
    per balancer, 8,760 numbers a year, whose cuts are found in one task each.
    """
    rows = valid_rows(spark, folder, ("elb", "ts_ms"))
    hourly = rows.groupBy("elb", time_bucket("ts_ms", HOUR_MS).alias("hour")).agg(F.count("*").alias("lines"))

    def shifts(own: pd.DataFrame) -> pd.DataFrame:
        first = own["hour"].min()
        loads = np.zeros(own["hour"].max() - first + 1)
        loads[own["hour"] - first] = own["lines"]
        cuts = best_cuts(without_daily_rhythm(loads, first))
        levels = [part.mean() for part in np.split(loads, cuts)]
        return pd.DataFrame({"elb": own["elb"].iloc[0], "hour": [first + cut for cut in cuts], "before_mean": levels[:-1], "after_mean": levels[1:]})

    found = hourly.groupBy("elb").applyInPandas(shifts, "elb string, hour bigint, before_mean double, after_mean double")
    return found.select("elb", ntz_from_millis(F.col("hour") * HOUR_MS).alias("shift_hour"), "before_mean", "after_mean")
