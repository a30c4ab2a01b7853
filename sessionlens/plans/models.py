"""Predictions from the session and traffic tables: session length, distinct URLs, next-minute load.

The session predictors are medians (the value minimising mean absolute
error), conditioned on what is known when a session starts: the client's
own training sessions, or else the kind of page it landed on. How many sessions a
client needs for that is chosen on the last training day, with earlier days as
training. The load
forecast blends recent minutes with the same time a day earlier; its blend
weight is chosen on the day before the forecast day, never on the day
being forecast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import workspace
from ..functions.parsing import ntz_from_millis, truncate_to
from ..operators import reports, sessions
from ..operators.sessions import DEFAULT_GAP_MS
from .inputs import hits, valid_rows

# Sessions starting before this instant (UTC) train the session predictors.
SPLIT_AT = dt.datetime(2024, 3, 10)

# The last training day validates the settings below; they are chosen on it
# with the days before it as training, never on the sessions being predicted.
VALIDATION_DAYS = 1

# Candidates for how many training sessions a client needs before its own median is trusted.
CLIENT_MINIMUMS = (3, 5, 10, 20, 10**9)

# Accuracy of the medians: a rank error of at most one in so many, in bounded memory.
MEDIAN_ACCURACY = 1000

# A landing-page kind needs this many training sessions to get its own median.
MIN_KIND_SESSIONS = 20

# The day whose minutes are forecast, and the day used to choose the blend.
FORECAST_DAY = dt.date(2024, 3, 11)
MINUTE_MS = 60_000
RECENT_MINUTES = 10
BLEND_WEIGHTS = (0.0, 0.25, 0.5, 0.75, 1.0)


def page_kind(url: Column) -> Column:
    """Host and first path segment of a URL (query dropped), e.g. ``shop.example.com:443/p``."""
    no_scheme = F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://", "")
    return F.regexp_extract(no_scheme, r"^([^/?#]*/?[^/?#]*)", 1)


def session_features(spark: SparkSession, folder: str) -> DataFrame:
    """One row per session: start, landing URL and kind, duration, distinct URLs, and the split."""
    h = hits(spark, folder, columns=("client_ip", "ts_ms", "ts", "url"))
    summary = sessions.bucket_summary(
        h.select("client_ip", "ts_ms", "ts", "url"),
        ("client_ip",),
        DEFAULT_GAP_MS,
        extra=[F.min(F.struct("ts", "url")).alias("_in"), F.min("ts").alias("_min_ts")],
    )
    numbered = sessions.number_buckets(summary, ("client_ip",))
    per_session = numbered.groupBy("client_ip", "session_id").agg(
        F.min("_min_ts").alias("start_ts"),
        F.min("_in")["url"].alias("entry_url"),
        (F.max("last_ms") - F.min("first_ms")).alias("duration_ms"),
    )
    unique = reports.session_url_counts(h).groupBy("client_ip", "session_id").agg(
        F.count(F.lit(1)).alias("unique_urls")
    )
    return per_session.join(unique, ["client_ip", "session_id"], "inner").select(
        "*",
        page_kind(F.col("entry_url")).alias("kind"),
        (F.col("start_ts") < F.lit(SPLIT_AT.isoformat(sep=" ")).cast("timestamp_ntz")).alias("is_train"),
    )


def median_predictions(
    features: DataFrame,
    target: str,
    out: str,
    floor: float = 0.0,
    min_client_sessions: int = 10,
    train_flag: str = "is_train",
) -> DataFrame:
    """Predict ``target`` for sessions not flagged as training.

    The median of all training sessions of the client once it has
    ``min_client_sessions`` of them, else of the landing kind, else of all.
    """
    t = F.col(target).cast("double")
    median = F.percentile_approx(t, 0.5, MEDIAN_ACCURACY)
    train = features.where(F.col(train_flag))
    clients = train.groupBy("client_ip").agg(median.alias("_client_median"), F.count(F.lit(1)).alias("_client_n"))
    kinds = train.groupBy("kind").agg(median.alias("_kind_median"), F.count(F.lit(1)).alias("_kind_n"))
    overall = train.agg(median).first()[0]
    test = features.where(~F.col(train_flag)).join(clients, "client_ip", "left").join(kinds, "kind", "left")
    guess = (
        F.when(F.col("_client_n") >= min_client_sessions, F.col("_client_median"))
        .when(F.col("_kind_n") >= MIN_KIND_SESSIONS, F.col("_kind_median"))
        .otherwise(F.lit(overall).cast("double"))
    )
    return test.select(
        "client_ip", "session_id", F.greatest(F.coalesce(guess, F.lit(floor)), F.lit(floor)).alias(out), target
    )


def choose_minimum(features: DataFrame, target: str, floor: float) -> int:
    """The number of client sessions with the lowest mean absolute error on the validation days."""
    start = SPLIT_AT - dt.timedelta(days=VALIDATION_DAYS)
    early = features.where(F.col("is_train")).withColumn(
        "is_fit", F.col("start_ts") < F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz")
    )
    scores = []
    for min_n in CLIENT_MINIMUMS:
        pred = median_predictions(early, target, "_p", floor, min_n, train_flag="is_fit")
        mae = pred.agg(F.avg(F.abs(F.col("_p") - F.col(target)))).first()[0]
        scores.append((float("inf") if mae is None else mae, min_n))
    return min(scores)[1]


def predict_sessions(spark: SparkSession, folder: str, target: str, out: str, floor: float) -> DataFrame:
    """Choose the client minimum on validation days, then predict every session after the split."""
    path = workspace.fresh_dir(spark, "session-features")
    session_features(spark, folder).write.parquet(path)
    features = spark.read.parquet(path)
    min_n = choose_minimum(features, target, floor)
    return median_predictions(features, target, out, floor, min_n).select("client_ip", "session_id", out)


def session_length_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted duration (ms) of every session starting on or after the split."""
    return predict_sessions(spark, folder, "duration_ms", "predicted_ms", 0.0)


def unique_url_count_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted number of distinct URLs of every session starting on or after the split."""
    return predict_sessions(spark, folder, "unique_urls", "predicted_urls", 1.0)


def minute_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per balancer and minute over a complete minute grid (0 for empty minutes).

    The grid spans, per balancer, its first minute with lines to the end of
    the forecast day: a handful of balancers times a few thousand minutes.
    """
    v = valid_rows(spark, folder, ("elb", "ts"))
    counts = v.groupBy("elb", truncate_to("minute", F.col("ts")).alias("minute")).agg(F.count(F.lit(1)).alias("n"))
    end_ms = int(dt.datetime.combine(FORECAST_DAY + dt.timedelta(days=1), dt.time()).replace(tzinfo=dt.timezone.utc).timestamp() * 1000) - MINUTE_MS
    first = counts.groupBy("elb").agg(F.min("minute").alias("first"))
    first_ms = F.floor((F.col("first").cast("date").cast("timestamp_ntz") - F.lit("1970-01-01").cast("timestamp_ntz")).cast("decimal(24,6)") * 1000)
    grid = first.select(
        "elb",
        F.explode(F.sequence(first_ms.cast("bigint"), F.lit(end_ms), F.lit(MINUTE_MS))).alias("m_ms"),
    ).select("elb", ntz_from_millis(F.col("m_ms")).alias("minute"))
    return grid.join(counts, ["elb", "minute"], "left").select("elb", "minute", F.coalesce("n", F.lit(0)).alias("n"))


def _with_signals(counts: DataFrame) -> DataFrame:
    """Add the previous minute, the mean of recent minutes and the same minutes a day earlier."""
    w = Window.partitionBy("elb").orderBy("minute")
    recent = w.rowsBetween(-RECENT_MINUTES, -1)
    day_before = w.rowsBetween(-1440 - 5, -1440 + 5)
    return counts.select(
        "*",
        F.lag("n", 1).over(w).alias("prev"),
        F.avg("n").over(recent).alias("recent"),
        F.avg("n").over(day_before).alias("yesterday"),
        F.count("n").over(day_before).alias("_yn"),
        F.col("minute").cast("date").alias("day"),
    )


def _blend(weight: float) -> Column:
    y = F.when(F.col("_yn") > 0, F.col("yesterday"))
    return F.coalesce(F.lit(weight) * F.col("recent") + F.lit(1 - weight) * y, F.col("recent"), F.lit(0.0))


def next_minute_load_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast requests per balancer for every minute of the forecast day from earlier minutes only."""
    # Read for choosing the blend and for the forecast; the lines are counted once.
    signals = _with_signals(workspace.stored(minute_counts(spark, folder), "minute-counts"))
    seen_before = signals.where((F.col("day") < F.lit(FORECAST_DAY)) & (F.col("n") > 0)).select("elb").distinct()
    signals = signals.join(seen_before, "elb", "left_semi")
    tune_day = FORECAST_DAY - dt.timedelta(days=1)
    tune = signals.where(F.col("day") == F.lit(tune_day))
    errors = tune.agg(*[F.avg(F.abs(_blend(wt) - F.col("n"))).alias(f"w{i}") for i, wt in enumerate(BLEND_WEIGHTS)])
    scores = errors.first()
    best = min(range(len(BLEND_WEIGHTS)), key=lambda i: (scores[f"w{i}"] is None, scores[f"w{i}"]))
    test = signals.where(F.col("day") == F.lit(FORECAST_DAY))
    return test.select("elb", "minute", F.greatest(_blend(BLEND_WEIGHTS[best]), F.lit(0.0)).alias("forecast"))
