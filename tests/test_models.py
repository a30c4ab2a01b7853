"""Prediction quality: each predictor beats its simple baseline on held-out data."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from logs import line, table
from sessionlens.plans import models


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize(
    "query, target, column, floor",
    [
        (models.session_length_prediction, "duration_ms", "predicted_ms", 0.0),
        (models.unique_url_count_prediction, "unique_urls", "predicted_urls", 1.0),
    ],
)
def test_session_predictions_beat_training_median(spark, folder, query, target, column, floor):
    features = models.session_features(spark, folder)
    median = features.where("is_train").agg(F.percentile(F.col(target).cast("double"), 0.5)).first()[0]
    test = features.where("not is_train")
    pred = query(spark, folder)
    assert pred.count() == test.count()
    assert pred.where(F.col(column) < floor).count() == 0
    scored = pred.join(test, ["client_ip", "session_id"]).agg(
        F.avg(F.abs(F.col(column) - F.col(target))).alias("model"),
        F.avg(F.abs(F.lit(median) - F.col(target))).alias("baseline"),
    ).first()
    assert scored.model < scored.baseline


def test_load_forecast_beats_previous_minute(spark, folder):
    forecast = models.next_minute_load_forecast(spark, folder)
    truth = models._with_signals(models.minute_counts(spark, folder))
    scored = forecast.join(truth, ["elb", "minute"]).agg(
        F.avg(F.abs(F.col("forecast") - F.col("n"))).alias("model"),
        F.avg(F.abs(F.coalesce("prev", F.lit(0)) - F.col("n"))).alias("naive"),
        F.count(F.lit(1)).alias("rows"),
        F.min("forecast").alias("lowest"),
    ).first()
    assert scored.rows == forecast.count() and scored.rows % 1440 == 0
    assert scored.lowest >= 0
    assert scored.model < scored.naive


def test_forecast_counts_lines_once(spark, scratch_dir):
    table(spark, [line("2024-03-10T10:00:00Z"), line("2024-03-11T10:00:00Z")]).write.parquet(f"{scratch_dir}/lb_log_lines.parquet")
    forecast = models.next_minute_load_forecast(spark, scratch_dir)
    assert forecast.count() == 1440
    assert not [path for path in forecast.inputFiles() if "lb_log_lines" in path]
