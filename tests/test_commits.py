"""A stop between writing and publishing a commit marker leaves nothing half done; ranks; flat top lists."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sessionlens import workspace
from sessionlens.operators.ranking import descending_ranks
from sessionlens.operators.sketches import frequent_items


def test_marker_appears_whole_or_not_at_all(spark, scratch_dir, monkeypatch):
    def stop(*_):
        raise KeyboardInterrupt

    path = f"{scratch_dir}/commits/1"
    with monkeypatch.context() as stopped:
        stopped.setattr(workspace, "publish", stop)
        with pytest.raises(KeyboardInterrupt):
            workspace.write_marker(spark, path, "first")
    assert workspace.list_names(spark, f"{scratch_dir}/commits") == []
    workspace.write_marker(spark, path, "second")
    with pytest.raises(Exception, match="exist"):
        workspace.write_marker(spark, path, "third")
    assert workspace.read_marker(spark, path) == "second"


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_ranks_do_not_depend_on_exchange_reuse(spark, reuse):
    values = spark.range(1_000_000).select((F.col("id") * 37).alias("total"))
    before = spark.conf.get("spark.sql.exchange.reuse", "true")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        ranked = descending_ranks(values, "total")
        assert ranked.where(F.col("rank") != 1_000_000 - F.col("total") / 37).count() == 0
        assert ranked.where(F.col("rank") != F.col("dense_rank")).count() == 0
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)


def test_flat_distribution_still_has_candidates(spark):
    urls = spark.range(40_000).select(F.col("id").cast("string").alias("url"))
    assert frequent_items(urls, "url", 2000).count() >= 20
