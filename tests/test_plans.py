"""Plan shape: the line regex runs once, no Python UDFs, no per-hit shuffle keyed by client alone."""

from __future__ import annotations

import os
import re

from sessionlens.functions.parsing import LINE_PATTERN
from sessionlens.operators import sessions as operators
from sessionlens.plans import sessions, traffic
from sessionlens.plans.inputs import TEXT_COLUMNS, hits
from sessionlens.sinks import hit_table


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_line_regex_evaluated_once(spark, data_root):
    df = sessions.client_time_ranking(spark, os.path.join(data_root, "sf0.001"))
    plan = physical(df)
    assert plan.count("regexp_replace(") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_hot_client_never_shuffled_alone(spark, data_root):
    """Every exchange keyed by client_ip alone sits above an aggregate by (client, bucket)."""
    for query in (sessions.session_durations, sessions.client_time_ranking, sessions.session_url_report):
        lines = physical(query(spark, os.path.join(data_root, "sf0.001"))).splitlines()
        for i, text in enumerate(lines):
            if re.search(r"Exchange hashpartitioning\(client_ip#\d+, \d+\)", text):
                below = "\n".join(lines[i + 1 : i + 4])
                assert "Aggregate" in below, f"{query.__name__}: per-hit exchange on client_ip\n{below}"


def test_hit_lists_stay_out_of_client_exchanges(spark, data_root):
    """Only narrow bucket rows are dealt by client alone."""
    folder = os.path.join(data_root, "sf0.001")
    for query in (sessions.session_records, sessions.session_url_hits, sessions.session_url_report):
        plan = query(spark, folder)._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
        )
        dealt = re.findall(r"Exchange\nInput \[\d+\]: \[(.*?)\]\nArguments: hashpartitioning\(client_ip#\d+, \d+\)", plan)
        assert dealt and not any("part#" in columns for columns in dealt), query.__name__


def test_filters_reach_the_scan(spark, data_root):
    df = traffic.slow_requests(spark, os.path.join(data_root, "sf0.001"))
    plan = physical(df)
    assert "FileScan parquet" in plan
    assert re.search(r"ReadSchema: struct<log_file:string,line_no:bigint,value:string>", plan)


def test_no_python_udfs_anywhere(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for query in (sessions.session_records, sessions.url_transitions, traffic.backend_latency_percentiles):
        plan = physical(query(spark, folder))
        assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_pattern_is_the_one_in_the_plan(spark, data_root):
    plan = physical(sessions.session_durations(spark, os.path.join(data_root, "sf0.001")))
    assert LINE_PATTERN in plan


def test_stored_hits_are_not_moved_again(spark, data_root):
    """With any gap, only the summary of a client's time buckets is shuffled; the sessions are the same."""
    found = hits(spark, os.path.join(data_root, "sf0.001"), columns=TEXT_COLUMNS)
    name = hit_table.write_hits(found, files=5)
    for gap_ms in (300_000, 900_000):
        stored = hit_table.stored_session_durations(spark, name, gap_ms)
        lines = physical(stored).splitlines()
        moved = [n for n, text in enumerate(lines) if "Exchange" in text]
        assert moved and all("Aggregate" in lines[n + 1] for n in moved)
        same = operators.session_durations(found, gap_ms=gap_ms).select(stored.columns)
        assert stored.exceptAll(same).isEmpty() and same.exceptAll(stored).isEmpty()
