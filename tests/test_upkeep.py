"""Jobs that correct, repair, share or erase stored data: their laws, on small lines made up for the tests."""

from __future__ import annotations

import hashlib
import hmac
import os

from pyspark.sql import functions as F

from logs import line, table
from sessionlens.functions.labels import pseudonym
from sessionlens.plans import upkeep
from sessionlens.plans.tables import land_parsed_lines


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def test_corrected_sessions_equal_a_full_run(spark, data_root, scratch_dir):
    folder, out = os.path.join(data_root, "sf0.01"), os.path.join(scratch_dir, "out")
    changes = upkeep.session_corrections(spark, folder, out_dir=out)
    kinds = {row["change"] for row in changes.select("change").distinct().collect()}
    assert {"added", "changed"} <= kinds
    buckets, corrected = spark.read.parquet(f"{out}/buckets"), spark.read.parquet(f"{out}/corrected")
    columns = ["client_ip", "start_ms", "end_ms", "hits"]
    assert rows(corrected.select(columns)) == rows(upkeep.sessions_of_buckets(buckets, upkeep.CLOSED_DAY).select(columns))
    assert upkeep.session_changes(corrected, buckets, upkeep.CLOSED_DAY).isEmpty()
    assert rows(upkeep.apply_changes(corrected, changes).select(columns)) == rows(corrected.select(columns))


def test_pseudonyms_are_keyed_hashes(spark):
    for secret in ("short", "long" * 40):
        found = spark.range(1).select(pseudonym(F.lit("10.0.0.1"), secret)).first()[0]
        assert found == hmac.new(secret.encode(), b"10.0.0.1", hashlib.sha256).hexdigest()


def test_release_keeps_clients_apart(spark, scratch_dir):
    values = [line(client="10.0.0.1:1", url="http://a/b?mail=x#y"), line(client="10.0.0.1:2"), line(client="10.0.0.2:1"), "bad"]
    table(spark, values).write.parquet(f"{scratch_dir}/lb_log_lines.parquet")
    first = upkeep.pseudonymized_log_release(spark, scratch_dir, "one").orderBy("line_no").collect()
    again = upkeep.pseudonymized_log_release(spark, scratch_dir, "one").orderBy("line_no").collect()
    other = upkeep.pseudonymized_log_release(spark, scratch_dir).orderBy("line_no").collect()
    assert first == again and first[0]["url"] == "http://a/b"
    for release in (first, other):
        a, b, c = (row["client_key"] for row in release)
        assert a == b != c
    assert first[0]["client_key"] != other[0]["client_key"]


def test_erasing_twice_finds_nothing(spark, scratch_dir):
    texts = [line(client="10.254.0.1:9"), "cut short 10.254.0.1", line(client="10.254.0.12:9"), line(client="110.254.0.1:9")]
    lines = table(spark, texts + texts[2:3])
    history = spark.createDataFrame([("10.254.0.1", 1), ("10.254.0.1", 1), ("10.254.0.12", 1), (None, 1)], "client_ip string, hits int")
    report = upkeep.erase_clients(lines, history, ["10.254.0.1"], scratch_dir)
    assert rows(report) == [("lb_log_lines", "f.log", 5, 2), ("session_history", None, 4, 2)]
    left = [spark.read.parquet(f"{scratch_dir}/{name}.parquet") for name in ("lb_log_lines", "session_history")]
    assert rows(left[0]) == rows(lines.where("line_no > 2")) and left[1].count() == 2
    assert upkeep.erase_clients(*left, ["10.254.0.1"], f"{scratch_dir}/again").isEmpty()


def test_repair_adds_each_line_once(spark, scratch_dir):
    good = line()
    table(spark, [good, good.replace('"GET ', '"GET  '), good + " ", "not a line"]).write.parquet(f"{scratch_dir}/lb_log_lines.parquet")
    typed, rejected = f"{scratch_dir}/typed", f"{scratch_dir}/rejected"
    land_parsed_lines(spark, scratch_dir, typed, rejected)
    for run in ("a", "b"):
        repaired = upkeep.repair_quarantine(spark, typed, rejected, f"{scratch_dir}/{run}")
        assert [row["line_no"] for row in repaired.orderBy("line_no").collect()] == [2, 3]
        assert sorted(row["line_no"] for row in spark.read.parquet(typed).collect()) == [1, 2, 3]
        assert [row["line_no"] for row in spark.read.parquet(f"{scratch_dir}/{run}/quarantine").collect()] == [4]
