"""File sources and sinks: plain and gzip scans, the job's two outputs, refusal of existing folders."""

from __future__ import annotations

import gzip
import os

import pytest

from logs import line
from sessionlens.job import analyze_log_files
from sessionlens.sinks.files import write_ranking
from sessionlens.sources.logfiles import read_log_files


def write_lines(path: str, lines: list[str], compress: bool) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = ("\n".join(lines) + "\n").encode("utf-8")
    if compress:
        with gzip.open(path, "wb") as fh:
            fh.write(data)
    else:
        with open(path, "wb") as fh:
            fh.write(data)


def test_scan_plain_and_gzip(spark, scratch_dir):
    root = os.path.join(scratch_dir, "in")
    write_lines(os.path.join(root, "a", "x.log.gz"), ["one", "", "trois é"], True)
    write_lines(os.path.join(root, "b", "y.log"), ["two\r", "zwei"], False)
    rows = sorted((r.log_file, r.value) for r in read_log_files(spark, root).collect())
    assert rows == sorted(
        [("a/x.log.gz", "one"), ("a/x.log.gz", ""), ("a/x.log.gz", "trois é"), ("b/y.log", "two\r"), ("b/y.log", "zwei")]
    )


def test_corrupt_gzip_fails(spark, scratch_dir):
    root = os.path.join(scratch_dir, "in")
    os.makedirs(root)
    # Deliberately corrupt gzip bytes, made up for the test.
    with open(os.path.join(root, "bad.log.gz"), "wb") as fh:
        fh.write(b"\x1f\x8b\x08\x00 this is not really gzip data")
    with pytest.raises(Exception):
        read_log_files(spark, root).collect()


GOLDEN = [
    line(ts="2015-07-22T09:00:28.019143Z", client="1.1.1.1:80", url="/1"),
    line(ts="2015-07-22T09:01:28.019143Z", client="1.1.1.1:80", url="/2"),
    line(ts="2015-07-22T09:16:28.019143Z", client="1.1.1.1:80", url="/3"),
    line(ts="2015-07-22T10:00:28.019143Z", client="1.1.1.1:80", url="/4"),
    line(ts="2015-07-23T10:00:28.019143Z", client="9.9.9.9:80", url="/5"),
]


def read_text_folder(path: str) -> str:
    parts = sorted(p for p in os.listdir(path) if p.startswith("part-"))
    return "".join(open(os.path.join(path, p), encoding="utf-8").read() for p in parts)


@pytest.mark.parametrize("single_file", [False, True])
def test_job_writes_report_and_ranking(spark, scratch_dir, single_file):
    root = os.path.join(scratch_dir, "in")
    write_lines(os.path.join(root, "l.log.gz"), GOLDEN[:3], True)
    write_lines(os.path.join(root, "m.log"), GOLDEN[3:] + ["garbage line"], False)
    out = os.path.join(scratch_dir, "out")
    ranking = analyze_log_files(spark, root, out, single_file=single_file)
    assert [(r.client_ip, r.total_session_ms) for r in ranking.collect()] == [("1.1.1.1", 960000), ("9.9.9.9", 0)]
    assert read_text_folder(os.path.join(out, "client_ranking")) == "(960000,1.1.1.1)\n(0,9.9.9.9)\n"
    if single_file:
        assert len([p for p in os.listdir(os.path.join(out, "client_ranking")) if p.startswith("part-")]) == 1
    records = spark.read.option("multiLine", True).csv(os.path.join(out, "session_report")).collect()
    assert sorted(tuple(r) for r in records) == sorted(
        [
            ("1.1.1.1", "2015-07-22T09:00:28.019143Z", "2015-07-22T09:16:28.019143Z", "/1---1\n/2---1\n/3---1", "/1\n/2\n/3"),
            ("1.1.1.1", "2015-07-22T10:00:28.019143Z", "2015-07-22T10:00:28.019143Z", "/4---1", "/4"),
            ("9.9.9.9", "2015-07-23T10:00:28.019143Z", "2015-07-23T10:00:28.019143Z", "/5---1", "/5"),
        ]
    )
    with pytest.raises(FileExistsError):
        analyze_log_files(spark, root, out)


def test_ranking_file_order_across_part_files(spark, scratch_dir):
    rows = [(f"10.0.{i % 7}.{i}", (i * 7919) % 1000) for i in range(300)]
    df = spark.createDataFrame(rows, "client_ip string, total_session_ms bigint").repartition(5)
    out = os.path.join(scratch_dir, "rank")
    write_ranking(df, out)
    got = read_text_folder(out).splitlines()
    want = [f"({t},{ip})" for ip, t in sorted(rows, key=lambda r: (-r[1], r[0]))]
    assert got == want
    with pytest.raises(Exception):
        write_ranking(df, out)


def test_scan_keeps_unusual_file_names(spark, scratch_dir):
    root = os.path.join(scratch_dir, "in")
    # Names with a space, a plus sign and a percent sign, made up for the test.
    write_lines(os.path.join(root, "a b+c", "x%41.log"), ["one"], False)
    write_lines(os.path.join(root, "d", "é+1.log.gz"), ["two"], True)
    rows = sorted((r.log_file, r.value) for r in read_log_files(spark, root).collect())
    assert rows == [("a b+c/x%41.log", "one"), ("d/é+1.log.gz", "two")]
