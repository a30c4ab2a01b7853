"""Builders for hand-made access-log lines used by the tests.

The addresses, agents and URLs are made up for the tests.
"""

from __future__ import annotations

BASE = (
    '2024-01-01T00:00:00.000000Z lb-1 10.0.0.1:1024 10.1.0.1:80 0.00002 0.02 0.00002 200 200 0 10 '
    '"GET /a HTTP/1.1" "agent/1.0 (test; x)" - -'
)


def line(
    ts: str = "2024-01-01T00:00:00.000000Z",
    client: str = "10.0.0.1:1024",
    url: str = "/a",
    elb_status: str = "200",
    backend_status: str = "200",
    request: str | None = None,
    backend: str = "10.1.0.1:80",
    elb: str = "lb-1",
    times: str = "0.00002 0.02 0.00002",
    user_agent: str = "agent/1.0 (test; x)",
    sent: str = "10",
) -> str:
    req = request if request is not None else f"GET {url} HTTP/1.1"
    return (
        f'{ts} {elb} {client} {backend} {times} {elb_status} {backend_status} 0 {sent} '
        f'"{req}" "{user_agent}" - -'
    )


def table(spark, values, log_file: str = "f.log"):
    """A line table (log_file, line_no, value) from raw texts; ``values`` may hold (file, text) pairs."""
    rows = []
    for i, v in enumerate(values, start=1):
        f, text = v if isinstance(v, tuple) else (log_file, v)
        rows.append((f, i, text))
    return spark.createDataFrame(rows, "log_file string, line_no bigint, value string")
