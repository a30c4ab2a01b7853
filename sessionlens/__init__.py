"""Session analytics for web load-balancer access logs on Spark DataFrames.

Parse raw access-log lines, label malformed ones, keep successful requests,
split each client's requests into inactivity sessions without gathering a
busy client in one task, and report sessions, rankings, traffic and
delivery quality. See the README for the layout and the scaling design.
"""
