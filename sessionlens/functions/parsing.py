"""Column expressions that parse one load-balancer access-log line.

Every function here returns a ``Column``; nothing runs in Python per row.
The whole line is matched once: ``regexp_replace`` rewrites a matching line
into its 17 captures, those without spaces first, and ``split`` cuts that
apart at single spaces, which needs no second regex. A line that does not
match comes back unchanged, which a length comparison detects, so the regex
is evaluated exactly once per line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The access-log layout: 13 space-free tokens (the client and backend
# addresses split into host and port at the last usable colon), a quoted
# request, a quoted user agent, then TLS cipher and protocol. Single spaces
# only, nothing before or after. Java regex; \S excludes [ \t\n\x0B\f\r].
# Runs followed by a space, a quote or the end are possessive (``++``, ``*+``):
# they can never give characters back usefully, so this matches exactly what
# the plain greedy form matches, without backtracking. The hosts stay greedy
# so that they end at the last colon that leaves a non-empty port.
LINE_PATTERN = (
    r'^(\S++) (\S++) (\S+):(\S++) (\S+):(\S++) (\S++) (\S++) (\S++) (\S++) (\S++) (\S++) (\S++)'
    r' "([^"]*+)" "([^"]*+)" (\S++) (\S++)\z'
)

# Names of the 17 captures, in order.
FIELD_NAMES = (
    "ts_raw", "elb", "client_ip", "client_port", "backend_ip", "backend_port",
    "request_processing_time", "backend_processing_time", "response_processing_time",
    "elb_status_code", "backend_status_code", "received_bytes", "sent_bytes",
    "request", "user_agent", "ssl_cipher", "ssl_protocol",
)

# The captures without spaces come first, one space apart; the request and the
# user agent, which hold no quote, follow as the last piece with a quote between.
_QUOTED = ("request", "user_agent")
_PLAIN = tuple(name for name in FIELD_NAMES if name not in _QUOTED)
_REPLACEMENT = " ".join(f"${FIELD_NAMES.index(name) + 1}" for name in _PLAIN) + " " + '"'.join(
    f"${FIELD_NAMES.index(name) + 1}" for name in _QUOTED
)
# Separators in the original line total 20 characters, those of the rewritten form 16.
_GROWTH = 16 - 20

# Event time: ISO-8601 local date-time with optional seconds and a 1-9 digit
# fraction, then an optional Z or +-hh:mm offset that is accepted and ignored.
TIMESTAMP_PATTERN = r"^(\d{4}-\d\d-\d\dT\d\d:\d\d(?::\d\d(?:\.\d{1,9})?)?)(?:Z|[+-]\d\d:\d\d)?$"

# Status codes parse like a Java int: optional sign, decimal digits only.
STATUS_PATTERN = r"^[+-]?[0-9]+$"



def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def rewrite_line(value: Column) -> Column:
    """The line with its 17 captures put in order for :func:`split_rewritten`; unchanged when it does not match."""
    return F.regexp_replace(value, LINE_PATTERN, _REPLACEMENT)


def split_rewritten(rewritten: Column, value: Column) -> Column:
    """Array of pieces for :func:`line_field` from :func:`rewrite_line`, or NULL when the layout is invalid.

    Keep the rewritten line in its own column so that the regex runs once.
    """
    matched = F.length(rewritten) == F.length(value) + F.lit(_GROWTH)
    return F.when(matched, F.split(rewritten, " ", len(_PLAIN) + 1))


def line_field(pieces: Column, name: str) -> Column:
    """The capture ``name`` of :data:`FIELD_NAMES` from the pieces of :func:`split_rewritten`."""
    if name in _QUOTED:
        return F.split_part(pieces[len(_PLAIN)], F.lit('"'), F.lit(_QUOTED.index(name) + 1))
    return pieces[_PLAIN.index(name)]


def event_time(ts_raw: Column) -> Column:
    """TIMESTAMP_NTZ of the wall-clock part of ``ts_raw``, read as UTC.

    Impossible dates and times (30 February, hour 24) and any other shape
    give NULL; digits beyond microseconds are truncated.
    """
    local = F.nullif(F.regexp_extract(ts_raw, TIMESTAMP_PATTERN, 1), F.lit(""))
    return local.try_cast("timestamp_ntz")


def epoch_micros(ts_ntz: Column) -> Column:
    """Microseconds since 1970-01-01 of a TIMESTAMP_NTZ, independent of the session time zone."""
    seconds = (ts_ntz - _epoch_ntz()).cast("decimal(24,6)")
    return (seconds * F.lit(1_000_000)).cast("bigint")


def epoch_millis(ts_ntz: Column) -> Column:
    """Milliseconds since 1970-01-01 of a TIMESTAMP_NTZ, floored (so 23:59:59.9995 in 1969 is -1)."""
    seconds = (ts_ntz - _epoch_ntz()).cast("decimal(24,6)")
    return F.floor(seconds * F.lit(1000)).cast("bigint")


def _seconds(count: Column, per_second: int) -> Column:
    """Exact decimal seconds of an integer count of sub-second units."""
    return (count.cast("decimal(20,0)") / F.lit(per_second).cast("decimal(7,0)")).cast("decimal(18,6)")


def ntz_from_millis(ms: Column) -> Column:
    """TIMESTAMP_NTZ for epoch milliseconds, without going through a time zone."""
    return _epoch_ntz() + F.make_dt_interval(secs=_seconds(ms, 1000))


def ntz_from_instant(ts: Column) -> Column:
    """UTC wall clock (TIMESTAMP_NTZ) of a TIMESTAMP instant, whatever the session zone."""
    return ntz_from_micros(F.unix_micros(ts))


def instant_from_ntz(ts_ntz: Column) -> Column:
    """TIMESTAMP instant of a UTC wall clock (TIMESTAMP_NTZ), whatever the session zone."""
    return F.timestamp_micros(epoch_micros(ts_ntz))


def request_url(request: Column) -> Column:
    """Second single-space-separated piece of the request, NULL when missing or empty."""
    return F.nullif(F.split_part(request, F.lit(" "), F.lit(2)), F.lit(""))


def request_method(request: Column) -> Column:
    """Text before the first space of the request, case kept."""
    return F.split_part(request, F.lit(" "), F.lit(1))


def status_code(raw: Column) -> Column:
    """Integer status, or NULL when the text is not a Java-style integer."""
    return F.when(raw.rlike(STATUS_PATTERN), raw.try_cast("int"))


_UNIT_MICROS = {"second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}


def ntz_from_micros(us: Column) -> Column:
    """TIMESTAMP_NTZ for epoch microseconds, without going through a time zone."""
    return _epoch_ntz() + F.make_dt_interval(secs=_seconds(us, 1_000_000))


def truncate_to(unit: str, ts_ntz: Column) -> Column:
    """Start of the UTC second, minute, hour or day holding ``ts_ntz``, as TIMESTAMP_NTZ.

    Computed on epoch microseconds so that no session time zone takes part.
    """
    step = F.lit(_UNIT_MICROS[unit])
    us = epoch_micros(ts_ntz)
    return ntz_from_micros(us - F.pmod(us, step))


def utc_date(ts_ntz: Column) -> Column:
    """Calendar date of a UTC wall clock."""
    return ts_ntz.cast("date")
