"""Plain SQL (DuckDB dialect) stating what the queries return.

Each constant computes one query's result over the tables registered as
views under their own names. They are written the plain way (full regex
match, ``lag`` plus a running sum per client) as an independent check on
the Spark plans, which are built for scale instead.
"""

from __future__ import annotations

# Shared CTEs: distinct lines, parsed fields, valid lines, hits, sessions.
_PARSED = r"""
lines AS (SELECT DISTINCT log_file, line_no, value FROM lb_log_lines),
m AS (
  SELECT log_file, line_no, value,
    regexp_matches(value, '^(\S+) (\S+) (\S+):(\S+) (\S+):(\S+) (\S+) (\S+) (\S+) (\S+) (\S+) (\S+) (\S+) "([^"]*)" "([^"]*)" (\S+) (\S+)\z') AS ok,
    regexp_extract(value, '^(\S+) (\S+) (\S+):(\S+) (\S+):(\S+) (\S+) (\S+) (\S+) (\S+) (\S+) (\S+) (\S+) "([^"]*)" "([^"]*)" (\S+) (\S+)\z',
      ['ts_raw','elb','client_ip','client_port','backend_ip','backend_port','rpt','bpt','spt','elb_s','be_s','rb','sb','request','user_agent','ssl_cipher','ssl_protocol']) AS g
  FROM lines
),
f AS (
  SELECT log_file, line_no, value, ok,
    CASE WHEN ok THEN g.ts_raw END AS ts_raw,
    CASE WHEN ok THEN g.elb END AS elb,
    CASE WHEN ok THEN g.client_ip END AS client_ip,
    CASE WHEN ok THEN TRY_CAST(g.client_port AS INTEGER) END AS client_port,
    CASE WHEN ok THEN g.backend_ip END AS backend_ip,
    CASE WHEN ok THEN TRY_CAST(g.backend_port AS INTEGER) END AS backend_port,
    CASE WHEN ok THEN TRY_CAST(g.rpt AS DOUBLE) END AS request_processing_time,
    CASE WHEN ok THEN TRY_CAST(g.bpt AS DOUBLE) END AS backend_processing_time,
    CASE WHEN ok THEN TRY_CAST(g.spt AS DOUBLE) END AS response_processing_time,
    CASE WHEN ok AND regexp_full_match(g.elb_s, '[+-]?[0-9]+') THEN TRY_CAST(g.elb_s AS INTEGER) END AS elb_status_code,
    CASE WHEN ok AND regexp_full_match(g.be_s, '[+-]?[0-9]+') THEN TRY_CAST(g.be_s AS INTEGER) END AS backend_status_code,
    CASE WHEN ok THEN TRY_CAST(g.rb AS BIGINT) END AS received_bytes,
    CASE WHEN ok THEN TRY_CAST(g.sb AS BIGINT) END AS sent_bytes,
    CASE WHEN ok THEN g.request END AS request,
    CASE WHEN ok THEN g.user_agent END AS user_agent,
    CASE WHEN ok THEN g.ssl_cipher END AS ssl_cipher,
    CASE WHEN ok THEN g.ssl_protocol END AS ssl_protocol,
    CASE WHEN ok THEN regexp_extract(g.ts_raw,
      '^(\d{4})-(\d\d)-(\d\d)T(\d\d):(\d\d)(?::(\d\d)(?:\.(\d{1,9}))?)?(?:Z|[+-]\d\d:\d\d)?$',
      ['y','mo','d','h','mi','s','fr']) END AS t,
    CASE WHEN ok THEN regexp_matches(g.ts_raw,
      '^(\d{4})-(\d\d)-(\d\d)T(\d\d):(\d\d)(?::(\d\d)(?:\.(\d{1,9}))?)?(?:Z|[+-]\d\d:\d\d)?$') END AS t_ok
  FROM m
),
u AS (
  SELECT *,
    CASE WHEN t_ok AND TRY_CAST(t.h AS INTEGER) < 24 AND TRY_CAST(t.mi AS INTEGER) < 60
              AND coalesce(TRY_CAST(nullif(t.s, '') AS INTEGER), 0) < 60
         THEN epoch_us(TRY_CAST(t.y || '-' || t.mo || '-' || t.d AS DATE))
              + TRY_CAST(t.h AS BIGINT) * 3600000000 + TRY_CAST(t.mi AS BIGINT) * 60000000
              + coalesce(TRY_CAST(nullif(t.s, '') AS BIGINT), 0) * 1000000
              + coalesce(TRY_CAST(nullif(rpad(left(t.fr, 6), 6, '0'), '000000') AS BIGINT), 0)
    END AS us,
    nullif(split_part(request, ' ', 2), '') AS url
  FROM f
),
parsed AS (
  SELECT log_file, line_no, value, ts_raw, elb, client_ip, client_port, backend_ip, backend_port,
    request_processing_time, backend_processing_time, response_processing_time,
    elb_status_code, backend_status_code, received_bytes, sent_bytes, request, user_agent,
    ssl_cipher, ssl_protocol,
    make_timestamp(us) AS ts,
    CAST((us - (((us % 1000) + 1000) % 1000)) // 1000 AS BIGINT) AS ts_ms,
    CASE WHEN ok THEN url END AS url,
    CASE WHEN NOT ok THEN 'bad_format'
         WHEN us IS NULL THEN 'bad_timestamp'
         WHEN url IS NULL THEN 'bad_request'
         WHEN elb_status_code IS NULL OR backend_status_code IS NULL THEN 'bad_status'
    END AS reject_reason,
    us
  FROM u
),
valid AS (SELECT * FROM parsed WHERE reject_reason IS NULL),
hits AS (
  SELECT log_file, line_no, client_ip, ts_raw, ts, ts_ms, url, us
  FROM valid WHERE elb_status_code = 200 AND backend_status_code = 200
),
gaps AS (
  SELECT *, CASE WHEN ts_ms - lag(ts_ms) OVER (PARTITION BY client_ip ORDER BY ts_ms) > 900000
                 THEN 1 ELSE 0 END AS is_new
  FROM hits
),
sessioned AS (
  SELECT *, CAST(sum(is_new) OVER (PARTITION BY client_ip ORDER BY ts_ms
                 RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS session_id
  FROM gaps
),
sessions AS (
  SELECT client_ip, session_id,
    first(ts_raw ORDER BY ts, ts_raw) AS session_start,
    first(ts_raw ORDER BY ts DESC, ts_raw DESC) AS session_end,
    min(ts) AS start_ts, max(ts) AS end_ts,
    CAST(max(ts_ms) - min(ts_ms) AS BIGINT) AS duration_ms,
    CAST(count(*) AS BIGINT) AS hit_count
  FROM sessioned GROUP BY client_ip, session_id
)
"""

_WITH = "WITH " + _PARSED.strip() + "\n"

PARSE_LOG_LINES_SQL = _WITH + """
SELECT log_file, line_no, ts_raw, elb, client_ip, client_port, backend_ip, backend_port,
  request_processing_time, backend_processing_time, response_processing_time,
  elb_status_code, backend_status_code, received_bytes, sent_bytes, request, user_agent,
  ssl_cipher, ssl_protocol, ts, ts_ms, url, reject_reason
FROM parsed
"""

LOG_EVENT_TIME_SQL = _WITH + """
SELECT log_file, line_no, ts_raw, ts, ts_ms FROM parsed WHERE reject_reason IS DISTINCT FROM 'bad_format'
"""

REQUEST_URL_SQL = _WITH + """
SELECT log_file, line_no, request, url FROM parsed WHERE reject_reason IS DISTINCT FROM 'bad_format'
"""

TYPED_HITS_SQL = _WITH + """
SELECT log_file, line_no, client_ip, ts_raw, ts, ts_ms, url, elb_status_code, backend_status_code FROM valid
"""

SUCCESSFUL_HITS_SQL = _WITH + """
SELECT log_file, line_no, client_ip, ts_raw, ts, ts_ms, url FROM hits
"""

DROP_MALFORMED_LINES_SQL = _WITH + """
SELECT log_file, line_no, value FROM valid
"""

QUARANTINE_BAD_LINES_SQL = _WITH + """
SELECT log_file, line_no, value, reject_reason FROM parsed WHERE reject_reason IS NOT NULL
"""

REJECT_REASON_COUNTS_SQL = _WITH + """
SELECT reject_reason, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT log_file) AS BIGINT) AS files
FROM parsed WHERE reject_reason IS NOT NULL GROUP BY reject_reason
"""

DEDUPE_REDELIVERED_LINES_SQL = """
SELECT DISTINCT log_file, line_no, value FROM lb_log_lines
"""

DUPLICATE_REQUEST_LINES_SQL = """
SELECT log_file, value, CAST(count(DISTINCT line_no) AS BIGINT) AS copies, min(line_no) AS first_line_no
FROM lb_log_lines GROUP BY log_file, value HAVING count(DISTINCT line_no) >= 2
"""

SESSIONIZE_HITS_SQL = _WITH + """
SELECT log_file, line_no, client_ip, ts_raw, ts, ts_ms, url, session_id FROM sessioned
"""

SESSION_DURATIONS_SQL = _WITH + """
SELECT client_ip, session_id, session_start, session_end, duration_ms, hit_count FROM sessions
"""

SESSION_BOUNDS_SQL = _WITH + """
SELECT client_ip, session_id, session_start, session_end, start_ts, end_ts FROM sessions
"""

SESSION_URL_COUNTS_SQL = _WITH + """
SELECT client_ip, session_id, url, CAST(count(*) AS BIGINT) AS hit_count
FROM sessioned GROUP BY client_ip, session_id, url
"""

TOTAL_SESSION_TIME_SQL = _WITH + """
SELECT client_ip, CAST(sum(duration_ms) AS BIGINT) AS total_session_ms, CAST(count(*) AS BIGINT) AS sessions
FROM sessions GROUP BY client_ip
"""

CLIENT_TIME_RANKING_SQL = _WITH + """
SELECT client_ip, CAST(sum(duration_ms) AS BIGINT) AS total_session_ms
FROM sessions GROUP BY client_ip ORDER BY total_session_ms DESC, client_ip
"""

RANKING_LINES_SQL = _WITH + """
SELECT '(' || CAST(sum(duration_ms) AS BIGINT) || ',' || client_ip || ')' AS value
FROM sessions GROUP BY client_ip ORDER BY sum(duration_ms) DESC, client_ip
"""

TOP_CLIENTS_SQL = _WITH + """
SELECT CAST(row_number() OVER (ORDER BY total_session_ms DESC, client_ip) AS INTEGER) AS position,
  client_ip, total_session_ms
FROM (SELECT client_ip, CAST(sum(duration_ms) AS BIGINT) AS total_session_ms FROM sessions GROUP BY client_ip)
ORDER BY position LIMIT 10
"""

CLIENT_RANK_POSITIONS_SQL = _WITH + """
SELECT client_ip, total_session_ms,
  CAST(rank() OVER (ORDER BY total_session_ms DESC) AS INTEGER) AS rank,
  CAST(dense_rank() OVER (ORDER BY total_session_ms DESC) AS INTEGER) AS dense_rank,
  CASE WHEN sum(total_session_ms) OVER () <> 0
       THEN total_session_ms / CAST(sum(total_session_ms) OVER () AS DOUBLE) END AS share
FROM (SELECT client_ip, CAST(sum(duration_ms) AS BIGINT) AS total_session_ms FROM sessions GROUP BY client_ip)
"""

CLIENT_SESSION_STATS_SQL = _WITH + """
SELECT client_ip, CAST(count(*) AS BIGINT) AS sessions, CAST(sum(hit_count) AS BIGINT) AS hits,
  CAST(sum(duration_ms) AS BIGINT) AS total_ms, max(duration_ms) AS max_ms,
  avg(duration_ms) AS avg_ms, CAST(count(*) FILTER (WHERE hit_count >= 2) AS BIGINT) AS multi_hit_sessions,
  min(start_ts) AS first_ts, max(end_ts) AS last_ts
FROM sessions GROUP BY client_ip
"""

LONGEST_SESSION_PER_CLIENT_SQL = _WITH + """
SELECT client_ip, max(duration_ms) AS longest_session_ms,
  first(session_start ORDER BY duration_ms DESC, start_ts) AS longest_start,
  CAST(sum(duration_ms) AS BIGINT) AS total_session_ms
FROM sessions GROUP BY client_ip
"""

AVERAGE_SESSION_TIME_SQL = _WITH + """
SELECT CAST(count(*) AS BIGINT) AS sessions, CAST(sum(duration_ms) AS BIGINT) AS total_ms,
  sum(duration_ms) / CAST(count(*) AS DOUBLE) AS avg_session_ms,
  avg(duration_ms) FILTER (WHERE hit_count >= 2) AS avg_multi_hit_ms
FROM sessions
"""

UNIQUE_URLS_PER_SESSION_SQL = _WITH + """
SELECT client_ip, session_id, CAST(count(DISTINCT url) AS BIGINT) AS unique_urls, CAST(count(*) AS BIGINT) AS hit_count
FROM sessioned GROUP BY client_ip, session_id
"""

HITS_PER_SESSION_DISTRIBUTION_SQL = _WITH + """
SELECT hit_count AS hits, CAST(count(*) AS BIGINT) AS sessions, CAST(count(DISTINCT client_ip) AS BIGINT) AS clients
FROM sessions GROUP BY hit_count
"""

SESSION_DURATION_HISTOGRAM_SQL = _WITH + """
, b(lower_ms) AS (VALUES (0), (1), (60000), (300000), (900000), (1800000), (3600000), (14400000)),
bucketed AS (
  SELECT CASE WHEN duration_ms >= 14400000 THEN 14400000 WHEN duration_ms >= 3600000 THEN 3600000
              WHEN duration_ms >= 1800000 THEN 1800000 WHEN duration_ms >= 900000 THEN 900000
              WHEN duration_ms >= 300000 THEN 300000 WHEN duration_ms >= 60000 THEN 60000
              WHEN duration_ms >= 1 THEN 1 ELSE 0 END AS lower_ms, hit_count
  FROM sessions
)
SELECT CAST(b.lower_ms AS BIGINT) AS lower_ms, CAST(count(x.lower_ms) AS BIGINT) AS sessions,
  CAST(coalesce(sum(x.hit_count), 0) AS BIGINT) AS hits
FROM b LEFT JOIN bucketed x ON x.lower_ms = b.lower_ms GROUP BY b.lower_ms
"""

_EDGES = """
, edges AS (
  SELECT client_ip, session_id,
    first(url ORDER BY ts, url) AS entry_url,
    first(url ORDER BY ts DESC, url DESC) AS exit_url,
    count(*) AS hit_count
  FROM sessioned GROUP BY client_ip, session_id
)
"""

LANDING_EXIT_PAGES_SQL = _WITH + _EDGES + """
SELECT url, CAST(sum(e) AS BIGINT) AS entries, CAST(sum(x) AS BIGINT) AS exits, CAST(sum(s) AS BIGINT) AS single_hit
FROM (
  SELECT entry_url AS url, 1 AS e, 0 AS x, CASE WHEN hit_count = 1 THEN 1 ELSE 0 END AS s FROM edges
  UNION ALL
  SELECT exit_url AS url, 0 AS e, 1 AS x, 0 AS s FROM edges
) GROUP BY url
"""

BOUNCE_RATE_BY_LANDING_URL_SQL = _WITH + _EDGES + """
SELECT entry_url AS url, CAST(count(*) AS BIGINT) AS sessions,
  CAST(count(*) FILTER (WHERE hit_count = 1) AS BIGINT) AS bounces,
  count(*) FILTER (WHERE hit_count = 1) / CAST(count(*) AS DOUBLE) AS bounce_rate
FROM edges GROUP BY entry_url
"""

URL_TRANSITIONS_SQL = _WITH + """
, ordered AS (
  SELECT client_ip, session_id, url AS from_url,
    lead(url) OVER (PARTITION BY client_ip, session_id ORDER BY ts, url, log_file, line_no) AS to_url
  FROM sessioned
)
SELECT from_url, to_url, CAST(count(*) AS BIGINT) AS transitions,
  CAST(count(DISTINCT (client_ip, session_id)) AS BIGINT) AS sessions
FROM ordered WHERE to_url IS NOT NULL GROUP BY from_url, to_url
"""

URL_POPULARITY_SQL = _WITH + """
SELECT url, CAST(count(*) AS BIGINT) AS hits, CAST(count(DISTINCT client_ip) AS BIGINT) AS clients,
  CAST(count(DISTINCT (client_ip, session_id)) AS BIGINT) AS sessions
FROM sessioned GROUP BY url
"""

CONCURRENT_SESSIONS_BY_MINUTE_SQL = _WITH + """
, spans AS (
  SELECT client_ip, date_trunc('minute', start_ts) AS m0, date_trunc('minute', end_ts) AS m1 FROM sessions
)
SELECT minute, CAST(count(*) AS BIGINT) AS active_sessions, CAST(count(DISTINCT client_ip) AS BIGINT) AS active_clients
FROM (SELECT client_ip, unnest(generate_series(m0, m1, INTERVAL 1 MINUTE)) AS minute FROM spans)
GROUP BY minute
"""

DAILY_ACTIVE_CLIENTS_SQL = _WITH + """
, d AS (
  SELECT CAST(ts AS DATE) AS day, CAST(count(DISTINCT client_ip) AS BIGINT) AS clients, CAST(count(*) AS BIGINT) AS hits
  FROM hits GROUP BY 1
), s AS (SELECT CAST(start_ts AS DATE) AS day, count(*) AS n FROM sessions GROUP BY 1)
SELECT d.day, d.clients, d.hits, CAST(coalesce(s.n, 0) AS BIGINT) AS sessions_started
FROM d LEFT JOIN s ON s.day = d.day
"""

RETURNING_CLIENTS_SQL = _WITH + """
, cd AS (SELECT DISTINCT client_ip, CAST(ts AS DATE) AS day FROM hits),
flags AS (
  SELECT day,
    EXISTS (SELECT 1 FROM cd n WHERE n.client_ip = cd.client_ip AND n.day = cd.day + 1) AS returned,
    NOT EXISTS (SELECT 1 FROM cd p WHERE p.client_ip = cd.client_ip AND p.day < cd.day) AS is_new,
    NOT EXISTS (SELECT 1 FROM cd o WHERE o.client_ip = cd.client_ip AND o.day <> cd.day) AS single_day
  FROM cd
)
SELECT day, CAST(count(*) AS BIGINT) AS active, CAST(count(*) FILTER (WHERE returned) AS BIGINT) AS returned,
  CAST(count(*) FILTER (WHERE is_new) AS BIGINT) AS new_clients,
  CAST(count(*) FILTER (WHERE single_day) AS BIGINT) AS one_day_only
FROM flags GROUP BY day
"""

CLIENT_SESSION_LOOKUP_SQL = _WITH + """
SELECT client_ip, session_id, session_start, session_end, duration_ms, hit_count FROM sessions
WHERE client_ip = '10.255.0.1'
"""

SESSION_GAP_SWEEP_SQL = _WITH + """
, g(gap_ms) AS (VALUES (300000), (600000), (900000), (1800000), (3600000)),
flagged AS (
  SELECT g.gap_ms, h.client_ip, h.ts_ms,
    CASE WHEN h.ts_ms - lag(h.ts_ms) OVER (PARTITION BY g.gap_ms, h.client_ip ORDER BY h.ts_ms) > g.gap_ms
         THEN 1 ELSE 0 END AS is_new
  FROM g, hits h
), numbered AS (
  SELECT *, sum(is_new) OVER (PARTITION BY gap_ms, client_ip ORDER BY ts_ms
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM flagged
), per AS (
  SELECT gap_ms, client_ip, sid, count(*) AS n, max(ts_ms) - min(ts_ms) AS d FROM numbered GROUP BY ALL
)
SELECT CAST(gap_ms AS BIGINT) AS gap_ms, CAST(count(*) AS BIGINT) AS sessions,
  CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS multi_hit_sessions,
  CAST(sum(d) AS BIGINT) AS total_ms, CAST(max(d) AS BIGINT) AS max_ms
FROM per GROUP BY gap_ms
"""

EVENTS_TABLE_SESSIONS_SQL = """
WITH e AS (
  SELECT user_id, CAST(ts AS TIMESTAMP) AS ts, event_type,
    CAST((epoch_us(ts) - (((epoch_us(ts) % 1000) + 1000) % 1000)) // 1000 AS BIGINT) AS ts_ms
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), g AS (
  SELECT *, CASE WHEN ts_ms - lag(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms) > 900000 THEN 1 ELSE 0 END AS is_new
  FROM e
), s AS (
  SELECT *, CAST(sum(is_new) OVER (PARTITION BY user_id ORDER BY ts_ms
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS session_id
  FROM g
)
SELECT user_id, session_id, min(ts) AS start_ts, max(ts) AS end_ts,
  CAST(max(ts_ms) - min(ts_ms) AS BIGINT) AS duration_ms, CAST(count(*) AS BIGINT) AS events,
  CAST(count(DISTINCT event_type) AS BIGINT) AS event_types
FROM s GROUP BY user_id, session_id
"""

REQUESTS_PER_MINUTE_SQL = _WITH + """
SELECT elb, date_trunc('minute', ts) AS minute, CAST(count(*) AS BIGINT) AS requests,
  CAST(count(*) FILTER (WHERE elb_status_code = 200 AND backend_status_code = 200) AS BIGINT) AS ok_requests,
  CAST(coalesce(sum(sent_bytes), 0) AS BIGINT) AS sent_bytes
FROM valid GROUP BY elb, date_trunc('minute', ts)
"""

HOURLY_LB_ROLLUP_SQL = _WITH + """
SELECT elb, date_trunc('hour', ts) AS hour, CAST(count(*) AS BIGINT) AS requests,
  CAST(count(DISTINCT client_ip) AS BIGINT) AS clients,
  CAST(count(*) FILTER (WHERE elb_status_code >= 500) AS BIGINT) AS errors
FROM valid GROUP BY ROLLUP (elb, date_trunc('hour', ts))
"""

METHOD_STATUS_CUBE_SQL = _WITH + """
SELECT split_part(request, ' ', 1) AS method, left(CAST(elb_status_code AS VARCHAR), 1) || 'xx' AS status_class,
  CAST(count(*) AS BIGINT) AS requests
FROM valid GROUP BY CUBE (split_part(request, ' ', 1), left(CAST(elb_status_code AS VARCHAR), 1) || 'xx')
"""

BACKEND_LATENCY_PERCENTILES_SQL = _WITH + """
, v AS (
  SELECT elb, date_trunc('hour', ts) AS hour, backend_processing_time AS s,
    row_number() OVER (PARTITION BY elb, date_trunc('hour', ts) ORDER BY backend_processing_time) AS pos,
    count(*) OVER (PARTITION BY elb, date_trunc('hour', ts)) AS total
  FROM valid WHERE backend_processing_time IS NOT NULL AND backend_processing_time >= 0
)
SELECT elb, hour, CAST(max(total) AS BIGINT) AS requests,
  min(s) FILTER (WHERE pos * 100 >= total * 50) AS p50,
  min(s) FILTER (WHERE pos * 100 >= total * 95) AS p95,
  min(s) FILTER (WHERE pos * 100 >= total * 99) AS p99,
  max(s) AS max_s
FROM v GROUP BY elb, hour
"""

SLOW_REQUESTS_SQL = _WITH + """
SELECT log_file, line_no, ts, client_ip, elb, backend_ip, url, backend_processing_time, elb_status_code
FROM valid WHERE backend_processing_time > 1.0
"""

ERROR_RATE_BY_BACKEND_SQL = _WITH + """
SELECT backend_ip, CAST(count(*) AS BIGINT) AS requests,
  CAST(count(*) FILTER (WHERE backend_status_code IS NULL OR backend_status_code >= 500 OR elb_status_code >= 500) AS BIGINT) AS failures,
  count(*) FILTER (WHERE backend_status_code IS NULL OR backend_status_code >= 500 OR elb_status_code >= 500)
    / CAST(count(*) AS DOUBLE) AS failure_rate
FROM valid GROUP BY backend_ip
"""

BYTES_BY_CLIENT_SQL = _WITH + """
SELECT client_ip, CAST(count(*) AS BIGINT) AS requests, CAST(count(DISTINCT client_port) AS BIGINT) AS ports,
  CAST(coalesce(sum(received_bytes), 0) AS BIGINT) AS received_bytes,
  CAST(coalesce(sum(sent_bytes), 0) AS BIGINT) AS sent_bytes
FROM valid GROUP BY client_ip
"""

STATUS_CODE_SUMMARY_SQL = _WITH + """
SELECT elb_status_code, backend_status_code, CAST(count(*) AS BIGINT) AS requests,
  CAST(count(DISTINCT client_ip) AS BIGINT) AS clients
FROM valid GROUP BY elb_status_code, backend_status_code
"""

UNREGISTERED_BALANCER_LINES_SQL = _WITH + """
, r AS (
  SELECT v.elb, v.ts,
    CASE WHEN lb.lb_name IS NULL THEN 'unknown'
         WHEN lb.retired_at IS NOT NULL AND v.ts >= timezone('UTC', lb.retired_at) THEN 'retired' END AS reason
  FROM valid v LEFT JOIN load_balancers lb ON lb.lb_name = v.elb
)
SELECT elb, reason, CAST(count(*) AS BIGINT) AS lines, min(ts) AS first_ts, max(ts) AS last_ts
FROM r WHERE reason IS NOT NULL GROUP BY elb, reason
"""

DELIVERY_RECONCILIATION_SQL = """
WITH obs AS (
  SELECT log_file, CAST(count(DISTINCT line_no) AS BIGINT) AS observed_lines, count(*) AS rows_
  FROM lb_log_lines GROUP BY log_file
), man AS (
  SELECT log_file, count(*) AS deliveries, max(declared_lines) AS declared_lines FROM lb_log_files GROUP BY log_file
)
SELECT coalesce(man.log_file, obs.log_file) AS log_file,
  CAST(coalesce(man.deliveries, 0) AS BIGINT) AS deliveries,
  man.declared_lines,
  CAST(coalesce(obs.observed_lines, 0) AS BIGINT) AS observed_lines,
  CAST(coalesce(obs.rows_, 0) - coalesce(obs.observed_lines, 0) AS BIGINT) AS repeated_rows,
  CASE WHEN man.log_file IS NULL THEN 'unlisted'
       WHEN coalesce(obs.observed_lines, 0) = 0 THEN 'missing'
       WHEN man.declared_lines IS NOT NULL AND obs.observed_lines < man.declared_lines THEN 'short'
       WHEN obs.observed_lines > man.declared_lines THEN 'over'
       ELSE 'ok' END AS status
FROM man FULL OUTER JOIN obs ON man.log_file = obs.log_file
"""

LATE_LINES_REPORT_SQL = _WITH + """
, iv AS (
  SELECT log_file, min(timezone('UTC', interval_start)) AS s, min(timezone('UTC', interval_end)) AS e
  FROM lb_log_files GROUP BY log_file
)
SELECT v.log_file, CAST(count(*) AS BIGINT) AS valid_lines,
  CAST(count(*) FILTER (WHERE v.ts < iv.s) AS BIGINT) AS late_lines,
  CAST(count(*) FILTER (WHERE v.ts >= iv.e) AS BIGINT) AS early_lines,
  CAST(max((epoch_us(iv.s) - v.us) // 1000) FILTER (WHERE v.ts < iv.s) AS BIGINT) AS max_late_ms
FROM valid v JOIN iv ON iv.log_file = v.log_file GROUP BY v.log_file
"""

OUT_OF_ORDER_LINES_SQL = _WITH + """
, w AS (
  SELECT log_file, us,
    max(us) OVER (PARTITION BY log_file ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM valid
)
SELECT log_file, CAST(count(*) AS BIGINT) AS valid_lines,
  CAST(count(*) FILTER (WHERE prev > us) AS BIGINT) AS out_of_order,
  CAST(coalesce(max((prev - us) // 1000) FILTER (WHERE prev > us), 0) AS BIGINT) AS max_backstep_ms
FROM w GROUP BY log_file
"""

HISTORY_DEDUPE_CHECK_SQL = """
SELECT client_ip, session_start, session_end, duration_ms, hit_count, url_counts, run_id, written_at,
  CAST(count(*) AS BIGINT) AS copies,
  coalesce(duration_ms = (epoch_us(session_end) // 1000) - (epoch_us(session_start) // 1000)
    AND session_end >= session_start
    AND (url_counts IS NULL OR coalesce(list_sum(list_transform(url_counts, lambda x: x.hits)), 0) = hit_count), false) AS consistent
FROM session_history
GROUP BY ALL
"""

CLIENTS_VS_HISTORY_SQL = _WITH + """
, firsts AS (SELECT client_ip, min(ts_ms) AS first_ts_ms FROM hits GROUP BY client_ip),
hist AS (
  SELECT client_ip, count(DISTINCT session_start) AS n, max(epoch_us(session_end)) AS last_us
  FROM session_history GROUP BY client_ip
)
SELECT f.client_ip, f.first_ts_ms, CAST(coalesce(h.n, 0) AS BIGINT) AS history_sessions,
  CAST(f.first_ts_ms - (h.last_us // 1000) AS BIGINT) AS gap_ms
FROM firsts f LEFT JOIN hist h ON h.client_ip = f.client_ip
"""

PARSED_LOG_TABLE_WRITE_SQL = _WITH + """
SELECT CAST(ts AS DATE) AS day, log_file, line_no, ts_raw, elb, client_ip, client_port, backend_ip, backend_port,
  request_processing_time, backend_processing_time, response_processing_time,
  elb_status_code, backend_status_code, received_bytes, sent_bytes, request, user_agent,
  ssl_cipher, ssl_protocol, ts, ts_ms, url
FROM valid
"""

SESSION_TABLE_DAILY_OVERWRITE_SQL = _WITH + """
SELECT CAST(start_ts AS DATE) AS day, client_ip, session_id, session_start, session_end, duration_ms, hit_count
FROM sessions
"""

INCREMENTAL_SESSION_UPSERT_SQL = _WITH + """
, hist AS (
  SELECT DISTINCT client_ip, session_start, session_end, duration_ms, hit_count, url_counts, run_id FROM session_history
), latest AS (
  SELECT * FROM hist QUALIFY row_number() OVER (PARTITION BY client_ip ORDER BY session_start DESC) = 1
), new_counts AS (
  SELECT client_ip, session_id, list(struct_pack(url := url, hits := n) ORDER BY url) AS url_counts
  FROM (SELECT client_ip, session_id, url, CAST(count(*) AS BIGINT) AS n FROM sessioned GROUP BY ALL)
  GROUP BY ALL
), new_s AS (
  SELECT s.client_ip, s.session_id, timezone('UTC', s.start_ts) AS session_start, timezone('UTC', s.end_ts) AS session_end,
    s.duration_ms, s.hit_count, c.url_counts,
    (SELECT min(ts_ms) FROM sessioned x WHERE x.client_ip = s.client_ip AND x.session_id = s.session_id) AS start_ms,
    (SELECT max(ts_ms) FROM sessioned x WHERE x.client_ip = s.client_ip AND x.session_id = s.session_id) AS end_ms
  FROM sessions s JOIN new_counts c USING (client_ip, session_id)
), merges AS (
  SELECT l.client_ip, l.session_start AS h_start, l.hit_count AS h_hits, l.url_counts AS h_urls,
    n.session_id AS n_session, n.session_end AS n_end, n.end_ms AS n_end_ms, n.hit_count AS n_hits, n.url_counts AS n_urls
  FROM latest l JOIN new_s n ON n.client_ip = l.client_ip AND n.session_id = 0
  WHERE n.start_ms - (epoch_us(l.session_end) // 1000) <= 900000
), mu_raw AS (
  SELECT client_ip, unnest(h_urls) AS e FROM merges
  UNION ALL
  SELECT client_ip, unnest(n_urls) AS e FROM merges
), mu AS (
  SELECT client_ip, list(struct_pack(url := url, hits := hits) ORDER BY url) AS lst
  FROM (SELECT client_ip, e.url AS url, CAST(sum(e.hits) AS BIGINT) AS hits FROM mu_raw GROUP BY ALL)
  GROUP BY client_ip
)
SELECT client_ip, session_start, session_end, duration_ms, hit_count, url_counts, run_id
FROM hist h
WHERE NOT EXISTS (SELECT 1 FROM merges m WHERE m.client_ip = h.client_ip AND m.h_start = h.session_start)
UNION ALL
SELECT m.client_ip, m.h_start, m.n_end, m.n_end_ms - (epoch_us(m.h_start) // 1000), m.h_hits + m.n_hits,
  CASE WHEN m.h_urls IS NOT NULL THEN mu.lst END, CAST(20240312 AS BIGINT)
FROM merges m LEFT JOIN mu USING (client_ip)
UNION ALL
SELECT n.client_ip, n.session_start, n.session_end, n.duration_ms, n.hit_count, n.url_counts, CAST(20240312 AS BIGINT)
FROM new_s n
WHERE NOT EXISTS (SELECT 1 FROM merges m WHERE m.client_ip = n.client_ip AND m.n_session = n.session_id)
"""


# The stream and the ingest only see lines of files listed in the manifest.
_LISTED_WITH = _WITH.replace(
    "lines AS (SELECT DISTINCT log_file, line_no, value FROM lb_log_lines)",
    "lines AS (SELECT DISTINCT log_file, line_no, value FROM lb_log_lines "
    "WHERE log_file IN (SELECT log_file FROM lb_log_files))",
)

STREAMING_REQUESTS_PER_MINUTE_SQL = _LISTED_WITH + REQUESTS_PER_MINUTE_SQL[len(_WITH):]

STREAMING_SESSIONIZE_SQL = _LISTED_WITH + """
SELECT client_ip, session_start, session_end, duration_ms, hit_count FROM sessions
"""

RESUME_LOG_INGEST_SQL = _LISTED_WITH + """
SELECT client_ip, session_id, session_start, session_end, duration_ms, hit_count FROM sessions
"""

STREAMING_SESSION_UPSERT_SQL = _LISTED_WITH + INCREMENTAL_SESSION_UPSERT_SQL[len(_WITH):]

STREAMING_SLIDING_LOAD_SQL = _LISTED_WITH + """
, placed AS (
  SELECT date_trunc('minute', ts) - to_minutes(k) AS window_start, client_ip
  FROM valid, range(5) AS r(k)
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, CAST(count(*) AS BIGINT) AS requests,
  CAST(count(DISTINCT client_ip) AS BIGINT) AS clients
FROM placed GROUP BY window_start
"""

STREAMING_LATE_LINE_MONITOR_SQL = _LISTED_WITH + """
, firsts AS (
  SELECT log_file, delivery_id, delivered_at FROM lb_log_files
  QUALIFY row_number() OVER (PARTITION BY log_file ORDER BY delivered_at, delivery_id) = 1
), per AS (
  SELECT f.delivery_id, f.delivered_at, max(p.ts) FILTER (WHERE p.reject_reason IS NULL) AS max_ts
  FROM parsed p JOIN firsts f USING (log_file) GROUP BY f.delivery_id, f.delivered_at
), marks AS (
  SELECT delivery_id,
    max(max_ts) OVER (ORDER BY delivered_at, delivery_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
      - INTERVAL 1 HOUR AS watermark
  FROM per
)
SELECT m.delivery_id, CAST(count(p.ts) FILTER (WHERE p.reject_reason IS NULL) AS BIGINT) AS lines,
  CAST(count(*) FILTER (WHERE p.reject_reason IS NULL AND p.ts < m.watermark) AS BIGINT) AS late_lines,
  m.watermark
FROM parsed p JOIN firsts f USING (log_file) JOIN marks m ON m.delivery_id = f.delivery_id
GROUP BY m.delivery_id, m.watermark
"""

SESSION_RECORDS_SQL = _WITH + """
SELECT client_ip, session_id, CAST(max(ts_ms) - min(ts_ms) AS BIGINT) AS duration_ms,
  list(struct_pack(ts := ts, url := url, ts_raw := ts_raw) ORDER BY ts, url, ts_raw) AS hits
FROM sessioned GROUP BY client_ip, session_id
"""

SESSION_URL_HITS_SQL = _WITH + """
SELECT client_ip, session_id, list(url ORDER BY ts, url) AS urls FROM sessioned GROUP BY client_ip, session_id
"""

_URL_COUNTS = """
, per_url AS (
  SELECT client_ip, session_id, url, CAST(count(*) AS BIGINT) AS n FROM sessioned GROUP BY ALL
), counted AS (
  SELECT client_ip, session_id, map_from_entries(list(struct_pack(k := url, v := n) ORDER BY url)) AS url_counts,
    string_agg(url || '---' || n, chr(10) ORDER BY url) AS counts_text
  FROM per_url GROUP BY ALL
), listed AS (
  SELECT client_ip, session_id, list(url ORDER BY ts, url) AS all_urls,
    string_agg(url, chr(10) ORDER BY ts, url) AS urls_text
  FROM sessioned GROUP BY ALL
)
"""

SESSION_URL_REPORT_SQL = _WITH + _URL_COUNTS + """
SELECT s.client_ip, s.session_start, s.session_end, c.url_counts, l.all_urls
FROM sessions s JOIN counted c USING (client_ip, session_id) JOIN listed l USING (client_ip, session_id)
"""

SESSION_REPORT_CSV_SQL = _WITH + _URL_COUNTS + """
SELECT s.client_ip || ',' || s.session_start || ',' || s.session_end || ',"' || c.counts_text || '","'
  || l.urls_text || '"' AS value
FROM sessions s JOIN counted c USING (client_ip, session_id) JOIN listed l USING (client_ip, session_id)
"""

APPROX_DISTINCT_URLS_PER_CLIENT_SQL = _WITH + """
SELECT client_ip, CAST(count(*) AS BIGINT) AS hits, CAST(count(DISTINCT url) AS DOUBLE) AS approx_urls
FROM hits GROUP BY client_ip
"""

INTER_HIT_GAP_HISTOGRAM_SQL = _WITH + """
, g AS (
  SELECT client_ip, ts_ms - lag(ts_ms) OVER (PARTITION BY client_ip ORDER BY ts_ms) AS gap FROM hits
), b AS (
  SELECT client_ip, gap, CASE WHEN gap > 0 THEN CAST(floor(log2(gap)) AS INTEGER) END AS k0 FROM g WHERE gap IS NOT NULL
), k AS (
  SELECT client_ip, gap,
    CASE WHEN gap = 0 THEN NULL
         WHEN (CAST(1 AS BIGINT) << (k0 + 1)) <= gap THEN k0 + 1
         WHEN (CAST(1 AS BIGINT) << k0) > gap THEN k0 - 1
         ELSE k0 END AS k
  FROM b
)
SELECT CASE WHEN gap = 0 THEN CAST(0 AS BIGINT) ELSE CAST(1 AS BIGINT) << k END AS lower_ms,
  CAST(count(*) AS BIGINT) AS gaps, CAST(count(DISTINCT client_ip) AS BIGINT) AS clients
FROM k GROUP BY 1
"""

CLIENT_SESSION_PERCENTILES_SQL = _WITH + """
SELECT client_ip, CAST(count(*) AS BIGINT) AS sessions,
  quantile_cont(CAST(duration_ms AS DOUBLE), 0.5) AS median_ms,
  quantile_cont(CAST(duration_ms AS DOUBLE), 0.9) AS p90_ms
FROM sessions GROUP BY client_ip
"""

SESSION_EXIT_FUNNEL_SQL = _WITH + r"""
, cut AS (SELECT *, regexp_extract(url, '^[^?#]*') AS plain FROM sessioned),
paths AS (
  SELECT *, CASE WHEN strpos(plain, '://') > 0 THEN
      lower(rtrim(regexp_replace(substr(plain, strpos(plain, '://') + 3), '^[^/]*', ''), '/')) END AS path
  FROM cut
), kinds AS (
  SELECT *, row_number() OVER (PARTITION BY client_ip, session_id ORDER BY ts, url) AS n,
    CASE WHEN path IS NULL THEN 'other' WHEN path = '' THEN 'home'
         WHEN starts_with(path, '/p/') THEN 'product' WHEN starts_with(path, '/c/') THEN 'category'
         WHEN path IN ('/search', '/cart', '/checkout') THEN substr(path, 2) ELSE 'other' END AS kind
  FROM paths
), reached AS (
  SELECT max(CASE WHEN n = 1 THEN kind END) AS landing_kind,
    coalesce(bool_or(n > 1 AND kind = 'cart'), false) AS cart,
    coalesce(bool_or(n > 1 AND kind = 'checkout'), false) AS checkout
  FROM kinds GROUP BY client_ip, session_id
)
SELECT landing_kind, CAST(count(*) AS BIGINT) AS sessions,
  count(*) FILTER (cart) AS reached_cart, count(*) FILTER (checkout) AS reached_checkout,
  count(*) FILTER (cart OR checkout) AS reached_either, count(*) FILTER (cart OR checkout) / count(*) AS reach_share
FROM reached GROUP BY landing_kind
"""

TIME_ON_PAGE_SQL = _WITH + """
, stays AS (
  SELECT url, lead(ts_ms) OVER (PARTITION BY client_ip, session_id ORDER BY ts, url, log_file, line_no) - ts_ms AS stay
  FROM sessioned
)
SELECT url, CAST(count(*) AS BIGINT) AS views, count(*) FILTER (stay IS NULL) AS exits,
  CAST(coalesce(sum(stay), 0) AS BIGINT) AS total_ms, avg(stay) AS avg_ms
FROM stays GROUP BY url
"""

USER_AGENT_BREAKDOWN_SQL = _WITH + r"""
, agents AS (
  SELECT s.client_ip, s.session_id, list_filter(
      list_transform(
        list_filter(string_split(regexp_replace(p.user_agent, '\([^)]*\)?', ' ', 'g'), ' '), lambda piece: strpos(piece, '/') > 1),
        lambda piece: split_part(piece, '/', 1)),
      lambda name: name NOT IN ('Mozilla', 'AppleWebKit', 'Gecko', 'Version'))[1] AS name
  FROM sessioned s JOIN parsed p USING (log_file, line_no)
)
SELECT coalesce(name, '(none)') AS family, CAST(count(*) AS BIGINT) AS hits,
  CAST(count(DISTINCT (client_ip, session_id)) AS BIGINT) AS sessions, CAST(count(DISTINCT client_ip) AS BIGINT) AS clients
FROM agents GROUP BY 1
"""

CRAWLER_DETECTION_SQL = _WITH + """
, per_hour AS (
  SELECT client_ip, max(n) AS peak FROM (
    SELECT client_ip, date_trunc('hour', ts) AS hour, count(*) AS n FROM valid GROUP BY ALL) GROUP BY client_ip
), figures AS (
  SELECT client_ip, count(*) AS requests, any_value(peak) AS peak_hour_requests, count(DISTINCT url) AS distinct_urls,
    count(DISTINCT url) / count(*) AS url_spread,
    count(*) FILTER (regexp_matches(lower(user_agent), 'bot|crawler|spider')) / count(*) AS bot_share
  FROM valid JOIN per_hour USING (client_ip) GROUP BY client_ip
), signs AS (
  SELECT *, peak_hour_requests >= 60 AS fast, requests >= 10 AND url_spread >= 0.8 AS wide, bot_share >= 0.5 AS declared
  FROM figures
)
SELECT * FROM signs WHERE CAST(fast AS INTEGER) + CAST(wide AS INTEGER) + CAST(declared AS INTEGER) >= 2
"""

# The parsed lines again, with an address of hyphens where no backend was reached.
SERVICE_INCIDENTS_SQL = "WITH addressed AS (" + r"""
  SELECT log_file, line_no, regexp_replace(value, '^(\S+ \S+ \S+ )- ', '\1-:- ') AS value FROM lb_log_lines
), """ + _PARSED.strip().replace("FROM lb_log_lines", "FROM addressed") + """
, requests AS (
  SELECT elb, us // 300000000 AS slot, client_ip, elb_status_code >= 500 AS failed
  FROM parsed WHERE us IS NOT NULL AND elb_status_code IS NOT NULL
), windows AS (
  SELECT elb, slot, count(*) AS n, count(*) FILTER (failed) AS f FROM requests GROUP BY ALL
), bad AS (
  SELECT elb, slot, f / n AS share, slot - row_number() OVER (PARTITION BY elb ORDER BY slot) AS run
  FROM windows WHERE f * 10 >= n
)
SELECT elb, make_timestamp(min(slot) * 300000000) AS start_ts, make_timestamp((max(slot) + 1) * 300000000) AS end_ts,
  CAST(count(*) AS BIGINT) AS requests, count(*) FILTER (failed) AS failures,
  CAST(count(DISTINCT client_ip) AS BIGINT) AS clients, max(share) AS worst_share
FROM requests JOIN bad USING (elb, slot) GROUP BY elb, run
"""

SESSION_CORRECTIONS_SQL = _WITH + """
, arrivals AS (SELECT log_file, min(delivered_at) AS landed FROM lb_log_files GROUP BY log_file),
sides AS (
  SELECT 'new' AS side, client_ip, ts_ms FROM hits JOIN arrivals USING (log_file)
  UNION ALL
  SELECT 'old', client_ip, ts_ms FROM hits JOIN arrivals USING (log_file) WHERE landed <= TIMESTAMPTZ '2024-03-10 02:00:00+00'
), breaks AS (
  SELECT *, CASE WHEN ts_ms - lag(ts_ms) OVER (PARTITION BY side, client_ip ORDER BY ts_ms) > 900000 THEN 1 ELSE 0 END AS b
  FROM sides
), numbered AS (
  SELECT *, sum(b) OVER (PARTITION BY side, client_ip ORDER BY ts_ms RANGE UNBOUNDED PRECEDING) AS n FROM breaks
), found AS (
  SELECT side, client_ip, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, CAST(count(*) AS BIGINT) AS hit_count
  FROM numbered GROUP BY side, client_ip, n HAVING min(ts_ms) < epoch_ms(TIMESTAMP '2024-03-10 00:00:00')
)
SELECT client_ip, start_ms,
  CASE WHEN o.side IS NULL THEN 'added' WHEN n.side IS NULL THEN 'removed' ELSE 'changed' END AS change,
  o.end_ms AS old_end_ms, n.end_ms AS new_end_ms, o.hit_count AS old_hits, n.hit_count AS new_hits
FROM (FROM found WHERE side = 'old') o FULL JOIN (FROM found WHERE side = 'new') n USING (client_ip, start_ms)
WHERE o.side IS NULL OR n.side IS NULL OR o.end_ms <> n.end_ms OR o.hit_count <> n.hit_count
"""

ERASE_CLIENT_RECORDS_SQL = r"""
SELECT 'lb_log_lines' AS store, log_file, CAST(count(*) AS BIGINT) AS rows_before, count(*) FILTER (gone) AS rows_erased
FROM (SELECT log_file, regexp_matches(value, '(^|[^0-9])(10\.254\.0\.1|10\.255\.0\.1)([^0-9]|$)') AS gone FROM lb_log_lines)
GROUP BY log_file HAVING count(*) FILTER (gone) > 0
UNION ALL
SELECT 'session_history', NULL, count(*), count(*) FILTER (client_ip IN ('10.254.0.1', '10.255.0.1'))
FROM session_history HAVING count(*) FILTER (client_ip IN ('10.254.0.1', '10.255.0.1')) > 0
"""

QUARANTINE_REPAIR_SQL = "WITH rejected AS (" + _WITH + """
  SELECT log_file, line_no, value, reject_reason AS old_reason FROM parsed WHERE reject_reason IS NOT NULL
), spaced AS (
  SELECT log_file, line_no, trim(regexp_replace(value, ' +', ' ', 'g'), ' ') AS value FROM rejected
), """ + _PARSED.strip().replace("FROM lb_log_lines", "FROM spaced") + """
SELECT log_file, line_no, r.value, v.value AS repaired_value, old_reason, client_ip, ts, url, elb_status_code, backend_status_code
FROM valid v JOIN rejected r USING (log_file, line_no)
"""

# Page types, walked down the path one piece at a time for all URLs at once.
_TEMPLATES = r"""
hosts AS (
  SELECT page, regexp_extract(page, '^(.*?://[^/]*)/', 1) AS host FROM (SELECT DISTINCT regexp_extract(url, '^[^?#]*') AS page FROM hits)
),
walk AS (
  SELECT page, CASE WHEN host = '' THEN page ELSE host END AS known, CASE WHEN host = '' THEN '' ELSE substr(page, length(host) + 1) END AS rest
  FROM hosts
  UNION ALL
  SELECT page, known || '/' || CASE WHEN piece <> '' AND ways > 50 THEN '*' ELSE piece END, substr(rest, length(piece) + 2)
  FROM (
    SELECT *, count(DISTINCT nullif(piece, '')) OVER (PARTITION BY known) AS ways
    FROM (SELECT *, regexp_extract(rest, '^/([^/]*)', 1) AS piece FROM walk WHERE rest <> '')
  )
),
templates AS (SELECT page, known AS template FROM walk WHERE rest = '')
"""

_PAGES_WITH = _WITH.replace("WITH ", "WITH RECURSIVE ", 1) + "," + _TEMPLATES

URL_TEMPLATES_SQL = _PAGES_WITH + """
SELECT DISTINCT url, template FROM hits JOIN templates ON page = regexp_extract(url, '^[^?#]*')
"""

ACTIVE_CLIENTS_ANY_RANGE_SQL = _WITH + """
, active AS (SELECT DISTINCT CAST(ts AS DATE) AS day, client_ip FROM hits),
days AS (SELECT DISTINCT day FROM active)
SELECT a.day AS first_day, b.day AS last_day, count(DISTINCT client_ip) AS clients
FROM days a JOIN days b ON a.day <= b.day JOIN active ON active.day BETWEEN a.day AND b.day GROUP BY a.day, b.day
"""

RETURN_TIME_CURVE_SQL = _WITH + """
, bounds AS (SELECT client_ip, session_id, min(ts_ms) AS first_ms, max(ts_ms) AS last_ms FROM sessioned GROUP BY client_ip, session_id),
waits AS (
  SELECT (coalesce(b.first_ms, (SELECT max(ts_ms) FROM hits)) - a.last_ms) // 3600000 AS hour, b.first_ms IS NOT NULL AS back
  FROM bounds a LEFT JOIN bounds b ON a.client_ip = b.client_ip AND b.session_id = 1 WHERE a.session_id = 0
),
risk AS (
  SELECT hour, (SELECT count(*) FROM waits w WHERE w.hour >= waits.hour) AS at_risk, count(*) AS returned FROM waits WHERE back GROUP BY hour
)
SELECT hour, at_risk, returned, 1 - product(1 - returned / at_risk) OVER (ORDER BY hour) AS return_share FROM risk
"""

CLIENT_LINE_INDEX_SQL = _WITH + """
SELECT log_file, line_no, client_ip, ts, value FROM parsed WHERE client_ip IN ('10.254.0.3', '10.254.0.11')
"""

NEAREST_EARLIER_SESSION_SQL = _WITH + """
, stored AS (""" + INCREMENTAL_SESSION_UPSERT_SQL + """),
lines_at AS (SELECT log_file, line_no, client_ip, ts, ts_ms, timezone('UTC', ts) AS instant FROM valid),
ranked AS (
  SELECT log_file, line_no, session_start, session_end,
    row_number() OVER (PARTITION BY log_file, line_no ORDER BY session_end DESC, session_start DESC) AS n
  FROM lines_at JOIN stored USING (client_ip) WHERE session_end < instant
)
SELECT log_file, line_no, client_ip, ts, session_start, session_end, ts_ms - epoch_us(session_end) // 1000 AS away_ms
FROM lines_at LEFT JOIN (SELECT * FROM ranked WHERE n = 1) USING (log_file, line_no)
"""

# Exact counts, which the sketches estimate.
AUDIENCE_OVERLAP_SQL = _PAGES_WITH + """
, visits AS (SELECT DISTINCT template, client_ip FROM hits JOIN templates ON page = regexp_extract(url, '^[^?#]*')),
sizes AS (SELECT template, count(*) AS clients FROM visits GROUP BY template),
shared AS (SELECT a.template AS a, b.template AS b, count(*) AS clients FROM visits a JOIN visits b USING (client_ip) GROUP BY ALL)
SELECT x.template AS section_a, y.template AS section_b,
  CAST(x.clients + y.clients - coalesce(shared.clients, 0) AS DOUBLE) AS either_clients, CAST(coalesce(shared.clients, 0) AS DOUBLE) AS both_clients
FROM sizes x JOIN sizes y ON x.template < y.template LEFT JOIN shared ON a = x.template AND b = y.template
"""
