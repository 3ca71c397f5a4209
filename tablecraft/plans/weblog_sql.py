"""Reference SQL (DuckDB dialect) stating what the access-log queries return.

The statements read the raw ``weblog_lines`` table and are used by the test
suite to check the Spark jobs.  The quote-aware split is written with list
functions: after splitting a line at double quotes, a space inside segment
``j`` separates fields exactly when an even number of quotes follows it.
"""

# Typed requests: one row per line with exactly 8 fields.
REQUESTS_SQL = r"""
requests AS (
  WITH segs AS (
    SELECT line_id, string_split(line, '"') AS s FROM weblog_lines
  ), fields AS (
    SELECT line_id,
           string_split(array_to_string(list_transform(range(len(s)), lambda j:
               CASE WHEN (len(s) - 1 - j) % 2 = 0 THEN replace(s[j + 1], ' ', chr(1)) ELSE s[j + 1] END), '"'),
             chr(1)) AS f
    FROM segs
  )
  SELECT line_id,
         f[1] AS host,
         CASE WHEN regexp_full_match(f[4], '\[[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(substr(f[4], 2), '%d/%b/%Y:%H:%M:%S') END AS ts,
         substr(split_part(f[6], ' ', 1), 2) AS method,
         f[6] AS request,
         f[7] AS status,
         CASE WHEN regexp_full_match(f[8], '[+-]?[0-9]{1,38}') THEN TRY_CAST(f[8] AS BIGINT) END AS bytes,
         len(f) AS n_fields
  FROM fields
)
"""

INGEST_ACCESS_LOG_SQL = f"""WITH {REQUESTS_SQL}
SELECT line_id, host, ts, method, request, status, bytes FROM requests WHERE n_fields = 8"""

_WITH = f"WITH {REQUESTS_SQL}, log AS (SELECT * FROM requests WHERE n_fields = 8)"

REQUEST_COUNT_SQL = f"{_WITH} SELECT count(*)::BIGINT AS n FROM log"

FIRST_POST_REQUESTS_SQL = f"""{_WITH}
SELECT line_id, host, request FROM log WHERE method = 'POST' ORDER BY line_id LIMIT 10"""

DISTINCT_HOSTS_SQL = f"{_WITH} SELECT count(DISTINCT host)::BIGINT AS n FROM log"

TOP_HOSTS_SQL = f"""{_WITH}, c AS (SELECT host, count(*)::BIGINT AS n FROM log GROUP BY host)
SELECT CAST(row_number() OVER (ORDER BY n DESC, host) AS INTEGER) AS rank, host, n
FROM c ORDER BY n DESC, host LIMIT 10"""

METHOD_COUNTS_SQL = f"""{_WITH}
SELECT m.method, (SELECT count(*) FROM log WHERE log.method = m.method)::BIGINT AS n
FROM (VALUES ('GET'), ('POST')) AS m(method)"""

STATUS_DISTRIBUTION_SQL = f"""{_WITH}
SELECT status, count(*)::BIGINT AS n FROM log GROUP BY status ORDER BY n DESC, status"""

BYTES_BY_HOST_SQL = f"""{_WITH}
SELECT host, count(*)::BIGINT AS requests, sum(bytes)::BIGINT AS total_bytes FROM log GROUP BY host"""

TOP_PATHS_SQL = f"""{_WITH}, p AS (
  SELECT regexp_replace(regexp_replace(request, '^"', ''), '"$', '') AS inner_req FROM log
), c AS (
  SELECT split_part(inner_req, ' ', 2) AS path, count(*)::BIGINT AS n
  FROM p WHERE contains(inner_req, ' ') GROUP BY path
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, path) AS INTEGER) AS rank, path, n
FROM c ORDER BY n DESC, path LIMIT 10"""

DAILY_STATUS_COUNTS_SQL = f"""{_WITH}
SELECT CAST(ts AS DATE) AS day, status, count(*)::BIGINT AS n FROM log WHERE ts IS NOT NULL GROUP BY ALL"""

METHOD_STATUS_GRID_SQL = f"""{_WITH}
SELECT m.method, s.status, (SELECT count(*) FROM log WHERE log.method = m.method AND log.status = s.status)::BIGINT AS n
FROM (SELECT DISTINCT method FROM log) m, (SELECT DISTINCT status FROM log) s"""

NEW_HOSTS_BY_DAY_SQL = f"""{_WITH}, d AS (SELECT host, CAST(ts AS DATE) AS day FROM log WHERE ts IS NOT NULL),
first AS (SELECT host, min(day) AS day FROM d GROUP BY host)
SELECT day, count(DISTINCT host)::BIGINT AS n_hosts,
       (SELECT count(*) FROM first WHERE first.day = d.day)::BIGINT AS n_new_hosts
FROM d GROUP BY day"""

HOSTS_GET_AND_POST_SQL = f"""{_WITH}
SELECT host FROM log GROUP BY host HAVING bool_or(method = 'GET') AND bool_or(method = 'POST')"""

HOSTS_WITHOUT_SUCCESS_SQL = f"""{_WITH}
SELECT host, count(*) FILTER (WHERE status = '404')::BIGINT AS n_404 FROM log GROUP BY host
HAVING count(*) FILTER (WHERE status = '404') > 0 AND NOT bool_or(status = '200')"""

ERROR_SHARE_BY_DAY_SQL = f"""{_WITH}
SELECT CAST(ts AS DATE) AS day, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE left(status, 1) IN ('4', '5'))::BIGINT AS n_error,
       count(*) FILTER (WHERE left(status, 1) IN ('4', '5')) / count(*) AS error_share
FROM log WHERE ts IS NOT NULL GROUP BY day"""

HOST_STATUS_SETS_SQL = f"""{_WITH}
SELECT host, list_sort(list_distinct(list(status))) AS statuses FROM log GROUP BY host"""

NUMBERED_LOG_LINES_SQL = f"""{_WITH}
SELECT (row_number() OVER (ORDER BY line_id) - 1)::BIGINT AS row_index, line_id FROM log"""

REPEATED_LOG_LINES_SQL = """
SELECT line, count(*)::BIGINT AS n, min(line_id) AS first_line_id FROM weblog_lines GROUP BY line HAVING count(*) >= 2"""

HOURLY_REQUESTS_SQL = f"""{_WITH}
SELECT dayofweek(ts) IN (0, 6) AS is_weekend, CAST(hour(ts) AS INTEGER) AS hour, count(*)::BIGINT AS n,
       count(DISTINCT host)::BIGINT AS n_hosts, count(DISTINCT CAST(ts AS DATE))::BIGINT AS days,
       count(*) / count(DISTINCT CAST(ts AS DATE)) AS mean_per_day
FROM log WHERE ts IS NOT NULL GROUP BY ALL"""

LATE_LOG_LINES_SQL = f"""{_WITH}, s AS (
  SELECT line_id, ts, max(ts) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen_ts
  FROM log WHERE ts IS NOT NULL
)
SELECT line_id, ts, max_seen_ts, date_diff('second', ts, max_seen_ts)::BIGINT AS lateness_seconds
FROM s WHERE ts < max_seen_ts"""

ACCESS_LOG_REPORT_SQL = f"""{_WITH},
hc AS (SELECT host, count(*)::BIGINT AS n FROM log GROUP BY host),
sc AS (SELECT status, count(*)::BIGINT AS n FROM log GROUP BY status)
SELECT 'requests' AS section, 1 AS rank, NULL::VARCHAR AS item, (SELECT count(*) FROM log)::BIGINT AS n
UNION ALL SELECT 'distinct_hosts', 1, NULL, (SELECT count(*) FROM hc)::BIGINT
UNION ALL SELECT * FROM (SELECT 'top_hosts', CAST(row_number() OVER (ORDER BY n DESC, host) AS INTEGER), host, n
                         FROM hc ORDER BY n DESC, host LIMIT 10)
UNION ALL SELECT 'methods', 1, 'GET', (SELECT count(*) FROM log WHERE method = 'GET')::BIGINT
UNION ALL SELECT 'methods', 2, 'POST', (SELECT count(*) FROM log WHERE method = 'POST')::BIGINT
UNION ALL SELECT 'status', CAST(row_number() OVER (ORDER BY n DESC, status) AS INTEGER), status, n FROM sc"""

HOST_REQUEST_GAPS_SQL = f"""{_WITH}, t AS (
  SELECT host, ts, lag(ts) OVER (PARTITION BY host ORDER BY ts) AS prev_ts FROM log WHERE ts IS NOT NULL
), g AS (
  SELECT host, date_diff('second', prev_ts, ts) AS gap, prev_ts, ts FROM t WHERE prev_ts IS NOT NULL
), best AS (
  SELECT host, arg_max(gap, (gap, -epoch_us(prev_ts))) AS gap, arg_max(prev_ts, (gap, -epoch_us(prev_ts))) AS gap_start,
         arg_max(ts, (gap, -epoch_us(prev_ts))) AS gap_end
  FROM g GROUP BY host
), c AS (SELECT host, count(*)::BIGINT AS requests FROM log WHERE ts IS NOT NULL GROUP BY host)
SELECT c.host, requests, gap::BIGINT AS longest_gap_seconds, gap_start, gap_end FROM c LEFT JOIN best USING (host)"""


VISITOR_SESSIONS_SQL = f"""{_WITH}, t AS (
  SELECT *, CASE WHEN ts <= lag(ts) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
  FROM log WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY host ORDER BY ts, line_id)
), s AS (SELECT *, sum(begins) OVER (PARTITION BY host ORDER BY ts, line_id) AS session_no FROM t)
SELECT host, session_no::BIGINT AS session_no, min(ts) AS start_ts, max(ts) AS end_ts, count(*)::BIGINT AS requests,
       (count(*) FILTER (status LIKE '4%' OR status LIKE '5%'))::BIGINT AS errors, sum(bytes)::BIGINT AS total_bytes,
       first(request ORDER BY ts, line_id) AS entry_request, last(request ORDER BY ts, line_id) AS exit_request
FROM s GROUP BY host, session_no"""
