"""Reference SQL (DuckDB dialect) for the application log jobs."""

LOG_LINE = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}) \[([\p{L}\p{N}_]+)\] "
    r"server=([\p{L}\p{N}_]+) endpoint=(\S+) method=([\p{L}\p{N}_]+) "
    r"status=([0-9]+) response_time=([0-9]+)ms"
)

PARSED = f"""
tagged AS (
  SELECT log_file, line_no,
    CASE WHEN regexp_matches(line, '{LOG_LINE}')
         THEN try_strptime(regexp_extract(line, '{LOG_LINE}', 1), '%Y-%m-%d %H:%M:%S') END
      AS timestamp,
    regexp_extract(line, '{LOG_LINE}', 2) AS level,
    regexp_extract(line, '{LOG_LINE}', 3) AS server,
    regexp_extract(line, '{LOG_LINE}', 4) AS endpoint,
    regexp_extract(line, '{LOG_LINE}', 5) AS method,
    TRY_CAST(regexp_extract(line, '{LOG_LINE}', 6) AS BIGINT) AS status,
    TRY_CAST(regexp_extract(line, '{LOG_LINE}', 7) AS BIGINT) AS response_time
  FROM server_log),
flagged AS (
  SELECT *, timestamp IS NOT NULL AND status IS NOT NULL AND response_time IS NOT NULL AS parsed
  FROM tagged),
parsed AS (
  SELECT log_file, line_no, timestamp, level, server, endpoint, method, status, response_time
  FROM flagged WHERE parsed)"""

PARSED_LOG_LINES = f"WITH {PARSED} SELECT * FROM parsed"

LOG_LINE_ACCOUNTING = f"""WITH {PARSED}
SELECT log_file, count(*) AS total_lines, count_if(parsed) AS parsed_lines,
       count_if(NOT parsed) AS skipped_lines
FROM flagged GROUP BY log_file"""

SERVER_METRICS = f"""WITH {PARSED}
SELECT server, count(*) AS total_requests, count_if(status >= 400) AS error_count,
       round_even(count_if(status >= 400) / count(*) * 100 * 10, 0) / 10 AS error_rate,
       round_even(avg(response_time) * 10, 0) / 10 AS avg_response_time
FROM parsed GROUP BY server"""

ENDPOINT_REPORT = f"""WITH {PARSED}
SELECT endpoint, count(*) AS total_request, count_if(status >= 400) AS error_count,
       round_even(avg(response_time) * 10, 0) / 10 AS avg_response_time
FROM parsed GROUP BY endpoint"""

_MINUTES = """
SELECT {bucket} AS {name}, count(*) AS request_count, count_if(status >= 400) AS error_count,
       round_even(count_if(status >= 400) / count(*) * 100 * 10, 0) / 10 AS error_rate
FROM parsed GROUP BY 1"""

ANOMALY_MINUTES = (f"WITH {PARSED}, m AS ("
                   + _MINUTES.format(bucket="strftime(timestamp, '%H:%M')", name="minute")
                   + ") SELECT * FROM m WHERE error_rate > 50")

ANOMALY_MINUTES_DATED = (f"WITH {PARSED}, m AS ("
                         + _MINUTES.format(bucket="date_trunc('minute', timestamp)",
                                           name="minute_start")
                         + ") SELECT * FROM m WHERE error_rate > 50")

NORMALIZED_ENDPOINT_REPORT = f"""WITH {PARSED}
SELECT array_to_string(list_transform(string_split(endpoint, '/'),
         lambda s: CASE WHEN regexp_matches(s, '^[0-9]+$') THEN '{{id}}' ELSE s END), '/')
         AS endpoint_pattern,
       count(*) AS total_request, count_if(status >= 400) AS error_count,
       round_even(avg(response_time) * 10, 0) / 10 AS avg_response_time,
       count(DISTINCT endpoint) AS distinct_endpoints
FROM parsed GROUP BY 1"""

SERVER_ERROR_BURSTS = f"""WITH {PARSED},
m AS (
  SELECT server, date_trunc('minute', timestamp) AS minute_start, count(*) AS request_count,
         count_if(status >= 400) AS error_count
  FROM parsed GROUP BY 1, 2),
hot AS (
  SELECT *, epoch(minute_start) // 60
            - row_number() OVER (PARTITION BY server ORDER BY minute_start) AS island
  FROM m WHERE round_even(error_count / request_count * 100 * 10, 0) / 10 > 50),
b AS (
  SELECT server, min(minute_start) AS burst_start, max(minute_start) AS burst_end,
         count(*) AS minutes, sum(request_count) AS request_count,
         sum(error_count) AS error_count
  FROM hot GROUP BY server, island)
SELECT server, burst_start, burst_end, minutes, request_count, error_count,
       round_even(error_count / request_count * 100 * 10, 0) / 10 AS error_rate
FROM b WHERE minutes >= 2"""

ENDPOINT_LATENCY_PERCENTILES = f"""WITH {PARSED}
SELECT endpoint, count(*) AS request_count,
       quantile_cont(CAST(response_time AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(response_time AS DOUBLE), 0.95) AS p95,
       quantile_cont(CAST(response_time AS DOUBLE), 0.99) AS p99
FROM parsed GROUP BY endpoint"""

REFERENCE_SQL = {
    "parsed_log_lines": PARSED_LOG_LINES,
    "log_line_accounting": LOG_LINE_ACCOUNTING,
    "server_metrics": SERVER_METRICS,
    "endpoint_report": ENDPOINT_REPORT,
    "anomaly_minutes": ANOMALY_MINUTES,
    "anomaly_minutes_dated": ANOMALY_MINUTES_DATED,
    "normalized_endpoint_report": NORMALIZED_ENDPOINT_REPORT,
    "server_error_bursts": SERVER_ERROR_BURSTS,
    "endpoint_latency_percentiles": ENDPOINT_LATENCY_PERCENTILES,
}
