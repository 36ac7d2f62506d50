"""Reference SQL (DuckDB dialect) for the request-line jobs.

Fields are cut from each line with a regex that treats a double-quoted field as one field.
"""

WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
FIELD = r'(?:^|,)("[^"]*"|[^,]*)'


def _field(i: int) -> str:
    raw = f"fields[{i}]"
    return (f"CASE WHEN len(fields) >= {i} THEN (CASE WHEN {raw} LIKE '\"%\"' AND length({raw}) >= 2 "
            f"THEN {raw}[2:-2] ELSE {raw} END) END")


def _int(col: str) -> str:
    return f"CASE WHEN regexp_matches({col}, '^ *[0-9]+ *$') THEN CAST(trim({col}) AS BIGINT) END"


LINES = f"""
lines AS (
  SELECT *, CASE WHEN line_no = 1 THEN 'header'
                 WHEN line IS NULL OR regexp_matches(line, '^{WS}*$') THEN 'blank'
                 ELSE 'record' END AS kind,
         regexp_extract_all(line, '{FIELD}', 1) AS fields
  FROM request_lines),
parsed AS (
  SELECT file_name, line_no, kind, len(fields) AS n_fields,
    {_field(1)} AS timestamp, {_field(2)} AS user_id, {_field(3)} AS endpoint,
    {_field(4)} AS status_text, {_field(5)} AS rt_text
  FROM lines),
records AS (
  SELECT *, {_int('status_text')} AS status_code, {_int('rt_text')} AS response_time_ms
  FROM parsed WHERE kind = 'record')"""

REQUEST_ENDPOINT_STATS = f"""WITH {LINES}
SELECT endpoint, count(*) AS count,
       round_even(avg(response_time_ms) * 100, 0) / 100 AS avg_response_time,
       round_even(count_if(coalesce(status_code >= 400, false)) / count(*) * 100, 0) / 100
         AS error_rate
FROM records GROUP BY endpoint"""

SLOW_REQUESTS = f"""WITH {LINES}
SELECT file_name, line_no, timestamp, user_id, endpoint, response_time_ms
FROM records WHERE response_time_ms > 1000"""


def _bad(col: str) -> str:
    return f"({col} IS NOT NULL AND {col} <> '' AND {_int(col)} IS NULL)"


REQUEST_LINE_ACCOUNTING = f"""WITH {LINES}
SELECT file_name, count(*) AS total_lines, count_if(kind = 'header') AS header_lines,
       count_if(kind = 'blank') AS blank_lines, count_if(kind = 'record') AS records,
       count_if(kind = 'record' AND n_fields < 5) AS short_records,
       count_if(kind = 'record' AND ({_bad('status_text')} OR {_bad('rt_text')}))
         AS bad_number_records
FROM parsed GROUP BY file_name"""

REFERENCE_SQL = {
    "request_endpoint_stats": REQUEST_ENDPOINT_STATS,
    "slow_requests": SLOW_REQUESTS,
    "request_line_accounting": REQUEST_LINE_ACCOUNTING,
}
