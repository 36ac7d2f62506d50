"""Reference SQL (DuckDB dialect) for the access log jobs."""

STRICT_TS = ("(CASE WHEN regexp_matches(timestamp, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:"
             "[0-9]{2}:[0-9]{2}$') THEN try_strptime(replace(timestamp, 'T', ' '), "
             "'%Y-%m-%d %H:%M:%S') END)")

CLEANED = f"""
timed AS (
  SELECT user_id, {STRICT_TS} AS ts, page, action,
         CASE WHEN isnan(duration_sec) THEN NULL ELSE duration_sec END AS duration_sec,
         status_code
  FROM web_access),
bounded AS (
  SELECT * FROM timed WHERE ts IS NOT NULL AND NOT coalesce(duration_sec < 0, false)),
medians AS (
  SELECT action, median(duration_sec) AS m FROM bounded
  WHERE action IS NOT NULL AND duration_sec IS NOT NULL GROUP BY action),
cleaned AS (
  SELECT b.user_id, b.ts AS timestamp, b.page, b.action,
         coalesce(b.duration_sec, m.m) AS duration_sec, b.status_code,
         CAST(hour(b.ts) AS INTEGER) AS hour,
         CASE WHEN b.page IS NULL OR strpos(b.page, '/') = 0 THEN NULL
              WHEN split_part(b.page, '/', 2) = 'products' THEN 'product'
              ELSE split_part(b.page, '/', 2) END AS page_category
  FROM bounded b LEFT JOIN medians m ON b.action = m.action
  WHERE coalesce(b.status_code < 400, false))"""

ACCESS_CLEANED = f"WITH {CLEANED} SELECT * FROM cleaned"

USER_SUMMARY = f"""WITH {CLEANED}
SELECT user_id, count_if(coalesce(action = 'view', false)) AS total_views,
       coalesce(sum(duration_sec), 0.0) AS total_duration,
       coalesce(bool_or(coalesce(action = 'purchase', false)), false) AS has_purchased
FROM cleaned GROUP BY user_id"""

HOURLY_ACCESS = f"""WITH {CLEANED}
SELECT hour, count(page) AS access_count, count(DISTINCT user_id) AS unique_users,
       round_even(avg(duration_sec) * 10, 0) / 10 AS avg_duration
FROM cleaned GROUP BY hour"""

ACCESS_SESSIONS = f"""WITH {CLEANED},
marked AS (
  SELECT *, CASE WHEN timestamp - lag(timestamp) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
  FROM cleaned WINDOW w AS (PARTITION BY user_id ORDER BY timestamp)),
numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY timestamp) AS visit FROM marked)
SELECT user_id, min(timestamp) AS session_start, max(timestamp) AS session_end,
       count(*) AS access_count, coalesce(sum(duration_sec), 0.0) AS total_duration,
       coalesce(bool_or(action = 'purchase'), false) AS has_purchased,
       coalesce(bool_or(action = 'add_to_cart'), false) AND NOT coalesce(bool_or(action = 'purchase'), false)
         AS cart_abandoned
FROM numbered GROUP BY user_id, visit"""

REFERENCE_SQL = {
    "access_cleaned": ACCESS_CLEANED,
    "user_summary": USER_SUMMARY,
    "hourly_access": HOURLY_ACCESS,
    "access_sessions": ACCESS_SESSIONS,
}
