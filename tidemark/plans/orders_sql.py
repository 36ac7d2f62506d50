"""Reference SQL (DuckDB dialect) for the order jobs, over tables registered as views by name.

Each constant states what one job returns, written independently of the Spark plan, so tests can
compare the two. Window functions are used freely here: the SQL is a specification, not a plan.
"""

# Unicode white space as a regex class (the same class the Spark rules use).
WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def blank(col: str) -> str:
    return f"({col} IS NULL OR regexp_matches({col}, '^{WS}*$'))"


def strict_ts(col: str) -> str:
    return (f"(CASE WHEN regexp_matches({col}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:"
            f"[0-9]{{2}}:[0-9]{{2}}$') THEN try_strptime(replace({col}, 'T', ' '), "
            f"'%Y-%m-%d %H:%M:%S') END)")


TAGGED_ORDERS = f"""
tagged AS (
  SELECT *,
    {strict_ts('order_date')} AS ts,
    coalesce(quantity <= 0, true) AS r_qty,
    coalesce(unit_price < 0, false) AS r_price,
    {strict_ts('order_date')} IS NULL AS r_date,
    {blank('customer_id')} AS r_cust,
    {blank('product_id')} AS r_prod
  FROM order_log
),
flagged AS (
  SELECT *, NOT (r_qty OR r_price OR r_date OR r_cust OR r_prod) AS is_valid FROM tagged
),
ranked AS (
  SELECT *, is_valid AND row_number() OVER (
      PARTITION BY is_valid, order_id ORDER BY line_no) = 1 AS is_kept
  FROM flagged
),
cleaned AS (
  SELECT order_id, customer_id, ts AS order_date, product_id, category, quantity,
         CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price,
         region, payment_method, status, line_no, ingested_at,
         quantity * (CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END) AS revenue,
         CAST(hour(ts) AS INTEGER) AS hour
  FROM ranked WHERE is_kept
)"""

ORDERS_CLEANED = f"WITH {TAGGED_ORDERS} SELECT * FROM cleaned"

ORDER_LOG_ACCOUNTING = f"""WITH {TAGGED_ORDERS}
SELECT count(*) AS input_rows, count_if(NOT is_valid) AS invalid_rows,
       count_if(is_valid AND NOT is_kept) AS duplicate_rows, count_if(is_kept) AS kept_rows
FROM ranked"""

ORDER_LOG_REJECTS = f"""WITH {TAGGED_ORDERS}
SELECT line_no, order_id, order_date,
  CASE WHEN is_valid THEN ['duplicate'] ELSE list_filter([
    CASE WHEN r_qty THEN 'bad_quantity' END, CASE WHEN r_price THEN 'negative_price' END,
    CASE WHEN r_date THEN 'bad_order_date' END, CASE WHEN r_cust THEN 'blank_customer_id' END,
    CASE WHEN r_prod THEN 'blank_product_id' END], lambda x: x IS NOT NULL) END AS reasons
FROM ranked WHERE NOT is_kept"""

ORDERS_BY_CATEGORY = f"""WITH {TAGGED_ORDERS}
SELECT category, count(*) AS total_orders, sum(quantity) AS total_quantity,
       sum(coalesce(revenue, 0)) AS total_revenue,
       sum(coalesce(revenue, 0)) / count(*) AS avg_order_value
FROM cleaned WHERE status = 'completed' AND category IS NOT NULL GROUP BY category"""

ORDERS_BY_HOUR = f"""WITH {TAGGED_ORDERS},
per_hour AS (
  SELECT hour, count(*) AS total_orders, sum(coalesce(revenue, 0)) AS total_revenue
  FROM cleaned WHERE status = 'completed' GROUP BY hour)
SELECT hour, total_orders, total_revenue,
       CAST(CASE WHEN total_orders = max(total_orders) OVER () THEN 1 ELSE 0 END AS INTEGER)
         AS peak_flag
FROM per_hour"""

REGION_REPORT_BODY = """
cat AS (
  SELECT region, category, sum(coalesce(revenue, 0)) AS rev
  FROM src WHERE status = 'completed' AND category IS NOT NULL AND region IS NOT NULL
  GROUP BY region, category),
top AS (
  SELECT region, category AS top_category FROM (
    SELECT *, row_number() OVER (PARTITION BY region ORDER BY rev DESC, category) AS rn FROM cat)
  WHERE rn = 1),
tot AS (
  SELECT region,
    count_if(coalesce(status = 'completed', false)) AS total_orders,
    coalesce(sum(CASE WHEN status = 'completed' THEN coalesce(revenue, 0) END), 0.0)
      AS total_revenue,
    count(*) AS total_all, count_if(coalesce(status = 'cancelled', false)) AS cancelled
  FROM src WHERE region IS NOT NULL GROUP BY region)
SELECT tot.region, total_orders, total_revenue, top_category, total_all, cancelled,
       round_even(cancelled / total_all * 10000, 0) / 10000 AS cancelled_rate
FROM tot LEFT JOIN top USING (region)"""

ORDERS_BY_REGION = f"WITH {TAGGED_ORDERS}, src AS (SELECT * FROM cleaned), {REGION_REPORT_BODY}"

ORDERS_BY_REGION_FROM_PARTIALS = ORDERS_BY_REGION

DAILY_ORDER_PARTIALS = f"""WITH {TAGGED_ORDERS}
SELECT CAST(order_date AS DATE) AS order_day, region, category, hour, status,
       count(*) AS row_count, sum(quantity) AS quantity_sum,
       sum(coalesce(revenue, 0)) AS revenue_sum, count_if(coalesce(status = 'cancelled', false)) AS cancelled_count
FROM cleaned GROUP BY ALL"""

REGION_CATEGORY_REVENUE_PIVOT = f"""WITH {TAGGED_ORDERS}
SELECT region,
""" + ",\n".join(
    f"  sum(CASE WHEN category = '{c}' THEN coalesce(revenue, 0) END) AS {c}"
    for c in ["electronics", "clothing", "food", "books", "home", "toys", "garden"]) + """
FROM cleaned WHERE status = 'completed' AND region IS NOT NULL AND category IS NOT NULL
  AND category IN ('electronics', 'clothing', 'food', 'books', 'home', 'toys', 'garden')
GROUP BY region"""

REGION_STATUS_PIVOT_TABLE = f"""WITH {TAGGED_ORDERS}
SELECT region,
""" + ",\n".join(
    f"  count_if(coalesce(status = '{s}', false)) AS {s}_orders,\n"
    f"  coalesce(sum(CASE WHEN status = '{s}' THEN coalesce(revenue, 0) END), 0.0) AS {s}_revenue"
    for s in ["completed", "cancelled", "returned"]) + """
FROM cleaned WHERE region IS NOT NULL GROUP BY region"""

REGION_STATUS_CROSSTAB = f"""WITH {TAGGED_ORDERS},
per_region AS (
  SELECT region, count_if(coalesce(status = 'completed', false)) AS completed,
         count_if(coalesce(status = 'cancelled', false)) AS cancelled, count_if(coalesce(status = 'returned', false)) AS returned,
         count_if(coalesce(status NOT IN ('completed', 'cancelled', 'returned'), false)) AS other,
         count(*) AS total
  FROM cleaned WHERE region IS NOT NULL AND status IS NOT NULL GROUP BY region),
with_all AS (
  SELECT * FROM per_region
  UNION ALL
  SELECT 'All', coalesce(sum(completed), 0), coalesce(sum(cancelled), 0),
         coalesce(sum(returned), 0), coalesce(sum(other), 0), coalesce(sum(total), 0)
  FROM per_region)
SELECT *, total / max(CASE WHEN region = 'All' THEN total END) OVER () AS table_share
FROM with_all"""

ORDERS_UNIQUE_ONLY = """
SELECT * FROM order_log o
WHERE (SELECT count(*) FROM order_log i WHERE i.order_id IS NOT DISTINCT FROM o.order_id) = 1"""

ORDER_LOG_DISTINCT = """
SELECT order_id, customer_id, order_date, product_id, category, quantity, unit_price, region,
       payment_method, status, count(*) AS copies
FROM order_log GROUP BY ALL"""

LATEST_ORDER_VERSION = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY line_no DESC) AS rn
  FROM order_log WHERE order_id IS NOT NULL)
WHERE rn = 1"""

ID_COLUMNS_PROJECTION = "SELECT order_id, customer_id, product_id, unit_price FROM order_log"

ORDERS_WITH_CUSTOMER_TOTALS = f"""WITH {TAGGED_ORDERS}
SELECT line_no, order_id, customer_id, revenue,
       count(*) OVER (PARTITION BY customer_id) AS customer_orders,
       coalesce(sum(CASE WHEN status = 'completed' THEN coalesce(revenue, 0) END)
                OVER (PARTITION BY customer_id), 0.0) AS customer_revenue
FROM cleaned"""

REPEAT_CUSTOMER_ORDERS = f"""WITH {TAGGED_ORDERS}
SELECT line_no, order_id, customer_id, status, revenue FROM cleaned
WHERE customer_id IN (
  SELECT customer_id FROM cleaned WHERE status = 'completed'
  GROUP BY customer_id HAVING count(*) >= 3)"""

CUSTOMER_REVENUE_RANKING = f"""WITH {TAGGED_ORDERS},
per AS (
  SELECT customer_id, count(*) AS completed_orders, sum(coalesce(revenue, 0)) AS total_revenue
  FROM cleaned WHERE status = 'completed' GROUP BY customer_id)
SELECT *, row_number() OVER (ORDER BY total_revenue DESC, completed_orders DESC,
                                     customer_id) AS position
FROM per"""

ORDER_VALUE_LABELS = f"""WITH {TAGGED_ORDERS}
SELECT line_no, revenue,
  CASE WHEN revenue IS NULL THEN 'unknown' WHEN revenue >= 100000 THEN 'high'
       WHEN revenue >= 10000 THEN 'medium' ELSE 'low' END AS value_band,
  coalesce(order_id, 'n/a') || ': ' || CAST(quantity AS VARCHAR) || ' x ' ||
  coalesce(CAST(CAST(unit_price AS DECIMAL(38, 2)) AS VARCHAR), 'n/a') AS summary
FROM cleaned"""

CATEGORY_PRICE_STATS = f"""WITH {TAGGED_ORDERS}
SELECT category, count(*) AS row_count, median(unit_price) AS median_price,
       stddev_samp(unit_price) AS stddev_price,
       arg_min(unit_price, line_no) FILTER (WHERE unit_price IS NOT NULL) AS first_price,
       arg_max(unit_price, line_no) FILTER (WHERE unit_price IS NOT NULL) AS last_price
FROM cleaned WHERE category IS NOT NULL GROUP BY category"""

ORDER_SNAPSHOT_MATCH = f"""WITH {TAGGED_ORDERS}
SELECT c.line_no, c.product_id, CAST(c.order_date AS DATE) AS order_day, c.unit_price,
       s.price AS price_snapshot, c.category AS category_order, s.category AS category_snapshot,
       s.stock
FROM cleaned c JOIN product_snapshots s
  ON c.product_id = s.product_id AND s.snapshot_date = CAST(c.order_date AS DATE)"""

ORDER_PRODUCTS_WITHOUT_SNAPSHOT = f"""WITH {TAGGED_ORDERS}
SELECT DISTINCT product_id FROM cleaned
WHERE product_id IS NOT NULL
  AND product_id NOT IN (SELECT product_id FROM product_snapshots WHERE product_id IS NOT NULL)"""

DAILY_QUALITY_GATE = f"""WITH {TAGGED_ORDERS},
daily AS (
  SELECT CAST(ingested_at AS DATE) AS ingest_day, count(*) AS input_rows,
         count_if(NOT is_valid) AS invalid_rows, count_if(r_qty) AS bad_quantity,
         count_if(r_price) AS negative_price, count_if(r_date) AS bad_order_date,
         count_if(r_cust) AS blank_customer_id, count_if(r_prod) AS blank_product_id,
         count_if(is_valid AND NOT is_kept) AS duplicate_rows, count_if(is_kept) AS kept_rows
  FROM ranked GROUP BY ALL),
linked AS (
  SELECT d.*, d.invalid_rows / d.input_rows AS invalid_share,
         CASE WHEN p.kept_rows <> 0 THEN d.kept_rows / p.kept_rows - 1 END AS kept_change
  FROM daily d LEFT JOIN daily p ON p.ingest_day = d.ingest_day - INTERVAL 1 DAY)
SELECT *, CASE WHEN invalid_share > 0.10 THEN 'abort'
               WHEN invalid_share > 0.05 OR coalesce(kept_change <= -0.30, false) THEN 'warn'
               ELSE 'ok' END AS level
FROM linked"""

ORDER_ARRIVAL_LAG = f"""WITH {TAGGED_ORDERS}
SELECT CAST(ingested_at AS DATE) AS ingest_day,
       CAST(date_diff('day', CAST(order_date AS DATE), CAST(ingested_at AS DATE)) AS INTEGER)
         AS lag_days,
       count(*) AS orders
FROM cleaned GROUP BY 1, 2"""

DAILY_REVENUE_TREND = f"""WITH {TAGGED_ORDERS},
per_day AS (
  SELECT CAST(order_date AS DATE) AS order_day, count(*) AS total_orders,
         sum(coalesce(revenue, 0)) AS total_revenue
  FROM cleaned WHERE status = 'completed' AND order_date IS NOT NULL GROUP BY 1)
SELECT order_day, total_orders, total_revenue,
       sum(total_orders) OVER w AS orders_7d, sum(total_revenue) OVER w AS revenue_7d
FROM per_day
WINDOW w AS (ORDER BY order_day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"""

CUSTOMER_RETENTION = f"""WITH {TAGGED_ORDERS},
weeks AS (SELECT DISTINCT customer_id, CAST(date_trunc('week', order_date) AS DATE) AS week
          FROM cleaned WHERE status = 'completed'),
cohorts AS (SELECT customer_id, min(week) AS cohort_week FROM weeks GROUP BY customer_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS weeks_later, cohort_size,
       count(*) AS active_customers, round_even(count(*) / cohort_size * 10000, 0) / 10000 AS retention_rate
FROM weeks JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_week)
GROUP BY cohort_week, week, cohort_size"""

ORDER_PRICE_DRIFT = f"""WITH {TAGGED_ORDERS},
listed AS (SELECT product_id, snapshot_date, min(price) AS price FROM product_snapshots
           GROUP BY product_id, snapshot_date HAVING count(DISTINCT price) = 1),
gaps AS (SELECT CAST(c.order_date AS DATE) AS order_day, c.category, c.unit_price - l.price AS gap
         FROM cleaned c LEFT JOIN listed l
         ON c.product_id = l.product_id AND CAST(c.order_date AS DATE) = l.snapshot_date)
SELECT order_day, category, count(*) AS line_count, count(gap) AS compared_count,
       count_if(coalesce(gap <> 0, false)) AS off_count, avg(gap) AS mean_gap, avg(abs(gap)) AS mean_abs_gap,
       CASE WHEN count(gap) > 0 THEN count_if(coalesce(gap <> 0, false)) / count(gap) > 0.05 END AS is_flagged
FROM gaps GROUP BY order_day, category"""

# An order is stored by the first load with a valid row of it; all later ones know it.
DAILY_ORDER_LOAD = f"""WITH {TAGGED_ORDERS},
arrivals AS (
  SELECT *, CAST(ingested_at AS DATE) AS load_day,
         min(CAST(ingested_at AS DATE)) FILTER (is_valid) OVER (PARTITION BY order_id) AS first_day
  FROM flagged),
placed AS (
  SELECT *, is_valid AND load_day = first_day AND row_number() OVER (
      PARTITION BY order_id, load_day, is_valid ORDER BY line_no) = 1 AS is_new
  FROM arrivals)
SELECT load_day, count(*) AS input_rows, count_if(NOT is_valid) AS invalid_rows,
       count_if(is_valid AND load_day > first_day) AS known_rows,
       count_if(is_valid AND load_day = first_day AND NOT is_new) AS repeated_rows, count_if(is_new) AS new_orders,
       count(DISTINCT CAST(ts AS DATE)) FILTER (is_new) AS changed_days,
       coalesce(sum(quantity * unit_price) FILTER (is_new AND status = 'completed' AND NOT isnan(unit_price)), 0) AS revenue_added
FROM placed GROUP BY load_day"""

REFERENCE_SQL = {
    "daily_order_load": DAILY_ORDER_LOAD,
    "orders_cleaned": ORDERS_CLEANED,
    "order_log_accounting": ORDER_LOG_ACCOUNTING,
    "order_log_rejects": ORDER_LOG_REJECTS,
    "orders_by_category": ORDERS_BY_CATEGORY,
    "orders_by_hour": ORDERS_BY_HOUR,
    "daily_revenue_trend": DAILY_REVENUE_TREND,
    "orders_by_region": ORDERS_BY_REGION,
    "orders_by_region_from_partials": ORDERS_BY_REGION_FROM_PARTIALS,
    "daily_order_partials": DAILY_ORDER_PARTIALS,
    "region_category_revenue_pivot": REGION_CATEGORY_REVENUE_PIVOT,
    "region_status_pivot_table": REGION_STATUS_PIVOT_TABLE,
    "region_status_crosstab": REGION_STATUS_CROSSTAB,
    "orders_unique_only": ORDERS_UNIQUE_ONLY,
    "order_log_distinct": ORDER_LOG_DISTINCT,
    "latest_order_version": LATEST_ORDER_VERSION,
    "id_columns_projection": ID_COLUMNS_PROJECTION,
    "orders_with_customer_totals": ORDERS_WITH_CUSTOMER_TOTALS,
    "repeat_customer_orders": REPEAT_CUSTOMER_ORDERS,
    "customer_revenue_ranking": CUSTOMER_REVENUE_RANKING,
    "order_value_labels": ORDER_VALUE_LABELS,
    "category_price_stats": CATEGORY_PRICE_STATS,
    "order_snapshot_match": ORDER_SNAPSHOT_MATCH,
    "order_products_without_snapshot": ORDER_PRODUCTS_WITHOUT_SNAPSHOT,
    "daily_quality_gate": DAILY_QUALITY_GATE,
    "order_arrival_lag": ORDER_ARRIVAL_LAG,
    "customer_retention": CUSTOMER_RETENTION,
    "order_price_drift": ORDER_PRICE_DRIFT,
}
