"""Reference SQL (DuckDB dialect) for the streaming order jobs: once drained, a stream equals the
batch cleaning of the whole export, whatever its micro-batch sizes."""

from tidemark.plans.orders_sql import ORDER_LOG_ACCOUNTING, ORDERS_BY_REGION, TAGGED_ORDERS

STREAM_DEDUP = f"""WITH {TAGGED_ORDERS}
SELECT order_id, customer_id, order_date, product_id, category, quantity, unit_price, region,
       payment_method, status, line_no, ingested_at
FROM ranked WHERE is_kept"""

STREAM_ORDER_SUMMARY = f"""WITH {TAGGED_ORDERS}
SELECT region, category, hour, status, count(*) AS row_count, sum(quantity) AS quantity_sum,
       sum(coalesce(revenue, 0)) AS revenue_sum
FROM cleaned GROUP BY region, category, hour, status"""

STREAM_ORDERS_BY_REGION = ORDERS_BY_REGION

STREAM_ORDER_ACCOUNTING = ORDER_LOG_ACCOUNTING

REFERENCE_SQL = {
    "stream_order_accounting": STREAM_ORDER_ACCOUNTING,
    "stream_dedup": STREAM_DEDUP,
    "stream_order_summary": STREAM_ORDER_SUMMARY,
    "stream_orders_by_region": STREAM_ORDERS_BY_REGION,
}
