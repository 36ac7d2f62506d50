"""Reference SQL (DuckDB dialect) for the catalogue change jobs.

Exports are compared with a full outer join on product_id; the two-export jobs default to the
two latest snapshot dates and the history jobs compare every pair of consecutive dates.
"""

from tidemark.plans.orders_sql import TAGGED_ORDERS

COMPARED = ["product_name", "category", "price", "stock", "status", "updated_at"]

LATEST_TWO = """
chosen AS (SELECT DISTINCT snapshot_date FROM product_snapshots ORDER BY snapshot_date DESC LIMIT 2),
prev AS (SELECT *, 0 AS pair FROM product_snapshots
         WHERE snapshot_date = (SELECT min(snapshot_date) FROM chosen)),
curr AS (SELECT *, 0 AS pair FROM product_snapshots
         WHERE snapshot_date = (SELECT max(snapshot_date) FROM chosen))"""

CONSECUTIVE = """
dates AS (SELECT snapshot_date AS d, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS nxt
          FROM (SELECT DISTINCT snapshot_date FROM product_snapshots)),
prev AS (SELECT s.*, dates.nxt AS pair FROM product_snapshots s
         JOIN dates ON s.snapshot_date = dates.d WHERE dates.nxt IS NOT NULL),
curr AS (SELECT s.*, s.snapshot_date AS pair FROM product_snapshots s
         WHERE s.snapshot_date > (SELECT min(snapshot_date) FROM product_snapshots))"""

_olds = ",\n    ".join(f"p.{c} AS {c}_old, n.{c} AS {c}_new" for c in COMPARED)
_diffs = ",\n    ".join(f"{c}_old IS DISTINCT FROM {c}_new AS d_{c}" for c in COMPARED)
_any = " OR ".join(f"d_{c}" for c in COMPARED)

PAIRS = f"""
joined AS (
  SELECT coalesce(p.product_id, n.product_id) AS product_id, coalesce(p.pair, n.pair) AS pair,
    p.product_id IS NOT NULL AS in_prev, n.product_id IS NOT NULL AS in_curr,
    {_olds}
  FROM prev p FULL OUTER JOIN curr n ON p.product_id = n.product_id AND p.pair = n.pair),
diffs AS (SELECT *, {_diffs} FROM joined),
pairs AS (
  SELECT *, CASE WHEN NOT in_prev THEN 'INSERT' WHEN NOT in_curr THEN 'DELETE'
                 WHEN {_any} THEN 'UPDATE' ELSE 'UNCHANGED' END AS change_type
  FROM diffs)"""

_changed = "concat_ws(',', " + ", ".join(f"CASE WHEN d_{c} THEN '{c}' END" for c in COMPARED) + ")"
CHANGED_COLUMNS = (f"CASE WHEN change_type = 'UPDATE' THEN {_changed} ELSE '-' END")


def _text(col: str) -> str:
    return f"coalesce(CAST({col} AS VARCHAR), 'null')"


_details = "concat_ws(', ', " + ", ".join(
    f"CASE WHEN d_{c} THEN '{c}:' || {_text(c + '_old')} || '→' || {_text(c + '_new')} END"
    for c in COMPARED) + ")"
DETAILS = (f"CASE change_type WHEN 'INSERT' THEN 'New record' WHEN 'DELETE' THEN 'Deleted record' "
           f"WHEN 'UPDATE' THEN {_details} ELSE '-' END")

CDC_REPORT = f"""WITH {LATEST_TWO}, {PAIRS}
SELECT product_id, change_type, {CHANGED_COLUMNS} AS changed_columns, {DETAILS} AS details
FROM pairs"""

CDC_SUMMARY = f"""WITH {LATEST_TWO}, {PAIRS}
SELECT (SELECT count(*) FROM prev) AS prev_rows, (SELECT count(*) FROM curr) AS curr_rows,
       count_if(change_type = 'INSERT') AS inserts, count_if(change_type = 'DELETE') AS deletes,
       count_if(change_type = 'UPDATE') AS updates,
       count_if(change_type = 'UNCHANGED') AS unchanged
FROM pairs"""

CDC_BY_CATEGORY = f"""WITH {LATEST_TWO}, {PAIRS}
SELECT CASE WHEN in_curr THEN category_new ELSE category_old END AS category,
       count_if(change_type = 'DELETE') AS deletes, count_if(change_type = 'INSERT') AS inserts,
       count_if(change_type = 'UNCHANGED') AS unchanged, count_if(change_type = 'UPDATE') AS updates
FROM pairs GROUP BY 1"""

CDC_COLUMN_COUNTS = f"""WITH {LATEST_TWO}, {PAIRS},
counts AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT '{c}' AS column_name, count_if(d_{c}) AS update_rows FROM pairs "
    f"WHERE change_type = 'UPDATE'" for c in COMPARED) + """)
SELECT * FROM counts WHERE update_rows > 0"""

SNAPSHOT_DUPLICATE_KEYS = """
SELECT snapshot_date, product_id, count(*) AS row_count,
       count(DISTINCT (product_name, category, price, stock, status, updated_at)) AS distinct_rows
FROM product_snapshots GROUP BY snapshot_date, product_id HAVING count(*) > 1"""

SNAPSHOT_CHANGED_KEYS = f"""WITH {LATEST_TWO}, {PAIRS}
SELECT DISTINCT product_id FROM pairs WHERE change_type = 'UPDATE'"""

PRODUCTS_CHANGED_SINCE = """
SELECT product_id, product_name, category, price, stock, status, updated_at
FROM product_snapshots
WHERE snapshot_date = (SELECT max(snapshot_date) FROM product_snapshots)
  AND updated_at > DATE '2026-02-25'"""

APPLY_PRODUCT_CHANGES = f"""WITH {LATEST_TWO},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY
    stock DESC NULLS LAST, price DESC NULLS LAST, product_name DESC NULLS LAST,
    category DESC NULLS LAST, status DESC NULLS LAST, updated_at DESC NULLS LAST) AS rn
  FROM curr)
SELECT product_id, product_name, category, price, stock, status, updated_at
FROM ranked WHERE rn = 1"""

PRODUCT_CHANGE_HISTORY = f"""WITH {CONSECUTIVE}, {PAIRS}
SELECT pair AS snapshot_date, product_id, change_type, {CHANGED_COLUMNS} AS changed_columns
FROM pairs WHERE change_type <> 'UNCHANGED'"""

PRICE_CHANGE_AUDIT = f"""WITH {CONSECUTIVE}, {PAIRS}
SELECT pair AS snapshot_date, product_id, price_old AS old_price, price_new AS new_price
FROM pairs WHERE change_type = 'UPDATE' AND d_price"""

STOCK_ALERTS = f"""WITH {CONSECUTIVE}, {PAIRS}
SELECT pair AS snapshot_date, product_id, 'stock_change' AS alert_type, stock_old AS old_stock,
       stock_new AS new_stock
FROM pairs WHERE change_type = 'UPDATE' AND d_stock
UNION ALL
SELECT pair, product_id, 'low_stock', stock_old, stock_new
FROM pairs WHERE change_type IN ('INSERT', 'UPDATE', 'UNCHANGED') AND stock_new < 10"""

PRODUCT_VERSIONS = """WITH days AS (
  SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS number,
         lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_day
  FROM (SELECT DISTINCT snapshot_date FROM product_snapshots)),
listed AS (SELECT DISTINCT product_id, product_name, category, price, stock, status, updated_at, snapshot_date
           FROM product_snapshots),
runs AS (
  SELECT *, number - row_number() OVER (
    PARTITION BY product_id, product_name, category, price, stock, status, updated_at ORDER BY number) AS run
  FROM listed JOIN days USING (snapshot_date))
SELECT product_id, product_name, category, price, stock, status, updated_at,
       min(snapshot_date) AS valid_from,
       (SELECT next_day FROM days WHERE days.snapshot_date = max(runs.snapshot_date)) AS valid_to,
       max(snapshot_date) = (SELECT max(snapshot_date) FROM days) AS is_current
FROM runs GROUP BY product_id, product_name, category, price, stock, status, updated_at, run"""

STOCK_COVER = f"""WITH {TAGGED_ORDERS},
latest AS (SELECT max(snapshot_date) AS day FROM product_snapshots),
sold AS (SELECT product_id, sum(quantity) AS units FROM cleaned, latest
         WHERE status = 'completed' AND CAST(order_date AS DATE) BETWEEN day - 6 AND day
         GROUP BY product_id),
products AS ({APPLY_PRODUCT_CHANGES})
SELECT product_id, stock, CAST(coalesce(units, 0) AS BIGINT) AS units_sold,
       stock * 7 / nullif(units, 0) AS days_of_cover
FROM products LEFT JOIN sold USING (product_id)"""

_PRODUCT = ", ".join(["product_id", *COMPARED])
CATALOGUE_RANGE_CHECK = f"""WITH {LATEST_TWO},
counted AS (
  SELECT left(product_id, length(product_id) - 1) AS key_range, {_PRODUCT}, count_if(old) AS p, count_if(NOT old) AS c
  FROM (SELECT {_PRODUCT}, true AS old FROM prev UNION ALL SELECT {_PRODUCT}, false FROM curr) GROUP BY ALL)
SELECT key_range, CAST(sum(p) AS BIGINT) AS prev_rows, CAST(sum(c) AS BIGINT) AS curr_rows,
       CAST(sum(greatest(p - c, 0)) AS BIGINT) AS only_prev, CAST(sum(greatest(c - p, 0)) AS BIGINT) AS only_curr
FROM counted GROUP BY key_range"""

REFERENCE_SQL = {
    "catalogue_range_check": CATALOGUE_RANGE_CHECK,
    "cdc_report": CDC_REPORT,
    "cdc_summary": CDC_SUMMARY,
    "cdc_by_category": CDC_BY_CATEGORY,
    "cdc_column_counts": CDC_COLUMN_COUNTS,
    "snapshot_duplicate_keys": SNAPSHOT_DUPLICATE_KEYS,
    "snapshot_changed_keys": SNAPSHOT_CHANGED_KEYS,
    "products_changed_since": PRODUCTS_CHANGED_SINCE,
    "apply_product_changes": APPLY_PRODUCT_CHANGES,
    "product_change_history": PRODUCT_CHANGE_HISTORY,
    "price_change_audit": PRICE_CHANGE_AUDIT,
    "stock_alerts": STOCK_ALERTS,
    "product_versions": PRODUCT_VERSIONS,
    "stock_cover": STOCK_COVER,
}
