"""Reference SQL (DuckDB dialect) for the order document jobs, using DuckDB's JSON functions."""

from tidemark.plans.orders_sql import TAGGED_ORDERS

DOCS = """
docs AS (
  SELECT doc_id, received_at, body,
    CASE WHEN NOT coalesce(json_valid(body), false) THEN 'not_json'
         WHEN json_type(body) <> 'OBJECT' THEN 'not_object'
         WHEN coalesce(json_type(body, '$.order_id'), '') <> 'VARCHAR' THEN 'no_order_id'
    END AS reason
  FROM order_docs),
usable AS (
  SELECT doc_id, received_at, body,
    json_extract_string(body, '$.order_id') AS order_id,
    json_extract_string(body, '$.customer.id') AS customer_id,
    json_extract_string(body, '$.customer.name') AS name,
    json_extract_string(body, '$.customer.email') AS email,
    json_extract_string(body, '$.order_date') AS order_date,
    json_extract_string(body, '$.status') AS status
  FROM docs WHERE reason IS NULL),
customers AS (
  SELECT customer_id, name, email, doc_id FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY doc_id DESC) AS rn
    FROM usable WHERE customer_id IS NOT NULL) WHERE rn = 1),
orders AS (
  SELECT order_id, customer_id, order_date, status, doc_id FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY doc_id DESC) AS rn
    FROM usable) WHERE rn = 1),
item_lists AS (
  SELECT doc_id, order_id, CAST(json_extract(body, '$.items') AS JSON[]) AS items
  FROM usable WHERE json_type(body, '$.items') = 'ARRAY'),
raw_items AS (
  SELECT doc_id, order_id, unnest(items) AS item, unnest(range(len(items))) AS position
  FROM item_lists),
items AS (
  SELECT doc_id, order_id, CAST(position AS INTEGER) AS position,
    json_extract_string(item, '$.product_id') AS product_id,
    json_extract_string(item, '$.name') AS product_name,
    CASE WHEN json_type(item, '$.quantity') IN ('BIGINT', 'UBIGINT')
         THEN CAST(json_extract(item, '$.quantity') AS BIGINT) END AS quantity,
    CASE WHEN json_type(item, '$.price') IN ('BIGINT', 'UBIGINT')
         THEN CAST(json_extract(item, '$.price') AS BIGINT) END AS price
  FROM raw_items),
numbered AS (
  SELECT row_number() OVER (ORDER BY doc_id, position) AS id, * FROM items)"""

NORMALIZED_CUSTOMERS = f"WITH {DOCS} SELECT customer_id, name, email FROM customers"

NORMALIZED_ORDERS = f"WITH {DOCS} SELECT order_id, customer_id, order_date, status FROM orders"

NORMALIZED_ORDER_ITEMS = f"""WITH {DOCS}
SELECT id, order_id, product_id, product_name, quantity, price FROM numbered"""

ORDER_ITEMS_SURVIVING_VERSION = f"""WITH {DOCS}
SELECT order_id, position, product_id, product_name, quantity, price FROM items
WHERE doc_id IN (SELECT doc_id FROM orders)"""

ORDER_DOC_REJECTS = f"WITH {DOCS} SELECT doc_id, reason FROM docs WHERE reason IS NOT NULL"

CUSTOMER_SPEND = f"""WITH {DOCS}
SELECT o.customer_id, c.name, sum(i.quantity * i.price) AS total_amount
FROM numbered i JOIN orders o ON i.order_id = o.order_id
LEFT JOIN customers c ON o.customer_id = c.customer_id
WHERE o.status = 'completed'
GROUP BY o.customer_id, c.name"""

PRODUCT_RANKING = f"""WITH {DOCS},
per AS (
  SELECT i.product_id, i.product_name, sum(i.quantity) AS total_quantity
  FROM numbered i JOIN orders o ON i.order_id = o.order_id
  WHERE o.status = 'completed' GROUP BY i.product_id, i.product_name)
SELECT *, row_number() OVER (ORDER BY total_quantity DESC NULLS LAST, product_id NULLS LAST,
                                     product_name NULLS LAST) AS rank
FROM per"""

CUSTOMER_UPSERT = f"""WITH {DOCS}
SELECT customer_id, name, email, doc_id AS source_doc_id FROM customers"""

CUSTOMER_SOURCE_MEMBERSHIP = f"""WITH {TAGGED_ORDERS},
a AS (SELECT DISTINCT customer_id FROM cleaned WHERE customer_id IS NOT NULL),
b AS (
  SELECT DISTINCT json_extract_string(body, '$.customer.id') AS customer_id
  FROM order_docs
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_extract_string(body, '$.customer.id') IS NOT NULL)
SELECT coalesce(a.customer_id, b.customer_id) AS customer_id,
       a.customer_id IS NOT NULL AS in_order_log, b.customer_id IS NOT NULL AS in_order_docs
FROM a FULL OUTER JOIN b ON a.customer_id = b.customer_id"""

PRODUCTS_BOUGHT_TOGETHER = f"""WITH {DOCS},
lines AS (SELECT DISTINCT doc_id, product_id FROM items WHERE product_id IS NOT NULL
          AND doc_id IN (SELECT doc_id FROM orders WHERE status = 'completed')),
per_product AS (SELECT product_id, count(*) AS n FROM lines GROUP BY product_id),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS order_count
          FROM lines a JOIN lines b ON a.doc_id = b.doc_id AND a.product_id < b.product_id
          GROUP BY a.product_id, b.product_id)
SELECT product_a, product_b, order_count, a.n AS orders_a, b.n AS orders_b,
       order_count * (SELECT count(DISTINCT doc_id) FROM lines) / (a.n * b.n) AS lift
FROM pairs JOIN per_product a ON product_a = a.product_id JOIN per_product b ON product_b = b.product_id"""

REFERENCE_SQL = {
    "normalized_customers": NORMALIZED_CUSTOMERS,
    "normalized_orders": NORMALIZED_ORDERS,
    "normalized_order_items": NORMALIZED_ORDER_ITEMS,
    "order_items_surviving_version": ORDER_ITEMS_SURVIVING_VERSION,
    "order_doc_rejects": ORDER_DOC_REJECTS,
    "customer_spend": CUSTOMER_SPEND,
    "product_ranking": PRODUCT_RANKING,
    "customer_upsert": CUSTOMER_UPSERT,
    "customer_source_membership": CUSTOMER_SOURCE_MEMBERSHIP,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER,
}
