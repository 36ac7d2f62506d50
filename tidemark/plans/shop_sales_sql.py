"""Reference SQL (DuckDB dialect) for the shop sales sheet jobs."""

WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
NUMERIC = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$"


def num(col: str) -> str:
    return f"(CASE WHEN regexp_matches({col}, '{NUMERIC}') THEN CAST(trim({col}) AS DOUBLE) END)"


def day(col: str) -> str:
    return (f"(CASE WHEN regexp_matches({col}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
            f"THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END)")


def filled(col: str) -> str:
    return f"({col} IS NOT NULL AND NOT regexp_matches({col}, '^{WS}*$'))"


SHOP_ORDERS_TYPED = f"""
SELECT nullif(order_id, '') AS order_id, nullif(product_id, '') AS product_id,
       nullif(product_name, '') AS product_name, nullif(category, '') AS category,
       {num('quantity')} AS quantity, {num('unit_price')} AS unit_price,
       {day('order_date')} AS order_date, nullif(customer_id, '') AS customer_id, line_no
FROM shop_orders"""

SHOP_ORDERS_HEAD = "SELECT * FROM shop_orders ORDER BY line_no LIMIT 5"

CLEANED = f"""
cleaned AS (
  SELECT line_no, order_id, product_name, {num('quantity')} AS quantity,
         {num('unit_price')} AS unit_price, {day('order_date')} AS order_date, customer_id,
         {num('quantity')} * {num('unit_price')} AS sales_amount
  FROM shop_orders
  WHERE product_name IS NOT NULL AND {day('order_date')} IS NOT NULL
    AND coalesce({num('quantity')} >= 0, false))"""

SALES_CLEANED = f"WITH {CLEANED} SELECT * FROM cleaned"

SALES_BY_PRODUCT = f"""WITH {CLEANED}
SELECT product_name, sum(quantity) AS total_quantity,
       coalesce(sum(sales_amount), 0.0) AS total_sales_amount
FROM cleaned GROUP BY product_name"""

VIOLATIONS = """
violations AS (
  SELECT line_no, 'bad_category' AS rule, category AS value FROM shop_orders
  WHERE NOT coalesce(category IN ('Electronics', 'Clothing', 'Food', 'Books'), false)
  UNION ALL
  SELECT line_no, 'bad_order_id', order_id FROM shop_orders
  WHERE NOT coalesce(regexp_matches(order_id, '^ORD-[0-9]{8}$'), false))"""

CONTRACT_VIOLATIONS = f"WITH {VIOLATIONS} SELECT * FROM violations"

CONTRACT_CLEAN_BODY = f"""{VIOLATIONS},
conforming AS (SELECT * FROM shop_orders WHERE line_no NOT IN (SELECT line_no FROM violations)),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY line_no) AS rn FROM conforming)
  WHERE rn = 1),
contract_rows AS (
  SELECT order_id, product_id, category, CAST(trunc({num('quantity')}) AS BIGINT) AS quantity,
         {num('unit_price')} AS unit_price, {day('order_date')} AS order_date, customer_id, line_no
  FROM firsts
  WHERE coalesce({num('quantity')} >= 1, false) AND coalesce({num('unit_price')} > 0, false)
    AND {day('order_date')} IS NOT NULL AND {filled('order_id')} AND {filled('product_id')}
    AND {filled('customer_id')})"""

CONTRACT_CLEAN = f"WITH {CONTRACT_CLEAN_BODY} SELECT * FROM contract_rows"

DAILY_CATEGORY_SALES = f"""WITH {CONTRACT_CLEAN_BODY}
SELECT category, order_date, sum(quantity) AS total_quantity,
       sum(quantity * unit_price) AS total_amount
FROM contract_rows GROUP BY category, order_date"""

REFERENCE_SQL = {
    "shop_orders_typed": SHOP_ORDERS_TYPED,
    "shop_orders_head": SHOP_ORDERS_HEAD,
    "sales_cleaned": SALES_CLEANED,
    "sales_by_product": SALES_BY_PRODUCT,
    "contract_violations": CONTRACT_VIOLATIONS,
    "contract_clean": CONTRACT_CLEAN,
    "daily_category_sales": DAILY_CATEGORY_SALES,
}
