"""Shop sales sheet jobs: typed reading, cleaning, the data contract and its daily report.

The sheet is read with every column as text; numbers and dates are coerced with explicit rules
(see ``tidemark.functions``) so a bad value becomes null rather than failing the load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import empty_to_null, not_blank, numeric_or_null, strict_date
from tidemark.operators.dedup import keep_per_key
from tidemark.sources import sinks
from tidemark.sources.files import read_sheets
from tidemark.sources.tables import SCHEMAS, read_table, table_path

TEXT_COLUMNS = ["order_id", "product_id", "product_name", "category", "customer_id"]
# Columns the contract requires, in contract order.
REQUIRED_COLUMNS = ["order_id", "product_id", "category", "quantity", "unit_price", "order_date",
                    "customer_id"]
# Categories the contract allows, compared exactly.
ALLOWED_CATEGORIES = ["Electronics", "Clothing", "Food", "Books"]
ORDER_ID_PATTERN = r"^ORD-[0-9]{8}\z"


class ContractViolation(ValueError):
    """Raised when the sales sheet breaks its data contract in strict mode."""


def shop_orders_typed(spark: SparkSession, root: str) -> DataFrame:
    """The sheet with typed columns; unreadable values become null."""
    sheet = read_table(spark, root, "shop_orders")
    return sheet.select(
        *[empty_to_null(F.col(c)).alias(c) for c in ["order_id", "product_id", "product_name",
                                                     "category"]],
        numeric_or_null(F.col("quantity")).alias("quantity"),
        numeric_or_null(F.col("unit_price")).alias("unit_price"),
        strict_date(F.col("order_date")).alias("order_date"),
        empty_to_null(F.col("customer_id")).alias("customer_id"),
        "line_no")


def import_sales_files(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Load the sheet's CSV files as a table under ``out``; each row keeps its place in the files.

    The table has the sheet's columns, so every sales job runs on it. The daily category report of
    its conforming rows is written beside it.
    """
    columns = [c for c in SCHEMAS["shop_orders"].fieldNames() if c != "line_no"]
    sinks.replace_table(read_sheets(spark, path, columns).withColumnRenamed("row_no", "line_no"),
                        f"{out}/shop_orders.parquet")
    run_contract_load(spark, out, f"{out}/daily_category_sales", strict=False)
    return spark.read.parquet(f"{out}/shop_orders.parquet").select(F.col("line_no").alias("row_no"), *columns)


def shop_orders_head(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows of the sheet in file order."""
    return read_table(spark, root, "shop_orders").orderBy("line_no").limit(n)


def clean_sales(sheet: DataFrame) -> DataFrame:
    """Rows with a product name, a valid date and a numeric quantity >= 0, with sales amounts."""
    qty = numeric_or_null(F.col("quantity"))
    price = numeric_or_null(F.col("unit_price"))
    day = strict_date(F.col("order_date"))
    kept = sheet.where(F.col("product_name").isNotNull() & day.isNotNull()
                       & F.coalesce(qty >= 0, F.lit(False)))
    return kept.select("line_no", "order_id", "product_name", qty.alias("quantity"),
                       price.alias("unit_price"), day.alias("order_date"), "customer_id",
                       (qty * price).alias("sales_amount"))


def sales_cleaned(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned shop sales with sales amounts."""
    return clean_sales(read_table(spark, root, "shop_orders"))


def sales_by_product_of(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy("product_name").agg(
        F.sum("quantity").alias("total_quantity"),
        F.coalesce(F.sum("sales_amount"), F.lit(0.0)).alias("total_sales_amount"))


def sales_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Quantity and sales amount per product name."""
    return sales_by_product_of(sales_cleaned(spark, root))


def missing_columns(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> list[str]:
    """Required columns absent from ``df`` (checked from the schema; runs no job)."""
    return [c for c in required if c not in df.columns]


def broken_rules() -> tuple[Column, Column]:
    """Whether a row breaks the category rule, and the order id rule; never null."""
    return (~F.coalesce(F.col("category").isin(ALLOWED_CATEGORIES), F.lit(False)),
            ~F.coalesce(F.col("order_id").rlike(ORDER_ID_PATTERN), F.lit(False)))


def violations_of(sheet: DataFrame) -> DataFrame:
    """One row per contract violation: line_no, rule and the offending value."""
    spark = sheet.sparkSession
    missing = missing_columns(sheet)
    schema = "line_no bigint, rule string, value string"
    if missing:
        return spark.createDataFrame([(None, "missing_column", c) for c in missing], schema)
    bad_category, bad_id = broken_rules()
    checks = F.array_compact(F.array(
        F.when(bad_category, F.struct(F.lit("bad_category").alias("rule"),
                                      F.col("category").alias("value"))),
        F.when(bad_id, F.struct(F.lit("bad_order_id").alias("rule"),
                                F.col("order_id").alias("value")))))
    return (sheet.select("line_no", F.explode(checks).alias("_v"))
            .select("line_no", "_v.rule", "_v.value"))


def sheet_as_stored(spark: SparkSession, root: str) -> DataFrame:
    """The sheet with the columns it has, so that the contract can tell which are missing."""
    return spark.read.parquet(table_path(root, "shop_orders"))


def contract_violations(spark: SparkSession, root: str) -> DataFrame:
    """Every violation of the sales sheet's contract."""
    return violations_of(sheet_as_stored(spark, root))


def require_contract(sheet: DataFrame, sample: int = 20) -> None:
    """Strict mode: raise ``ContractViolation`` with the number of violations and the first ``sample`` of them."""
    missing = missing_columns(sheet)
    if missing:
        raise ContractViolation(f"missing required columns: {', '.join(missing)}")
    violations = violations_of(sheet)
    if first := violations.orderBy("line_no", "rule").limit(sample).collect():
        listed = "; ".join(f"line {r.line_no}: {r.rule} ({r.value!r})" for r in first)
        raise ContractViolation(f"the sales sheet breaks its contract {violations.count()} times, first at {listed}")


def clean_contract(sheet: DataFrame) -> DataFrame:
    """Quarantine mode: set violating rows aside, dedupe by order_id, then keep valid rows.

    Deduplication comes before the value checks, so a bad first copy removes a good later one.
    """
    bad_category, bad_id = broken_rules()
    conforming = sheet.where(~bad_category & ~bad_id)
    first = keep_per_key(conforming, ["order_id"], "line_no", keep="first")
    qty = numeric_or_null(F.col("quantity"))
    price = numeric_or_null(F.col("unit_price"))
    day = strict_date(F.col("order_date"))
    ok = (F.coalesce(qty >= 1, F.lit(False)) & F.coalesce(price > 0, F.lit(False))
          & day.isNotNull() & not_blank(F.col("order_id")) & not_blank(F.col("product_id"))
          & not_blank(F.col("customer_id")))
    return first.where(ok).select(
        "order_id", "product_id", "category", qty.try_cast("long").alias("quantity"),
        price.alias("unit_price"), day.alias("order_date"), "customer_id", "line_no")


def contract_clean(spark: SparkSession, root: str) -> DataFrame:
    """Contract-checked sales rows (quarantine mode)."""
    sheet = sheet_as_stored(spark, root)
    missing = missing_columns(sheet)
    if missing:
        raise ContractViolation(f"missing required columns: {', '.join(missing)}")
    return clean_contract(sheet)


def daily_category_sales_of(clean: DataFrame) -> DataFrame:
    return clean.groupBy("category", "order_date").agg(
        F.sum("quantity").alias("total_quantity"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("total_amount"))


def daily_category_sales(spark: SparkSession, root: str) -> DataFrame:
    """Daily quantity and amount per category from the contract-checked rows."""
    return daily_category_sales_of(contract_clean(spark, root))


def run_contract_load(spark: SparkSession, root: str, output_path: str, strict: bool = True,
                      quarantine_path: str | None = None) -> None:
    """Load the sheet under its contract and write the daily category report as CSV.

    Strict mode fails before writing anything when there is any violation. Quarantine mode
    writes violating rows to ``quarantine_path`` (when given) and loads the rest. The report is
    sorted and written as one file, so a rerun gives the same contents.
    """
    sheet = read_table(spark, root, "shop_orders")
    if strict:
        require_contract(sheet)
    elif quarantine_path:
        bad = violations_of(sheet).select("line_no").distinct()
        sinks.replace_table(sheet.join(bad, "line_no", "left_semi"), quarantine_path)
    report = daily_category_sales_of(clean_contract(sheet))
    sinks.write_csv(report, output_path, ["category", "order_date"])


def run_sales_job(spark: SparkSession, root: str, out: str) -> None:
    """Write cleaned sales and the product summary as CSV, replacing earlier output."""
    cleaned = sales_cleaned(spark, root).persist()
    try:
        sinks.write_csv(cleaned, f"{out}/sales_cleaned", ["line_no"], single_file=False)
        sinks.write_csv(sales_by_product_of(cleaned), f"{out}/sales_by_product", ["product_name"])
    finally:
        cleaned.unpersist()
