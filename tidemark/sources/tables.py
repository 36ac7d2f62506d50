"""Declared schemas of the raw tables and a reader that applies them.

Every raw table is read with its schema declared up front rather than inferred, so a changed
export fails before any row is read and dirty columns (dates, numbers typed by hand) stay text until a
job coerces them explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D, DT, TS = (T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(),
                      T.DateType(), T.TimestampNTZType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


SCHEMAS: dict[str, T.StructType] = {
    "order_log": _schema(
        ("order_id", S), ("customer_id", S), ("order_date", S), ("product_id", S), ("category", S),
        ("quantity", L), ("unit_price", D), ("region", S), ("payment_method", S), ("status", S),
        ("line_no", L), ("ingested_at", TS)),
    "server_log": _schema(("log_file", S), ("line_no", L), ("line", S)),
    "request_lines": _schema(("file_name", S), ("line_no", L), ("line", S)),
    "web_access": _schema(
        ("user_id", S), ("timestamp", S), ("page", S), ("action", S), ("duration_sec", D),
        ("status_code", L)),
    "shop_orders": _schema(
        ("order_id", S), ("product_id", S), ("product_name", S), ("category", S), ("quantity", S),
        ("unit_price", S), ("order_date", S), ("customer_id", S), ("line_no", L)),
    "departments": _schema(("dept_id", S), ("dept_name", S), ("manager_id", S)),
    "staff": _schema(("emp_id", S), ("name", S), ("dept_id", S), ("hire_date", DT)),
    "attendance": _schema(
        ("emp_id", S), ("work_date", DT), ("clock_in", S), ("clock_out", S), ("status", S)),
    "api_pages": _schema(
        ("fetch_id", L), ("endpoint", S), ("branch", S), ("page", I), ("attempt", I),
        ("fetched_at", TS), ("http_status", I), ("body", S)),
    "product_snapshots": _schema(
        ("snapshot_date", DT), ("product_id", S), ("product_name", S), ("category", S),
        ("price", L), ("stock", L), ("status", S), ("updated_at", DT)),
    "order_docs": _schema(("doc_id", L), ("received_at", TS), ("body", S)),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (one Parquet dataset per table)."""
    return f"{root.rstrip('/')}/{name}.parquet"


class MissingColumns(ValueError):
    """A stored table lacks columns that its jobs need."""


def missing_columns(spark: SparkSession, root: str, name: str) -> list[str]:
    """Declared columns that the stored table lacks, from the files' own schema."""
    stored = set(spark.read.parquet(table_path(root, name)).columns)
    return [c for c in SCHEMAS[name].fieldNames() if c not in stored]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``root`` with its declared schema.

    Raises ``MissingColumns`` if the stored table lacks a declared column.
    """
    missing = missing_columns(spark, root, name)
    if missing:
        raise MissingColumns(f"{table_path(root, name)} lacks {', '.join(missing)}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
