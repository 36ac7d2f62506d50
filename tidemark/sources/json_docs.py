"""Order JSON documents: strict parsing, rejection reasons and typed fields.

Each body is parsed once into a Variant (RFC 8259; an unparseable body becomes null without
failing the job), classified, and read into a declared nested schema. Item quantities and prices
are kept only when the JSON value is an integer, never coerced from text or fractions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Declared shape of an order document, without its items.
ORDER_HEADER_SCHEMA = (
    "struct<order_id string, customer struct<id string, name string, email string>, "
    "order_date string, status string>"
)
# Variant type names of JSON integers.
INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def _type_at(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def is_single_value(text: Column) -> Column:
    """Whether nothing follows the first JSON value of ``text``; the parser would ignore it.

    What follows the value would have to continue an array and an object alike, and nothing does.
    """
    in_array = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.json_array_length(F.concat(F.lit('[{"value":'), text, F.lit("}]")))
    return (in_array == 1) & (in_object == 1)


def reject_reason(v: Column) -> Column:
    """'not_json', 'not_object', 'no_order_id' or null for a usable document."""
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    has_id = F.coalesce(_type_at(v, "$.order_id") == "STRING", F.lit(False))
    return (F.when(v.isNull(), F.lit("not_json"))
            .when(~is_object, F.lit("not_object"))
            .when(~has_id, F.lit("no_order_id")))


def parse_order_docs(docs: DataFrame, body: str = "body") -> DataFrame:
    """Documents with ``reason`` (null when usable) and their typed header fields and items.

    Output columns: doc_id, received_at, reason, order_id, customer_id, customer_name,
    customer_email, order_date, status, items (array of Variant, one per item).
    """
    # A name may occur twice in a valid object; Spark then takes the last, but only if told to.
    docs.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    v = F.when(is_single_value(F.col(body)), F.try_parse_json(F.col(body)))
    parsed = docs.select("doc_id", "received_at", v.alias("_v"))
    header = F.try_variant_get(F.col("_v"), "$", ORDER_HEADER_SCHEMA)
    return parsed.select(
        "doc_id", "received_at", reject_reason(F.col("_v")).alias("reason"),
        header.alias("_h"),
        F.try_variant_get(F.col("_v"), "$.items", "array<variant>").alias("items"),
    ).select(
        "doc_id", "received_at", "reason",
        F.col("_h.order_id").alias("order_id"),
        F.col("_h.customer.id").alias("customer_id"),
        F.col("_h.customer.name").alias("customer_name"),
        F.col("_h.customer.email").alias("customer_email"),
        F.col("_h.order_date").alias("order_date"),
        F.col("_h.status").alias("status"),
        "items")


def _integer_field(item: Column, name: str) -> Column:
    path = f"$.{name}"
    return F.when(_type_at(item, path).isin(INTEGER_TYPES), F.try_variant_get(item, path, "bigint"))


def typed_items(items: Column) -> Column:
    """The items array (of Variant) as structs of product_id, product_name, quantity, price."""
    return F.transform(items, lambda item: F.struct(
        F.try_variant_get(item, "$.product_id", "string").alias("product_id"),
        F.try_variant_get(item, "$.name", "string").alias("product_name"),
        _integer_field(item, "quantity").alias("quantity"),
        _integer_field(item, "price").alias("price")))


def explode_items(parsed: DataFrame) -> DataFrame:
    """One row per item of each document: doc_id, order_id, position (0-based) and item fields.

    ``items`` may be the raw Variant array or already typed by ``typed_items``. Documents with
    empty or missing items give no rows.
    """
    items = F.col("items")
    if parsed.schema["items"].dataType.elementType.typeName() == "variant":
        items = typed_items(items)
    exploded = parsed.select("doc_id", "order_id", F.posexplode(items).alias("position", "_item"))
    return exploded.select(
        "doc_id", "order_id", F.col("position").cast("int").alias("position"),
        "_item.product_id", "_item.product_name", "_item.quantity", "_item.price")
