"""Customers scored by how recently, how often and for how much they bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import round_half_even
from tidemark.operators.positions import rows_below
from tidemark.plans.order_docs import normalized_customers
from tidemark.plans.order_docs_sql import NORMALIZED_CUSTOMERS
from tidemark.plans.orders import orders_cleaned
from tidemark.plans.orders_sql import TAGGED_ORDERS
from tidemark.session import materialize

SCORES = 5


def segments_of(completed: DataFrame) -> DataFrame:
    """One row per customer of ``completed`` orders with three figures and their scores from 1 to 5.

    A score says how many customers do strictly worse, so customers with equal figures share it.
    """
    figures = materialize(completed.groupBy("customer_id").agg(
        F.max(F.to_date("order_date")).alias("_last"), F.count(F.lit(1)).alias("order_count"),
        round_half_even(F.coalesce(F.sum("revenue"), F.lit(0.0)), 2).alias("total_revenue")))
    newest, n = figures.agg(F.max("_last"), F.count(F.lit(1))).first()
    scored = figures.withColumn("recency_days", F.datediff(F.lit(newest), "_last").cast("int"))
    for measure, score in (("_last", "recency_score"), ("order_count", "frequency_score"), ("total_revenue", "monetary_score")):
        worse = rows_below(figures, measure, "_worse")
        scored = scored.join(worse, measure).withColumn(
            score, (1 + F.floor(SCORES * F.col("_worse") / F.lit(max(n, 1)))).cast("int")).drop("_worse")
    return scored.drop("_last")


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    """Customers with completed orders, their scores and their e-mail address where it is known."""
    scored = segments_of(orders_cleaned(spark, root).where(F.col("status") == "completed"))
    known = normalized_customers(spark, root).select("customer_id", "email")
    return scored.join(known, "customer_id", "left").select(
        "customer_id", "email", "recency_days", "order_count", "total_revenue", "recency_score", "frequency_score", "monetary_score")


CUSTOMER_SEGMENTS = f"""WITH {TAGGED_ORDERS},
figures AS (
  SELECT customer_id, max(CAST(order_date AS DATE)) AS last_day, count(*) AS order_count,
         round_even(coalesce(sum(revenue), 0) * 100, 0) / 100 AS total_revenue
  FROM cleaned WHERE status = 'completed' GROUP BY customer_id),
known AS ({NORMALIZED_CUSTOMERS})
SELECT customer_id, email, CAST((SELECT max(last_day) FROM figures) - last_day AS INTEGER) AS recency_days, order_count, total_revenue,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_day) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_revenue) - 1) // count(*) OVER () AS INTEGER) AS monetary_score
FROM figures LEFT JOIN known USING (customer_id)"""

REFERENCE_SQL = {"customer_segments": CUSTOMER_SEGMENTS}
