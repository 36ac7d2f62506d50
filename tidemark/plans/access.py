"""Page access log jobs: cleaning with median imputation, per-user and per-hour summaries.

Imputation groups are page actions: a handful of groups over every page view, so each group is
huge. The exact median therefore uses ``exact_median`` (approximate bracket, then an exact rank
inside it) rather than a per-group sort; the approximate variant uses ``percentile_approx``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import hour_of, nan_to_null, round_half_even, strict_timestamp
from tidemark.functions.times import minute_index
from tidemark.operators.stats import exact_median
from tidemark.session import materialize
from tidemark.sources import sinks
from tidemark.sources.tables import read_table

ACCESS_COLUMNS = ["user_id", "timestamp", "page", "action", "duration_sec", "status_code", "hour",
                  "page_category"]


def page_category(page) -> F.Column:
    """Text between the first and second '/' of the path ('products' read as 'product').

    Null when the page is null or holds no '/'.
    """
    segment = F.get(F.split(page, "/", -1), 1)
    return F.when(segment == "products", F.lit("product")).otherwise(segment)


def _timed_and_bounded(access: DataFrame) -> DataFrame:
    """Steps 1 and 2: a real time stamp is required; negative durations go, missing stay."""
    ts = strict_timestamp(F.col("timestamp"))
    return (access.withColumn("timestamp", ts).where(F.col("timestamp").isNotNull())
            .withColumn("duration_sec", nan_to_null(F.col("duration_sec")))
            .where(~F.coalesce(F.col("duration_sec") < 0, F.lit(False))))


def _finish(imputed: DataFrame) -> DataFrame:
    """Step 4 and derived columns: error responses go; hour and page category are added."""
    return (imputed.where(F.coalesce(F.col("status_code") < 400, F.lit(False)))
            .withColumn("hour", hour_of(F.col("timestamp")))
            .withColumn("page_category", page_category(F.col("page")))
            .select(*ACCESS_COLUMNS))


def impute_by(df: DataFrame, value: str, key: str, fills: DataFrame, fill: str) -> DataFrame:
    """Fill null ``value`` from ``fills`` (one row per non-null ``key``).

    ``fills`` is stored first: Spark then knows its size and broadcasts it when it is small,
    without shuffling ``df`` by a key that may have only a few values.
    """
    joined = df.join(materialize(fills).withColumnRenamed(key, "_fill_key"),
                     df[key] == F.col("_fill_key"), "left")
    return (joined.withColumn(value, F.coalesce(F.col(value), F.col(fill)))
            .drop("_fill_key", fill))


def clean_access(access: DataFrame) -> DataFrame:
    """Cleaned access log with exact per-action medians imputed (order of steps preserved)."""
    bounded = _timed_and_bounded(access)
    medians = exact_median(bounded.where(F.col("action").isNotNull()), ["action"], "duration_sec",
                           name="_median")
    return _finish(impute_by(bounded, "duration_sec", "action", medians, "_median"))


def clean_access_approx(access: DataFrame, accuracy: int = 10000) -> DataFrame:
    """As ``clean_access`` but imputing an approximate per-action median (one pass)."""
    bounded = _timed_and_bounded(access)
    medians = (bounded.where(F.col("action").isNotNull() & F.col("duration_sec").isNotNull())
               .groupBy("action")
               .agg(F.percentile_approx("duration_sec", 0.5, accuracy).alias("_median")))
    return _finish(impute_by(bounded, "duration_sec", "action", medians, "_median"))


def access_cleaned(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned page access log."""
    return clean_access(read_table(spark, root, "web_access"))


def access_median_approx(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned page access log with approximate median imputation."""
    return clean_access_approx(read_table(spark, root, "web_access"))


def user_summary_of(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy("user_id").agg(
        F.count_if(F.col("action") == "view").alias("total_views"),
        F.coalesce(F.sum("duration_sec"), F.lit(0.0)).alias("total_duration"),
        F.coalesce(F.bool_or(F.col("action") == "purchase"), F.lit(False)).alias("has_purchased"))


def hourly_access_of(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy("hour").agg(
        F.count("page").alias("access_count"),
        F.count_distinct("user_id").alias("unique_users"),
        round_half_even(F.avg("duration_sec"), 1).alias("avg_duration"))


def user_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per user: views, total time on pages and whether they purchased."""
    return user_summary_of(access_cleaned(spark, root))


def hourly_access(spark: SparkSession, root: str) -> DataFrame:
    """Per hour of day: accesses with a page, distinct users, mean duration (1 decimal)."""
    return hourly_access_of(access_cleaned(spark, root))


def sessions_of(cleaned: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits: a user's rows with at most ``gap_minutes`` between one and the next.

    Rows are first combined in slots of ``gap_minutes``, which never hold a longer gap, so a user
    with a large share of all rows reaches the window as one row per slot.
    """
    slots = cleaned.groupBy(
        "user_id", F.floor(minute_index(F.col("timestamp")) / gap_minutes).alias("_slot")).agg(
        F.min("timestamp").alias("_start"), F.max("timestamp").alias("_end"),
        F.count(F.lit(1)).alias("_rows"), F.sum("duration_sec").alias("_duration"),
        F.count_if(F.col("action") == "purchase").alias("_purchases"),
        F.count_if(F.col("action") == "add_to_cart").alias("_cart"))
    by_time = Window.partitionBy("user_id").orderBy("_slot")
    begins = F.col("_start") > F.lag("_end").over(by_time) + F.make_dt_interval(mins=F.lit(gap_minutes))
    visits = slots.withColumn("_begins", F.coalesce(begins, F.lit(True)).cast("int")).withColumn(
        "_visit", F.sum("_begins").over(by_time))
    bought = F.sum("_purchases") > 0
    return visits.groupBy("user_id", "_visit").agg(
        F.min("_start").alias("session_start"), F.max("_end").alias("session_end"),
        F.sum("_rows").alias("access_count"),
        F.coalesce(F.sum("_duration"), F.lit(0.0)).alias("total_duration"),
        bought.alias("has_purchased"),
        ((F.sum("_cart") > 0) & ~bought).alias("cart_abandoned")).drop("_visit")


def access_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Visits of each user: when they began and ended and whether a cart was left behind."""
    return sessions_of(access_cleaned(spark, root))


def run_access_job(spark: SparkSession, root: str, out: str) -> None:
    """Write the cleaned log (Parquet, replaced) and the two summaries as CSV."""
    sinks.replace_table(access_cleaned(spark, root), f"{out}/access_cleaned")
    cleaned = spark.read.parquet(f"{out}/access_cleaned")
    sinks.write_csv(user_summary_of(cleaned), f"{out}/user_summary", ["user_id"], single_file=False)
    sinks.write_csv(hourly_access_of(cleaned), f"{out}/hourly_access", ["hour"])
