"""Users and response times per endpoint over any range of days, from stored daily summaries.

Distinct users and percentiles of several days don't follow from those of single days, but sketches of
them do: they are small, of bounded size, and merge. Relative errors of user counts have a standard
deviation of 0.3 %, and ranks of percentiles lie within 0.5 % of all response times.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.times import DATE_TIME_SPACE, strict_timestamp
from tidemark.plans.requests import request_records
from tidemark.sources import sinks
from tidemark.sources.tables import read_table

#: Sizes of the sketches: users as a power of two, response times as items kept on each level.
USERS_SIZE, TIMES_SIZE = 17, 800


def daily_summaries(records: DataFrame) -> DataFrame:
    """``endpoint, day, request_count, users, timed_count, times``; the last two sketches are binary.

    Records without an endpoint or a real time are left out, as are empty users.
    """
    day = F.to_date(strict_timestamp(F.col("timestamp"), DATE_TIME_SPACE))
    user = F.when(F.col("user_id") != "", F.col("user_id"))
    return (records.withColumn("day", day).where("endpoint is not null and day is not null")
            .groupBy("endpoint", "day").agg(
        F.count(F.lit(1)).alias("request_count"), F.hll_sketch_agg(user, F.lit(USERS_SIZE)).alias("users"),
        F.count("response_time_ms").alias("timed_count"),
        F.kll_sketch_agg_double(F.col("response_time_ms").cast("double"), F.lit(TIMES_SIZE)).alias("times")))


def levels_of(summaries: DataFrame, *keys: str) -> DataFrame:
    """``keys, request_count, active_users, p50_ms, p95_ms`` of all ``summaries`` with equal keys."""
    merged = summaries.groupBy(*keys).agg(
        F.sum("request_count").alias("request_count"), F.hll_union_agg("users").alias("users"),
        F.sum("timed_count").alias("timed_count"), F.kll_merge_agg_double(F.when(F.col("timed_count") > 0, F.col("times"))).alias("times"))

    def percentile(share: float) -> Column:
        return F.when(F.col("timed_count") > 0, F.kll_sketch_get_quantile_double("times", F.lit(share)))

    return merged.select(*keys, "request_count", F.hll_sketch_estimate("users").alias("active_users"),
                         percentile(0.5).alias("p50_ms"), percentile(0.95).alias("p95_ms"))


def trend_of(summaries: DataFrame, window_days: int = 7) -> DataFrame:
    """Levels of each endpoint over the ``window_days`` that end on each day with a request."""
    days = summaries.select("endpoint", "day").distinct()
    ahead = F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
    shifted = summaries.withColumn("_ahead", ahead).withColumn("day", F.date_add("day", F.col("_ahead")))
    return levels_of(shifted.join(days, ["endpoint", "day"], "left_semi"), "endpoint", "day")


def service_level_trend(spark: SparkSession, root: str, window_days: int = 7) -> DataFrame:
    """Requests, users and response times of each endpoint over the last seven days, day by day."""
    return trend_of(daily_summaries(request_records(read_table(spark, root, "request_lines"))), window_days)


def run_summary_job(spark: SparkSession, root: str, out: str, first_day: dt.date | None = None,
                    last_day: dt.date | None = None) -> None:
    """Store the daily summaries of a range of days, replacing only those days."""
    summaries = daily_summaries(request_records(read_table(spark, root, "request_lines")))
    if first_day:
        summaries = summaries.where(F.col("day") >= F.lit(first_day))
    if last_day:
        summaries = summaries.where(F.col("day") <= F.lit(last_day))
    sinks.replace_partitions(summaries, out, ["day"])


def stored_levels(spark: SparkSession, out: str, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Levels of each endpoint from ``first_day`` to ``last_day``, from the stored summaries alone."""
    return levels_of(spark.read.parquet(out).where(F.col("day").between(F.lit(first_day), F.lit(last_day))), "endpoint")
