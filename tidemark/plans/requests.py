"""API request CSV files held as lines: endpoint statistics, slow requests, line accounting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import digits_or_null, ratio, round_half_even
from tidemark.sources.csv_lines import field_count, line_kind, parse_records
from tidemark.sources.tables import read_table

REQUEST_FIELDS = ["timestamp", "user_id", "endpoint", "status_code", "response_time_ms"]


def classify_lines(lines: DataFrame) -> DataFrame:
    return lines.withColumn("kind", line_kind(F.col("line_no"), F.col("line")))


def request_records(lines: DataFrame) -> DataFrame:
    """Record lines parsed into the five request fields, numbers typed when they are integers."""
    records = classify_lines(lines).where(F.col("kind") == "record")
    parsed = parse_records(records, REQUEST_FIELDS)
    return parsed.select(
        "file_name", "line_no", "timestamp", "user_id", "endpoint",
        digits_or_null(F.col("status_code")).alias("status_code"),
        digits_or_null(F.col("response_time_ms")).alias("response_time_ms"),
        F.col("status_code").alias("status_text"),
        F.col("response_time_ms").alias("response_time_text"),
        field_count(F.col("line")).alias("fields"))


def endpoint_stats_of(records: DataFrame) -> DataFrame:
    return records.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("count"),
        round_half_even(F.avg("response_time_ms"), 2).alias("avg_response_time"),
        round_half_even(ratio(F.count_if(F.col("status_code") >= 400), F.count(F.lit(1))), 2)
        .alias("error_rate"))


def request_endpoint_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per endpoint: records, mean response time and error rate (a fraction), 2 decimals."""
    return endpoint_stats_of(request_records(read_table(spark, root, "request_lines")))


def slow_requests(spark: SparkSession, root: str, threshold_ms: int = 1000) -> DataFrame:
    """Requests slower than ``threshold_ms``, located by file and line."""
    records = request_records(read_table(spark, root, "request_lines"))
    return records.where(F.col("response_time_ms") > threshold_ms).select(
        "file_name", "line_no", "timestamp", "user_id", "endpoint", "response_time_ms")


def request_line_accounting(spark: SparkSession, root: str) -> DataFrame:
    """Per file: lines, header, blank lines, records, short records and records with bad numbers."""
    lines = classify_lines(read_table(spark, root, "request_lines"))
    is_record = F.col("kind") == "record"
    parsed = parse_records(lines, REQUEST_FIELDS)

    def bad(text: str):
        value = F.col(text)
        return value.isNotNull() & (value != "") & digits_or_null(value).isNull()

    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(F.col("kind") == "header").alias("header_lines"),
        F.count_if(F.col("kind") == "blank").alias("blank_lines"),
        F.count_if(is_record).alias("records"),
        F.count_if(is_record & (field_count(F.col("line")) < len(REQUEST_FIELDS))).alias("short_records"),
        F.count_if(is_record & (bad("status_code") | bad("response_time_ms"))).alias("bad_number_records"))
