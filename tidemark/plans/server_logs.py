"""Application log jobs: parse log lines once, then server, endpoint and minute reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import ratio, round_half_even, strict_timestamp
from tidemark.functions.times import DATE_TIME_SPACE, minute_index
from tidemark.sources import sinks
from tidemark.sources.files import read_lines
from tidemark.sources.tables import read_table

log = logging.getLogger(__name__)

# Word characters: Unicode letters, digits and underscore.
WORD = r"[\p{L}\p{N}_]"
# A parsable log line starts with this; anything after it is ignored. Groups: date-time, level,
# server, endpoint, method, status, response time in milliseconds.
LOG_LINE = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}) \[(" + WORD + r"+)\] "
    r"server=(" + WORD + r"+) endpoint=(\S+) method=(" + WORD + r"+) "
    r"status=([0-9]+) response_time=([0-9]+)ms"
)
LOG_FIELDS = ["timestamp", "level", "server", "endpoint", "method", "status", "response_time"]


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Lines with the parsed fields and ``parsed`` (matches the layout and names a real time).

    The layout regex is tested once per line. In a matching line the first eight fields are
    separated by single spaces and start with fixed labels, so they are cut from a split of the
    line instead of running the regex again per field.
    """
    line = F.col("line")
    matched = F.coalesce(line.rlike(LOG_LINE), F.lit(False))
    tokens = F.split(line, " ", 9)

    def after(i: int, label: str) -> F.Column:
        return F.when(matched, F.substr(tokens[i], F.lit(len(label) + 1)))

    level = tokens[2]
    fields = [
        strict_timestamp(F.when(matched, F.substring(line, 1, 19)), DATE_TIME_SPACE).alias("timestamp"),
        F.when(matched, F.substring(level, F.lit(2), F.length(level) - 2)).alias("level"),
        after(3, "server=").alias("server"),
        after(4, "endpoint=").alias("endpoint"),
        after(5, "method=").alias("method"),
        after(6, "status=").try_cast("long").alias("status"),
        F.substring_index(after(7, "response_time="), "ms", 1).try_cast("long").alias("response_time"),
    ]
    with_fields = lines.select("log_file", "line_no", matched.alias("_matched"), *fields)
    parsed = (F.col("_matched") & F.col("timestamp").isNotNull() & F.col("status").isNotNull()
              & F.col("response_time").isNotNull())
    return with_fields.withColumn("parsed", parsed).drop("_matched")


def parsed_rows(lines: DataFrame) -> DataFrame:
    return parse_log_lines(lines).where(F.col("parsed")).select("log_file", "line_no", *LOG_FIELDS)


def parsed_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed request records of every log line that matches the layout."""
    return parsed_rows(read_table(spark, root, "server_log"))


def accounting_of(tagged: DataFrame) -> DataFrame:
    return tagged.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(F.col("parsed")).alias("parsed_lines"),
        F.count_if(~F.col("parsed")).alias("skipped_lines"))


def log_line_accounting(spark: SparkSession, root: str) -> DataFrame:
    """Per log file, lines parsed and skipped."""
    return accounting_of(parse_log_lines(read_table(spark, root, "server_log")))


def _error_count():
    return F.count_if(F.col("status") >= 400)


def server_metrics_of(rows: DataFrame) -> DataFrame:
    return rows.groupBy("server").agg(
        F.count(F.lit(1)).alias("total_requests"),
        _error_count().alias("error_count"),
        round_half_even(ratio(_error_count(), F.count(F.lit(1))) * 100, 1).alias("error_rate"),
        round_half_even(F.avg("response_time"), 1).alias("avg_response_time"))


def endpoint_report_of(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("total_request"),
        _error_count().alias("error_count"),
        round_half_even(F.avg("response_time"), 1).alias("avg_response_time"))
        .orderBy(F.desc("error_count"), "endpoint"))


def endpoint_pattern(endpoint) -> F.Column:
    """The endpoint with every all-digit path segment replaced by '{id}'."""
    segments = F.split(endpoint, "/", -1)
    return F.array_join(F.transform(segments, lambda s: F.when(s.rlike("^[0-9]+$"), F.lit("{id}"))
                                    .otherwise(s)), "/")


def normalized_endpoint_report_of(rows: DataFrame) -> DataFrame:
    return (rows.groupBy(endpoint_pattern(F.col("endpoint")).alias("endpoint_pattern")).agg(
        F.count(F.lit(1)).alias("total_request"),
        _error_count().alias("error_count"),
        round_half_even(F.avg("response_time"), 1).alias("avg_response_time"),
        F.count_distinct("endpoint").alias("distinct_endpoints")))


def normalized_endpoint_report(spark: SparkSession, root: str) -> DataFrame:
    """Endpoint report with ids in paths collapsed (/api/orders/123 -> /api/orders/{id})."""
    return normalized_endpoint_report_of(parsed_log_lines(spark, root))


def _anomalies(rows: DataFrame, bucket, name: str, threshold: float) -> DataFrame:
    per_minute = rows.groupBy(bucket.alias(name)).agg(
        F.count(F.lit(1)).alias("request_count"), _error_count().alias("error_count"))
    rate = round_half_even(ratio(F.col("error_count"), F.col("request_count")) * 100, 1)
    return per_minute.withColumn("error_rate", rate).where(F.col("error_rate") > threshold)


def anomaly_minutes_of(rows: DataFrame, threshold: float = 50.0) -> DataFrame:
    return _anomalies(rows, F.format_string("%02d:%02d", F.hour("timestamp"), F.minute("timestamp")), "minute", threshold)


def anomaly_minutes_dated_of(rows: DataFrame, threshold: float = 50.0) -> DataFrame:
    return _anomalies(rows, F.make_timestamp_ntz(
        F.year("timestamp"), F.month("timestamp"), F.day("timestamp"), F.hour("timestamp"),
        F.minute("timestamp"), F.lit(0)),
                      "minute_start", threshold)


def server_error_bursts_of(rows: DataFrame, threshold: float = 50.0,
                           min_minutes: int = 2) -> DataFrame:
    """Runs of consecutive calendar minutes in which one server's error rate exceeds ``threshold``.

    Requests are first reduced to one row per (server, minute) with partial aggregation, so a
    server holding most of the traffic still sends at most one row per minute of the logged
    period to the window. Consecutive hot minutes share ``minute - row_number`` (gaps and
    islands); each island becomes one burst with its summed counts. Bursts shorter than
    ``min_minutes`` are left out.
    """
    per_minute = rows.groupBy("server", F.make_timestamp_ntz(
        F.year("timestamp"), F.month("timestamp"), F.day("timestamp"), F.hour("timestamp"),
        F.minute("timestamp"), F.lit(0))
                              .alias("minute_start")).agg(
        F.count(F.lit(1)).alias("request_count"), _error_count().alias("error_count"))
    rate = round_half_even(ratio(F.col("error_count"), F.col("request_count")) * 100, 1)
    hot = per_minute.where(rate > threshold)
    island = minute_index(F.col("minute_start")) - F.row_number().over(
        Window.partitionBy("server").orderBy("minute_start"))
    bursts = hot.withColumn("_island", island).groupBy("server", "_island").agg(
        F.min("minute_start").alias("burst_start"),
        F.max("minute_start").alias("burst_end"),
        F.count(F.lit(1)).alias("minutes"),
        F.sum("request_count").alias("request_count"),
        F.sum("error_count").alias("error_count"))
    burst_rate = round_half_even(ratio(F.col("error_count"), F.col("request_count")) * 100, 1)
    return (bursts.where(F.col("minutes") >= min_minutes)
            .select("server", "burst_start", "burst_end", "minutes", "request_count",
                    "error_count", burst_rate.alias("error_rate")))


def server_error_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Per server: stretches of two or more consecutive minutes with error rate above 50%."""
    return server_error_bursts_of(parsed_log_lines(spark, root))


def latency_percentiles_of(rows: DataFrame) -> DataFrame:
    """Exact p50, p95 and p99 of ``response_time`` per endpoint, linear between ranks.

    Equal times are counted before the shuffle, so an endpoint is ranked by its distinct
    milliseconds rather than by its requests.
    """
    times = rows.groupBy("endpoint", "response_time").agg(F.count(F.lit(1)).alias("_count"))
    upto = F.sum("_count").over(Window.partitionBy("endpoint").orderBy("response_time"))
    total = F.sum("_count").over(Window.partitionBy("endpoint"))
    ranked = times.select("endpoint", "response_time", "_count", upto.alias("_upto"), total.alias("_total"))

    def percentile(share: float) -> F.Column:
        rank = (F.col("_total") - 1) * F.lit(share)

        def value_at(place: F.Column) -> F.Column:
            here = (F.col("_upto") - F.col("_count") <= place) & (place < F.col("_upto"))
            return F.max(F.when(here, F.col("response_time")))

        low = value_at(F.floor(rank))
        return low + F.max(rank - F.floor(rank)) * (value_at(F.ceil(rank)) - low)

    return ranked.groupBy("endpoint").agg(
        F.sum("_count").alias("request_count"), percentile(0.5).alias("p50"),
        percentile(0.95).alias("p95"), percentile(0.99).alias("p99"))


def endpoint_latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Per endpoint: requests and the exact median, 95th and 99th percentile of response time."""
    return latency_percentiles_of(parsed_log_lines(spark, root))


def server_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per server: requests, errors, error percentage and mean response time (1 decimal)."""
    return server_metrics_of(parsed_log_lines(spark, root))


def endpoint_report(spark: SparkSession, root: str) -> DataFrame:
    """Per endpoint: requests, errors and mean response time, most errors first."""
    return endpoint_report_of(parsed_log_lines(spark, root))


def anomaly_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Clock minutes (all dates pooled) whose rounded error percentage exceeds 50."""
    return anomaly_minutes_of(parsed_log_lines(spark, root))


def anomaly_minutes_dated(spark: SparkSession, root: str) -> DataFrame:
    """Calendar minutes whose rounded error percentage exceeds 50."""
    return anomaly_minutes_dated_of(parsed_log_lines(spark, root))


def run_log_job(spark: SparkSession, root: str, out: str) -> dict[str, int]:
    """Write the server, endpoint and minute reports of the table of log lines."""
    return write_log_reports(read_table(spark, root, "server_log"), out)


def import_log_files(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Load log files (see ``read_lines``) as a table under ``out`` and write their reports there."""
    sinks.replace_table(read_lines(spark, path), f"{out}/server_log.parquet")
    lines = spark.read.parquet(f"{out}/server_log.parquet")
    write_log_reports(lines, out)
    return lines


def write_log_reports(lines: DataFrame, out: str) -> dict[str, int]:
    """Parse ``lines`` once; write server, endpoint and minute reports as CSV; return line counts."""
    tagged = parse_log_lines(lines).persist()
    try:
        counts = tagged.agg(F.count_if(F.col("parsed")).alias("parsed"),
                            F.count_if(~F.col("parsed")).alias("skipped")).first().asDict()
        log.info("log lines: %s", counts)
        rows = tagged.where(F.col("parsed")).select("log_file", "line_no", *LOG_FIELDS)
        sinks.write_csv(server_metrics_of(rows), f"{out}/server_metrics", ["server"])
        sinks.write_csv(endpoint_report_of(rows), f"{out}/endpoint_report", single_file=False)
        sinks.write_csv(anomaly_minutes_of(rows), f"{out}/anomaly_minutes", ["minute"])
    finally:
        tagged.unpersist()
    return counts
