"""HR API jobs: employee and department tables from recorded paged responses, and reports."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import round_half_even
from tidemark.sources import sinks
from tidemark.sources.api_pages import department_list, employee_records, page_outcomes
from tidemark.sources.tables import read_table

log = logging.getLogger(__name__)

PROFILE_COLUMNS = ["id", "name", "department_id", "salary", "join_date", "status"]
DEFAULT_AS_OF = dt.date(2026, 3, 1)


def api_employee_records(spark: SparkSession, root: str) -> DataFrame:
    """Employee records of every announced page (fails when a page never succeeded)."""
    return employee_records(read_table(spark, root, "api_pages"))


def api_departments(spark: SparkSession, root: str) -> DataFrame:
    """The unpaged department list."""
    return department_list(read_table(spark, root, "api_pages"))


def api_page_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per requested page: attempts, failures and records returned."""
    return page_outcomes(read_table(spark, root, "api_pages"))


def null_profile_of(records: DataFrame, columns=PROFILE_COLUMNS) -> DataFrame:
    wide = records.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return wide.unpivot([], list(columns), "column_name", "null_count")


def employee_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per field of the fetched employee records, before imputation."""
    return null_profile_of(api_employee_records(spark, root))


def enrich_employees(records: DataFrame, departments: DataFrame) -> DataFrame:
    """Department names joined on; a missing salary takes its department's mean salary."""
    means = (records.where(F.col("department_id").isNotNull()).groupBy("department_id")
             .agg(F.avg("salary").alias("_mean_salary")))
    names = departments.select(F.col("id").alias("department_id"),
                               F.col("name").alias("department_name"))
    return (records.join(means, "department_id", "left").join(names, "department_id", "left")
            .select("id", "name", "department_id",
                    F.coalesce(F.col("salary").cast("double"), F.col("_mean_salary")).alias("salary"),
                    "join_date", "status", "department_name"))


def employees_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Fetched employees with department names and imputed salaries."""
    responses = read_table(spark, root, "api_pages")
    return enrich_employees(employee_records(responses), department_list(responses))


def department_report_of(enriched: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    years = F.datediff(F.lit(as_of), F.col("join_date")) / 365.25
    return (enriched.where(F.col("department_name").isNotNull()).groupBy("department_name").agg(
        F.count_if(F.col("status") == "active").alias("active_count"),
        F.avg("salary").alias("avg_salary"),
        F.max("salary").alias("max_salary"),
        F.min("salary").alias("min_salary"),
        round_half_even(F.avg(years), 1).alias("avg_years_of_service")))


def department_report(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per department: active headcount, salary statistics and mean years of service."""
    return department_report_of(employees_enriched(spark, root), as_of)


def run_hr_job(spark: SparkSession, root: str, out: str, as_of: dt.date = DEFAULT_AS_OF) -> None:
    """Fetch, profile, enrich and report; write employees and the report as CSV."""
    responses = read_table(spark, root, "api_pages")
    records = employee_records(responses).persist()
    try:
        profile = {r.column_name: r.null_count for r in null_profile_of(records).collect()}
        if profile.get("salary"):
            log.warning("%d employee records have no salary; department means will fill them",
                        profile["salary"])
        enriched = enrich_employees(records, department_list(responses))
        sinks.write_csv(enriched, f"{out}/employees", ["id"], single_file=False)
        sinks.write_csv(department_report_of(enriched, as_of), f"{out}/department_report",
                        ["department_name"])
    finally:
        records.unpersist()
