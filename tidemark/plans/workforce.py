"""Workforce jobs over departments, staff and attendance: integrity checks and hour summaries.

Attendance is aggregated per employee before it meets staff and departments, so the joins see
one row per employee rather than one per working day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import clock_minutes, round_half_even
from tidemark.sources import sinks
from tidemark.sources.tables import read_table


def worked_hours(clock_in: str = "clock_in", clock_out: str = "clock_out") -> F.Column:
    """Hours from clock-in to clock-out on one day, 1 decimal; negative across midnight."""
    minutes = clock_minutes(F.col(clock_out)) - clock_minutes(F.col(clock_in))
    return round_half_even(minutes / 60.0, 1)


def wrapped_hours(clock_in: str = "clock_in", clock_out: str = "clock_out") -> F.Column:
    """Hours from clock-in to clock-out, adding a day when the shift passes midnight; unrounded."""
    start, end = clock_minutes(F.col(clock_in)), clock_minutes(F.col(clock_out))
    minutes = F.when(end < start, end + 1440).otherwise(end) - start
    return minutes / 60.0


def used_attendance(attendance: DataFrame, staff: DataFrame) -> DataFrame:
    """Attendance with a clock-in and a known employee (repeated rows count each time)."""
    return (attendance.where(F.col("clock_in").isNotNull())
            .join(staff.select("emp_id"), "emp_id", "left_semi"))


def _tables(spark: SparkSession, root: str):
    return (read_table(spark, root, "departments"), read_table(spark, root, "staff"),
            read_table(spark, root, "attendance"))


def integrity_issues_of(departments: DataFrame, staff: DataFrame, attendance: DataFrame) -> DataFrame:
    """One row per offending record and rule: invalid_dept, invalid_emp, missing_clock_in."""
    bad_dept = staff.join(departments.select("dept_id"), "dept_id", "left_anti").select(
        F.lit("invalid_dept").alias("issue_type"), F.col("emp_id").alias("record_id"),
        F.concat(F.lit("department "), F.coalesce(F.col("dept_id"), F.lit("null")),
                 F.lit(" does not exist")).alias("detail"))
    bad_emp = attendance.join(staff.select("emp_id"), "emp_id", "left_anti").select(
        F.lit("invalid_emp").alias("issue_type"), F.col("emp_id").alias("record_id"),
        F.concat(F.lit("employee "), F.col("emp_id"), F.lit(" is not on the staff list (worked "),
                 F.col("work_date").cast("string"), F.lit(")")).alias("detail"))
    no_clock_in = attendance.where(F.col("clock_in").isNull()).select(
        F.lit("missing_clock_in").alias("issue_type"), F.col("emp_id").alias("record_id"),
        F.concat(F.lit("no clock-in on "), F.col("work_date").cast("string")).alias("detail"))
    return bad_dept.unionByName(bad_emp).unionByName(no_clock_in)


def integrity_issues(spark: SparkSession, root: str) -> DataFrame:
    """Referential and completeness problems across departments, staff and attendance."""
    return integrity_issues_of(*_tables(spark, root))


def per_employee(attendance: DataFrame, staff: DataFrame, hours) -> DataFrame:
    """Per employee: summed hours and overtime days over used attendance."""
    return used_attendance(attendance, staff).groupBy("emp_id").agg(
        F.sum(hours).alias("_hours"),
        F.count_if(F.col("status") == "overtime").alias("_overtime_days"))


def staff_in_departments(departments: DataFrame, staff: DataFrame) -> DataFrame:
    return staff.join(departments.select("dept_id", "dept_name"), "dept_id", "inner")


def dept_summary_of(departments: DataFrame, staff: DataFrame, attendance: DataFrame) -> DataFrame:
    people = staff_in_departments(departments, staff).join(
        per_employee(attendance, staff, worked_hours()), "emp_id", "left")
    return people.groupBy("dept_id", "dept_name").agg(
        F.count(F.lit(1)).alias("employee_count"),
        F.coalesce(F.sum("_hours"), F.lit(0.0)).alias("total_work_hours"),
        F.count_if(F.coalesce(F.col("_overtime_days"), F.lit(0)) > 0).alias("overtime_count"))


def dept_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per department: headcount, worked hours and staff who did overtime."""
    return dept_summary_of(*_tables(spark, root))


def employee_work_of(departments: DataFrame, staff: DataFrame, attendance: DataFrame) -> DataFrame:
    people = staff_in_departments(departments, staff).join(
        per_employee(attendance, staff, worked_hours()), "emp_id", "left")
    return people.select(
        "emp_id", "name", "dept_name",
        F.coalesce(F.col("_hours"), F.lit(0.0)).alias("total_hours"),
        F.coalesce(F.col("_overtime_days"), F.lit(0)).cast("long").alias("overtime_count"))


def employee_work(spark: SparkSession, root: str) -> DataFrame:
    """Per employee in a known department: worked hours and overtime days."""
    return employee_work_of(*_tables(spark, root))


def dept_overtime_occurrences(spark: SparkSession, root: str) -> DataFrame:
    """Per department: overtime days and hours with night shifts wrapped past midnight."""
    departments, staff, attendance = _tables(spark, root)
    people = staff_in_departments(departments, staff).join(
        per_employee(attendance, staff, wrapped_hours()), "emp_id", "left")
    return people.groupBy("dept_id", "dept_name").agg(
        F.coalesce(F.sum("_overtime_days"), F.lit(0)).cast("long").alias("overtime_days"),
        F.coalesce(F.sum("_hours"), F.lit(0.0)).alias("total_work_hours"))


def attendance_repeats_of(attendance: DataFrame) -> DataFrame:
    """(employee, day) pairs holding more than one attendance row.

    ``copies`` counts the rows; ``versions`` counts the distinct (clock_in, clock_out, status)
    readings among them, so 1 means exact repeats and more means conflicting readings. Null
    employees or days group as one key. Both counts are taken with partial aggregation, so an
    employee-day repeated millions of times arrives at its task as one row per input split and
    distinct reading.
    """
    reading = F.struct("clock_in", "clock_out", "status")
    return (attendance.groupBy("emp_id", "work_date")
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(reading).alias("versions"))
            .where(F.col("copies") > 1))


def attendance_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine of the attendance feed: repeated rows per employee and day, with their count."""
    return attendance_repeats_of(read_table(spark, root, "attendance"))


def run_workforce_job(spark: SparkSession, root: str, out: str) -> None:
    """Write integrity issues, department summary and employee hours as CSV reports."""
    tables = _tables(spark, root)
    sinks.write_csv(integrity_issues_of(*tables), f"{out}/integrity_issues",
                    ["issue_type", "record_id", "detail"], single_file=False)
    sinks.write_csv(dept_summary_of(*tables), f"{out}/dept_summary", ["dept_id"])
    sinks.write_csv(employee_work_of(*tables), f"{out}/employee_work", ["emp_id"], single_file=False)
