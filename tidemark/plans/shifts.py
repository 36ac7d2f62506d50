"""Shifts that began too soon after the employee's last one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import clock_minutes
from tidemark.plans.workforce_sql import minutes
from tidemark.sources.tables import read_table


def short_rests_of(attendance: DataFrame, staff: DataFrame, min_rest_hours: float = 11) -> DataFrame:
    """Shifts with less than ``min_rest_hours`` since the latest end of an earlier one.

    A shift that ends at an earlier clock time than it began ends on the next day. Repeated rows are one
    shift, and rows without a real clock time are none.
    """
    begin, end = clock_minutes(F.col("clock_in")), clock_minutes(F.col("clock_out"))
    day = F.datediff("work_date", F.lit("1970-01-01").cast("date")).cast("long") * 1440
    shifts = attendance.join(staff.select("emp_id", "name"), "emp_id").select(
        "emp_id", "name", (day + begin).alias("_begin"), (day + end + F.when(end < begin, 1440).otherwise(0)).alias("_end")).where(
        "_begin is not null and _end is not null").distinct()
    before = Window.partitionBy("emp_id").orderBy("_begin").rangeBetween(Window.unboundedPreceding, -1)
    rest = (F.col("_begin") - F.max("_end").over(before)) / 60.0
    time = lambda c: F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(mins=F.col(c).cast("int"))
    return shifts.withColumn("rest_hours", rest).where(F.col("rest_hours") < min_rest_hours).select(
        "emp_id", "name", time("_begin").alias("shift_start"), time("_end").alias("shift_end"), "rest_hours")


def short_rest_shifts(spark: SparkSession, root: str, min_rest_hours: float = 11) -> DataFrame:
    """All shifts of the staff that followed the last one after less than eleven hours."""
    return short_rests_of(read_table(spark, root, "attendance"), read_table(spark, root, "staff"), min_rest_hours)


SHORT_REST_SHIFTS = f"""WITH shifts AS (
  SELECT DISTINCT emp_id, name, work_date + to_minutes({minutes('clock_in')}) AS shift_start,
         work_date + to_minutes({minutes('clock_out')} + CASE WHEN {minutes('clock_out')} < {minutes('clock_in')} THEN 1440 ELSE 0 END) AS shift_end
  FROM attendance JOIN staff USING (emp_id)
  WHERE {minutes('clock_in')} IS NOT NULL AND {minutes('clock_out')} IS NOT NULL),
rests AS (
  SELECT s.emp_id, s.name, s.shift_start, s.shift_end, date_diff('minute', max(e.shift_end), s.shift_start) / 60.0 AS rest_hours
  FROM shifts s JOIN shifts e ON s.emp_id = e.emp_id AND e.shift_start < s.shift_start
  GROUP BY s.emp_id, s.name, s.shift_start, s.shift_end)
SELECT * FROM rests WHERE rest_hours < 11"""

REFERENCE_SQL = {"short_rest_shifts": SHORT_REST_SHIFTS}
