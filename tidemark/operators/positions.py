"""Ranks and running totals over whole tables, without sorting a table in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.relational import global_positions

#: Rows whose running totals are added up in one task.
RANGE_ROWS = 1 << 16


def with_total_before(placed: DataFrame, position: str, amount: str, name: str) -> DataFrame:
    """Add the sum of ``amount`` over all rows of a lower ``position`` (1, 2, 3, ... without gaps)."""
    ranged = placed.withColumn("_range", F.floor((F.col(position) - 1) / RANGE_ROWS))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)      # a row per range
    offsets = ranged.groupBy("_range").agg(F.sum(amount).alias("_sum")).select(
        "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_range").orderBy(position).rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.join(offsets, "_range")
            .withColumn(name, F.col("_offset") + F.coalesce(F.sum(amount).over(inside), F.lit(0)))
            .drop("_range", "_offset"))


def rows_below(df: DataFrame, measure: str, name: str) -> DataFrame:
    """Each value of ``measure`` and the number of rows of ``df`` with a lower one."""
    values = df.groupBy(measure).agg(F.count(F.lit(1)).alias("_rows"))
    placed = global_positions(values, [F.col(measure)], "_position")
    return with_total_before(placed, "_position", "_rows", name).select(measure, name)
