"""A profile of every column of a table: missing, blank and distinct values, and the most frequent one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import is_blank


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column of ``df``, also where it has no rows.

    Values are counted as text, which tells all of them apart. Equal ones are combined before they are
    shuffled, so a value that fills a column costs no more than any other. 0.0 and -0.0 are one value.
    """
    def text(field: T.StructField):
        value = F.col(f"`{field.name}`")
        return (value + F.lit(0.0) if isinstance(field.dataType, (T.DoubleType, T.FloatType)) else value).cast("string")

    fields = df.schema.fields
    cells = F.explode(F.array(*[F.struct(F.lit(f.name).alias("column_name"), text(f).alias("value")) for f in fields]))
    counts = df.select(cells.alias("c")).groupBy("c.column_name", "c.value").agg(F.count(F.lit(1)).alias("n"))
    texts = [f.name for f in fields if isinstance(f.dataType, T.StringType)]
    held = F.col("value").isNotNull()
    blank = held & is_blank(F.col("value")) & F.col("column_name").isin(texts)
    found = counts.groupBy("column_name").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(~held, F.col("n"))).alias("null_count"), F.sum(F.when(blank, F.col("n"))).alias("blank_count"),
        F.count("value").alias("distinct_count"), F.max(F.when(held, F.struct("n", "value"))).alias("top"))
    names = df.sparkSession.createDataFrame([(f.name,) for f in fields], "column_name string")
    zero = lambda c, name: F.coalesce(c, F.lit(0)).cast("long").alias(name)
    return names.join(found, "column_name", "left").select(
        "column_name", *[zero(F.col(c), c) for c in ("row_count", "null_count", "blank_count", "distinct_count")],
        zero(F.col("top.n"), "top_count"), F.col("top.value").alias("top_value"))
