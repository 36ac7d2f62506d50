"""The product table kept current from an ordered change log.

Entries may arrive in any order and more than once: each carries a sequence number, and the highest
one of a product decides. Deleted products stay in the table as markers, so that an older entry that
comes after the deletion doesn't bring them back.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.cdc import merge_ordered_changes
from tidemark.plans.catalogue import COMPARED, KEY, TYPES
from tidemark.sources import sinks

#: Columns of the stored product table.
STATE = [KEY, *COMPARED, "is_deleted", "changed_on", "sequence"]


def states_after(entries: DataFrame) -> DataFrame:
    """What each log entry (``sequence, changed_on, change_type`` and the product) leaves of its product."""
    gone = F.col("change_type") == "DELETE"
    return entries.select(KEY, *[F.when(~gone, F.col(c)).alias(c) for c in COMPARED], gone.alias("is_deleted"),
                          "changed_on", "sequence")


def apply_change_batch(spark: SparkSession, entries: DataFrame, table_root: str) -> str:
    """Write the product table after ``entries`` as its next version; return that version's path.

    A batch applied twice, or again after a failure, gives the same table.
    """
    new, current = states_after(entries), sinks.latest_version(spark, table_root)
    table = spark.read.parquet(current) if current else new.limit(0)
    return sinks.write_next_version(spark, merge_ordered_changes(table, new, [KEY], "sequence"), table_root)


def replay_change_log(spark: SparkSession, paths: Iterable[str], table_root: str) -> DataFrame:
    """Apply the delivered Parquet batches at ``paths`` one after the other; returns the product table."""
    for path in paths:
        apply_change_batch(spark, spark.read.parquet(path), table_root)
    return products(spark, table_root)


def products(spark: SparkSession, table_root: str) -> DataFrame:
    """Every product ever listed, as its last entry left it."""
    current = sinks.latest_version(spark, table_root)
    if not current:
        kinds = [f"{c} {TYPES[c].simpleString()}" for c in (KEY, *COMPARED)]
        return spark.createDataFrame([], ", ".join([*kinds, "is_deleted boolean", "changed_on date"]))
    return spark.read.parquet(current).select(*STATE[:-1])
