"""Sinks: report CSVs, replaced tables, per-day partitions and versioned tables.

Every write is an overwrite of its own target, so a rerun of a job gives the same output.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_csv(df: DataFrame, path: str, order_by: Sequence[str] | None = None,
              single_file: bool = True) -> None:
    """Write a report as CSV with a header, replacing earlier output.

    White space inside values is kept (Spark trims it by default). Small reports are sorted and
    written as one part so that a rerun gives byte-identical contents; an empty report still
    produces a file holding the header. With ``single_file`` off, for results that grow with the
    data, parts are written in parallel: each has a header, and their names follow the order.
    """
    if order_by:
        df = df.orderBy(*order_by)
    if single_file:
        df = df.coalesce(1)
    (df.write.mode("overwrite")
     .option("header", True)
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("emptyValue", "")
     .csv(path))


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> None:
    """Replace a Parquet table with ``df`` (full refresh)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``df``; other partitions stay as they are."""
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by)
     .parquet(path))


def write_new_version(spark: SparkSession, df: DataFrame, table_root: str, version: int) -> str:
    """Write ``df`` as version ``version`` of the table under ``table_root`` and return its path.

    A new version never overwrites the folder the input may be reading from, which is how an
    upsert or apply step stays safe without a transactional table format.
    """
    path = f"{table_root.rstrip('/')}/v{version:06d}"
    df.write.mode("errorifexists").parquet(path)
    return path


def write_next_version(spark: SparkSession, df: DataFrame, table_root: str) -> str:
    """Write ``df`` as the version after the highest one under ``table_root``; return its path.

    The folder of a write that failed keeps its number and is passed over.
    """
    return write_new_version(spark, df, table_root, max([int(name[1:]) for name in _versions(spark, table_root)], default=0) + 1)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, on any storage that Spark reaches."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def _versions(spark: SparkSession, table_root: str) -> list[str]:
    """Names of the version folders under ``table_root``, unfinished ones included, highest first."""
    if not exists(spark, table_root):
        return []
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_root)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(hadoop_path) if status.isDirectory()]
    return sorted((name for name in names if re.fullmatch("v[0-9]+", name)), key=lambda name: int(name[1:]), reverse=True)


def latest_version(spark: SparkSession, table_root: str) -> str | None:
    """Path of the highest complete version under ``table_root``, or None when there is none.

    A version is complete once Spark has put its ``_SUCCESS`` file there, so a write that failed
    half-way leaves readers with the version before it.
    """
    paths = (f"{table_root.rstrip('/')}/{name}" for name in _versions(spark, table_root))
    return next((path for path in paths if exists(spark, f"{path}/_SUCCESS")), None)
