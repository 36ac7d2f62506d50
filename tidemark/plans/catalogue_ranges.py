"""Two catalogue exports compared range by range, and row by row only where ranges differ.

A range holds the products whose ids are equal but for the last character. Its summary, the number of
its rows and sums of two hashes of each, doesn't depend on their order. Summaries are stored with each
export, so that a later comparison reads them instead of the export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.cdc import diff_snapshots
from tidemark.plans.catalogue import COMPARED, KEY, PRODUCT_COLUMNS, choose_pair, export_of, report_of
from tidemark.session import materialize
from tidemark.sources import sinks
from tidemark.sources.tables import read_table


def with_range(export: DataFrame) -> DataFrame:
    return export.withColumn("key_range", F.substring(KEY, F.lit(1), F.length(KEY) - 1))


def range_summaries(export: DataFrame) -> DataFrame:
    """``key_range, row_count, digest``; equal digests mean equal rows, whatever their order."""
    record = F.to_json(F.struct(*PRODUCT_COLUMNS), {"ignoreNullFields": "false"})
    total = lambda *salt: F.sum(F.xxhash64(*salt, record).cast("decimal(38,0)"))
    return with_range(export).groupBy("key_range").agg(
        F.count(F.lit(1)).alias("row_count"), F.struct(total(), total(F.lit(1))).cast("string").alias("digest"))


def compared_ranges(prev: DataFrame, curr: DataFrame) -> DataFrame:
    """``key_range, prev_rows, curr_rows, differs`` from the summaries of two exports."""
    side = lambda df, s: df.select("key_range", F.col("row_count").alias(f"{s}_rows"), F.col("digest").alias(f"{s}_digest"))
    return side(prev, "prev").join(side(curr, "curr"), "key_range", "full_outer").select(
        "key_range", F.coalesce("prev_rows", F.lit(0)).alias("prev_rows"), F.coalesce("curr_rows", F.lit(0)).alias("curr_rows"),
        (~F.col("prev_digest").eqNullSafe(F.col("curr_digest"))).alias("differs"))


def within(export: DataFrame, ranges: DataFrame) -> DataFrame:
    """Rows of ``export`` in those of the ``ranges`` that differ."""
    return with_range(export).join(ranges.where("differs").select("key_range"), "key_range", "left_semi")


def unmatched_rows(prev: DataFrame, curr: DataFrame, ranges: DataFrame) -> DataFrame:
    """``ranges`` with the numbers of rows in each export that have no equal in the other."""
    side = lambda df, n: within(df, ranges).select("key_range", *PRODUCT_COLUMNS, F.lit(n).alias("surplus"))
    rows = side(prev, 1).unionByName(side(curr, -1)).groupBy("key_range", *PRODUCT_COLUMNS).agg(F.sum("surplus").alias("surplus"))
    counts = rows.groupBy("key_range").agg(F.sum(F.greatest("surplus", F.lit(0))).alias("only_prev"),
                                           F.sum(F.greatest(-F.col("surplus"), F.lit(0))).alias("only_curr"))
    return ranges.join(counts, "key_range", "left").select(
        "key_range", "prev_rows", "curr_rows", F.coalesce("only_prev", F.lit(0)).alias("only_prev"),
        F.coalesce("only_curr", F.lit(0)).alias("only_curr"))


def catalogue_range_check(spark: SparkSession, root: str, prev_date=None, curr_date=None) -> DataFrame:
    """Per key range of two exports, its rows and how many of them differ."""
    snaps = read_table(spark, root, "product_snapshots")
    prev, curr = (export_of(snaps, day) for day in choose_pair(snaps, prev_date, curr_date))
    return unmatched_rows(prev, curr, materialize(compared_ranges(range_summaries(prev), range_summaries(curr))))


def run_range_check_job(spark: SparkSession, root: str, out: str, prev_date=None, curr_date=None) -> DataFrame:
    """Store the summaries of two exports and write what changed in the ranges that differ.

    Summaries already stored under ``out`` are used as they are. Returns the compared ranges.
    """
    snaps = read_table(spark, root, "product_snapshots")
    days = choose_pair(snaps, prev_date, curr_date)
    for day in days:
        if not sinks.exists(spark, f"{out}/range_summaries/snapshot_date={day}/_SUCCESS"):
            sinks.replace_table(range_summaries(export_of(snaps, day)), f"{out}/range_summaries/snapshot_date={day}")
    ranges = materialize(compared_ranges(*[spark.read.parquet(f"{out}/range_summaries/snapshot_date={day}") for day in days]))
    prev, curr = (within(export_of(snaps, day), ranges) for day in days)
    changes = report_of(diff_snapshots(prev, curr, [KEY], COMPARED)).where("change_type <> 'UNCHANGED'")
    sinks.write_csv(changes, f"{out}/changed_products", [KEY, "change_type", "details"], single_file=False)
    return ranges
