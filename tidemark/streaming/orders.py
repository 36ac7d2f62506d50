"""Structured Streaming order pipeline: exactly-once dedupe, running summary and counts, regional report.

The order export arrives as Parquet files, read in export (line_no) order. Each micro-batch

* validates its rows with the batch rules (``tidemark.plans.orders.tag_orders``);
* keeps the first valid row of every order that no earlier micro-batch emitted, and appends these to the
  output table. That table is also the memory of the stream: of earlier batches only the ids are read,
  so nothing is held in memory and no order is ever forgotten;
* folds their sums into the running summary, and counts input, invalid, duplicate and emitted rows.

Everything a micro-batch writes is stored under its id and overwrites that id's partition, and only
earlier ids are read back, so a batch retried after a failure or a restart replaces its own output
instead of adding to it. For a stream that may forget old orders, see ``tidemark.streaming.ledger``.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions import hour_of, strict_timestamp
from tidemark.operators.dedup import keep_per_key, known_keys
from tidemark.plans.orders import ORDER_LOG_COLUMNS, region_report, tag_orders
from tidemark.session import checkpoint_root
from tidemark.sources.sinks import exists, write_csv
from tidemark.sources.tables import SCHEMAS, table_path

log = logging.getLogger(__name__)

SUMMARY_KEYS = ["region", "category", "hour", "status"]
SUMMARY_SCHEMA = T.StructType([
    T.StructField("region", T.StringType()), T.StructField("category", T.StringType()),
    T.StructField("hour", T.IntegerType()), T.StructField("status", T.StringType()),
    T.StructField("row_count", T.LongType()), T.StructField("quantity_sum", T.LongType()),
    T.StructField("revenue_sum", T.DoubleType())])
#: What is stored after each micro-batch: the highest line so far, and the rows so far by what became of them.
PROGRESS_SCHEMA = "high_line long, input_rows long, invalid_rows long, emitted_rows long"


class StreamLayout:
    """Folders of one order stream under ``work_dir``."""

    def __init__(self, work_dir: str):
        self.work_dir = work_dir.rstrip("/")
        self.checkpoint = f"{self.work_dir}/checkpoint"
        self.output = f"{self.work_dir}/emitted"
        self.summary = f"{self.work_dir}/summary"
        self.progress = f"{self.work_dir}/progress"
        self.report = f"{self.work_dir}/orders_by_region"


def read_order_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The order export files under ``source_dir`` as a stream, oldest files first.

    ``source_dir`` is a folder of Parquet files.
    """
    reader = (spark.readStream.schema(SCHEMAS["order_log"])
              .option("pathGlobFilter", file_glob)
              .option("latestFirst", "false"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def _summary_sums(rows: DataFrame) -> DataFrame:
    ts = strict_timestamp(F.col("order_date"))
    price = F.when(F.isnan("unit_price"), F.lit(None)).otherwise(F.col("unit_price"))
    return (rows.withColumn("hour", hour_of(ts))
            .groupBy(*SUMMARY_KEYS)
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.sum("quantity").alias("quantity_sum"),
                 F.coalesce(F.sum(F.col("quantity") * F.coalesce(price, F.lit(0.0))), F.lit(0.0))
                 .alias("revenue_sum")))


def _is_folder(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory()


def _read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """What micro-batches wrote under ``path``; empty if none of them had a row."""
    return spark.read.schema(T.StructType([*schema, T.StructField("batch_id", T.LongType())])).parquet(path)


def _write_partition(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def _previous(spark: SparkSession, path: str, batch_id: int) -> Row | None:
    """The progress that the micro-batch before ``batch_id`` stored; batches run one after the other."""
    before = f"{path}/batch_id={batch_id - 1}"
    return spark.read.schema(PROGRESS_SCHEMA).parquet(before).first() if batch_id and exists(spark, before) else None


def make_batch_handler(layout: StreamLayout):
    """The ``foreachBatch`` function of the order stream (idempotent per batch id).

    It takes the micro-batch's raw rows. Files must arrive in line_no order: a batch with a row below the
    highest line of earlier batches is refused, since an order might already be out with a later row.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = _previous(spark, layout.progress, batch_id)
        tagged = tag_orders(batch)
        now = tagged.agg(F.count(F.lit(1)).alias("rows"), F.count_if(~F.col("is_valid")).alias("invalid"),
                         F.min("line_no").alias("first"), F.max("line_no").alias("last")).first()
        mark = before["high_line"] if before else None
        if mark is not None and now["first"] is not None and now["first"] <= mark:
            raise ValueError(f"order stream batch {batch_id}: line {now['first']} arrived after line {mark}; "
                             "deliver the export's files in line order, or all of them in one batch")
        fresh = keep_per_key(tagged.where("is_valid").select(*ORDER_LOG_COLUMNS), ["order_id"], "line_no")
        if before:
            out = _read_batches(spark, layout.output, SCHEMAS["order_log"]).where(F.col("batch_id") < batch_id)
            known = known_keys(fresh, "order_id", out).select(F.col("order_id").alias("_id"))
            fresh = fresh.join(known, fresh["order_id"].eqNullSafe(known["_id"]), "left_anti")
        _write_partition(fresh, layout.output, batch_id)

        written = (_read_batches(spark, layout.output, SCHEMAS["order_log"])
                   .where(F.col("batch_id") == batch_id).drop("batch_id"))
        sums = _summary_sums(written)
        if before:
            earlier = (_read_batches(spark, layout.summary, SUMMARY_SCHEMA)
                       .where(F.col("batch_id") == batch_id - 1).drop("batch_id"))
            sums = earlier.unionByName(sums).groupBy(*SUMMARY_KEYS).agg(
                F.sum("row_count").alias("row_count"),
                F.sum("quantity_sum").alias("quantity_sum"),
                F.sum("revenue_sum").alias("revenue_sum"))
        _write_partition(sums, layout.summary, batch_id)
        totals = [now["rows"], now["invalid"], written.count()]
        if before:
            totals = [a + b for a, b in zip(totals, [before["input_rows"], before["invalid_rows"], before["emitted_rows"]])]
        high = mark if now["last"] is None else now["last"]
        progress = spark.createDataFrame([(high, *totals)], PROGRESS_SCHEMA)
        progress.coalesce(1).write.mode("overwrite").parquet(f"{layout.progress}/batch_id={batch_id}")
        log.info("order stream batch %d: %s rows up to line %s", batch_id, now["rows"], high)

    return handle


def start_order_stream(spark: SparkSession, source_dir: str, work_dir: str,
                       file_glob: str = "*.parquet", max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Start (or resume from its checkpoint) the order stream writing under ``work_dir``."""
    layout = StreamLayout(work_dir)
    writer = (read_order_stream(spark, source_dir, file_glob, max_files_per_trigger).writeStream
              .foreachBatch(make_batch_handler(layout))
              .option("checkpointLocation", layout.checkpoint)
              .queryName(f"order_stream_{uuid.uuid4().hex[:8]}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


def drain_order_stream(spark: SparkSession, source_dir: str, work_dir: str,
                       file_glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> None:
    """Process every file present, resuming from the checkpoint, and write the regional report."""
    query = start_order_stream(spark, source_dir, work_dir, file_glob, max_files_per_trigger)
    query.awaitTermination()
    write_csv(regional_report(spark, work_dir), StreamLayout(work_dir).report)


def emitted_orders(spark: SparkSession, work_dir: str) -> DataFrame:
    """Rows emitted so far: each valid order once, order_log's columns unchanged."""
    layout = StreamLayout(work_dir)
    if not exists(spark, layout.output):
        return spark.createDataFrame([], SCHEMAS["order_log"])
    return _read_batches(spark, layout.output, SCHEMAS["order_log"]).select(*ORDER_LOG_COLUMNS)


def current_summary(spark: SparkSession, work_dir: str) -> DataFrame:
    """The running summary after the latest completed micro-batch."""
    layout = StreamLayout(work_dir)
    if not exists(spark, layout.progress):
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    last = spark.read.parquet(layout.progress).agg(F.max("batch_id")).first()[0]
    return (_read_batches(spark, layout.summary, SUMMARY_SCHEMA).where(F.col("batch_id") == last)
            .select(*SUMMARY_KEYS, "row_count", "quantity_sum", "revenue_sum"))


def accounting(spark: SparkSession, work_dir: str) -> DataFrame:
    """One row: input, invalid, duplicate and emitted rows of the stream so far."""
    layout = StreamLayout(work_dir)
    if exists(spark, layout.progress):
        last = spark.read.parquet(layout.progress).orderBy(F.desc("batch_id")).limit(1)
    else:
        last = spark.createDataFrame([(None, 0, 0, 0)], PROGRESS_SCHEMA)
    duplicates = F.col("input_rows") - F.col("invalid_rows") - F.col("emitted_rows")
    return last.select("input_rows", "invalid_rows", duplicates.alias("duplicate_rows"), F.col("emitted_rows").alias("kept_rows"))


def regional_report(spark: SparkSession, work_dir: str) -> DataFrame:
    """The regional order report from the running summary (final once the stream is drained)."""
    summary = current_summary(spark, work_dir)
    return region_report(summary)


def _fresh_work_dir(spark: SparkSession) -> str:
    return f"{checkpoint_root(spark)}/order-stream-{uuid.uuid4().hex}"


def stream_source(spark: SparkSession, root: str) -> tuple[str, str]:
    """The folder that holds the order export's files, and a pattern for their names."""
    table = table_path(root, "order_log")
    return (table, "*.parquet") if _is_folder(spark, table) else (root.rstrip("/"), table.rpartition("/")[2])


def _drain_tables_root(spark: SparkSession, root: str) -> str:
    work, (folder, names) = _fresh_work_dir(spark), stream_source(spark, root)
    drain_order_stream(spark, folder, work, file_glob=names)
    return work


def stream_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Stream the order export and return every order emitted once, after draining."""
    return emitted_orders(spark, _drain_tables_root(spark, root))


def stream_order_accounting(spark: SparkSession, root: str) -> DataFrame:
    """Stream the order export and return what became of its rows, after draining."""
    return accounting(spark, _drain_tables_root(spark, root))


def stream_order_summary(spark: SparkSession, root: str) -> DataFrame:
    """Stream the order export and return the running summary, after draining."""
    return current_summary(spark, _drain_tables_root(spark, root))


def stream_orders_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Stream the order export and return the regional report, after draining."""
    return regional_report(spark, _drain_tables_root(spark, root))
