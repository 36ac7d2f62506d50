"""The order stream with a limited memory: each order is remembered for some hours, then forgotten.

Rows arrive in order of ``ingested_at``, then ``line_no``. A valid row is a repeat if its order was emitted
at most ``remember_hours`` before, else it is emitted. The stream's memory is a small stored table of the
orders emitted within that time, written anew by each micro-batch, so it stays bounded however long the
stream runs. What the limit lets through is counted: orders emitted again after they were forgotten.

A micro-batch may span more time than the memory, and an order may then be emitted several times in it.
These emissions are found in rounds, each the earliest row of every order that its last emission no
longer covers. Most orders end after one round, and no order's rows are gathered in one task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.orders import ORDER_LOG_COLUMNS, tag_orders
from tidemark.session import checkpoint_root, materialize
from tidemark.sources import sinks
from tidemark.streaming.orders import read_order_stream, stream_source

HOURS = ["input_rows", "invalid_rows", "emitted_rows"]


def arrival_hour(time: str = "ingested_at"):
    return F.date_trunc("hour", time).cast("timestamp_ntz").alias("arrival_hour")


def emissions(valid: DataFrame, recent: DataFrame | None, remember_hours: int) -> list[DataFrame]:
    """Stored tables of the rows of ``valid`` that are emitted, one for each round.

    ``recent`` has ``order_id, emitted_at``, the last emission of each order remembered so far.
    """
    rounds, left = [], valid
    while True:
        if recent is not None:
            last = recent.select(F.col("order_id").alias("_id"), F.col("emitted_at").alias("_at"))
            covered = left["order_id"].eqNullSafe(last["_id"]) & (
                left["ingested_at"] <= last["_at"] + F.expr(f"interval {remember_hours} hours"))
            left = left.join(last, covered, "left_anti")
            if rounds:                           # few rows come after the first round's emissions
                left = materialize(left)
        first = F.min_by(F.struct(*left.columns), F.struct("ingested_at", "line_no")).alias("row")
        found = materialize(left.groupBy("order_id").agg(first).select("row.*"))
        if found.isEmpty():
            return rounds
        rounds.append(found)
        recent = found.select("order_id", F.col("ingested_at").alias("emitted_at"))


def make_ledger_handler(work_dir: str, remember_hours: int):
    """The ``foreachBatch`` function of the ledger (idempotent per batch id)."""

    def stored(spark: SparkSession, name: str, batch_id: int) -> DataFrame | None:
        path = f"{work_dir}/{name}/batch_id={batch_id}"
        return spark.read.parquet(path) if sinks.exists(spark, path) else None

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write = lambda df, name: sinks.replace_table(df, f"{work_dir}/{name}/batch_id={batch_id}")
        times = batch.agg(F.min("ingested_at"), F.max("ingested_at")).first()
        before = stored(spark, "progress", batch_id - 1)
        mark = before.first()["last_arrival"] if before else None
        if mark and times[0] and times[0] < mark:
            raise ValueError(f"order ledger batch {batch_id}: a row of {times[0]} arrived after one of {mark}")
        tagged = tag_orders(batch)
        recent = stored(spark, "remembered", batch_id - 1)
        rounds = emissions(tagged.where("is_valid").select(*ORDER_LOG_COLUMNS), recent, remember_hours)
        emitted = (rounds or [batch.select(*ORDER_LOG_COLUMNS).limit(0)])[0]
        for later in rounds[1:]:
            emitted = emitted.unionByName(later)
        write(emitted, "emitted")

        last = max(t for t in (mark, times[1]) if t) if mark or times[1] else None
        known = emitted.select("order_id", F.col("ingested_at").alias("emitted_at"))
        known = known.unionByName(recent) if recent else known
        write(known.groupBy("order_id").agg(F.max("emitted_at").alias("emitted_at")).where(
            F.col("emitted_at") >= F.lit(last).cast("timestamp_ntz") - F.expr(f"interval {remember_hours} hours")), "remembered")
        seen = tagged.groupBy(arrival_hour()).agg(
            F.count(F.lit(1)).alias("input_rows"), F.count_if(~F.col("is_valid")).alias("invalid_rows"))
        out = emitted.groupBy(arrival_hour()).agg(F.count(F.lit(1)).alias("emitted_rows"))
        write(seen.join(out, "arrival_hour", "left"), "hours")
        write(spark.createDataFrame([(last,)], "last_arrival timestamp_ntz").coalesce(1), "progress")

    return handle


def run_ledger(spark: SparkSession, source_dir: str, work_dir: str, remember_hours: int = 48,
               file_glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every file present, resuming after a stop, and return the ledger."""
    stream = read_order_stream(spark, source_dir, file_glob, max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(make_ledger_handler(work_dir, remember_hours))
             .option("checkpointLocation", f"{work_dir}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return ledger(spark, work_dir)


def ledger(spark: SparkSession, work_dir: str) -> DataFrame:
    """Per clock hour of arrival, what became of the rows; ``emitted_again`` counts forgotten orders."""
    sums = spark.read.parquet(f"{work_dir}/hours").groupBy("arrival_hour").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in HOURS])
    first = spark.read.parquet(f"{work_dir}/emitted").groupBy("order_id").agg(F.min("ingested_at").alias("first"))
    new = first.groupBy(arrival_hour("first")).agg(F.count(F.lit(1)).alias("new"))
    return sums.join(new, "arrival_hour", "left").select(
        "arrival_hour", "input_rows", "invalid_rows",
        (F.col("input_rows") - F.col("invalid_rows") - F.col("emitted_rows")).alias("repeat_rows"), "emitted_rows",
        (F.col("emitted_rows") - F.coalesce("new", F.lit(0))).alias("emitted_again"))


def stream_order_ledger(spark: SparkSession, root: str, remember_hours: int = 48) -> DataFrame:
    """Stream the order export and account for its rows hour by hour, after draining."""
    folder, names = stream_source(spark, root)
    return run_ledger(spark, folder, f"{checkpoint_root(spark)}/order-ledger-{uuid.uuid4().hex}", remember_hours, names)
