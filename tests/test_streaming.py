"""The streamed order pipeline equals the batch cleaning, across micro-batch sizes and restarts."""

import os

from pyspark.sql import functions as F

from conftest import assert_same_rows, tables
from tidemark.plans import orders
from tidemark.sources.tables import read_table
from tidemark.streaming import orders as stream


def _export_files(spark, folder, parts):
    """Write the sf0.001 order export as ``parts`` files of consecutive line ranges."""
    log_rows = read_table(spark, tables("sf0.001"), "order_log")
    bounds = log_rows.agg(F.min("line_no"), F.max("line_no")).first()
    step = (bounds[1] - bounds[0]) // parts + 1
    paths = []
    for i in range(parts):
        lo = bounds[0] + i * step
        path = os.path.join(folder, f"part-{i:03d}")
        (log_rows.where((F.col("line_no") >= lo) & (F.col("line_no") < lo + step))
         .coalesce(1).write.parquet(path))
        paths.append(path)
    return log_rows, paths


def _publish(paths, target):
    """Make the export files visible to the stream, oldest first."""
    os.makedirs(target, exist_ok=True)
    for i, path in enumerate(paths):
        for name in sorted(os.listdir(path)):
            if name.endswith(".parquet"):
                os.link(os.path.join(path, name), os.path.join(target, f"{i:03d}-{name}"))


def test_stream_equals_batch_after_restart(spark, scratch_dir):
    log_rows, paths = _export_files(spark, os.path.join(scratch_dir, "staging"), 6)
    source = os.path.join(scratch_dir, "incoming")
    work = os.path.join(scratch_dir, "work")
    _publish(paths[:3], source)
    stream.drain_order_stream(spark, source, work, max_files_per_trigger=1)
    first_run = stream.emitted_orders(spark, work).count()
    assert first_run > 0
    # Restart from the checkpoint once more files have arrived.
    _publish(paths[3:], os.path.join(source))
    stream.drain_order_stream(spark, source, work, max_files_per_trigger=2)

    emitted = stream.emitted_orders(spark, work)
    cleaned = orders.clean_orders(log_rows)
    assert sorted(r.line_no for r in emitted.collect()) == sorted(
        r.line_no for r in cleaned.collect())
    assert emitted.exceptAll(log_rows).count() == 0

    summary = stream.current_summary(spark, work)
    batch = (cleaned.groupBy(*stream.SUMMARY_KEYS)
             .agg(F.count(F.lit(1)).alias("row_count"), F.sum("quantity").alias("quantity_sum"),
                  F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue_sum")))
    assert_same_rows([tuple(r) for r in summary.collect()], [tuple(r) for r in batch.collect()],
                     "summary")
    report = stream.regional_report(spark, work)
    expected = orders.region_report(orders.partials_of(cleaned))
    assert_same_rows([tuple(r) for r in report.collect()], [tuple(r) for r in expected.collect()],
                     "region report")


def test_a_retried_batch_replaces_its_own_output(spark, scratch_dir):
    log_rows = read_table(spark, tables("sf0.001"), "order_log")
    layout = stream.StreamLayout(os.path.join(scratch_dir, "work"))
    handle = stream.make_batch_handler(layout)
    handle(log_rows, 0)
    handle(log_rows, 0)
    handle(log_rows.limit(0), 1)
    assert stream.emitted_orders(spark, layout.work_dir).count() == orders.clean_orders(log_rows).count()
    assert stream.current_summary(spark, layout.work_dir).agg(F.sum("row_count")).first()[0] == (
        orders.clean_orders(log_rows).count())
