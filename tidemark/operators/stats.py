"""Exact group medians that never gather a whole group into one task.

``median(value)`` as an aggregate keeps every distinct value of a group in one buffer, and a
window median sorts the whole group in one task. Either breaks when a single group holds a large
share of the data (a handful of actions over billions of page views). ``exact_median`` instead:

1. takes approximate quantiles just below and above the middle (bounded rank error),
2. counts each group's values in a histogram: below that bracket, in equal-width buckets inside
   it, and above it (partial aggregates, a few hundred rows per group),
3. locates, from running counts over the histogram, the one or two buckets holding the middle
   ranks, and ranks only the distinct values of those buckets (repeated values collapse into
   one row with its count before they are sorted).

A group whose bracket misses the middle (outside the quantile guarantee) finds its middle ranks
in the below or above bucket and ranks that instead, so the result is always exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, keys: Sequence[str], value: str, name: str = "median",
                 accuracy: int = 10000, buckets: int = 1024) -> DataFrame:
    """One row per key with the exact median of non-null, non-NaN ``value``.

    The median of an even count is the mean of the two middle values. Groups without values are
    absent. Null keys are treated as a group of their own.
    """
    group = list(keys) or ["_all"]
    vals = (df.where(F.col(value).isNotNull() & ~F.isnan(F.col(value)))
            .select(*[F.col(k) for k in keys] or [F.lit(0).alias("_all")],
                    F.col(value).cast("double").alias("_v")))
    margin = 4.0 / accuracy
    bounds = vals.groupBy(*group).agg(
        F.percentile_approx("_v", [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)], accuracy)
        .alias("_q"))
    bounds = bounds.select(*group, F.col("_q")[0].alias("_lo"), F.col("_q")[1].alias("_hi"))

    def join_on_keys(left: DataFrame, right: DataFrame, extra: Sequence[str] = (),
                     how: str = "inner") -> DataFrame:
        # Keys compared null-safely; the right side's copies are renamed and dropped.
        on = [*group, *extra]
        renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in on],
                               *[c for c in right.columns if c not in on])
        cond = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in on]
        return left.join(renamed, on=cond, how=how).drop(*[f"_r_{k}" for k in on])

    # Bucket -1 holds values below the bracket, 0 .. buckets-1 equal widths inside it, and
    # ``buckets`` values above it; bucket order is value order.
    lo, hi, v = F.col("_lo"), F.col("_hi"), F.col("_v")
    width = hi - lo
    inside = F.when((width > 0) & (width < float("inf")),
                    F.least(F.floor((v - lo) / width * buckets), F.lit(buckets - 1)))
    bucket = (F.when(v < lo, F.lit(-1)).when(v > hi, F.lit(buckets))
              .otherwise(F.coalesce(inside, F.lit(0))).cast("int"))
    tagged = join_on_keys(vals, bounds).select(*group, "_v", bucket.alias("_b"))

    hist = tagged.groupBy(*group, "_b").agg(F.count(F.lit(1)).alias("_c"))
    per_group = Window.partitionBy(*group)
    before = per_group.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    hist = (hist.withColumn("_n", F.sum("_c").over(per_group))
            .withColumn("_start", F.coalesce(F.sum("_c").over(before), F.lit(0))))
    hist = (hist.withColumn("_k1", F.floor((F.col("_n") - 1) / 2))
            .withColumn("_k2", F.floor(F.col("_n") / 2)))

    def holds(rank: str, start: str = "_start", count: str = "_c") -> F.Column:
        return (F.col(start) <= F.col(rank)) & (F.col(rank) < F.col(start) + F.col(count))

    targets = hist.where(holds("_k1") | holds("_k2")).select(*group, "_b", "_start", "_k1", "_k2")

    chosen = join_on_keys(tagged, targets.select(*group, "_b"), ["_b"], how="left_semi")
    distinct_values = chosen.groupBy(*group, "_b", "_v").agg(F.count(F.lit(1)).alias("_vc"))
    ranked = join_on_keys(distinct_values, targets, ["_b"])
    earlier = Window.partitionBy(*group, "_b").orderBy("_v").rowsBetween(
        Window.unboundedPreceding, -1)
    ranked = ranked.withColumn(
        "_vstart", F.col("_start") + F.coalesce(F.sum("_vc").over(earlier), F.lit(0)))
    middle = ranked.groupBy(*group).agg(
        F.max(F.when(holds("_k1", "_vstart", "_vc"), v)).alias("_m1"),
        F.max(F.when(holds("_k2", "_vstart", "_vc"), v)).alias("_m2"))
    median = F.when(F.col("_m1") == F.col("_m2"), F.col("_m1")).otherwise(
        (F.col("_m1") + F.col("_m2")) / 2)
    return middle.select(*[F.col(k) for k in keys], median.alias(name))
