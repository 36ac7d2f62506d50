"""Reusable operators against brute-force answers on small, deliberately awkward inputs."""

import random
import statistics
from pyspark.sql import functions as F
from tidemark.operators.dedup import (
    distinct_with_copies,
    flag_kept_per_key,
    keep_per_key,
    keep_unique_keys,
)
from tidemark.operators.stats import exact_median


def test_keep_per_key_first_and_last_with_null_and_hot_keys(spark):
    rows = [("a", 5), ("a", 2), (None, 9), (None, 4), ("b", 7)] + [("hot", i) for i in range(10, 40)]
    df = spark.createDataFrame(rows, "k string, n long")
    first = {tuple(r) for r in keep_per_key(df, ["k"], "n", "first").collect()}
    last = {tuple(r) for r in keep_per_key(df, ["k"], "n", "last").collect()}
    assert first == {("a", 2), (None, 4), ("b", 7), ("hot", 10)}
    assert last == {("a", 5), (None, 9), ("b", 7), ("hot", 39)}


def test_flag_kept_only_lets_candidates_win(spark):
    df = spark.createDataFrame([("a", 1, False), ("a", 2, True), ("a", 3, True)],
                               "k string, n long, ok boolean")
    got = {r.n: r.is_kept for r in flag_kept_per_key(df, ["k"], "n", where=F.col("ok")).collect()}
    assert got == {1: False, 2: True, 3: False}


def test_keep_unique_keys_counts_nulls_as_one_value(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4), (None, 5), ("c", 6)],
                               "k string, n long")
    assert sorted(r.n for r in keep_unique_keys(df, ["k"]).collect()) == [3, 6]
    lone_null = spark.createDataFrame([(None, 1), ("x", 2)], "k string, n long")
    assert sorted(r.n for r in keep_unique_keys(lone_null, ["k"]).collect()) == [1, 2]


def test_distinct_with_copies_groups_nulls_and_nan(spark):
    df = spark.createDataFrame([("a", float("nan")), ("a", float("nan")), (None, None), (None, None),
                                ("a", 1.0)], "k string, v double")
    got = sorted((r.k or "", str(r.v), r.copies) for r in distinct_with_copies(df, ["k", "v"]).collect())
    assert got == [("", "None", 2), ("a", "1.0", 1), ("a", "nan", 2)]


def test_exact_median_matches_statistics_median(spark):
    rnd = random.Random(3)
    rows = [("hot", float(rnd.randint(0, 50))) for _ in range(4001)]
    rows += [("even", v) for v in (1.0, 2.0, 10.0, 20.0)]
    rows += [("odd", v) for v in (5.0, 1.0, 3.0)]
    rows += [("one", 7.5), ("nulls", None), ("nulls", None), (None, 4.0), (None, 6.0)]
    rows += [("nan", float("nan")), ("nan", 2.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in exact_median(df, ["g"], "v").collect()}
    groups = {}
    for g, v in rows:
        if v is not None and v == v:
            groups.setdefault(g, []).append(v)
    assert got == {g: statistics.median(vs) for g, vs in groups.items()}


def test_exact_median_falls_back_when_the_bracket_misses(spark):
    rnd = random.Random(5)
    rows = [("g", float(rnd.random())) for _ in range(3000)]
    df = spark.createDataFrame(rows, "g string, v double")
    # A tiny accuracy makes the approximate bracket too coarse to be trusted.
    got = exact_median(df, ["g"], "v", accuracy=1).collect()[0].median
    assert got == statistics.median(v for _, v in rows)


def test_exact_median_with_ties_extremes_and_no_keys(spark):
    rnd = random.Random(11)
    # A hot group of heavy ties, a group spanning infinities, a wide continuous group.
    rows = [("ties", float(rnd.choice([1, 2, 2, 3]))) for _ in range(3000)]
    rows += [("inf", v) for v in (float("-inf"), -1.0, 0.0, 5.0, float("inf"))]
    rows += [("wide", rnd.uniform(-1e300, 1e300)) for _ in range(501)]
    rows += [("wide", 0.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in exact_median(df, ["g"], "v", buckets=8).collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    assert got == {g: statistics.median(vs) for g, vs in groups.items()}
    whole = exact_median(df.where("g = 'ties'"), [], "v").collect()
    assert [tuple(r) for r in whole] == [(statistics.median(groups["ties"]),)]
