"""The column profile, running totals and the API data source, on rows made up for the tests."""

import collections
import json
import random

import pytest
from pyspark.sql import functions as F

from tidemark.operators import positions
from tidemark.operators.profile import profile_columns
from tidemark.sources.paged_api import fetch_paged
from tidemark.sources.paged_source import paged_api_source


def test_profile_of_odd_columns(spark):
    rows = [("a", 0.0, 1), ("a", -0.0, None), ("A", float("nan"), 1), ("", float("nan"), 2), ("　\t", None, 3), (None, 5.5, 3)]
    table = spark.createDataFrame(rows, "`t.x` string, d double, i int")
    got = {r[0]: tuple(r)[1:] for r in profile_columns(table).collect()}
    assert got["t.x"] == (6, 1, 2, 4, 2, "a")
    assert got["d"][:5] == (6, 1, 0, 3, 2) and got["d"][5] in ("0.0", "NaN")
    assert got["i"][:5] == (6, 1, 0, 3, 2)
    assert {tuple(r) for r in profile_columns(table.limit(0)).collect()} == {(c, 0, 0, 0, 0, 0, None) for c in table.columns}


@pytest.mark.parametrize("width", [3, positions.RANGE_ROWS])
def test_rows_below_a_value(spark, monkeypatch, width):
    monkeypatch.setattr(positions, "RANGE_ROWS", width)
    values = [random.Random(i).randint(0, 20) for i in range(200)]
    got = positions.rows_below(spark.createDataFrame([(v,) for v in values], "v int"), "v", "below").collect()
    assert {r["v"]: r["below"] for r in got} == {v: sum(x < v for x in values) for v in values} and len(got) == len(set(values))


def test_api_source_reads_the_same_pages(spark):
    def fetch(endpoint, branch, page):
        """An API with 45 pages for branch a and none for b, whose every tenth page is missing."""
        total = {"a": 45, "b": 0}[branch]
        status = 500 if page % 10 == 0 else 200
        return status, json.dumps({"data": [f"{endpoint}{branch}{page}"], "pagination": {"total_pages": total}})

    spark.dataSource.register(paged_api_source(fetch))
    read = spark.read.format("paged_api").options(endpoint="/e", branches="a,b", pagesPerTask=7, maxAttempts=2, wait=0).load()
    assert read.rdd.getNumPartitions() == 8
    columns = ["endpoint", "branch", "page", "attempt", "http_status", "body"]
    expected = fetch_paged(spark, fetch, "/e", ["a", "b"], max_attempts=2, wait=0)
    count = lambda df: collections.Counter(tuple(r) for r in df.select(*columns).collect())
    assert count(read) == count(expected) and read.count() == 45 + 4 + 1
    assert read.select(F.count_distinct("fetch_id")).first()[0] == 50
