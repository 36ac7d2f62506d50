"""Live paged API source: fetch every page of a paged HTTP collection in parallel Spark tasks.

The result has the shape of the recorded ``api_pages`` table (one row per attempt with its HTTP
status and body), so the jobs in ``tidemark.plans.hr_api`` and ``tidemark.sources.api_pages``
read live responses and recorded ones alike.

Work is spread by Spark, never looped on the driver: one task per branch fetches each branch's
first page, the page counts they announce become rows, and those rows are repartitioned so that
later pages are fetched by many tasks at once. Every page gets up to ``max_attempts`` tries,
``wait`` seconds apart; a lost task simply fetches its pages again.

``fetch(endpoint, branch, page) -> (status, body)`` is any picklable callable (an HTTP client in
production, a lookup in tests).
"""

from __future__ import annotations

import datetime as dt
import json
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import materialize
from tidemark.sources.tables import SCHEMAS

Fetch = Callable[[str, "str | None", "int | None"], tuple[int, "str | None"]]
_REQUEST_SCHEMA = "endpoint string, branch string, page int"


def attempts(fetch: Fetch, endpoint: str, branch, page, max_attempts: int, wait: float):
    """Rows for every attempt at one page, stopping at the first 200."""
    rows = []
    for attempt in range(1, max_attempts + 1):
        try:
            status, body = fetch(endpoint, branch, page)
        except Exception as error:
            status, body = 599, json.dumps({"error": type(error).__name__})
        rows.append((endpoint, branch, page, attempt, dt.datetime.now(), int(status), body))
        if status == 200:
            break
        if attempt < max_attempts and wait > 0:
            time.sleep(wait)
    return rows


def _fetcher(fetch: Fetch, max_attempts: int, wait: float):
    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for request in batch.itertuples(index=False):
                page = None if pd.isna(request.page) else int(request.page)
                branch = None if pd.isna(request.branch) else request.branch
                rows.extend(attempts(fetch, request.endpoint, branch, page, max_attempts, wait))
            yield pd.DataFrame(rows, columns=["endpoint", "branch", "page", "attempt",
                                              "fetched_at", "http_status", "body"])
    return fetch_partition


def _fetch(requests: DataFrame, fetch: Fetch, max_attempts: int, wait: float) -> DataFrame:
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}"
                       for f in SCHEMAS["api_pages"].fields if f.name != "fetch_id")
    return requests.mapInPandas(_fetcher(fetch, max_attempts, wait), schema)


def fetch_paged(spark: SparkSession, fetch: Fetch, endpoint: str, branches: list[str | None],
                max_attempts: int = 3, wait: float = 1.0, parallelism: int | None = None) -> DataFrame:
    """All attempts at every page of ``endpoint`` for each branch, as ``api_pages`` rows.

    Page 1 of each branch announces ``pagination.total_pages``; pages 2.. are then fetched in
    parallel. ``fetch_id`` is a hash of (endpoint, branch, page, attempt). The responses are
    stored under the checkpoint folder, so later reads never call the API again.
    """
    parallelism = parallelism or spark.sparkContext.defaultParallelism
    firsts = spark.createDataFrame([(endpoint, b, 1) for b in branches], _REQUEST_SCHEMA)
    first_pages = _fetch(firsts.repartition(max(1, min(len(branches), parallelism))), fetch,
                         max_attempts, wait)
    # Stored once: the page counts and the returned rows must come from the same responses.
    first_pages = materialize(first_pages)
    total = F.from_json("body", "struct<pagination: struct<total_pages: int>>")[
        "pagination"]["total_pages"]
    later = (first_pages.where((F.col("http_status") == 200) & (total >= 2))
             .select("endpoint", "branch", F.explode(F.sequence(F.lit(2), F.greatest(total, F.lit(2))))
                     .alias("page")))
    later_pages = _fetch(later.repartition(parallelism), fetch, max_attempts, wait)
    return materialize(_numbered(first_pages.unionByName(later_pages)))


def fetch_unpaged(spark: SparkSession, fetch: Fetch, endpoint: str, max_attempts: int = 3,
                  wait: float = 1.0) -> DataFrame:
    """All attempts at a single unpaged endpoint (branch and page null)."""
    request = spark.createDataFrame([(endpoint, None, None)], _REQUEST_SCHEMA)
    return materialize(_numbered(_fetch(request, fetch, max_attempts, wait)))


def _numbered(rows: DataFrame) -> DataFrame:
    key = F.xxhash64("endpoint", "branch", "page", "attempt")
    return rows.select(key.alias("fetch_id"), *[c for c in rows.columns])
