"""Paged HR API responses: choose one response per page, enforce retries, read the records.

Responses are rows of (endpoint, branch, page, attempt, http_status, body). A page is answered
by its successful (200) response with the lowest attempt; it must succeed within
``max_attempts``. A branch's pages run from 1 to ``total_pages`` of its first page. Bodies are
parsed with a declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import strict_date

EMPLOYEE_PAGE_SCHEMA = (
    "struct<data: array<struct<id: bigint, name: string, department_id: bigint, salary: bigint, "
    "join_date: string, status: string>>, pagination: struct<page: bigint, per_page: bigint, "
    "total_count: bigint, total_pages: bigint>>"
)
DEPARTMENT_LIST_SCHEMA = "struct<data: array<struct<id: bigint, name: string>>>"
PAGE_KEYS = ["endpoint", "branch", "page"]


class PageFetchError(RuntimeError):
    """A required page never succeeded within the allowed attempts."""


def first_successes(responses: DataFrame, max_attempts: int = 3) -> DataFrame:
    """One response per (endpoint, branch, page): the 200 with the lowest attempt (then fetch)."""
    ok = responses.where((F.col("http_status") == 200) & (F.col("attempt") <= max_attempts))
    best = ok.groupBy(*PAGE_KEYS).agg(
        F.min(F.struct("attempt", "fetch_id")).alias("_best")).select("_best.fetch_id")
    return ok.join(best, "fetch_id", "left_semi")


def required_pages(successes: DataFrame, endpoint: str, schema: str = EMPLOYEE_PAGE_SCHEMA) -> DataFrame:
    """(branch, page) for every page a branch's first page announces."""
    first = successes.where((F.col("endpoint") == endpoint) & (F.col("page") == 1))
    totals = first.select("branch", F.from_json("body", schema)["pagination"]["total_pages"]
                          .alias("_total"))
    return totals.where("_total >= 1").select("branch", F.explode(F.sequence(F.lit(1), F.col("_total").cast("int")))
                         .alias("page"))


def _on(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on ``keys``, where nulls are equal: an API without branches has null ones."""
    right = right.select(*[F.col(k).alias(f"_{k}") for k in keys])
    return left.join(right, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], how)


def same_page(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Rows of ``left`` whose page is (or with ``left_anti`` isn't) in ``right``."""
    return _on(left, right, ["branch", "page"], how)


def check_complete(responses: DataFrame, successes: DataFrame, endpoint: str) -> None:
    """Raise ``PageFetchError`` when a requested page or branch never succeeded."""
    asked = responses.where(F.col("endpoint") == endpoint)
    needed = required_pages(successes, endpoint)
    got = successes.where(F.col("endpoint") == endpoint).select("branch", "page")
    missing_pages = same_page(needed, got, "left_anti")
    # A branch without any page is complete once its first page says so.
    missing_branches = _on(asked.select("branch").distinct(), got.where("page = 1"), ["branch"], "left_anti")
    problems = (missing_pages.select("branch", F.col("page").cast("int"))
                .unionByName(missing_branches.select("branch", F.lit(1).alias("page"))))
    if first := problems.orderBy("branch", "page").limit(20).collect():
        listed = ", ".join(f"{r.branch} page {r.page}" for r in first)
        raise PageFetchError(f"{endpoint}: {problems.count()} pages never succeeded within the allowed attempts, "
                             f"the first are {listed}")


def employee_records(responses: DataFrame, endpoint: str = "/api/employees",
                     max_attempts: int = 3) -> DataFrame:
    """Typed employee records of every announced page, with the page's branch."""
    successes = first_successes(responses.where(F.col("endpoint") == endpoint), max_attempts)
    check_complete(responses, successes, endpoint)
    used = same_page(successes, required_pages(successes, endpoint), "left_semi")
    records = used.select("branch", F.explode(F.from_json("body", EMPLOYEE_PAGE_SCHEMA)["data"])
                          .alias("r"))
    return records.select(
        F.col("r.id").alias("id"), F.col("r.name").alias("name"),
        F.col("r.department_id").alias("department_id"), F.col("r.salary").alias("salary"),
        strict_date(F.col("r.join_date")).alias("join_date"), F.col("r.status").alias("status"),
        "branch")


def department_list(responses: DataFrame, endpoint: str = "/api/departments",
                    max_attempts: int = 3) -> DataFrame:
    """The unpaged department list from its first successful response."""
    successes = first_successes(responses.where(F.col("endpoint") == endpoint), max_attempts)
    if successes.limit(1).count() == 0:
        raise PageFetchError(f"{endpoint}: no successful response within {max_attempts} attempts")
    rows = successes.select(F.explode(F.from_json("body", DEPARTMENT_LIST_SCHEMA)["data"]).alias("d"))
    return rows.select(F.col("d.id").alias("id"), F.col("d.name").alias("name"))


def page_outcomes(responses: DataFrame) -> DataFrame:
    """Per requested page: fetches, failures, first successful attempt and its record count."""
    ok = F.col("http_status") == 200
    records = F.size(F.from_json("body", "struct<data: array<string>>")["data"])
    return responses.groupBy(*PAGE_KEYS).agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(~ok).alias("failed_fetches"),
        F.min(F.when(ok, F.col("attempt"))).alias("first_success_attempt"),
        F.min_by(F.when(ok, records), F.when(ok, F.struct("attempt", "fetch_id")))
        .cast("long").alias("records"))
