"""Parsers of documents, CSV lines, log lines and recorded API pages, on made-up inputs."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tidemark.plans import hr_api, requests, server_logs
from tidemark.sources.api_pages import PageFetchError, employee_records
from tidemark.sources.json_docs import explode_items, parse_order_docs
from tidemark.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 2, 1)


def test_order_documents_are_classified_and_typed(spark):
    # Made-up order documents, including broken and non-object bodies.
    bodies = [
        '{"order_id": "A", "customer": {"id": "C1", "name": "Ann", "email": null}, '
        '"items": [{"product_id": "P1", "name": "Mug", "quantity": 2, "price": 5}, '
        '{"product_id": "P2", "quantity": 2.5, "price": "7"}], "status": "completed"}',
        '{"order_id": "B", "customer": null, "items": []}',
        '{"order_id": 12}', '{"order_id": null}', "{}", "null", "[]", "", '{"order_id": "C", "cu',
        '"text"', "5",
    ]
    docs = spark.createDataFrame([(i, T0, b) for i, b in enumerate(bodies, 1)], SCHEMAS["order_docs"])
    parsed = parse_order_docs(docs)
    reasons = {r.doc_id: r.reason for r in parsed.collect()}
    assert reasons == {1: None, 2: None, 3: "no_order_id", 4: "no_order_id", 5: "no_order_id",
                       6: "not_object", 7: "not_object", 8: "not_json", 9: "not_json",
                       10: "not_object", 11: "not_object"}
    first = parsed.where("doc_id = 1").first()
    assert (first.order_id, first.customer_id, first.customer_name, first.customer_email) == (
        "A", "C1", "Ann", None)
    items = sorted(tuple(r) for r in explode_items(parsed.where("reason IS NULL")).collect())
    assert items == [(1, "A", 0, "P1", "Mug", 2, 5), (1, "A", 1, "P2", None, None, None)]


def test_request_lines_parse_quotes_short_and_bad_numbers(spark, tmp_path):
    lines = ["timestamp,user_id,endpoint,status_code,response_time_ms",
             '2026-02-01 00:00:01,u1,"/api/a,b",200,1500',
             "2026-02-01 00:00:02,u2,/api/x,OK, 40",
             "2026-02-01 00:00:03,,/api/x,500",
             "   ",
             "2026-02-01 00:00:04,u3,,404,n/a",
             "2026-02-01 00:00:04,u3,,404,n/a"]
    rows = [("f.csv", i, line) for i, line in enumerate(lines, 1)]
    spark.createDataFrame(rows, SCHEMAS["request_lines"]).write.parquet(
        str(tmp_path / "request_lines.parquet"))
    root = str(tmp_path)
    stats = {r.endpoint: tuple(r)[1:] for r in requests.request_endpoint_stats(spark, root).collect()}
    assert stats == {"/api/a,b": (1, 1500.0, 0.0), "/api/x": (2, 40.0, 0.5), "": (2, None, 1.0)}
    slow = [tuple(r) for r in requests.slow_requests(spark, root).collect()]
    assert slow == [("f.csv", 2, "2026-02-01 00:00:01", "u1", "/api/a,b", 1500)]
    acct = requests.request_line_accounting(spark, root).first()
    assert tuple(acct) == ("f.csv", 7, 1, 1, 5, 1, 3)


def test_log_lines_parse_only_the_exact_layout(spark, tmp_path):
    lines = [
        "2026-02-01 09:01:00 [INFO] server=web01 endpoint=/api/x method=GET status=200 "
        'response_time=12ms message="ok"',
        "2026-02-01 09:01:30 [警告] server=ウェブ1 endpoint=/api/y/1 method=POST status=503 "
        "response_time=7ms",
        "2026-02-30 09:01:00 [INFO] server=web01 endpoint=/api/x method=GET status=200 "
        "response_time=1ms",
        "2026/02/01 09:01:00 [INFO] server=web01 endpoint=/api/x method=GET status=200 "
        "response_time=1ms",
        "2026-02-01 09:01:00 [INFO] server=web01 endpoint=/api/x method=GET status=-200 "
        "response_time=1ms",
        "2026-02-01 09:01:00 [INFO] server=web01 endpoint=/api/x method=GET status=200 "
        "response_time=1 ms",
        "", "    at com.example.Trace(Trace.java:1)",
    ]
    rows = [("a.log", i, line) for i, line in enumerate(lines, 1)]
    spark.createDataFrame(rows, SCHEMAS["server_log"]).write.parquet(
        str(tmp_path / "server_log.parquet"))
    root = str(tmp_path)
    parsed = [tuple(r) for r in server_logs.parsed_log_lines(spark, root).orderBy("line_no").collect()]
    assert parsed == [
        ("a.log", 1, dt.datetime(2026, 2, 1, 9, 1), "INFO", "web01", "/api/x", "GET", 200, 12),
        ("a.log", 2, dt.datetime(2026, 2, 1, 9, 1, 30), "警告", "ウェブ1", "/api/y/1", "POST", 503, 7)]
    assert tuple(server_logs.log_line_accounting(spark, root).first()) == ("a.log", 8, 2, 6)
    minutes = [tuple(r) for r in server_logs.anomaly_minutes(spark, root).collect()]
    assert minutes == []


def _page(endpoint, branch, page, attempt, status, data=None, total=None, fetch=[0]):
    fetch[0] += 1
    body = None
    if status == 200:
        body = json.dumps({"data": data or [], "pagination": {"page": page, "per_page": 2,
                                                            "total_count": 0, "total_pages": total}})
    return (fetch[0], endpoint, branch, page, attempt, T0, status, body)


def _employee(i, dept=1, salary=100):
    return {"id": i, "name": f"E{i}", "department_id": dept, "salary": salary,
            "join_date": "2020-01-01", "status": "active", "email": "x@example.invalid"}


def test_api_pages_use_first_success_and_fail_on_missing_pages(spark):
    good = [
        _page("/api/employees", "b1", 1, 1, 500),
        _page("/api/employees", "b1", 1, 2, 200, [_employee(1), _employee(2)], total=2),
        _page("/api/employees", "b1", 2, 1, 200, [_employee(3)], total=2),
        _page("/api/employees", "b1", 2, 2, 200, [_employee(3)], total=2),
        _page("/api/employees", "b1", 3, 1, 200, [_employee(9)], total=2),
    ]
    responses = spark.createDataFrame(good, SCHEMAS["api_pages"])
    assert sorted(r.id for r in employee_records(responses).collect()) == [1, 2, 3]
    late = good + [_page("/api/employees", "b2", 1, 1, 503), _page("/api/employees", "b2", 1, 2, 502),
                   _page("/api/employees", "b2", 1, 3, 500),
                   _page("/api/employees", "b2", 1, 4, 200, [_employee(5)], total=1)]
    with pytest.raises(PageFetchError):
        employee_records(spark.createDataFrame(late, SCHEMAS["api_pages"]))


def test_salary_imputation_uses_the_department_mean(spark):
    records = spark.createDataFrame(
        [(1, "a", 1, 100, dt.date(2020, 1, 1), "active", "b"),
         (2, "b", 1, None, dt.date(2020, 1, 1), "inactive", "b"),
         (3, "c", 1, 300, dt.date(2020, 1, 1), "active", "b"),
         (4, "d", 2, None, dt.date(2020, 1, 1), "active", "b"),
         (5, "e", None, None, dt.date(2020, 1, 1), "active", "b")],
        "id bigint, name string, department_id bigint, salary bigint, join_date date, "
        "status string, branch string")
    departments = spark.createDataFrame([(1, "Sales"), (2, "HR")], "id bigint, name string")
    got = {r.id: (r.salary, r.department_name)
           for r in hr_api.enrich_employees(records, departments).collect()}
    assert got == {1: (100.0, "Sales"), 2: (200.0, "Sales"), 3: (300.0, "Sales"), 4: (None, "HR"),
                   5: (None, None)}
    report = hr_api.department_report_of(hr_api.enrich_employees(records, departments),
                                         dt.date(2026, 3, 1)).where(F.col("department_name") == "Sales").first()
    assert (report.active_count, report.avg_salary, report.max_salary, report.avg_years_of_service) == (
        2, 200.0, 300.0, 6.2)


def recorded_api(records_per_branch, per_page=2, failures=None):
    """A made-up paged employee API; the pages named in ``failures`` fail that many times first.

    Built as a closure so Spark ships it to Python workers by value; failure counts live in files
    because each worker is its own process.
    """
    import tempfile
    counters = tempfile.mkdtemp(prefix="tidemark-api-")
    failures = failures or {}

    def fetch(endpoint, branch, page):
        import json as json_module
        import os
        key = f"{endpoint}|{branch}|{page}"
        marker = os.path.join(counters, key.replace("/", "_").replace("|", "_"))
        seen = int(open(marker).read()) if os.path.exists(marker) else 0
        if seen < failures.get(key, 0):
            with open(marker, "w") as f:
                f.write(str(seen + 1))
            return 503, None
        if endpoint == "/api/departments":
            return 200, json_module.dumps({"data": [{"id": 1, "name": "Sales"}]})
        rows = records_per_branch[branch]
        total = max(1, -(-len(rows) // per_page))
        chunk = rows[(page - 1) * per_page: page * per_page]
        return 200, json_module.dumps({"data": chunk, "pagination": {
            "page": page, "per_page": per_page, "total_count": len(rows), "total_pages": total}})

    return fetch


def test_live_paged_fetch_feeds_the_same_jobs(spark):
    from tidemark.sources.api_pages import department_list, page_outcomes
    from tidemark.sources.paged_api import fetch_paged, fetch_unpaged

    api = recorded_api({"b1": [_employee(i) for i in range(1, 6)], "b2": [_employee(9)]},
                       failures={"/api/employees|b1|2": 2})
    pages = fetch_paged(spark, api, "/api/employees", ["b1", "b2"], wait=0)
    assert sorted(r.id for r in employee_records(pages).collect()) == [1, 2, 3, 4, 5, 9]
    outcome = {(r.branch, r.page): (r.fetches, r.first_success_attempt)
               for r in page_outcomes(pages).collect()}
    assert outcome[("b1", 2)] == (3, 3) and outcome[("b2", 1)] == (1, 1)
    departments = fetch_unpaged(spark, api, "/api/departments", wait=0)
    assert [tuple(r) for r in department_list(departments).collect()] == [(1, "Sales")]


def test_live_paged_fetch_fails_when_a_page_never_succeeds(spark):
    from tidemark.sources.paged_api import fetch_paged

    api = recorded_api({"b1": [_employee(i) for i in range(1, 4)]},
                       failures={"/api/employees|b1|2": 5})
    with pytest.raises(PageFetchError):
        employee_records(fetch_paged(spark, api, "/api/employees", ["b1"], wait=0))
