"""Reference SQL (DuckDB dialect) for the recorded HR API jobs."""

PAGES = """
ok AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY endpoint, branch, page
                                 ORDER BY attempt, fetch_id) AS rn
    FROM api_pages WHERE http_status = 200 AND attempt <= 3)
  WHERE rn = 1),
totals AS (
  SELECT branch, CAST(json_extract(body, '$.pagination.total_pages') AS INTEGER) AS total
  FROM ok WHERE endpoint = '/api/employees' AND page = 1),
used AS (
  SELECT ok.* FROM ok JOIN totals USING (branch)
  WHERE ok.endpoint = '/api/employees' AND ok.page BETWEEN 1 AND totals.total),
records AS (
  SELECT branch, unnest(CAST(json_extract(body, '$.data') AS JSON[])) AS r FROM used),
employees AS (
  SELECT CAST(json_extract(r, '$.id') AS BIGINT) AS id, json_extract_string(r, '$.name') AS name,
         CAST(json_extract(r, '$.department_id') AS BIGINT) AS department_id,
         CAST(json_extract(r, '$.salary') AS BIGINT) AS salary,
         CAST(try_strptime(json_extract_string(r, '$.join_date'), '%Y-%m-%d') AS DATE)
           AS join_date,
         json_extract_string(r, '$.status') AS status, branch
  FROM records),
departments AS (
  SELECT CAST(json_extract(d, '$.id') AS BIGINT) AS id, json_extract_string(d, '$.name') AS name
  FROM (SELECT unnest(CAST(json_extract(body, '$.data') AS JSON[])) AS d
        FROM ok WHERE endpoint = '/api/departments')),
means AS (
  SELECT department_id, avg(salary) AS m FROM employees
  WHERE department_id IS NOT NULL GROUP BY department_id),
enriched AS (
  SELECT e.id, e.name, e.department_id, coalesce(CAST(e.salary AS DOUBLE), m.m) AS salary,
         e.join_date, e.status, d.name AS department_name
  FROM employees e LEFT JOIN means m ON e.department_id = m.department_id
  LEFT JOIN departments d ON e.department_id = d.id)"""

API_EMPLOYEE_RECORDS = f"WITH {PAGES} SELECT * FROM employees"

API_DEPARTMENTS = f"WITH {PAGES} SELECT * FROM departments"

API_PAGE_OUTCOMES = """
WITH firsts AS (
  SELECT endpoint, branch, page, attempt,
         json_array_length(json_extract(body, '$.data')) AS records FROM (
    SELECT *, row_number() OVER (PARTITION BY endpoint, branch, page
                                 ORDER BY attempt, fetch_id) AS rn
    FROM api_pages WHERE http_status = 200) WHERE rn = 1)
SELECT a.endpoint, a.branch, a.page, count(*) AS fetches,
       count_if(a.http_status <> 200) AS failed_fetches,
       min(f.attempt) AS first_success_attempt, CAST(min(f.records) AS BIGINT) AS records
FROM api_pages a LEFT JOIN firsts f
  ON a.endpoint = f.endpoint AND a.branch IS NOT DISTINCT FROM f.branch
 AND a.page IS NOT DISTINCT FROM f.page
GROUP BY a.endpoint, a.branch, a.page"""

EMPLOYEE_NULL_PROFILE = f"""WITH {PAGES}
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count_if({c} IS NULL) AS null_count FROM employees"
    for c in ["id", "name", "department_id", "salary", "join_date", "status"])

EMPLOYEES_ENRICHED = f"WITH {PAGES} SELECT * FROM enriched"

DEPARTMENT_REPORT = f"""WITH {PAGES}
SELECT department_name, count_if(coalesce(status = 'active', false)) AS active_count,
       avg(salary) AS avg_salary, max(salary) AS max_salary, min(salary) AS min_salary,
       round_even(avg((DATE '2026-03-01' - join_date) / 365.25) * 10, 0) / 10
         AS avg_years_of_service
FROM enriched WHERE department_name IS NOT NULL GROUP BY department_name"""

REFERENCE_SQL = {
    "api_employee_records": API_EMPLOYEE_RECORDS,
    "api_departments": API_DEPARTMENTS,
    "api_page_outcomes": API_PAGE_OUTCOMES,
    "employee_null_profile": EMPLOYEE_NULL_PROFILE,
    "employees_enriched": EMPLOYEES_ENRICHED,
    "department_report": DEPARTMENT_REPORT,
}
