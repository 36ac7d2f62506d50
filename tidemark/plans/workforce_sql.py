"""Reference SQL (DuckDB dialect) for the workforce jobs."""

CLOCK = r"^([0-9]{1,2}):([0-9]{2})$"


def minutes(col: str) -> str:
    h = f"CAST(regexp_extract({col}, '{CLOCK}', 1) AS INTEGER)"
    m = f"CAST(regexp_extract({col}, '{CLOCK}', 2) AS INTEGER)"
    return (f"(CASE WHEN regexp_matches({col}, '{CLOCK}') AND {h} < 24 AND {m} < 60 "
            f"THEN {h} * 60 + {m} END)")


USED = f"""
used AS (
  SELECT a.*, round_even(({minutes('clock_out')} - {minutes('clock_in')}) / 60.0 * 10, 0) / 10
           AS hours,
         (CASE WHEN {minutes('clock_out')} < {minutes('clock_in')}
               THEN {minutes('clock_out')} + 1440 ELSE {minutes('clock_out')} END
          - {minutes('clock_in')}) / 60.0 AS wrapped
  FROM attendance a
  WHERE a.clock_in IS NOT NULL AND a.emp_id IN (SELECT emp_id FROM staff)),
per_emp AS (
  SELECT emp_id, sum(hours) AS h, sum(wrapped) AS w,
         count_if(coalesce(status = 'overtime', false)) AS ot
  FROM used GROUP BY emp_id),
people AS (
  SELECT s.emp_id, s.name, s.dept_id, d.dept_name, p.h, p.w, p.ot
  FROM staff s JOIN departments d ON s.dept_id = d.dept_id
  LEFT JOIN per_emp p ON s.emp_id = p.emp_id)"""

DEPT_SUMMARY = f"""WITH {USED}
SELECT dept_id, dept_name, count(*) AS employee_count, coalesce(sum(h), 0.0) AS total_work_hours,
       count_if(coalesce(ot, 0) > 0) AS overtime_count
FROM people GROUP BY dept_id, dept_name"""

EMPLOYEE_WORK = f"""WITH {USED}
SELECT emp_id, name, dept_name, coalesce(h, 0.0) AS total_hours,
       CAST(coalesce(ot, 0) AS BIGINT) AS overtime_count
FROM people"""

DEPT_OVERTIME_OCCURRENCES = f"""WITH {USED}
SELECT dept_id, dept_name, CAST(coalesce(sum(ot), 0) AS BIGINT) AS overtime_days,
       coalesce(sum(w), 0.0) AS total_work_hours
FROM people GROUP BY dept_id, dept_name"""

INTEGRITY_ISSUE_KEYS = """
SELECT 'invalid_dept' AS issue_type, emp_id AS record_id FROM staff
WHERE dept_id IS NULL OR dept_id NOT IN (SELECT dept_id FROM departments)
UNION ALL
SELECT 'invalid_emp', emp_id FROM attendance WHERE emp_id NOT IN (SELECT emp_id FROM staff)
UNION ALL
SELECT 'missing_clock_in', emp_id FROM attendance WHERE clock_in IS NULL"""

ATTENDANCE_REPEATS = """
SELECT emp_id, work_date, count(*) AS copies,
       count(DISTINCT {'clock_in': clock_in, 'clock_out': clock_out, 'status': status})
         AS versions
FROM attendance GROUP BY emp_id, work_date HAVING count(*) > 1"""

REFERENCE_SQL = {
    "dept_summary": DEPT_SUMMARY,
    "employee_work": EMPLOYEE_WORK,
    "dept_overtime_occurrences": DEPT_OVERTIME_OCCURRENCES,
    "attendance_repeats": ATTENDANCE_REPEATS,
}
