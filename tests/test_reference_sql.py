"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import importlib

import pytest

from conftest import assert_same_rows, duck_over, tables

# Modules holding reference SQL, and the plan modules holding the jobs of the same names.
SQL_MODULES = ["tidemark.plans.orders_sql", "tidemark.plans.catalogue_sql",
               "tidemark.plans.order_docs_sql", "tidemark.plans.requests_sql",
               "tidemark.plans.server_logs_sql", "tidemark.plans.access_sql",
               "tidemark.plans.shop_sales_sql", "tidemark.plans.workforce_sql",
               "tidemark.plans.hr_api_sql", "tidemark.streaming.orders_sql",
               "tidemark.plans.customers", "tidemark.plans.campaigns", "tidemark.plans.inventory", "tidemark.plans.shifts"]
PLAN_MODULES = ["tidemark.plans.orders", "tidemark.plans.order_docs", "tidemark.plans.catalogue",
                "tidemark.plans.requests", "tidemark.plans.server_logs", "tidemark.plans.access",
                "tidemark.plans.shop_sales", "tidemark.plans.workforce", "tidemark.plans.hr_api",
                "tidemark.plans.order_loads", "tidemark.plans.catalogue_ranges", "tidemark.streaming.orders",
                "tidemark.plans.customers", "tidemark.plans.campaigns", "tidemark.plans.inventory", "tidemark.plans.shifts"]


def _job(name):
    for module in PLAN_MODULES:
        found = getattr(importlib.import_module(module), name, None)
        if found is not None:
            return found
    raise LookupError(name)


def _cases():
    for sql in SQL_MODULES:
        for name in importlib.import_module(sql).REFERENCE_SQL:
            yield pytest.param(sql, name, id=name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("sql_module,name", list(_cases()))
def test_matches_reference_sql(spark, scale, sql_module, name):
    root = tables(scale)
    job = _job(name)
    df = job(spark, root)
    expected_sql = importlib.import_module(sql_module).REFERENCE_SQL[name]
    con = duck_over(root)
    expected = con.execute(expected_sql).fetchall()
    columns = [d[0] for d in con.description]
    assert df.columns == columns, f"{name}: columns {df.columns} != {columns}"
    assert_same_rows([tuple(r) for r in df.collect()], expected, name)
