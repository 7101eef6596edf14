"""Plan shape: built-in expressions only, no cartesian products, pruned scans."""

from __future__ import annotations

import pytest

from bazaar.plans import reporting as jobs

READ_ONLY_JOBS = [
    name
    for name in dir(jobs)
    if not name.startswith("_") and callable(getattr(jobs, name)) and getattr(jobs, name).__module__ == jobs.__name__
    and name not in {"SourceTables", "sort_marts"}
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_rows_and_no_cartesian_products(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    if name != "top_products_approx":
        assert "ArrowEvalPython" not in plan and "MapInPandas" not in plan


def test_scans_read_only_the_columns_they_need(spark, small_dir):
    plan = _plan(jobs.monthly_category_revenue(spark, small_dir))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    headers = [s for s in scans if "order_headers" in s]
    assert headers and all("ReadSchema: struct<order_id:string,order_purchase_timestamp:string>" in s for s in headers)
    lines = [s for s in scans if "order_lines" in s]
    assert lines and all("ReadSchema: struct<order_id:string,product_id:string,price:string>" in s for s in lines)
