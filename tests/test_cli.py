"""The command line runs a report and stores it."""

from __future__ import annotations

import json

from bazaar.cli import main, report_jobs


def test_report_names_cover_the_reporting_jobs():
    names = report_jobs()
    assert {"monthly_category_revenue", "product_performance", "cohort_retention", "check_report"} <= set(names)


def test_report_command_stores_the_result(spark, small_dir, tmp_path, capsys):
    output = str(tmp_path / "monthly")
    assert main(["report", "monthly_category_revenue", "--source-dir", small_dir, "--output", output]) == 0
    printed = json.loads(capsys.readouterr().out)
    stored = spark.read.parquet(*printed["output"])
    assert stored.columns == ["order_month", "product_category", "total_revenue"]
    assert stored.count() == printed["rows"] > 0
