"""A built warehouse: updated after a new export, stopped midway, and with people erased from it."""

from __future__ import annotations

import pytest
from bazaar.plans.reporting import SourceTables
from bazaar.sources import fs, typed_load
from bazaar.sources.registry import RAW_TABLES
from tests.helpers import duck_for


@pytest.fixture(scope="module")
def exports(small_dir, tmp_path_factory):
    """The whole export, and an earlier one without the orders of May 2024."""
    con, full, earlier = duck_for(small_dir), tmp_path_factory.mktemp("full"), tmp_path_factory.mktemp("earlier")
    for table in RAW_TABLES:
        some = "WHERE NOT starts_with(order_purchase_timestamp, '2024-05')" if table == "order_headers" else ""
        con.sql(f"COPY (SELECT * FROM {table}) TO '{full}/{table}.csv' (HEADER, FORCE_QUOTE *)")
        con.sql(f"COPY (SELECT * FROM {table} {some}) TO '{earlier}/{table}.csv' (HEADER, FORCE_QUOTE *)")
    return str(full), str(earlier)


class Stopped(BaseException):
    """Ends a job as a killed program would."""


def test_columns_that_the_first_rows_show_to_be_text_are_not_tested_again(spark, monkeypatch):
    seen = spark.sparkContext.accumulator(0)

    def counted(value):
        seen.add(1)
        return int(value) if value and value.isdigit() else None

    spark.udf.register("counted_integer", counted, "bigint")
    monkeypatch.setattr(typed_load, "integer_text", lambda value: f"counted_integer({value})")
    monkeypatch.setattr(typed_load, "FIRST_ROWS", 10)
    columns = "name string, late_text string, late_number string, late_null string, missing string"
    rows = [(f"n{i}", "1" if i < 90 else "x", None if i < 20 else "1.5", "1" if i < 90 else "NA", None) for i in range(100)]
    typed = typed_load.typed_by_values(spark.createDataFrame(rows, columns).coalesce(1))
    assert [kind for _, kind in typed.dtypes] == ["string", "string", "double", "double", "double"]
    # the first ten rows of five columns, and all rows of the two that held only integers there
    assert seen.value == 10 * 5 + 100 * 2
    none = typed_load.typed_by_values(spark.createDataFrame([], columns))
    assert {kind for _, kind in none.dtypes} == {"string"}
