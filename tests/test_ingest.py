"""CSV exports: text kept as written, headers bound by name, per-file outcomes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from bazaar.sources.tables import ExportFolder

MERCHANT_HEADER = "seller_id,seller_zip_code_prefix,seller_city,seller_state\n"
# Made-up sellers for the test.
MERCHANT_ROWS = "s1,01001,sao paulo,SP\ns2,20000,rio,RJ\n"


def _write(folder, name, text, encoding="utf-8"):
    path = folder / name
    path.write_bytes(text.encode(encoding) if isinstance(text, str) else text)
    return str(path)


def test_a_replaced_export_is_read_by_its_new_schema(spark, tmp_path):
    folder = ExportFolder(spark, str(tmp_path))
    lookup = spark.createDataFrame([("livros", "books")], "product_category_name string, product_category_name_english string")
    lookup.write.parquet(folder.path("category_names"))
    assert folder("category_names").count() == 1
    lookup.withColumn("product_category_name", F.lit(7)).write.mode("overwrite").parquet(folder.path("category_names"))
    assert [tuple(r) for r in folder("category_names").collect()] == [("7", "books")]
    lookup.drop("product_category_name").write.mode("overwrite").parquet(folder.path("category_names"))
    with pytest.raises(Exception):
        folder("category_names").count()
