"""Streaming jobs: exactly-once loading across restarts, replay-safe partial sums."""

from __future__ import annotations

from bazaar.plans.reporting import SourceTables
from bazaar.streaming import jobs

HEADER = "seller_id,seller_zip_code_prefix,seller_city,seller_state\n"


def test_replayed_batch_is_counted_once(spark, tmp_path):
    path = str(tmp_path / "partials")
    batch = spark.createDataFrame([("p1", 2), ("p2", 1)], "product_id string, units long")
    jobs._append_partials(batch, 0, path)
    jobs._append_partials(batch, 0, path)
    jobs._append_partials(batch.limit(1), 1, path)
    totals = {r.product_id: r.units for r in jobs.read_partials(spark, path).groupBy("product_id").sum("units").withColumnRenamed("sum(units)", "units").collect()}
    assert totals == {"p1": 4, "p2": 1}


def test_csv_stream_loads_each_file_once_across_restarts(spark, tmp_path):
    watch = tmp_path / "watched"
    watch.mkdir()
    raw_root, checkpoints = str(tmp_path / "raw"), str(tmp_path / "checkpoints")
    # Made-up sellers for the test, arriving in two files.
    (watch / "merchants-1.csv").write_text(HEADER + "s1,01001,sao paulo,SP\ns2,20000,,RJ\n")
    jobs.load_raw_files_stream(spark, str(watch), raw_root, checkpoints, tables=("merchants",))
    jobs.load_raw_files_stream(spark, str(watch), raw_root, checkpoints, tables=("merchants",))
    (watch / "merchants-2.csv").write_text(HEADER + "s3,30000,bh,MG\n")
    jobs.load_raw_files_stream(spark, str(watch), raw_root, checkpoints, tables=("merchants",))
    rows = sorted(tuple(r) for r in spark.read.parquet(f"{raw_root}/merchants").collect())
    assert rows == [("s1", "01001", "sao paulo", "SP"), ("s2", "20000", None, "RJ"), ("s3", "30000", "bh", "MG")]


def test_loaded_files_can_be_archived(spark, tmp_path):
    watch, archive = tmp_path / "watched", tmp_path / "archive"
    watch.mkdir()
    # A made-up seller for the test.
    (watch / "merchants-1.csv").write_text(HEADER + "s1,01001,sao paulo,SP\n")
    raw_root, checkpoints = str(tmp_path / "raw"), str(tmp_path / "checkpoints")
    jobs.load_raw_files_stream(spark, str(watch), raw_root, checkpoints, tables=("merchants",), archive_dir=str(archive))
    (watch / "merchants-2.csv").write_text(HEADER + "s2,20000,rio,RJ\n")
    jobs.load_raw_files_stream(spark, str(watch), raw_root, checkpoints, tables=("merchants",), archive_dir=str(archive))
    assert spark.read.parquet(f"{raw_root}/merchants").count() == 2
    assert not (watch / "merchants-1.csv").exists()


def test_part_of_a_batch_left_by_a_crash_is_ignored(spark, tmp_path):
    batch = spark.createDataFrame([("p", 2), ("q", 3)], "product_id string, units long")
    path = str(tmp_path / "partials")
    batch.limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/batch_id=0/attempt=0")
    jobs._append_partials(batch, 0, path)
    assert jobs.read_partials(spark, path).agg({"units": "sum"}).first()[0] == 5


def test_stream_matches_headers_by_name_and_reports_bad_files(spark, tmp_path):
    watch = tmp_path / "watched"
    watch.mkdir()
    args = (spark, str(watch), str(tmp_path / "raw"), str(tmp_path / "checkpoints"))
    # Made-up sellers: a row with a field too many, then sound files with other headers.
    (watch / "merchants-1.csv").write_text(HEADER + "s1,01001,sao paulo,SP\ns2,20000,rio,RJ,extra\n")
    (watch / "merchants-2.csv").write_text("seller-state,seller_id,note,seller_city,seller_zip_code_prefix\nMG,s3,x,bh,30000\n")
    first = {o.file: (o.status, o.rows) for o in jobs.load_raw_files_stream(*args, tables=("merchants",))}
    assert first == {"merchants-1.csv": ("failed", None), "merchants-2.csv": ("loaded", 1)}
    (watch / "merchants-3.csv").write_text("seller_id,seller_city\ns4,natal\n")
    (watch / "merchants-4.csv").write_text(HEADER + "s5,40000,natal,RN\n")
    second = {o.file: o.status for o in jobs.load_raw_files_stream(*args, tables=("merchants",))}
    assert second == {"merchants-3.csv": "failed", "merchants-4.csv": "loaded"}
    rows = sorted(tuple(r) for r in spark.read.parquet(str(tmp_path / "raw" / "merchants")).collect())
    assert rows == [("s3", "30000", "bh", "MG"), ("s5", "40000", "natal", "RN")]


def test_a_run_without_new_lines_writes_nothing(spark, small_dir, tmp_path):
    orders = SourceTables(spark, small_dir).orders()
    (tmp_path / "lines").mkdir()
    jobs.product_daily_units_stream(spark, str(tmp_path / "lines"), orders, str(tmp_path / "sums"), str(tmp_path / "progress"))
    assert {p.name for p in tmp_path.iterdir()} == {"lines", "progress"}
