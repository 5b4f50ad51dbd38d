from datetime import datetime

from pyspark.sql import functions as F

from migrakit.plans.receipts import migrate_receipt_headers
from migrakit.plans.stock import consolidate_stock_sheet
from migrakit.sources.store import TargetStore
from migrakit.sources.tables import legacy_database, stock_sheet, target_database
from migrakit.streaming.receipts import stream_receipt_headers
from migrakit.streaming.stock import current_state, stream_stock_sheet
from tests.compare import rows_of

TS = datetime(2024, 1, 1)


def test_receipt_stream_restart_appends_each_receipt_once(spark, small_dir, tmp_path):
    legacy, target = legacy_database(spark, small_dir), target_database(spark, small_dir)
    entries = legacy["product_entry"]
    src, cp = str(tmp_path / "in"), str(tmp_path / "cp")
    parts = entries.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(4)))
    for p in (0, 1):
        parts.where(F.col("part") == p).drop("part").write.mode("append").parquet(src)
    store = TargetStore(spark, str(tmp_path / "t"), target)
    stream_receipt_headers(spark, src, legacy["producer"], store, TS, cp)
    for p in (2, 3):
        parts.where(F.col("part") == p).drop("part").write.mode("append").parquet(src)
    stream_receipt_headers(spark, src, legacy["producer"], store, TS, cp)
    got = store.read_loads("batch_entry").select("bill_code", "bill_total", "producer_id", "version", "date_created", "last_updated")
    expected = migrate_receipt_headers(entries, legacy["producer"], target["producer"], target["batch_entry"], TS).rows
    assert rows_of(got) == rows_of(expected)


def test_sheet_stream_takes_first_by_position_not_arrival(spark, small_dir, tmp_path):
    sheet = stock_sheet(spark, small_dir)
    src = str(tmp_path / "in")
    late_first = sheet.withColumn("late", F.col("row_no") % 3 == 0)
    late_first.where(~F.col("late")).drop("late").write.parquet(src + "/a")
    late_first.where(F.col("late")).drop("late").write.parquet(src + "/b")
    changes, cp = str(tmp_path / "changes"), str(tmp_path / "cp")
    stream_stock_sheet(spark, src + "/*", changes, cp)
    assert rows_of(current_state(spark, changes)) == rows_of(consolidate_stock_sheet(sheet))
