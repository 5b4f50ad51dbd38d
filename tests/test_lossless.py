"""No row is lost or changed by restarts, late files, regrouped files, bad lines or time zones."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from migrakit.functions.values import format_timestamp, status_id
from migrakit.operators.aggregates import DuplicateKeyError
from migrakit.operators.joins import skew_join
from migrakit.plans import runner, stock
from migrakit.plans.receipts import migrate_receipt_headers
from migrakit.sources.store import TargetStore
from migrakit.sources.tables import legacy_database, read_landed, target_database
from migrakit.streaming.receipts import stream_receipt_headers
from migrakit.streaming.stock import stream_stock_sheet
from tests.compare import rows_of

TS = datetime(2024, 1, 1)
SHEET = "row_no long, Code string, Area string, Particular string, Qty string, Rate string"


def test_two_receipt_streams_share_a_target(spark, small_dir, tmp_path):
    legacy, target = legacy_database(spark, small_dir), target_database(spark, small_dir)
    store = TargetStore(spark, str(tmp_path / "t"), target)
    half = F.pmod(F.xxhash64("id"), F.lit(2))
    for part in (0, 1):
        legacy["product_entry"].where(half == part).write.parquet(str(tmp_path / f"in{part}"))
    for part in (0, 1, 0):  # the last is a restart and adds nothing
        stream_receipt_headers(
            spark, str(tmp_path / f"in{part}"), legacy["producer"], store, TS, str(tmp_path / f"checkpoint{part}")
        )
    expected = migrate_receipt_headers(
        legacy["product_entry"], legacy["producer"], target["producer"], target["batch_entry"], TS
    ).rows
    assert rows_of(store.read_loads("batch_entry").select("bill_code")) == rows_of(expected.select("bill_code"))


def test_sheet_stream_refuses_the_log_of_another(spark, tmp_path):
    sheet = spark.createDataFrame([(1, "a", None, None, "2", "1")], SHEET)
    sheet.write.parquet(str(tmp_path / "in"))
    stream_stock_sheet(spark, str(tmp_path / "in"), str(tmp_path / "log"), str(tmp_path / "one"))
    with pytest.raises(StreamingQueryException, match="another stream"):
        stream_stock_sheet(spark, str(tmp_path / "in"), str(tmp_path / "log"), str(tmp_path / "two"))


def test_files_that_land_later_are_read(spark, tmp_path):
    path = str(tmp_path / "things.parquet")
    spark.range(3).write.parquet(path)
    assert read_landed(spark, str(tmp_path), "things").count() == 3
    spark.range(4).write.mode("append").parquet(path)
    assert read_landed(spark, str(tmp_path), "things").count() == 7


def test_unreadable_sheet_lines_go_to_quarantine(spark, small_dir, tmp_path):
    rows = [(1, "new-a", None, "n", "5", "1.20"), (2, "new-a", None, None, "x9", None), (3, "new-b", None, None, "3\n", "2"),
            (4, None, None, None, "1", None), (5, "new-c", None, None, "1", "1.239"), (6, "new-c", None, None, "9" * 30, None),
            (7, "new-a", None, None, "2", "")]  # made up
    sheet = spark.createDataFrame(rows, SHEET)
    store = TargetStore(spark, str(tmp_path / "t"), target_database(spark, small_dir))
    report = {r.Code: tuple(r)[1:] for r in runner.import_checked_stock_sheet(sheet, store, TS).collect()}
    assert report == {"new-a": (2, 1, 7, True), "new-b": (0, 1, None, False), "new-c": (0, 2, None, False)}
    bad = {r.line_no: r.reason for r in store.read("quarantine").collect()}
    assert bad == {2: "bad_qty", 3: "bad_qty", 4: "null_code", 5: "bad_rate", 6: "bad_qty"}
    untouched = TargetStore(spark, str(tmp_path / "u"), target_database(spark, small_dir))
    with pytest.raises(DuplicateKeyError):
        runner.import_stock_sheet(sheet, untouched, TS, unique_codes=True)
    assert untouched.appends == 0


def test_patterns_do_not_accept_a_final_line_break(spark):
    row = spark.createDataFrame([(1, "a", None, None, "5\n", "1")], SHEET)
    assert not stock.validate_stock_sheet(row).first().ok
    assert spark.range(1).select(status_id(F.lit("2\n"))).first()[0] is None


def test_zone_free_times_do_not_shift(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    time = spark.range(1).select(F.lit("2024-03-10 02:30:00.5").cast("timestamp_ntz").alias("t"))
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert time.select(format_timestamp("t")).first()[0] == "2024-03-10 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_null_keys_spread_over_tasks(spark):
    left = spark.range(20_000).select("id", F.when(F.col("id") % 10 == 0, F.col("id")).alias("k"))
    right = spark.range(0, 20_000, 10).select(F.col("id").alias("r"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = skew_join(left, right, "k", "r", "left", salt_by=["id"])
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(sizes) == 20_000 and max(sizes) < 8_000
