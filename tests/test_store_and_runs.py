from datetime import datetime

from pyspark.sql import functions as F

from migrakit import runs
from migrakit.plans import runner
from migrakit.sources.store import TargetStore
from migrakit.sources.tables import legacy_database, stock_sheet, target_database
from tests.compare import rows_of

TS = datetime(2024, 1, 1)


def test_store_append_ids_empty_and_token(spark, tmp_path):
    base = {"product_unit": spark.createDataFrame([(4, "none", "none", 0, None, None)], "id bigint, unit_code string, unit_name string, version bigint, date_created timestamp_ntz, last_updated timestamp_ntz")}
    store = TargetStore(spark, str(tmp_path / "t"), base)
    rows = spark.createDataFrame([("kg", "kg"), ("box", "box")], "unit_code string, unit_name string")
    assert store.append("product_unit", rows.limit(0)) == 0
    assert store.loads("product_unit") == []
    assert store.append("product_unit", rows, token="b1") == 2
    assert store.append("product_unit", rows, token="b1") == 2
    got = sorted((r.unit_name, r.id) for r in store.read("product_unit").collect())
    assert got == [("box", 5), ("kg", 6), ("none", 4)]
    assert store.max_id("product_unit") == 6
    more = spark.createDataFrame([("bag", "bag")], "unit_code string, unit_name string")
    assert store.append("product_unit", more) == 1
    assert store.max_id("product_unit") == 7
    # A second store over the same folder scans the id column and finds the same largest id.
    again = TargetStore(spark, str(tmp_path / "t"), base)
    assert again.max_id("product_unit") == 7
    assert again.read("product_unit").where("unit_name = 'bag'").first().id == 7


def test_half_written_load_is_invisible(spark, tmp_path):
    store = TargetStore(spark, str(tmp_path / "t"))
    spark.range(3).select(F.lit("x").alias("unit_name")).write.parquet(f"{store.root}/_staging/product_unit/load-x")
    assert store.read("product_unit").count() == 0


def test_rerun_inserts_nothing(spark, small_dir, tmp_path):
    store = TargetStore(spark, str(tmp_path / "t"), target_database(spark, small_dir))
    second = runner.rerun_inserts_nothing(legacy_database(spark, small_dir), store, TS)
    assert {r.job: r.inserted for r in second.collect()} == {j: 0 for j, _ in runner.MASTER_JOBS + runner.RECEIPT_JOBS + runner.SHIPMENT_JOBS}


def test_resume_equals_uninterrupted_run(spark, small_dir, tmp_path):
    legacy = legacy_database(spark, small_dir)
    whole = TargetStore(spark, str(tmp_path / "whole"), target_database(spark, small_dir))
    runner.migrate_all(legacy, whole, TS, receipts_and_shipments=True)
    expected = {t: rows_of(whole.read(t)) for t in (*runner.TARGET_TABLES, "rejects")}
    for k in (0, 3, 6, 9):
        store = TargetStore(spark, str(tmp_path / f"k{k}"), target_database(spark, small_dir))
        runner.resume_after_stop(legacy, store, TS, k)
        for table, rows in expected.items():
            assert rows_of(store.read(table)) == rows, (k, table)


def test_shipment_load_laws(spark, small_dir, tmp_path):
    legacy = legacy_database(spark, small_dir)
    store = TargetStore(spark, str(tmp_path / "t"), target_database(spark, small_dir))
    report = {r.job: r.inserted for r in runner.load_shipments(legacy, store, TS).collect()}
    headers, lines = store.read("shipping"), store.read_loads("shipping_details")
    assert report["migrate_shipment_headers"] == store.read_loads("shipping").count() > 0
    assert report["migrate_shipment_lines"] == lines.count() > 0
    assert lines.join(headers, lines["shipping_id"] == headers["id"], "left_anti").count() == 0
    stock = store.read("warehouse_inventory")
    assert lines.join(stock, lines["shipping_product_id"] == stock["id"], "left_anti").count() == 0
    again = {r.job: r.inserted for r in runner.load_shipments(legacy, store, TS).collect()}
    assert set(again.values()) == {0}


def test_receipt_load_laws(spark, small_dir, tmp_path):
    store = TargetStore(spark, str(tmp_path / "t"), target_database(spark, small_dir))
    report = {r.job: r for r in runner.load_receipts(legacy_database(spark, small_dir), store, TS).collect()}
    assert report["migrate_receipt_headers"].inserted > 0
    new_lines = store.read_loads("batch_detail_entry")
    headers = store.read("batch_entry").select(F.col("id").alias("batch_entry_id"))
    assert new_lines.join(headers, "batch_entry_id", "left_anti").count() == 0
    codes = store.read("batch_entry").groupBy("bill_code", "producer_id").count().where("count > 1")
    assert codes.count() == 0


def test_stock_import_conserves_quantity(spark, small_dir, tmp_path):
    sheet = stock_sheet(spark, small_dir)
    store = TargetStore(spark, str(tmp_path / "t"), target_database(spark, small_dir))
    report = {r.job: r for r in runner.import_stock_sheet(sheet, store, TS).collect()}
    codes = sheet.where("Code is not null").select("Code").distinct().count()
    assert report["import_stock_inventory"].inserted == codes
    present = sheet.where("Code is not null and Qty is not null and Qty not in ('', 'NA')")
    total = present.agg(F.sum(F.col("Qty").cast("long"))).first()[0]
    assert store.read_loads("warehouse_inventory").agg(F.sum("quantity")).first()[0] == total


def test_approx_missing_counts_within_tolerance(spark, small_dir):
    from migrakit import runs

    exact = {r.entity: r for r in runs.migration_progress(spark, small_dir).collect()}
    for r in runs.approx_missing_counts(spark, small_dir).collect():
        for est, true in ((r.legacy_keys, exact[r.entity].legacy_keys), (r.missing_keys, exact[r.entity].missing)):
            assert abs(est - true) <= (2 if true < 40 else 0.05 * true), (r.entity, est, true)


def test_rejects_plus_rows_cover_qualifying_sources(spark, small_dir):
    legacy, target = legacy_database(spark, small_dir), target_database(spark, small_dir)
    rejects = runner.migration_rejects(legacy, target, TS)
    per_job = {r.job: r["count"] for r in rejects.groupBy("job").count().collect()}
    headers = runner._receipt_headers(legacy, runner._ReadOnly(target), TS)
    entries = legacy["product_entry"].withColumn("code", F.concat(F.col("id").cast("string"), F.lit("__"), F.col("product")))
    migrated = entries.join(target["batch_entry"].select(F.col("bill_code").alias("code")), "code", "left_semi").count()
    # No target producer name repeats in the landed data, so there is no fan-out here.
    assert headers.rows.count() + per_job["migrate_receipt_headers"] + migrated == legacy["product_entry"].count()
    assert rejects.where("reason not in ('null_key','null_product','unmatched_category','unmatched_producer',"
                         "'null_item','bad_status','no_header','no_inventory')").count() == 0


def test_rollup_conserves_quantity_and_skips_stocked(spark, small_dir):
    from migrakit.plans.receipts import rollup_inventory

    target = target_database(spark, small_dir)
    lines, stocked = target["batch_detail_entry"], target["warehouse_inventory"]
    out = rollup_inventory(lines, stocked, TS).rows
    products = out.select("product_id")
    expected = lines.join(products, "product_id", "left_semi").agg(F.coalesce(F.sum("quantity"), F.lit(0))).first()[0]
    assert out.agg(F.coalesce(F.sum("quantity"), F.lit(0))).first()[0] == expected
    assert out.join(stocked.select("product_id"), "product_id", "left_semi").count() == 0


def test_reject_summary_counts_every_reject(spark, small_dir):
    from migrakit import runs

    total = runs.migration_rejects(spark, small_dir).count()
    summary = runs.reject_summary(spark, small_dir)
    assert summary.agg(F.sum("rows")).first()[0] == total


def test_receipts_are_joined_once_for_new_lines_and_rejects(spark, small_dir, monkeypatch):
    store = runs.fresh_store(spark, small_dir, "once")
    legacy = legacy_database(spark, small_dir)
    uses = []
    monkeypatch.setattr(store, "append", lambda table, rows, *a, **k: uses.append((table, rows)) or 0)
    run = runner._Run(store, runs.DEFAULT_RUN_TS, None)
    for job in (runner._receipt_headers, runner._receipt_lines, runner._shipment_headers, runner._shipment_lines):
        run.apply(job(legacy, store, runs.DEFAULT_RUN_TS))
    assert {table for table, _ in uses} == {"batch_entry", "batch_detail_entry", "shipping", "shipping_details", "rejects"}
    for table, rows in uses:
        assert "Join" not in rows._jdf.queryExecution().optimizedPlan().toString(), table
