"""Jobs that correct a filled target change all of it or nothing, and do nothing the second time."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from migrakit.operators import running
from migrakit.operators.running import running_max, running_sum
from migrakit.plans import costing, runner
from migrakit.sources.store import TargetStore
from migrakit.sources.tables import legacy_database, target_database
from tests.compare import rows_of

RUN = datetime(2025, 1, 1)
LATER = datetime(2025, 2, 1)
RECEIPTS = "id long, product string, producer long, cost_price decimal(19,2), selling_price decimal(19,2), quantity long, location_code string"
SHIPMENTS = "id long, item_no string, shipping_status string, shipped_date date, selling_price decimal(19,2), quantity long"


@pytest.fixture
def store(spark, small_dir, tmp_path):
    return TargetStore(spark, str(tmp_path / "target"), target_database(spark, small_dir))


def test_replace_changes_all_tables_or_none(spark, store):
    units, clients = store.read("product_unit"), store.read("client")
    before = {t: rows_of(store.read(t)) for t in ("product_unit", "client")}
    broken = units.withColumn("unit_name", F.raise_error(F.lit("made to fail")))
    with pytest.raises(Exception, match="made to fail"):
        store.replace({"client": clients.limit(1), "product_unit": broken})
    assert {t: rows_of(store.read(t)) for t in before} == before
    store.replace({"client": clients.limit(1), "product_unit": units.where("unit_code = 'none'")})
    assert store.read("client").count() == store.read("product_unit").count() == 1
    new = spark.createDataFrame([("kg", "kg")], "unit_code string, unit_name string")
    assert store.append("product_unit", new, token="t") == 1
    store.replace({"product_unit": store.read("product_unit")})
    assert store.append("product_unit", new, token="t") == 1  # the token holds across a replacement
    assert store.read("product_unit").count() == 2


def test_rejects_of_a_repeated_run_are_saved_once_and_counted_whole(spark, store):
    rejects = spark.createDataFrame([("j", "1", "null_key"), ("j", "1", "null_key")], "job string, source_key string, reason string")
    more = rejects.unionByName(spark.createDataFrame([("j", "2", "null_key")], rejects.schema))
    nothing = store.read("product_unit").limit(0).drop("id")
    counts = []
    for found in (rejects, more, more):
        run = runner._Run(store, RUN, None)
        run.apply(runner.JobResult("j", "product_unit", nothing, found))
        counts.append(run.report[0][3])
    assert counts == [2, 3, 3]
    assert store.read("rejects").count() == 3


def test_bad_lines_of_a_repeated_import_are_quarantined_once(spark, store):
    sheet = spark.createDataFrame([(1, "a", None, None, "x", None), (2, "b", None, None, "1", None)],
                                  "row_no long, Code string, Area string, Particular string, Qty string, Rate string")
    runner.import_stock_sheet(sheet, store, RUN)
    runner.import_stock_sheet(sheet, store, RUN)
    assert store.read("quarantine").count() == 1


def test_fifo_costs_of_one_hot_product(spark):
    receipts = [(i, "hot ", 1, 2, None, 1 + i % 5, None) for i in range(900)] + [(1000, "b", 1, None, None, 5, None), (1001, "b", 1, 1, None, 4, None)]
    shipped = [(i, "hot", None, None, None, 1 + i % 7) for i in range(800)]
    shipped += [(2000, "b", None, None, None, 3), (2001, "b", None, None, None, 4), (2002, "b", None, None, None, 6), (2003, "c", None, None, None, 1), (2004, None, None, None, None, 1), (2005, "b", None, None, None, 0)]
    money = [tuple(Decimal(v) if i == 3 and v is not None else v for i, v in enumerate(r)) for r in receipts]
    costs = costing.cost_shipments_fifo(spark.createDataFrame(money, RECEIPTS), spark.createDataFrame(shipped, SHIPMENTS)).collect()
    few = sorted((r.shipping_id, r.entry_id or 9999, r.quantity, r.cost and float(r.cost)) for r in costs if r.product != "hot")
    assert few == [(2000, 1000, 3, None), (2001, 1000, 2, None), (2001, 1001, 2, 2.0), (2002, 1001, 2, 2.0), (2002, 9999, 4, None), (2003, 9999, 1, None)]
    left, expected = [[i, 1 + i % 5] for i in range(900)], []
    for i in range(800):
        need = 1 + i % 7
        while need and left:
            used = min(need, left[0][1])
            expected.append((i, left[0][0], used))
            need, left[0][1] = need - used, left[0][1] - used
            if not left[0][1]:
                left.pop(0)
        if need:
            expected.append((i, None, need))
    assert sorted((r.shipping_id, -1 if r.entry_id is None else r.entry_id, r.quantity) for r in costs if r.product == "hot") == sorted(
        (s, -1 if e is None else e, q) for s, e, q in expected
    )


def test_running_values_across_ranges(spark):
    rows = spark.range(5000).select("id", F.when(F.col("id") % 3 > 0, F.lit("hot")).alias("k"), (F.col("id") % 11).alias("v"))
    sums = running_sum(rows, "k", ["id"], total=F.col("v"))
    peaks = running_max(rows, "k", ["id"], peak=F.when(F.col("id") % 100 == 5, F.col("id")))
    totals, last = {}, {}
    expected_sums, expected_peaks = set(), set()
    for i in range(5000):
        k = "hot" if i % 3 else None
        totals[k] = totals.get(k, 0) + i % 11
        last[k] = i if i % 100 == 5 else last.get(k)
        expected_sums.add((i, totals[k]))
        expected_peaks.add((i, last[k]))
    assert {(r.id, r.total) for r in sums.collect()} == expected_sums
    assert {(r.id, r.peak) for r in peaks.collect()} == expected_peaks


def test_more_rows_make_more_ranges_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(running, "ROWS_PER_RANGE", 50)
    receipts = spark.range(2000).selectExpr("id", "'P1' AS product", "1L AS quantity", "CAST(2 AS DECIMAL(19,2)) AS cost_price")
    shipments = spark.range(100).selectExpr("id", "'P1' AS item_no", "20L AS quantity")
    costs = costing.cost_shipments_fifo(receipts, shipments).withColumn("task", F.spark_partition_id()).cache()
    assert costs.count() == 2000 and costs.where("entry_id DIV 20 <> shipping_id OR cost <> 2").isEmpty()
    assert costs.groupBy("task").count().agg(F.max("count")).first()[0] < 2000 / 8
