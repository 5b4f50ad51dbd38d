"""Finding new rows and numbering them takes one shuffle, and gives what plain joins give. All rows are made up here."""

import re

from pyspark.sql import functions as F

from migrakit.operators.keys import missing_in_ranges
from migrakit.plans.common import mark_headers_with_lines
from migrakit.plans.shipments import migrate_shipment_headers
from migrakit.sources.store import TargetStore
from tests.test_corrections import RUN

SHIPPING = "id long, item_no string, shipped_date timestamp, shipping_status string"


def test_rows_missing_in_ranges_equal_an_anti_join(spark):
    src = spark.createDataFrame([(f"k{i % 40}", i) for i in range(90)] + [(None, 90), ("", 91), ("", 91)], "k string, v int")
    tgt = spark.createDataFrame([("k3",), ("k3",), ("k17",), (None,), ("other",)], "code string")
    found = missing_in_ranges(src, F.col("k"), tgt, "code")
    plain = src.join(tgt, F.col("k") == F.col("code"), "left_anti")
    assert found.columns == src.columns
    assert sorted(map(str, found.collect())) == sorted(map(str, plain.collect()))


def test_new_shipments_are_found_and_numbered_by_one_shuffle(spark, tmp_path):
    rows = [(i, f"item {i % 7}", None, "lost" if i % 10 == 3 else "accepted") for i in range(200)] + [(5, "item 5", None, "pending")]
    spark.createDataFrame(rows, SHIPPING).write.parquet(str(tmp_path / "shipping"))
    store = TargetStore(spark, str(tmp_path / "target"))
    present = spark.createDataFrame([("8__item 1",), ("gone",)], "batch_code string").withColumn("shipping_status_id", F.lit(1))
    assert store.append("shipping", present) == 2
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the tables were large
    try:
        result = migrate_shipment_headers(spark.read.parquet(str(tmp_path / "shipping")), store.read("shipping"), RUN)
        ordered = result.decided.sortWithinPartitions("batch_code")
        plan = ordered._jdf.queryExecution().executedPlan().toString()
        assert re.findall(r"Exchange (\w+)", plan) == ["rangepartitioning"]
        inserted, refused = store.append_accepted("shipping", result.decided, RUN, in_ranges=result.in_ranges)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    expected = sorted((f"{i}__{item}", {"accepted": 1, "pending": 2}[s]) for i, item, _, s in rows if s != "lost" and i != 8)
    new = store.read("shipping").where("id > 2").orderBy("id").select("id", "batch_code", "shipping_status_id")
    assert [tuple(r) for r in new.collect()] == [(n, *row) for n, row in enumerate(expected, 3)]
    assert inserted == len(expected) and refused.count() == 20


def test_headers_with_lines_are_marked_also_beside_lines_without_header(spark):
    headers = spark.createDataFrame([(i, f"c{i}") for i in (1, 2, 3, 7, 8, 9)] + [(None, "c")], "header long, code string")
    for named, with_lines in (([2, 2, 5, 7, 900, None], {2, 7}), ([900], set()), ([], set()), ([9], {9})):
        lines = spark.createDataFrame([(n,) for n in named], "header long")
        marked = mark_headers_with_lines(headers, "header", lines).collect()
        assert sorted(r["code"] for r in marked) == sorted(r["code"] for r in headers.collect())
        assert {r["header"] for r in marked if r["__has_lines"]} == with_lines
