"""Edge cases of the migration jobs, on small hand-built tables."""

from datetime import datetime
from decimal import Decimal

import pytest

from migrakit.operators.keys import SentinelError
from migrakit.plans import master, receipts, shipments, stock

TS = datetime(2024, 5, 6, 7, 8, 9)


def df(spark, data, ddl):
    return spark.createDataFrame(data, ddl)


def units(spark, names):
    return df(spark, [(i + 1, n) for i, n in enumerate(names)], "id bigint, unit_name string")


def target_units(spark, rows):
    return df(spark, rows, "id bigint, unit_code string, unit_name string")


def test_padded_unit_is_not_inserted_again(spark):
    res = master.migrate_units(units(spark, [" kg "]), target_units(spark, [(1, "none", "none"), (2, "kg", "kg")]), TS)
    assert res.rows.count() == 0


def test_case_sensitive_and_repeats_kept(spark):
    res = master.migrate_units(units(spark, ["Box", "Box"]), target_units(spark, [(2, "box", "box")]), TS)
    got = [tuple(r) for r in res.rows.collect()]
    assert got == [("Box", "Box", 0, TS, TS)] * 2


def test_padded_category_is_migrated_trimmed_with_slug(spark):
    legacy = df(spark, [(1, "Felt Toys "), (2, None)], "id bigint, category_name string")
    target = df(spark, [(1, "none", "None")], "id bigint, category_code string, name string")
    res = master.migrate_categories(legacy, target, TS)
    assert [(r.category_code, r.name) for r in res.rows.collect()] == [("felt-toys", "Felt Toys")]
    assert [(r.reason, r.source_key) for r in res.rejects.collect()] == [("null_key", None)]


def test_client_with_null_name_is_rejected_null_address_kept(spark):
    legacy = df(spark, [(None, "a", "d"), ("Ann", None, None)], "client_name string, address string, client_desc string")
    target = df(spark, [(1, "Bob")], "id bigint, name string")
    res = master.migrate_clients(legacy, target, TS)
    row = res.rows.first()
    assert (row.name, row.billing_address, row.shipping_address, row.country) == ("Ann", None, None, "")
    assert row.billing_address_same_as_shipping_address is True
    assert res.rejects.count() == 1
    flagged = master.migrate_clients(legacy, target, TS, producer_flag=True).rows.first()
    assert flagged.is_producer is False


def product_inputs(spark):
    # Made-up catalogue rows for the test.
    legacy = df(
        spark,
        [
            ("P1 ", "Mug", "it's 5\" wide", " img/1.png ", 9, 1),
            ("P2", "Cup", None, None, 1, 77),
            ("P3", "Bowl", " x ", "i", None, 1),
        ],
        "item_no string, name string, description string, image_url string, unit bigint, category bigint",
    )
    lu = units(spark, [" kg"])
    lc = df(spark, [(1, "Felt Toys")], "id bigint, category_name string")
    sp = df(spark, [("P9",)], "item_no string")
    tu = target_units(spark, [(1, "none", "none"), (5, "kg", "kg")])
    tc = df(spark, [(1, "none", "None"), (7, "felt-toys", "Felt Toys")], "id bigint, category_code string, name string")
    return legacy, lu, lc, sp, tu, tc


def test_products_remap_fallback_reject_and_quotes(spark):
    legacy, lu, lc, sp, tu, tc = product_inputs(spark)
    res = master.migrate_products(legacy, lu, lc, sp, tu, tc, TS)
    got = sorted((r.item_no, r.description, r.image_url, r.category_id, r.unit_id) for r in res.rows.collect())
    assert got == [("P1", "it's 5\" wide", "img/1.png", 7, 1), ("P3", "x", "i", 7, 1)]
    assert [(r.source_key, r.reason) for r in res.rejects.collect()] == [("P2", "unmatched_category")]


def test_products_stop_without_single_sentinel(spark):
    legacy, lu, lc, sp, _, tc = product_inputs(spark)
    no_sentinel = target_units(spark, [(5, "kg", "kg")])
    with pytest.raises(SentinelError, match="product_unit"):
        master.migrate_products(legacy.limit(0), lu, lc, sp, no_sentinel, tc, TS)


def receipt_inputs(spark):
    entries = df(
        spark,
        [
            (7, None, 1, Decimal("1.00"), None, 1, None),
            (8, "P1", None, Decimal("0.10"), None, 3, "C1"),
            (9, "P1 ", 1, Decimal("2.00"), Decimal("3.00"), 2, None),
            (10, "P2", -1, Decimal("2.00"), None, 2, None),
        ],
        "id bigint, product string, producer bigint, cost_price decimal(19,2), selling_price decimal(19,2), "
        "quantity bigint, location_code string",
    )
    producers = df(spark, [(1, " Qa & Sons")], "id bigint, producer_name string")
    target_producers = df(spark, [(31, "Qa & Sons")], "id bigint, name string")
    return entries, producers, target_producers


def test_receipt_headers(spark):
    entries, producers, tp = receipt_inputs(spark)
    be = df(spark, [(1, "99__P1", None)], "id bigint, bill_code string, producer_id bigint")
    res = receipts.migrate_receipt_headers(entries, producers, tp, be, TS)
    got = sorted((r.bill_code, r.bill_total, r.producer_id) for r in res.rows.collect())
    assert got == [("8__P1", Decimal("0.30"), None), ("9__P1 ", Decimal("4.00"), 31)]
    assert sorted((r.source_key, r.reason) for r in res.rejects.collect()) == [
        ("10", "unmatched_producer"),
        ("7", "null_product"),
    ]


def test_receipt_lines_added_once(spark):
    entries, producers, tp = receipt_inputs(spark)
    be = df(spark, [(1, "8__P1", None)], "id bigint, bill_code string, producer_id bigint")
    empty = df(spark, [], "id bigint, batch_entry_id bigint")
    first = receipts.migrate_receipt_lines(entries, be, empty, TS)
    line = first.rows.first()
    assert (line.batch_entry_id, line.product_id, line.quantity, line.location_code, line.sale_price) == (1, "P1", 3, "C1", None)
    assert first.rows.count() == 1
    done = df(spark, [(5, 1)], "id bigint, batch_entry_id bigint")
    assert receipts.migrate_receipt_lines(entries, be, done, TS).rows.count() == 0


def test_rollup_ignores_stocked_products(spark):
    lines = df(
        spark,
        [(1, "A", None, None), (2, "A", 4, "X"), (3, "A", 1, "Y"), (4, "B", None, None), (5, "S", 9, "Z")],
        "id bigint, product_id string, quantity bigint, location_code string",
    )
    stocked = df(spark, [(1, "S")], "id bigint, product_id string")
    res = receipts.rollup_inventory(lines, stocked, TS)
    got = sorted((r.product_id, r.quantity, r.area, r.selling_price, r.comment) for r in res.rows.collect())
    assert got == [("A", 5, "X", Decimal("0.00"), ""), ("B", 0, None, Decimal("0.00"), "")]


def test_shipment_headers_status_rules(spark):
    ships = df(
        spark,
        [(1, "P1", "pending", None), (2, "P1", "3", None), (3, "P1", "Pending", None), (4, None, "accepted", None)],
        "id bigint, item_no string, shipping_status string, shipped_date date",
    )
    empty = df(spark, [], "batch_code string")
    res = shipments.migrate_shipment_headers(ships, empty, TS)
    assert sorted((r.batch_code, r.shipping_status_id, r.store_id, r.remarks) for r in res.rows.collect()) == [
        ("1__P1", 2, 1, ""),
        ("2__P1", 3, 1, ""),
    ]
    assert sorted((r.source_key, r.reason) for r in res.rejects.collect()) == [("3", "bad_status"), ("4", "null_item")]


def test_shipment_lines_fan_out_over_inventory_rows(spark):
    ships = df(
        spark,
        [(1, " P1", Decimal("2.50"), 4), (2, "P2", None, 1), (3, "P3", None, 1)],
        "id bigint, item_no string, selling_price decimal(19,2), quantity bigint",
    )
    headers = df(spark, [(11, "1__ P1"), (12, "2__P2")], "id bigint, batch_code string")
    details = df(spark, [], "shipping_id bigint")
    stock_rows = df(spark, [(101, "P1"), (102, "P1")], "id bigint, product_id string")
    res = shipments.migrate_shipment_lines(ships, headers, details, stock_rows, TS)
    assert sorted((r.shipping_id, r.shipping_product_id, r.shipping_quantity, r.selling_price) for r in res.rows.collect()) == [
        (11, 101, 4, Decimal("2.50")),
        (11, 102, 4, Decimal("2.50")),
    ]
    assert sorted((r.source_key, r.reason) for r in res.rejects.collect()) == [("2", "no_inventory"), ("3", "no_header")]


SHEET = "row_no bigint, Code string, Area string, Particular string, Qty string, Rate string"


def test_sheet_first_values_chosen_per_column(spark):
    sheet = df(
        spark,
        [(2, "K1", "B2", "Shawl", "3", "9.50"), (1, "K1", None, "Scarf", "2", None), (3, "K2", "NA", "", "NA", ""), (4, None, "A", "x", "5", "1")],
        SHEET,
    )
    got = sorted(tuple(r) for r in stock.consolidate_stock_sheet(sheet.repartition(3)).collect())
    assert got == [("K1", "B2", "Scarf", 5, Decimal("9.50")), ("K2", None, None, 0, None)]


def test_sheet_codes_are_text(spark):
    sheet = df(spark, [(1, "007", None, "Tin", "1", None)], SHEET)
    cons = stock.consolidate_stock_sheet(sheet)
    catalogue = df(spark, [("007",)], "item_no string")
    tu = target_units(spark, [(1, "none", "none")])
    tc = df(spark, [(3, "none", "None")], "id bigint, category_code string, name string")
    assert stock.import_stock_products(cons, catalogue, tu, tc, TS).rows.count() == 0
    new = stock.import_stock_products(cons, catalogue.limit(0), tu, tc, TS).rows.first()
    assert (new.item_no, new.name, new.category_id, new.unit_id, new.description) == ("007", "Tin", 3, 1, "")


def test_sheet_validation_reasons(spark):
    sheet = df(
        spark,
        [(1, None, None, None, "x", "x"), (2, "A", None, None, " 5", None), (3, "A", None, None, "5", "1.234"), (4, "A", None, None, "NA", "12.5")],
        SHEET,
    )
    got = sorted((r.row_no, r.ok, r.reason) for r in stock.validate_stock_sheet(sheet).collect())
    assert got == [(1, False, "null_code"), (2, False, "bad_qty"), (3, False, "bad_rate"), (4, True, None)]


def test_quarantine_keeps_bad_lines_with_reason_in_one_pass(spark):
    sheet = df(
        spark,
        [(1, None, "A1", "x", "1", "2"), (2, "C", "A1", "x", " 5", None), (3, "C", None, None, "NA", "2.505"),
         (4, "C", "", "y", "7", "3.5"), (5, None, None, None, "bad", "bad")],
        "row_no bigint, Code string, Area string, Particular string, Qty string, Rate string",
    )
    bad = stock.quarantine_lines(sheet)
    assert sorted((r.row_no, r.reason) for r in bad.collect()) == [
        (1, "null_code"), (2, "bad_qty"), (3, "bad_rate"), (5, "null_code"),
    ]
    assert bad.columns == sheet.columns + ["reason"]
    plan = bad._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_products_remap_the_same_when_maps_are_too_large_to_broadcast(spark, monkeypatch, dataset):
    from collections import Counter

    from migrakit import runs
    from tests.conftest import data_dir

    path = data_dir(dataset)
    broadcast = runs.migrate_products(spark, path)
    broadcast_rows = Counter(map(tuple, broadcast.collect()))
    monkeypatch.setattr(master, "LOOKUP_BROADCAST_ROWS", 0)
    legacy, target = runs.legacy_database(spark, path), runs.target_database(spark, path)
    salted = master.migrate_products(
        legacy["product"], legacy["product_unit"], legacy["product_category"],
        target["sample_product"], target["product_unit"], target["product_category"], runs.DEFAULT_RUN_TS,
    )
    assert "__join_salt" in salted.rows._jdf.queryExecution().optimizedPlan().toString()
    assert Counter(map(tuple, salted.rows.collect())) == broadcast_rows
    expected_rejects = Counter(map(tuple, runs.migration_rejects(spark, path).where("job = 'migrate_products'").drop("run_ts").collect()))
    assert Counter(map(tuple, salted.rejects.collect())) == expected_rejects
