"""Audit reports on small hand-built tables with odd rows."""

from decimal import Decimal

from migrakit.plans import reports

RECEIPTS = "id bigint, product string, producer bigint, cost_price decimal(19,2), quantity bigint"


def df(spark, data, ddl):
    return spark.createDataFrame(data, ddl)


def test_unmigrated_receipt_value_per_producer(spark):
    receipts = df(
        spark,
        [
            (1, "A", 7, Decimal("2.50"), 4),  # migrated already
            (2, "A", 7, Decimal("1.25"), 2),
            (3, "B", 7, None, 5),  # no price: counted, adds no value
            (4, None, 7, Decimal("9.00"), 1),  # no product: cannot migrate
            (5, "C", None, Decimal("3.00"), 3),  # no producer
            (6, "C", 99, Decimal("1.00"), 1),  # producer unknown to the legacy table
        ],
        RECEIPTS,
    )
    producers = df(spark, [(7, "Seven"), (8, "Eight")], "id bigint, producer_name string")
    bills = df(spark, [("1__A",), ("9__Z",), (None,)], "bill_code string")
    got = sorted(
        (tuple(r) for r in reports.unmigrated_receipt_value(receipts, producers, bills).collect()),
        key=lambda r: (r[0] is None, r[0] or 0),
    )
    assert got == [
        (7, "Seven", 2, 1, Decimal("2.50")),
        (99, None, 1, 0, Decimal("1.00")),
        (None, None, 1, 0, Decimal("9.00")),
    ]


def test_unmigrated_receipt_value_is_empty_once_all_migrated(spark):
    receipts = df(spark, [(1, "A", 7, Decimal("2.50"), 4)], RECEIPTS)
    producers = df(spark, [(7, "Seven")], "id bigint, producer_name string")
    bills = df(spark, [("1__A",)], "bill_code string")
    assert reports.unmigrated_receipt_value(receipts, producers, bills).count() == 0


def _recount_inputs(spark):
    lines = df(
        spark,
        [(1, "A", 5), (2, "A", 5), (3, "B", 2), (4, "C", None), (5, None, 8), (6, "E", 1)],
        "id bigint, product_id string, quantity bigint",
    )
    inventory = df(
        spark,
        [(1, "A", 10), (2, "B", 1), (3, "B", 4), (4, "D", 3), (5, "E", 1), (6, "F", 2)],
        "id bigint, product_id string, quantity bigint",
    )
    # A catalogue with a repeated item number, a padded one (D) and a product (F) missing from it.
    catalogue = df(
        spark,
        [("A", "Apple"), ("B", "Bean, dried"), ("B", "Bean"), ("C", 'Chili "hot"'), (" D ", "Dates"), ("E", "Egg")],
        "item_no string, name string",
    )
    return lines, inventory, catalogue


def test_stock_recount_sheet_lists_only_differences(spark):
    sheet = reports.stock_recount_sheet(*_recount_inputs(spark))
    got = sorted(tuple(r) for r in sheet.collect())
    # A balances (10 = 10) and E balances (1 = 1); C has lines whose quantity is missing.
    assert got == [
        ("B", "Bean", 2, 5, 2, -3),
        ("D", "Dates", 0, 3, 1, -3),
        ("F", None, 0, 2, 1, -2),
    ]


def test_slug_code_collisions(spark):
    legacy = {
        "product_category": df(
            spark,
            [(1, "Hand Made"), (2, "hand made"), (3, "Baskets"), (4, "  "), (5, None), (6, "Tea Cosies")],
            "id bigint, category_name string",
        ),
        "producer": df(
            spark,
            [(1, "Ku Emporium", None, None, None), (2, "Ku Emporium", None, None, None), (3, "Lo Shop", None, None, None)],
            "id bigint, producer_name string, address string, contact_no string, producer_desc string",
        ),
    }
    target = {
        # 'Tea Cosies' already exists, so it adds no code; 'baskets' is held by a row named otherwise.
        "product_category": df(
            spark,
            [(1, "tea-cosies", "Tea Cosies"), (2, "baskets", "Basket Ware")],
            "id bigint, category_code string, name string",
        ),
        "producer": df(spark, [(1, "lo-shop", None)], "id bigint, code string, name string"),
    }
    got = sorted(tuple(r) for r in reports.slug_code_collisions(legacy, target).collect())
    assert got == [
        ("category", "baskets", 2, 1, 1),
        ("category", "hand-made", 2, 0, 2),
        ("producer", "ku-emporium", 1, 0, 2),
        ("producer", "lo-shop", 1, 1, 1),
    ]


def test_stock_on_hand_subtracts_shipments_by_trimmed_item(spark):
    inventory = df(
        spark, [(1, "A", 10), (2, "A", 5), (3, "B", None), (4, "C", 2)], "id bigint, product_id string, quantity bigint"
    )
    shipping = df(
        spark,
        [(1, " A ", 4), (2, "A", 3), (3, "D", 1), (4, None, 9), (5, "C", None)],
        "id bigint, item_no string, quantity bigint",
    )
    got = sorted(tuple(r) for r in reports.stock_on_hand(inventory, shipping).collect())
    assert got == [
        ("A", 15, 7, 2, 8),
        ("B", 0, 0, 0, 0),
        ("C", 2, 0, 1, 2),
        ("D", 0, 1, 1, -1),
    ]
