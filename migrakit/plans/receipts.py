"""Goods receipts: bill headers, their detail lines, opening inventory, and an enriched listing.

Receipts are the largest table and a single product or producer may sit on a large share of
them, so the joins keyed by product or producer go through ``skew_join``. Joins keyed by
the lineage code (one receipt each) and aggregates (combined map side) need no salting.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from migrakit.functions.text import clean_text
from migrakit.functions.values import MONEY, line_total, lineage_key
from migrakit.operators.aggregates import first_present
from migrakit.operators.columns import audit_columns
from migrakit.operators.ids import assign_ids, max_id
from migrakit.operators.joins import skew_join, within_rows
from migrakit.operators.keys import key_map, missing_in_ranges, missing_rows, remap_foreign_key
from migrakit.plans.common import SQL_AUDIT, JobResult, decide, mark_headers_with_lines, rejected, sql_lookup, sql_trim

PRODUCER_BROADCAST_ROWS = 500_000  # two numbers each; beyond that, producers are joined by a salted shuffle


def _with_bill_code(receipts: DataFrame) -> DataFrame:
    return receipts.withColumn("bill_code", lineage_key("id", "product"))


def migrate_receipt_headers(
    product_entry: DataFrame,
    legacy_producers: DataFrame,
    target_producers: DataFrame,
    batch_entry: DataFrame,
    run_ts: datetime,
) -> JobResult:
    """One bill header per receipt whose bill_code (``<id>__<product>``) the target lacks.

    bill_total = cost_price x quantity in decimal. The producer is remapped through its
    trimmed name; a receipt without producer keeps NULL, one whose producer is unknown or
    unmatched is rejected. Several target producers with the name give one header each.
    """
    job = "migrate_receipt_headers"
    null_product = rejected(product_entry.where(F.col("product").isNull()), job, F.col("id"), "null_product")
    # The codes are put together inside the join, so that only their parts are shuffled.
    present = batch_entry.select(F.col("bill_code").alias("__code"))
    totals = product_entry.select("id", "product", "producer", line_total("cost_price", "quantity").alias("bill_total"))
    totals = totals.where(F.col("product").isNotNull())
    new = totals.join(present, lineage_key("id", "product") == F.col("__code"), "left_anti")
    ranges = None
    producers = key_map(legacy_producers, "id", "producer_name", target_producers, "id", "name")
    if within_rows(producers, PRODUCER_BROADCAST_ROWS):
        remapped = remap_foreign_key(new, "producer", F.broadcast(producers), "producer_id")
        # A broadcast join leaves the ranges as they are.
        ranges = missing_in_ranges(totals, lineage_key("id", "product"), batch_entry, "bill_code")
        ranges = remap_foreign_key(ranges, "producer", F.broadcast(producers), "producer_id")
    else:
        remapped = remap_foreign_key(
            new, "producer", producers, "producer_id", skewed=True, hot_from=product_entry.select("producer"), salt_by=["id"]
        )
    row = {
        "bill_code": lineage_key("id", "product"),
        "bill_total": F.col("bill_total"),
        "producer_id": F.col("producer_id").cast("long"),
    }
    unmatched = F.when(F.col("producer").isNotNull() & F.col("producer_id").isNull(), "unmatched_producer")
    return decide(job, "batch_entry", remapped, row, unmatched, null_product, run_ts, ranges)


def attach_parent_keys(
    product_entry: DataFrame, new_headers: DataFrame, batch_entry: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Give new headers ids on a file target and attach each header id to its receipts.

    Ids are ``max(batch_entry.id) + r`` with r = 1, 2, ... by bill_code (binary order), then
    producer_id with NULL first. Returns (headers with ids, receipt_id/bill_code/batch_entry_id).
    """
    with_ids = assign_ids(new_headers, [F.col("bill_code").asc(), F.col("producer_id").asc_nulls_first()], max_id(batch_entry))
    rec = _with_bill_code(product_entry).where(F.col("product").isNotNull())
    links = rec.join(
        with_ids.select(F.col("bill_code").alias("__code"), F.col("id").alias("batch_entry_id")),
        F.col("bill_code") == F.col("__code"),
    ).select(F.col("id").alias("receipt_id"), "bill_code", "batch_entry_id")
    return with_ids, links


def migrate_receipt_lines(
    product_entry: DataFrame, batch_entry: DataFrame, batch_detail_entry: DataFrame, run_ts: datetime
) -> JobResult:
    """One detail line per receipt whose header exists and has no line yet.

    ``batch_entry`` must already hold the new headers with their generated ids. The line
    copies quantity, prices and location; product_id is the trimmed product; sale_price is
    NULL. Receipts without product, or whose header is absent (never migrated or rejected),
    are rejected. Running twice adds the lines once.
    """
    job = "migrate_receipt_lines"
    null_product = rejected(product_entry.where(F.col("product").isNull()), job, F.col("id"), "null_product")
    # The narrow header table learns which headers have lines, so the receipts are shuffled once.
    headers = batch_entry.select(F.col("id").alias("batch_entry_id"), F.col("bill_code").alias("__code"))
    headers = mark_headers_with_lines(headers, "batch_entry_id", batch_detail_entry)
    linked = product_entry.where(F.col("product").isNotNull()).join(
        headers, lineage_key("id", "product") == F.col("__code"), "left"
    )
    row = {
        "batch_entry_id": F.col("batch_entry_id").cast("long"),
        "product_id": clean_text("product"),
        "quantity": F.col("quantity"),
        "cost_price": F.col("cost_price"),
        "selling_price": F.col("selling_price"),
        "sale_price": F.lit(None).cast(MONEY),
        "location_code": F.col("location_code"),
    }
    no_header = F.when(F.col("batch_entry_id").isNull(), "no_header")
    return decide(job, "batch_detail_entry", linked.where(F.col("__has_lines").isNull()), row, no_header, null_product, run_ts)


def rollup_inventory(batch_detail_entry: DataFrame, warehouse_inventory: DataFrame, run_ts: datetime) -> JobResult:
    """Opening stock for products with receipt lines but no inventory row.

    quantity = sum over all lines of the product (0 if all NULL); area = location of the
    line with the smallest id among those with a location. Stocked products are never updated.
    """
    job = "rollup_inventory"
    per_product = (
        batch_detail_entry.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("quantity"),
            first_present(F.col("location_code"), F.col("id")).alias("area"),
        )
    )
    new = missing_rows(per_product, "product_id", warehouse_inventory, "product_id")
    rows = audit_columns(
        new.select(
            "product_id",
            "quantity",
            F.lit(0).cast(MONEY).alias("selling_price"),
            "area",
            F.lit("").alias("comment"),
        ),
        run_ts,
    )
    empty = rejected(new.limit(0), job, F.col("product_id"), "none")
    return JobResult(job, "warehouse_inventory", rows, empty)


def enrich_receipts(
    product_entry: DataFrame,
    legacy_producers: DataFrame,
    target_producers: DataFrame,
    sample_product: DataFrame,
) -> DataFrame:
    """Receipts with lineage code, legacy producer name, target producer and target product.

    Left joins throughout: a receipt without a match keeps NULLs, and repeated target names
    or item numbers give one row per combination.
    """
    rec = _with_bill_code(product_entry).withColumnRenamed("bill_code", "batch_code")
    named = legacy_producers.select(
        F.col("id").alias("__producer_id"), "producer_name", clean_text("producer_name").alias("__pname")
    )
    targets = target_producers.select(
        F.col("id").alias("target_producer_id"), clean_text("name").alias("__tname")
    ).where(F.col("__tname").isNotNull())
    producer_match = named.join(targets, F.col("__pname") == F.col("__tname"), "left").drop("__pname", "__tname")
    with_producer = skew_join(rec, producer_match, "producer", "__producer_id", "left", salt_by=["id"])
    catalogue = sample_product.select(
        F.col("item_no").alias("target_item_no"), clean_text("item_no").alias("__titem")
    ).where(F.col("__titem").isNotNull())
    with_product = skew_join(
        with_producer.withColumn("__item", clean_text("product")), catalogue, "__item", "__titem", "left",
        hot_from=product_entry.select(clean_text("product").alias("__item")), salt_by=["id", "target_producer_id"],
    )
    return with_product.select(
        "id", "product", "producer", "batch_code", "producer_name",
        F.col("target_producer_id").cast("long"), "target_item_no",
    )


# Reference SQL (DuckDB) for the ready-made runs of these jobs over a data folder.
_T = sql_trim

_HEADERS_CTE = f"""
     tp AS (SELECT id, {_T('name')} AS k FROM {sql_lookup('target', 'producer')}),
     pmap AS (SELECT lp.id AS old_id, tp.id AS new_id FROM legacy_producer lp JOIN tp ON {_T('lp.producer_name')} = tp.k),
     rec AS (SELECT e.*, CAST(e.id AS VARCHAR) || '__' || e.product AS bill_code
             FROM product_entry e WHERE e.product IS NOT NULL),
     fresh AS (SELECT * FROM rec WHERE bill_code NOT IN (SELECT bill_code FROM batch_entry)),
     headers AS (SELECT fresh.bill_code, CAST(fresh.cost_price * fresh.quantity AS DECIMAL(38,2)) AS bill_total,
                        pmap.new_id AS producer_id
                 FROM fresh LEFT JOIN pmap ON fresh.producer = pmap.old_id
                 WHERE fresh.producer IS NULL OR pmap.new_id IS NOT NULL)"""

NEW_RECEIPT_HEADERS_SQL = f"""
WITH {_HEADERS_CTE}
SELECT bill_code, bill_total, producer_id, {SQL_AUDIT} FROM headers
"""

_HEADER_IDS_CTE = f"""{_HEADERS_CTE},
     numbered AS (SELECT bill_code, producer_id,
                         (SELECT coalesce(max(id), 0) FROM batch_entry)
                         + row_number() OVER (ORDER BY bill_code, producer_id NULLS FIRST) AS id
                  FROM headers)"""

NEW_HEADER_LINKS_SQL = f"""
WITH {_HEADER_IDS_CTE}
SELECT rec.id AS receipt_id, rec.bill_code, numbered.id AS batch_entry_id
FROM rec JOIN numbered ON rec.bill_code = numbered.bill_code
"""

NEW_RECEIPT_LINES_SQL = f"""
WITH {_HEADER_IDS_CTE},
     all_headers AS (SELECT id, bill_code FROM batch_entry UNION ALL SELECT id, bill_code FROM numbered)
SELECT h.id AS batch_entry_id, {_T('rec.product')} AS product_id, rec.quantity, rec.cost_price, rec.selling_price,
       CAST(NULL AS DECIMAL(19,2)) AS sale_price, rec.location_code, {SQL_AUDIT}
FROM rec JOIN all_headers h ON rec.bill_code = h.bill_code
WHERE h.id NOT IN (SELECT batch_entry_id FROM batch_detail_entry)
"""

OPENING_INVENTORY_SQL = f"""
WITH per_product AS (
  SELECT product_id, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
         arg_min(location_code, id) FILTER (WHERE location_code IS NOT NULL) AS area
  FROM batch_detail_entry WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT product_id, quantity, CAST(0 AS DECIMAL(19,2)) AS selling_price, area, '' AS comment, {SQL_AUDIT}
FROM per_product WHERE product_id NOT IN (SELECT product_id FROM warehouse_inventory)
"""

ENRICHED_RECEIPTS_SQL = f"""
WITH tp AS (SELECT id, {_T('name')} AS k FROM {sql_lookup('target', 'producer')} WHERE {_T('name')} IS NOT NULL),
     pm AS (SELECT lp.id AS pid, lp.producer_name, tp.id AS target_producer_id
            FROM legacy_producer lp LEFT JOIN tp ON {_T('lp.producer_name')} = tp.k),
     cat AS (SELECT item_no AS target_item_no, {_T('item_no')} AS k FROM sample_product WHERE {_T('item_no')} IS NOT NULL)
SELECT e.id, e.product, e.producer, CAST(e.id AS VARCHAR) || '__' || e.product AS batch_code,
       pm.producer_name, pm.target_producer_id, cat.target_item_no
FROM product_entry e LEFT JOIN pm ON e.producer = pm.pid LEFT JOIN cat ON {_T('e.product')} = cat.k
"""
