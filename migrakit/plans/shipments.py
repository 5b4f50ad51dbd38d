"""Shipments: headers with recoded status, and lines linked to header and inventory rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from migrakit.functions.text import clean_text
from migrakit.functions.values import MONEY, lineage_key, status_id
from migrakit.operators.columns import constant_defaults
from migrakit.operators.joins import skew_join
from migrakit.operators.keys import missing_in_ranges
from migrakit.plans.common import SQL_AUDIT, JobResult, decide, mark_headers_with_lines, rejected, sql_trim

# Columns only the target shipment table has, and their constant values.
SHIPMENT_DEFAULTS = {
    "is_in_progress": (False, "boolean"),
    "remarks": ("", "string"),
    "store_id": (1, "bigint"),
}


def shipment_defaults(shipping: DataFrame) -> DataFrame:
    """Target-only shipment columns for every shipment; the delivery estimate is the ship date."""
    return constant_defaults(shipping, SHIPMENT_DEFAULTS).withColumn(
        "estimated_delivery_date", F.col("shipped_date")
    )


def migrate_shipment_headers(shipping: DataFrame, target_shipping: DataFrame, run_ts: datetime) -> JobResult:
    """Headers for shipments whose batch_code (``<id>__<item_no>``) the target lacks.

    The status word is recoded (accepted 1, pending 2, rejected 3; digit-only text as its
    number). A shipment without item or with any other status is rejected.
    """
    job = "migrate_shipment_headers"
    null_item = rejected(shipping.where(F.col("item_no").isNull()), job, F.col("id"), "null_item")
    present = target_shipping.select(F.col("batch_code").alias("__code"))
    with_item = shipping.where(F.col("item_no").isNotNull())
    new = with_item.join(present, lineage_key("id", "item_no") == F.col("__code"), "left_anti")
    ranges = missing_in_ranges(
        with_item.select("id", "item_no", "shipped_date", "shipping_status"), lineage_key("id", "item_no"), target_shipping, "batch_code"
    )
    new, ranges = (shipment_defaults(s.withColumn("shipping_status_id", status_id("shipping_status"))) for s in (new, ranges))
    row = {"batch_code": lineage_key("id", "item_no")} | {
        name: F.col(name)
        for name in ("shipped_date", "estimated_delivery_date", "is_in_progress", "remarks", "shipping_status_id", "store_id")
    }
    bad_status = F.when(F.col("shipping_status_id").isNull(), "bad_status")
    return decide(job, "shipping", new, row, bad_status, null_item, run_ts, ranges)


def migrate_shipment_lines(
    shipping: DataFrame,
    target_shipping: DataFrame,
    shipping_details: DataFrame,
    warehouse_inventory: DataFrame,
    run_ts: datetime,
) -> JobResult:
    """One line per shipment, header and inventory row of the shipped (trimmed) product.

    ``target_shipping`` must already hold the new headers with ids. Headers that already have
    lines are skipped. A shipment without item, header or inventory row is rejected; two
    inventory rows give two lines. A missing price becomes 0.00.
    """
    job = "migrate_shipment_lines"
    null_item = rejected(shipping.where(F.col("item_no").isNull()), job, F.col("id"), "null_item")
    # The narrow header table learns which headers have lines, so the shipments are shuffled once.
    headers = target_shipping.select(F.col("id").alias("shipping_id"), F.col("batch_code").alias("__code"))
    headers = mark_headers_with_lines(headers, "shipping_id", shipping_details)
    linked = shipping.where(F.col("item_no").isNotNull()).join(headers, lineage_key("id", "item_no") == F.col("__code"), "left")
    stock = warehouse_inventory.select(
        F.col("id").alias("shipping_product_id"), F.col("product_id").alias("__stock_product")
    )
    # A shipment without header is refused once, however many inventory rows its product has.
    item = F.when(F.col("shipping_id").isNotNull(), clean_text("item_no"))
    lines = skew_join(
        linked.where(F.col("__has_lines").isNull()).select("id", "shipping_id", "quantity", "selling_price", item.alias("__item")),
        stock,
        "__item",
        "__stock_product",
        "left",
        hot_from=shipping.select(clean_text("item_no").alias("__item")),
        salt_by=["id", "shipping_id"],
    )
    row = {
        "shipping_id": F.col("shipping_id").cast("long"),
        "shipping_product_id": F.col("shipping_product_id").cast("long"),
        "shipping_quantity": F.col("quantity"),
        "selling_price": F.coalesce(F.col("selling_price"), F.lit(0).cast(MONEY)),
    }
    refused = F.when(F.col("shipping_id").isNull(), "no_header").when(F.col("shipping_product_id").isNull(), "no_inventory")
    return decide(job, "shipping_details", lines, row, refused, null_item, run_ts)


# Reference SQL (DuckDB) for the ready-made runs of these jobs over a data folder.
_HEADERS_CTE = """
     s AS (SELECT *, CAST(id AS VARCHAR) || '__' || item_no AS batch_code,
                  CASE WHEN shipping_status = 'accepted' THEN 1 WHEN shipping_status = 'pending' THEN 2
                       WHEN shipping_status = 'rejected' THEN 3
                       WHEN regexp_full_match(shipping_status, '[0-9]+') THEN TRY_CAST(shipping_status AS INTEGER)
                  END AS status
           FROM legacy_shipping WHERE item_no IS NOT NULL),
     headers AS (SELECT * FROM s
                 WHERE batch_code NOT IN (SELECT batch_code FROM target_shipping) AND status IS NOT NULL)"""

NEW_SHIPMENT_HEADERS_SQL = f"""
WITH {_HEADERS_CTE}
SELECT batch_code, shipped_date, shipped_date AS estimated_delivery_date, false AS is_in_progress, '' AS remarks,
       status AS shipping_status_id, CAST(1 AS BIGINT) AS store_id, {SQL_AUDIT}
FROM headers
"""

NEW_SHIPMENT_LINES_SQL = f"""
WITH {_HEADERS_CTE},
     numbered AS (SELECT batch_code, (SELECT coalesce(max(id), 0) FROM target_shipping)
                         + row_number() OVER (ORDER BY batch_code, status NULLS FIRST) AS id FROM headers),
     all_headers AS (SELECT id, batch_code FROM target_shipping UNION ALL SELECT id, batch_code FROM numbered)
SELECT h.id AS shipping_id, w.id AS shipping_product_id, s.quantity AS shipping_quantity,
       coalesce(s.selling_price, CAST(0 AS DECIMAL(19,2))) AS selling_price, {SQL_AUDIT}
FROM s JOIN all_headers h ON s.batch_code = h.batch_code
       JOIN warehouse_inventory w ON w.product_id = {sql_trim('s.item_no')}
"""
