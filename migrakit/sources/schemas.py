"""Declared layouts of the legacy and target tables (Spark DDL)."""

from __future__ import annotations

from pyspark.sql.types import StructType

AUDIT = "version bigint, date_created timestamp_ntz, last_updated timestamp_ntz"

# Legacy database, as landed. product has no surrogate key; client has no key at all.
LEGACY = {
    "product_unit": "id bigint, unit_name string",
    "product_category": "id bigint, category_name string",
    "product": "item_no string, name string, description string, image_url string, unit bigint, category bigint",
    "producer": "id bigint, producer_name string, address string, contact_no string, producer_desc string",
    "client": "client_name string, address string, client_desc string",
    "product_entry": (
        "id bigint, product string, producer bigint, cost_price decimal(19,2), "
        "selling_price decimal(19,2), quantity bigint, location_code string"
    ),
    "shipping": (
        "id bigint, item_no string, shipping_status string, shipped_date date, "
        "selling_price decimal(19,2), quantity bigint"
    ),
}

# Target database. Products are keyed by item_no; every other table has a generated id.
TARGET = {
    "product_unit": f"id bigint, unit_code string, unit_name string, {AUDIT}",
    "product_category": f"id bigint, category_code string, name string, {AUDIT}",
    "sample_product": (
        "item_no string, name string, description string, image_url string, "
        f"category_id bigint, unit_id bigint, {AUDIT}"
    ),
    "producer": (
        "id bigint, code string, name string, address string, contact_info string, "
        f"description string, {AUDIT}"
    ),
    "client": (
        "id bigint, name string, description string, billing_address string, "
        "shipping_address string, country string, billing_address_same_as_shipping_address boolean, "
        f"is_producer boolean, {AUDIT}"
    ),
    "batch_entry": f"id bigint, bill_code string, bill_total decimal(38,2), producer_id bigint, {AUDIT}",
    "batch_detail_entry": (
        "id bigint, batch_entry_id bigint, product_id string, quantity bigint, "
        "cost_price decimal(19,2), selling_price decimal(19,2), sale_price decimal(19,2), "
        f"location_code string, {AUDIT}"
    ),
    "warehouse_inventory": (
        "id bigint, product_id string, quantity bigint, selling_price decimal(19,2), "
        f"area string, comment string, {AUDIT}"
    ),
    "shipping": (
        "id bigint, batch_code string, shipped_date date, estimated_delivery_date date, "
        "is_in_progress boolean, remarks string, shipping_status_id int, store_id bigint, "
        f"{AUDIT}"
    ),
    "shipping_details": (
        "shipping_id bigint, shipping_product_id bigint, shipping_quantity bigint, "
        f"selling_price decimal(19,2), {AUDIT}"
    ),
    "rejects": "job string, source_key string, reason string, run_ts timestamp_ntz",
    "quarantine": (
        "line_no bigint, Code string, Area string, Particular string, Qty string, Rate string, "
        "reason string, run_ts timestamp_ntz"
    ),
    "removed_rows": "target_table string, removed_key string, kept_key string, row string",
}

# Stock sheet columns as read from CSV, all text.
STOCK_SHEET_COLUMNS = ("Code", "Area", "Particular", "Qty", "Rate")

# Order in which new rows of a table receive their generated ids.
ID_ORDER = {
    "product_unit": ("unit_name", "unit_code"),
    "product_category": ("name", "category_code"),
    "producer": ("name", "code", "address", "contact_info", "description"),
    "client": ("name", "billing_address", "description"),
    "batch_entry": ("bill_code", "producer_id"),
    "batch_detail_entry": ("batch_entry_id", "product_id", "quantity", "location_code"),
    "warehouse_inventory": ("product_id", "area", "quantity", "selling_price"),
    "shipping": ("batch_code", "shipping_status_id"),
}


def struct(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)
