"""Ready-to-run jobs over a folder of landed tables.

Each function takes a Spark session and a folder holding one Parquet dataset per table (see
``migrakit.sources.tables``) and returns a DataFrame. Jobs that append write into a fresh
store under the session's shared checkpoint folder; the landed tables are never modified.
``run_ts`` defaults to a fixed stamp so that repeated runs give identical rows; pass the
real clock (``migrakit.operators.columns.run_timestamp()``) for a production run.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from migrakit.functions.text import clean_text, slug_code, sql_literal
from migrakit.functions.values import format_timestamp as render_time
from migrakit.functions.values import line_total as total_of
from migrakit.functions.values import lineage_key as lineage_of
from migrakit.functions.values import recode_status
from migrakit.operators import aggregates, columns, keys
from migrakit.plans import (
    corrections,
    costing,
    extract,
    master,
    names,
    receipts,
    references,
    reports,
    runner,
    shipments,
    stock,
)
from migrakit.plans.common import REFERENCE_RUN_TS, SQL_AUDIT, sql_trim
from migrakit.session import scratch_dir
from migrakit.sources import files, scripts, snapshot
from migrakit.sources.schemas import LEGACY
from migrakit.sources.store import TargetStore
from migrakit.sources.tables import (
    LANDED_TARGET,
    legacy_database,
    read_landed,
    stock_sheet,
    table_scan,
    target_database,
    with_landed_names,
)

DEFAULT_RUN_TS = REFERENCE_RUN_TS


def _dbs(spark: SparkSession, data_dir: str) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    return legacy_database(spark, data_dir), target_database(spark, data_dir)


def fresh_store(spark: SparkSession, data_dir: str, purpose: str) -> TargetStore:
    """A writable target over the landed target tables, in a new folder of its own."""
    return TargetStore(spark, scratch_dir(spark, purpose), target_database(spark, data_dir))


# ----------------------------------------------------------------------------- master data


def migrate_units(spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Target unit rows for legacy units whose trimmed name the target lacks."""
    legacy, target = _dbs(spark, data_dir)
    return master.migrate_units(legacy["product_unit"], target["product_unit"], run_ts).rows


def migrate_categories(spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Target category rows, with slug codes, for legacy categories the target lacks."""
    legacy, target = _dbs(spark, data_dir)
    return master.migrate_categories(legacy["product_category"], target["product_category"], run_ts).rows


def migrate_products(spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Target products for legacy products missing from the catalogue, ids remapped by name."""
    legacy, target = _dbs(spark, data_dir)
    return master.migrate_products(
        legacy["product"],
        legacy["product_unit"],
        legacy["product_category"],
        target["sample_product"],
        target["product_unit"],
        target["product_category"],
        run_ts,
    ).rows


def migrate_producers(spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Target producers, with slug codes, for legacy producers the target lacks."""
    legacy, target = _dbs(spark, data_dir)
    return master.migrate_producers(legacy["producer"], target["producer"], run_ts).rows


def migrate_clients(spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Target clients for legacy clients the target lacks, with the same-address flag set."""
    legacy, target = _dbs(spark, data_dir)
    return master.migrate_clients(legacy["client"], target["client"], run_ts).rows


def migrate_clients_producer_flag(spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The client migration for a target whose client table has an is_producer flag."""
    legacy, target = _dbs(spark, data_dir)
    return master.migrate_clients(legacy["client"], target["client"], run_ts, producer_flag=True).rows


# -------------------------------------------------------------------------------- receipts


def migrate_receipt_headers(spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Bill headers for receipts not yet migrated, with decimal totals and remapped producers."""
    legacy, target = _dbs(spark, data_dir)
    return receipts.migrate_receipt_headers(
        legacy["product_entry"], legacy["producer"], target["producer"], target["batch_entry"], run_ts
    ).rows


def attach_parent_keys(spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Ids for the new bill headers on a file target, attached to their receipts."""
    legacy, target = _dbs(spark, data_dir)
    headers = receipts.migrate_receipt_headers(
        legacy["product_entry"], legacy["producer"], target["producer"], target["batch_entry"], run_ts
    ).rows
    _, links = receipts.attach_parent_keys(legacy["product_entry"], headers, target["batch_entry"])
    return links


def migrate_receipt_lines(spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Detail lines for receipts whose header (appended first, with new ids) has no line yet."""
    legacy = legacy_database(spark, data_dir)
    store = fresh_store(spark, data_dir, "receipt-lines")
    store.append(
        "batch_entry",
        receipts.migrate_receipt_headers(
            legacy["product_entry"], legacy["producer"], store.read("producer"), store.read("batch_entry"), run_ts
        ).rows,
    )
    return receipts.migrate_receipt_lines(
        legacy["product_entry"], store.read("batch_entry"), store.read("batch_detail_entry"), run_ts
    ).rows


def rollup_inventory(spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Opening stock for products that have receipt lines but no inventory row."""
    target = target_database(spark, data_dir)
    return receipts.rollup_inventory(target["batch_detail_entry"], target["warehouse_inventory"], run_ts).rows


def enrich_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts with lineage code, legacy producer name, target producer and target product."""
    legacy, target = _dbs(spark, data_dir)
    return receipts.enrich_receipts(
        legacy["product_entry"], legacy["producer"], target["producer"], target["sample_product"]
    )


def load_receipts(spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Headers, lines and opening inventory appended in turn; rows inserted and rejected per step."""
    return runner.load_receipts(legacy_database(spark, data_dir), fresh_store(spark, data_dir, "receipts"), run_ts)


# ------------------------------------------------------------------------------- shipments


def migrate_shipment_headers(spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Shipment headers for legacy shipments not yet migrated, status recoded to an id."""
    legacy, target = _dbs(spark, data_dir)
    return shipments.migrate_shipment_headers(legacy["shipping"], target["shipping"], run_ts).rows


def migrate_shipment_lines(spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Shipment lines linked to the header (appended first, with new ids) and inventory rows."""
    legacy = legacy_database(spark, data_dir)
    store = fresh_store(spark, data_dir, "shipment-lines")
    store.append("shipping", shipments.migrate_shipment_headers(legacy["shipping"], store.read("shipping"), run_ts).rows)
    return shipments.migrate_shipment_lines(
        legacy["shipping"],
        store.read("shipping"),
        store.read("shipping_details"),
        store.read("warehouse_inventory"),
        run_ts,
    ).rows


def load_shipments(spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Shipment headers then lines appended in turn; rows inserted and rejected per step."""
    return runner.load_shipments(legacy_database(spark, data_dir), fresh_store(spark, data_dir, "shipments"), run_ts)


# ----------------------------------------------------------------------------- stock sheet


def cost_shipments_fifo(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each shipment cost, by the receipts it used up, oldest first."""
    legacy = legacy_database(spark, data_dir)
    return costing.cost_shipments_fifo(legacy["product_entry"], legacy["shipping"])


def consolidate_stock_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per sheet code: total quantity and first present area, particular and rate."""
    return stock.consolidate_stock_sheet(stock_sheet(spark, data_dir))


def import_stock_products(spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Products under the placeholder unit and category for sheet codes the catalogue lacks."""
    target = target_database(spark, data_dir)
    return stock.import_stock_products(
        stock.consolidate_stock_sheet(stock_sheet(spark, data_dir)),
        target["sample_product"],
        target["product_unit"],
        target["product_category"],
        run_ts,
    ).rows


def import_stock_inventory(spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """One inventory intake row per consolidated sheet code, known or new."""
    return stock.import_stock_inventory(stock.consolidate_stock_sheet(stock_sheet(spark, data_dir)), run_ts).rows


def import_stock_sheet(spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Whole sheet import: products then inventory appended; rows inserted per step."""
    store = fresh_store(spark, data_dir, "stock-import")
    return runner.import_stock_sheet(stock_sheet(spark, data_dir), store, run_ts)


def validate_stock_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sheet line: ok, or the first reason it is bad (null_code, bad_qty, bad_rate)."""
    sheet = stock_sheet(spark, data_dir)
    stock.quarantine_lines(sheet).write.mode("errorifexists").parquet(scratch_dir(spark, "quarantine"))
    return stock.validate_stock_sheet(sheet)


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheet lines whose code occurs more than once, first included; also exported as CSV."""
    dups = aggregates.duplicate_rows(stock_sheet(spark, data_dir), "Code", salt_by=["row_no"])
    files.export_csv(dups, scratch_dir(spark, "duplicate-lines"))
    return dups


def unique_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line count against distinct-code count of the sheet."""
    return aggregates.unique_key_check(stock_sheet(spark, data_dir), "Code")


# ------------------------------------------------------------------------ whole migration


def migrate_all(spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Snapshot, then every job in order with receipts and shipments on and the landed sheet."""
    work = scratch_dir(spark, "migration")
    store = TargetStore(spark, f"{work}/target", target_database(spark, data_dir))
    return runner.migrate_all(
        legacy_database(spark, data_dir),
        store,
        run_ts,
        receipts_and_shipments=True,
        sheet=stock_sheet(spark, data_dir),
        export_root=f"{work}/export",
    )


def migration_rejects(spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Every source row a job would refuse against the landed target, with job and reason."""
    legacy, target = _dbs(spark, data_dir)
    return runner.migration_rejects(legacy, target, run_ts)


def rerun_inserts_nothing(spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Rows a second full run appends, per job, right after a first one: all zero."""
    return runner.rerun_inserts_nothing(legacy_database(spark, data_dir), fresh_store(spark, data_dir, "rerun"), run_ts)


def resume_after_stop(
    spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_RUN_TS, stop_after: int = 6
) -> DataFrame:
    """Rows per target table after a run stopped after ``stop_after`` appends and started again."""
    return runner.resume_after_stop(
        legacy_database(spark, data_dir), fresh_store(spark, data_dir, "resume"), run_ts, stop_after
    )


def merge_target_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed from a copy of the landed target by merging its duplicates, and what replaced them."""
    return with_landed_names(corrections.merge_target_duplicates(fresh_store(spark, data_dir, "merge")))


def snapshot_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every legacy table exported as quoted CSV; data lines written per table."""
    return snapshot.snapshot_export(spark, legacy_database(spark, data_dir), scratch_dir(spark, "export"))


def list_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tables of the legacy database."""
    return snapshot.list_tables(spark, data_dir)


# ------------------------------------------------------------------------ sources and sinks


def table_scan_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goods receipts read under their declared schema."""
    return table_scan(spark, f"{data_dir.rstrip('/')}/product_entry.parquet", LEGACY["product_entry"], "product_entry")


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy clients exported as quoted CSV, and the exported lines read back."""
    clients = legacy_database(spark, data_dir)["client"]
    out = scratch_dir(spark, "client-export")
    files.export_csv(clients, out)
    return files.export_lines(spark, out, clients.columns)


def append_load(spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The catalogue after appending the sheet's new products to it."""
    store = fresh_store(spark, data_dir, "append")
    changes = stock.import_stock_products(
        stock.consolidate_stock_sheet(stock_sheet(spark, data_dir)),
        store.read("sample_product"),
        store.read("product_unit"),
        store.read("product_category"),
        run_ts,
    ).rows
    store.append("sample_product", changes)
    return store.read("sample_product")


def insert_script_export(spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The new units rendered as INSERT statements and saved as a text file."""
    legacy, target = _dbs(spark, data_dir)
    units = master.migrate_units(legacy["product_unit"], target["product_unit"], run_ts).rows
    statements = scripts.insert_statements(
        units, "product_unit", ["version", "date_created", "last_updated", "unit_code", "unit_name"]
    )
    files.write_text(statements, "statement", scratch_dir(spark, "unit-script"))
    return statements


# ------------------------------------------------------------------------ column operators


def map_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy clients in the target client layout (name, billing_address, description)."""
    clients = legacy_database(spark, data_dir)["client"]
    return columns.map_columns(
        clients, {"name": "client_name", "billing_address": "address", "description": "client_desc"}
    )


def constant_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """The target-only shipment columns filled for every legacy shipment."""
    shipping = legacy_database(spark, data_dir)["shipping"]
    return shipments.shipment_defaults(shipping).select(
        "id", "is_in_progress", "remarks", "store_id", "estimated_delivery_date"
    )


def audit_columns(spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Legacy producer ids stamped with version 0 and the run time."""
    producers = legacy_database(spark, data_dir)["producer"]
    return columns.audit_columns(producers.select("id"), run_ts)


def null_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy products with '' for a missing description and the placeholder unit for a missing unit."""
    legacy, target = _dbs(spark, data_dir)
    sentinel = keys.sentinel_id(target["product_unit"], "unit_code", "id", "product_unit")
    products = legacy["product"].select("item_no", "description", "unit", "image_url")
    return columns.null_defaults(products, {"description": "", "unit": sentinel})


def recode_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipment status words as numeric codes; other values unchanged."""
    shipping = legacy_database(spark, data_dir)["shipping"]
    return shipping.select("id", recode_status("shipping_status").alias("status"))


def sentinel_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the target's placeholder unit and category; fails unless each exists once."""
    target = target_database(spark, data_dir)
    unit = keys.sentinel_id(target["product_unit"], "unit_code", "id", "product_unit")
    category = keys.sentinel_id(target["product_category"], "category_code", "id", "product_category")
    return spark.createDataFrame([("product_unit", unit), ("product_category", category)], "kind string, id bigint")


def lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each shipment with the inventory rows of its product (exact match, left outer)."""
    legacy, target = _dbs(spark, data_dir)
    stock_rows = target["warehouse_inventory"].select(
        F.col("id").alias("inventory_id"), F.col("product_id").alias("__product"), F.col("quantity").alias("inventory_quantity")
    )
    joined = keys.lookup_join(
        legacy["shipping"].select("id", "item_no"), stock_rows, "item_no", "__product", skewed=True, salt_by=["id"]
    )
    return joined.select("id", "item_no", "inventory_id", "inventory_quantity")


def remap_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy unit ids of products translated to target unit ids, placeholder as fallback."""
    legacy, target = _dbs(spark, data_dir)
    sentinel = keys.sentinel_id(target["product_unit"], "unit_code", "id", "product_unit")
    mapping = keys.key_map(legacy["product_unit"], "id", "unit_name", target["product_unit"], "id", "unit_name")
    products = legacy["product"].select("item_no", F.col("unit").alias("legacy_unit"))
    return keys.remap_foreign_key(products, "legacy_unit", mapping, "unit_id", fallback=sentinel)


def semi_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts whose trimmed product is in the target catalogue."""
    legacy, target = _dbs(spark, data_dir)
    rec = legacy["product_entry"].select("id", "product", clean_text("product").alias("__item"))
    catalogue = target["sample_product"].select(clean_text("item_no").alias("item"))
    return keys.semi_filter(rec, "__item", catalogue, "item", skewed=True, salt_by=["id"]).select("id", "product")


def missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy clients whose exact name the target lacks (no trimming)."""
    legacy, target = _dbs(spark, data_dir)
    return keys.missing_rows(legacy["client"], "client_name", target["client"], "name")


def missing_rows_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy products whose trimmed item number the catalogue lacks."""
    legacy, target = _dbs(spark, data_dir)
    return keys.missing_rows_trimmed(
        legacy["product"].select("item_no", "name"), "item_no", target["sample_product"], "item_no"
    )


def group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipt quantities summed per product as stored."""
    return aggregates.group_sum(legacy_database(spark, data_dir)["product_entry"], "product", "quantity", "quantity")


def group_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, the first known location of its receipt lines in line id order."""
    lines = target_database(spark, data_dir)["batch_detail_entry"]
    return aggregates.group_first(lines, "product_id", "location_code", "id")


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct product values named by goods receipts."""
    return keys.distinct_keys(legacy_database(spark, data_dir)["product_entry"], "product")


def key_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trimmed legacy item numbers absent among trimmed catalogue item numbers."""
    legacy, target = _dbs(spark, data_dir)
    a = legacy["product"].select(clean_text("item_no").alias("item_no"))
    b = target["sample_product"].select(clean_text("item_no").alias("item_no"))
    return keys.key_difference(a, "item_no", b, "item_no")


def clean_text_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client names with leading and trailing white space stripped."""
    clients = legacy_database(spark, data_dir)["client"]
    return clients.select("client_name", clean_text("client_name").alias("trimmed"))


def slug_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slug codes of the legacy category names."""
    cats = legacy_database(spark, data_dir)["product_category"]
    return cats.select("id", slug_code("category_name").alias("code"))


def lineage_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lineage code of every goods receipt."""
    rec = legacy_database(spark, data_dir)["product_entry"]
    return rec.select("id", lineage_of("id", "product").alias("bill_code"))


def line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipt totals, cost price times quantity, in exact decimals."""
    rec = legacy_database(spark, data_dir)["product_entry"]
    return rec.select("id", total_of("cost_price", "quantity").alias("bill_total"))


def sql_literals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product descriptions rendered as SQL string literals."""
    products = legacy_database(spark, data_dir)["product"]
    return products.select("item_no", sql_literal("description").alias("literal"))


def format_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header creation times rendered to whole seconds."""
    headers = target_database(spark, data_dir)["batch_entry"]
    return headers.select("id", render_time("date_created").alias("created_text"))


# --------------------------------------------------------------------------------- reports


def orphan_receipt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipt lines whose header does not exist."""
    target = target_database(spark, data_dir)
    return reports.orphan_receipt_lines(target["batch_detail_entry"], target["batch_entry"])


def repeated_receipt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headers that earlier runs gave more than one detail line."""
    return reports.repeated_receipt_lines(target_database(spark, data_dir)["batch_detail_entry"])


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy references that point to nothing."""
    return reports.dangling_references(legacy_database(spark, data_dir))


def padded_keys_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural keys that change when trimmed."""
    return reports.padded_keys_report(legacy_database(spark, data_dir))


def case_variant_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit and client names that differ only in letter case."""
    legacy = legacy_database(spark, data_dir)
    return reports.case_variant_keys(legacy["product_unit"], legacy["client"])


def shipment_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipments whose product has several inventory rows."""
    legacy, target = _dbs(spark, data_dir)
    return reports.shipment_fanout(legacy["shipping"], target["warehouse_inventory"])


def migration_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entity: distinct legacy keys, already migrated, still missing."""
    legacy, target = _dbs(spark, data_dir)
    return reports.migration_progress(legacy, target)


def approx_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entity: sketch estimates of distinct legacy keys and of those still missing."""
    legacy, target = _dbs(spark, data_dir)
    return reports.approx_missing_counts(legacy, target)


def inventory_without_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory rows whose product is not in the catalogue."""
    target = target_database(spark, data_dir)
    return reports.inventory_without_product(target["warehouse_inventory"], target["sample_product"])


def id_lineage_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrated receipts and shipments mapped from legacy id to target id."""
    legacy, target = _dbs(spark, data_dir)
    return reports.id_lineage_map(legacy["product_entry"], target["batch_entry"], legacy["shipping"], target["shipping"])


def reject_summary(spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Rows every job would refuse against the landed target, counted per job and reason."""
    return reports.reject_summary(migration_rejects(spark, data_dir, run_ts))


def inventory_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: quantity received in receipt lines against quantity held in inventory."""
    target = target_database(spark, data_dir)
    return reports.inventory_reconciliation(target["batch_detail_entry"], target["warehouse_inventory"])


def unmigrated_receipt_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per legacy producer: receipts still missing from the target and their total bill value."""
    legacy, target = _dbs(spark, data_dir)
    return reports.unmigrated_receipt_value(legacy["product_entry"], legacy["producer"], target["batch_entry"])


def stock_recount_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose received and stocked quantities differ; also exported as a CSV sheet."""
    target = target_database(spark, data_dir)
    sheet = reports.stock_recount_sheet(
        target["batch_detail_entry"], target["warehouse_inventory"], target["sample_product"]
    )
    files.export_csv(sheet, scratch_dir(spark, "recount-sheet"))
    return sheet


def slug_code_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category and producer codes that several rows would hold after migrating."""
    legacy, target = _dbs(spark, data_dir)
    return reports.slug_code_collisions(legacy, target)


def stock_on_hand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: inventory quantity, quantity shipped by legacy shipments, and the remainder."""
    legacy, target = _dbs(spark, data_dir)
    return reports.stock_on_hand(target["warehouse_inventory"], legacy["shipping"])


def similar_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producers and clients whose names differ by a typing error or two."""
    return names.similar_names(names.party_names(*_dbs(spark, data_dir)))


def find_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns of all landed tables refer to which keys, and how many of these references are broken."""
    datasets = ["legacy_producer", "legacy_product", "legacy_client", "product_entry", "legacy_shipping", "stock_sheet",
                *sorted(set(LANDED_TARGET.values()) - {"lookup_rows"})]
    tables = {name: read_landed(spark, data_dir, name) for name in datasets}
    for db in ("legacy", "target"):
        for kind in ("product_unit", "product_category", "producer", "client"):
            rows = read_landed(spark, data_dir, "lookup_rows").where((F.col("db") == db) & (F.col("kind") == kind))
            tables[f"{db}/{kind}"] = rows.select("id", "code", "name")
    return references.find_references(tables)


def consistent_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """All that the goods of the producer with most receipts need, written as a legacy database of its own."""
    legacy = legacy_database(spark, data_dir)
    producer = extract.busiest_producer(legacy["product_entry"], legacy["producer"])
    return extract.consistent_extract(legacy, producer, scratch_dir(spark, "extract"))


def landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed table as stored."""
    return read_landed(spark, data_dir, name)


# ------------------------------------------------------------------ reference SQL (DuckDB)
# What the runs above return, stated over the landed tables registered under their names.

_T = sql_trim


def _lit(c: str) -> str:
    return f"""'"' || replace(replace({c}, '\\', '\\\\'), '"', '""') || '"'"""


TABLE_SCAN_SQL = "SELECT id, product, producer, cost_price, selling_price, quantity, location_code FROM product_entry"

LIST_TABLES_SQL = """
SELECT * FROM (VALUES ('product_unit'), ('product_category'), ('product'), ('producer'), ('client'),
                      ('product_entry'), ('shipping')) AS t(table_name)
"""

SNAPSHOT_ROWS_SQL = """
SELECT 'product_unit' AS "table", count(*) AS rows FROM lookup_rows WHERE db = 'legacy' AND kind = 'product_unit'
UNION ALL SELECT 'product_category', count(*) FROM lookup_rows WHERE db = 'legacy' AND kind = 'product_category'
UNION ALL SELECT 'product', count(*) FROM legacy_product
UNION ALL SELECT 'producer', count(*) FROM legacy_producer
UNION ALL SELECT 'client', count(*) FROM legacy_client
UNION ALL SELECT 'product_entry', count(*) FROM product_entry
UNION ALL SELECT 'shipping', count(*) FROM legacy_shipping
"""


def _q(c: str) -> str:
    return f"""'"' || replace(coalesce({c}, ''), '"', '""') || '"'"""


CLIENT_EXPORT_LINES_SQL = f"""
SELECT '"client_name","address","client_desc"' AS line, true AS is_header
UNION ALL
SELECT {_q('client_name')} || ',' || {_q('address')} || ',' || {_q('client_desc')}, false FROM legacy_client
"""

CATALOGUE_AFTER_APPEND_SQL = f"""
SELECT item_no, name, description, image_url, category_id, unit_id, version, date_created, last_updated
FROM sample_product
UNION ALL
SELECT * FROM ({stock.NEW_SHEET_PRODUCTS_SQL})
"""

UNIT_INSERTS_SQL = f"""
SELECT 'insert into product_unit(version,date_created,last_updated,unit_code,unit_name) values (0,'
       || '"{REFERENCE_RUN_TS:%Y-%m-%d %H:%M:%S}","{REFERENCE_RUN_TS:%Y-%m-%d %H:%M:%S}",'
       || {_lit('unit_code')} || ',' || {_lit('unit_name')} || ');' AS statement
FROM ({master.NEW_UNITS_SQL})
"""

MAPPED_CLIENTS_SQL = "SELECT client_name AS name, address AS billing_address, client_desc AS description FROM legacy_client"

SHIPMENT_DEFAULTS_SQL = """
SELECT id, false AS is_in_progress, '' AS remarks, CAST(1 AS BIGINT) AS store_id, shipped_date AS estimated_delivery_date
FROM legacy_shipping
"""

AUDITED_PRODUCERS_SQL = f"SELECT id, {SQL_AUDIT} FROM legacy_producer"

PRODUCT_DEFAULTS_SQL = """
SELECT item_no, coalesce(description, '') AS description,
       coalesce(unit, (SELECT id FROM lookup_rows WHERE db = 'target' AND kind = 'product_unit' AND code = 'none')) AS unit,
       image_url
FROM legacy_product
"""

RECODED_STATUS_SQL = """
SELECT id, CASE WHEN shipping_status = 'accepted' THEN '1' WHEN shipping_status = 'pending' THEN '2'
                WHEN shipping_status = 'rejected' THEN '3' ELSE shipping_status END AS status
FROM legacy_shipping
"""

SENTINELS_SQL = """
SELECT kind, id FROM lookup_rows
WHERE db = 'target' AND kind IN ('product_unit', 'product_category') AND code = 'none'
"""

SHIPMENT_STOCK_SQL = """
SELECT s.id, s.item_no, w.id AS inventory_id, w.quantity AS inventory_quantity
FROM legacy_shipping s LEFT JOIN warehouse_inventory w ON s.item_no = w.product_id
"""

REMAPPED_UNITS_SQL = f"""
WITH umap AS (SELECT l.id AS old_id, t.id AS new_id
              FROM (SELECT * FROM lookup_rows WHERE db = 'legacy' AND kind = 'product_unit') l
              JOIN (SELECT * FROM lookup_rows WHERE db = 'target' AND kind = 'product_unit') t
              ON {_T('l.name')} = {_T('t.name')})
SELECT p.item_no, p.unit AS legacy_unit,
       coalesce(umap.new_id, (SELECT id FROM lookup_rows WHERE db = 'target' AND kind = 'product_unit' AND code = 'none')) AS unit_id
FROM legacy_product p LEFT JOIN umap ON p.unit = umap.old_id
"""

KNOWN_PRODUCT_RECEIPTS_SQL = f"""
SELECT id, product FROM product_entry
WHERE {_T('product')} IN (SELECT {_T('item_no')} FROM sample_product WHERE item_no IS NOT NULL)
"""

UNKNOWN_CLIENTS_SQL = """
SELECT c.* FROM legacy_client c
WHERE NOT EXISTS (SELECT 1 FROM lookup_rows t WHERE t.db = 'target' AND t.kind = 'client'
                  AND t.name IS NOT DISTINCT FROM c.client_name)
"""

UNKNOWN_PRODUCTS_SQL = f"""
SELECT p.item_no, p.name FROM legacy_product p
WHERE NOT EXISTS (SELECT 1 FROM sample_product s WHERE {_T('s.item_no')} IS NOT DISTINCT FROM {_T('p.item_no')})
"""

RECEIPT_QUANTITIES_SQL = """
SELECT product, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity FROM product_entry
WHERE product IS NOT NULL GROUP BY product
"""

FIRST_LINE_LOCATIONS_SQL = """
SELECT product_id, arg_min(location_code, id) FILTER (WHERE location_code IS NOT NULL) AS location_code
FROM batch_detail_entry WHERE product_id IS NOT NULL GROUP BY product_id
"""

REPEATED_SHEET_LINES_SQL = """
SELECT * FROM stock_sheet s
WHERE (SELECT count(*) FROM stock_sheet o WHERE o.Code IS NOT DISTINCT FROM s.Code) > 1
"""

SHEET_UNIQUENESS_SQL = """
SELECT count(*) AS lines,
       count(DISTINCT Code) + CASE WHEN count(*) FILTER (WHERE Code IS NULL) > 0 THEN 1 ELSE 0 END AS distinct_codes,
       count(*) = count(DISTINCT Code) + CASE WHEN count(*) FILTER (WHERE Code IS NULL) > 0 THEN 1 ELSE 0 END AS is_unique
FROM stock_sheet
"""

RECEIPT_PRODUCTS_SQL = "SELECT DISTINCT product FROM product_entry"

UNKNOWN_ITEM_NUMBERS_SQL = f"""
SELECT {_T('item_no')} AS item_no FROM legacy_product
EXCEPT
SELECT {_T('item_no')} FROM sample_product
"""

TRIMMED_CLIENT_NAMES_SQL = f"SELECT client_name, {_T('client_name')} AS trimmed FROM legacy_client"

CATEGORY_SLUGS_SQL = f"""
SELECT id, lower(replace({_T('name')}, ' ', '-')) AS code
FROM lookup_rows WHERE db = 'legacy' AND kind = 'product_category'
"""

RECEIPT_LINEAGE_SQL = "SELECT id, CAST(id AS VARCHAR) || '__' || product AS bill_code FROM product_entry"

RECEIPT_TOTALS_SQL = "SELECT id, CAST(cost_price * quantity AS DECIMAL(38,2)) AS bill_total FROM product_entry"

DESCRIPTION_LITERALS_SQL = f"""
SELECT item_no, CASE WHEN description IS NULL THEN 'NULL' ELSE {_lit('description')} END AS literal
FROM legacy_product
"""

HEADER_TIMES_SQL = "SELECT id, strftime(date_created, '%Y-%m-%d %H:%M:%S') AS created_text FROM batch_entry"
