"""Reference SQL (DuckDB dialect) by query name, for the queries whose result SQL can state.

The statements live beside the code they describe; this module only gathers them. Each reads
the landed tables registered as views under their own names.
"""

from migrakit import runs
from migrakit.plans import costing, extract, master, names, receipts, reports, shipments, stock

ORACLE_SQL: dict[str, str] = {
    "migrate_units": master.NEW_UNITS_SQL,
    "migrate_categories": master.NEW_CATEGORIES_SQL,
    "migrate_products": master.NEW_PRODUCTS_SQL,
    "migrate_producers": master.NEW_PRODUCERS_SQL,
    "migrate_clients": master.NEW_CLIENTS_SQL,
    "migrate_clients_producer_flag": master.NEW_CLIENTS_PRODUCER_FLAG_SQL,
    "migrate_receipt_headers": receipts.NEW_RECEIPT_HEADERS_SQL,
    "attach_parent_keys": receipts.NEW_HEADER_LINKS_SQL,
    "migrate_receipt_lines": receipts.NEW_RECEIPT_LINES_SQL,
    "rollup_inventory": receipts.OPENING_INVENTORY_SQL,
    "enrich_receipts": receipts.ENRICHED_RECEIPTS_SQL,
    "stream_receipt_headers": receipts.NEW_RECEIPT_HEADERS_SQL,
    "migrate_shipment_headers": shipments.NEW_SHIPMENT_HEADERS_SQL,
    "migrate_shipment_lines": shipments.NEW_SHIPMENT_LINES_SQL,
    "similar_names": names.SIMILAR_NAMES_SQL,
    "consistent_extract": extract.BUSIEST_PRODUCER_EXTRACT_SQL,
    "cost_shipments_fifo": costing.SHIPMENT_COSTS_SQL,
    "consolidate_stock_sheet": stock.CONSOLIDATED_SHEET_SQL,
    "stream_stock_sheet_inventory": stock.CONSOLIDATED_SHEET_SQL,
    "import_stock_products": stock.NEW_SHEET_PRODUCTS_SQL,
    "import_stock_inventory": stock.SHEET_INVENTORY_SQL,
    "validate_stock_sheet": stock.SHEET_CHECKS_SQL,
    "orphan_receipt_lines": reports.ORPHAN_LINES_SQL,
    "repeated_receipt_lines": reports.REPEATED_LINES_SQL,
    "dangling_references": reports.DANGLING_REFERENCES_SQL,
    "padded_keys_report": reports.PADDED_KEYS_SQL,
    "case_variant_keys": reports.CASE_VARIANTS_SQL,
    "shipment_fanout": reports.SHIPMENT_FANOUT_SQL,
    "inventory_without_product": reports.INVENTORY_WITHOUT_PRODUCT_SQL,
    "id_lineage_map": reports.ID_LINEAGE_SQL,
    "migration_progress": reports.MIGRATION_PROGRESS_SQL,
    "inventory_reconciliation": reports.INVENTORY_RECONCILIATION_SQL,
    "unmigrated_receipt_value": reports.UNMIGRATED_RECEIPT_VALUE_SQL,
    "stock_recount_sheet": reports.STOCK_RECOUNT_SHEET_SQL,
    "slug_code_collisions": reports.SLUG_CODE_COLLISIONS_SQL,
    "stock_on_hand": reports.STOCK_ON_HAND_SQL,
    "table_scan": runs.TABLE_SCAN_SQL,
    "list_tables": runs.LIST_TABLES_SQL,
    "snapshot_export": runs.SNAPSHOT_ROWS_SQL,
    "csv_export": runs.CLIENT_EXPORT_LINES_SQL,
    "append_load": runs.CATALOGUE_AFTER_APPEND_SQL,
    "insert_script_export": runs.UNIT_INSERTS_SQL,
    "map_columns": runs.MAPPED_CLIENTS_SQL,
    "constant_defaults": runs.SHIPMENT_DEFAULTS_SQL,
    "audit_columns": runs.AUDITED_PRODUCERS_SQL,
    "null_defaults": runs.PRODUCT_DEFAULTS_SQL,
    "recode_values": runs.RECODED_STATUS_SQL,
    "sentinel_lookup": runs.SENTINELS_SQL,
    "lookup_join": runs.SHIPMENT_STOCK_SQL,
    "remap_foreign_key": runs.REMAPPED_UNITS_SQL,
    "semi_filter": runs.KNOWN_PRODUCT_RECEIPTS_SQL,
    "missing_rows": runs.UNKNOWN_CLIENTS_SQL,
    "missing_rows_trimmed": runs.UNKNOWN_PRODUCTS_SQL,
    "group_sum": runs.RECEIPT_QUANTITIES_SQL,
    "group_first": runs.FIRST_LINE_LOCATIONS_SQL,
    "duplicate_rows": runs.REPEATED_SHEET_LINES_SQL,
    "unique_key_check": runs.SHEET_UNIQUENESS_SQL,
    "distinct_keys": runs.RECEIPT_PRODUCTS_SQL,
    "key_difference": runs.UNKNOWN_ITEM_NUMBERS_SQL,
    "clean_text": runs.TRIMMED_CLIENT_NAMES_SQL,
    "slug_code": runs.CATEGORY_SLUGS_SQL,
    "lineage_key": runs.RECEIPT_LINEAGE_SQL,
    "line_total": runs.RECEIPT_TOTALS_SQL,
    "sql_literals": runs.DESCRIPTION_LITERALS_SQL,
    "format_timestamp": runs.HEADER_TIMES_SQL,
}
