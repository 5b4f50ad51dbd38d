"""Master data: units, categories, products, producers and clients.

Each job keeps the legacy rows whose trimmed natural key the target lacks (comparison is
exact and case-sensitive, and repeated missing rows are all kept), cleans and defaults the
columns, and stamps the audit columns. Rows whose key is NULL or blank are rejected.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from migrakit.functions.text import clean_text, slug_code
from migrakit.operators.columns import audit_columns
from migrakit.operators.joins import within_rows
from migrakit.operators.keys import key_map, remap_foreign_key, sentinel_id
from migrakit.plans.common import SQL_AUDIT, JobResult, blank_key, missing_by_key, rejected, sql_lookup, sql_trim, union_all

# Lookup maps of units and categories are small by nature; they are broadcast only below this.
LOOKUP_BROADCAST_ROWS = 1_000_000


def _split_blank(df: DataFrame, key: str, raw: str, job: str) -> tuple[DataFrame, DataFrame]:
    bad = blank_key(F.col(key))
    return df.where(~bad), rejected(df.where(bad), job, F.col(raw), "null_key")


def _remap_lookup(fact: DataFrame, fk: str, mapping: DataFrame, out: str, fallback: int | None = None) -> DataFrame:
    """Remap through a unit or category map: broadcast when it is small, as it normally is.

    A map beyond the bound is shuffled instead, and then a unit or category holding a large
    share of the products would sit in one task, so that join is salted on its hot keys.
    """
    if within_rows(mapping, LOOKUP_BROADCAST_ROWS):
        return remap_foreign_key(fact, fk, F.broadcast(mapping), out, fallback=fallback)
    return remap_foreign_key(fact, fk, mapping, out, fallback=fallback, skewed=True)


def migrate_units(legacy_units: DataFrame, target_units: DataFrame, run_ts: datetime) -> JobResult:
    """Units whose trimmed name the target lacks; unit_code = unit_name = trimmed name (not slugged)."""
    job = "migrate_units"
    src = legacy_units.withColumn("__name", clean_text("unit_name"))
    valid, rejects = _split_blank(src, "__name", "unit_name", job)
    new = missing_by_key(valid, "__name", target_units, clean_text("unit_name"))
    rows = audit_columns(
        new.select(F.col("__name").alias("unit_code"), F.col("__name").alias("unit_name")), run_ts
    )
    return JobResult(job, "product_unit", rows, rejects)


def migrate_categories(legacy_categories: DataFrame, target_categories: DataFrame, run_ts: datetime) -> JobResult:
    """Categories whose trimmed name the target lacks, with a slug code."""
    job = "migrate_categories"
    src = legacy_categories.withColumn("__name", clean_text("category_name"))
    valid, rejects = _split_blank(src, "__name", "category_name", job)
    new = missing_by_key(valid, "__name", target_categories, clean_text("name"))
    rows = audit_columns(
        new.select(slug_code("__name").alias("category_code"), F.col("__name").alias("name")), run_ts
    )
    return JobResult(job, "product_category", rows, rejects)


def migrate_products(
    legacy_products: DataFrame,
    legacy_units: DataFrame,
    legacy_categories: DataFrame,
    sample_product: DataFrame,
    target_units: DataFrame,
    target_categories: DataFrame,
    run_ts: datetime,
) -> JobResult:
    """Products missing from the target catalogue, with unit and category ids remapped by name.

    An unmatched, unknown or NULL unit falls back to the target's placeholder unit (code
    'none'; the job stops unless exactly one exists). An unmatched category rejects the row.
    """
    job = "migrate_products"
    sentinel = sentinel_id(target_units, "unit_code", "id", "product_unit")
    src = legacy_products.withColumn("__item", clean_text("item_no"))
    valid, null_keys = _split_blank(src, "__item", "item_no", job)
    new = missing_by_key(valid, "__item", sample_product, clean_text("item_no"))

    category_map = key_map(legacy_categories, "id", "category_name", target_categories, "id", "name")
    unit_map = key_map(legacy_units, "id", "unit_name", target_units, "id", "unit_name")
    with_category = _remap_lookup(new, "category", category_map, "category_id")
    unmatched = rejected(
        with_category.where(F.col("category_id").isNull()), job, F.col("item_no"), "unmatched_category"
    )
    matched = with_category.where(F.col("category_id").isNotNull())
    with_unit = _remap_lookup(matched, "unit", unit_map, "unit_id", fallback=sentinel)
    rows = audit_columns(
        with_unit.select(
            F.col("__item").alias("item_no"),
            "name",
            F.coalesce(clean_text("description"), F.lit("")).alias("description"),
            clean_text("image_url").alias("image_url"),
            F.col("category_id").cast("long"),
            F.col("unit_id").cast("long"),
        ),
        run_ts,
    )
    return JobResult(job, "sample_product", rows, union_all([null_keys, unmatched]))


def migrate_producers(legacy_producers: DataFrame, target_producers: DataFrame, run_ts: datetime) -> JobResult:
    """Producers whose trimmed name the target lacks, with a slug code and trimmed attributes."""
    job = "migrate_producers"
    src = legacy_producers.withColumn("__name", clean_text("producer_name"))
    valid, rejects = _split_blank(src, "__name", "producer_name", job)
    new = missing_by_key(valid, "__name", target_producers, clean_text("name"))
    rows = audit_columns(
        new.select(
            slug_code("__name").alias("code"),
            F.col("__name").alias("name"),
            clean_text("address").alias("address"),
            clean_text("contact_no").alias("contact_info"),
            clean_text("producer_desc").alias("description"),
        ),
        run_ts,
    )
    return JobResult(job, "producer", rows, rejects)


def migrate_clients(
    legacy_clients: DataFrame,
    target_clients: DataFrame,
    run_ts: datetime,
    *,
    producer_flag: bool = False,
) -> JobResult:
    """Clients whose trimmed name the target lacks.

    The billing address is copied and the shipping address left NULL. A target whose client
    table has the same-address flag gets it set to true; one with ``is_producer`` instead
    (``producer_flag=True``) gets that set to false.
    """
    job = "migrate_clients_producer_flag" if producer_flag else "migrate_clients"
    src = legacy_clients.withColumn("__name", clean_text("client_name"))
    valid, rejects = _split_blank(src, "__name", "client_name", job)
    new = missing_by_key(valid, "__name", target_clients, clean_text("name"))
    flag = (
        F.lit(False).alias("is_producer")
        if producer_flag
        else F.lit(True).alias("billing_address_same_as_shipping_address")
    )
    rows = audit_columns(
        new.select(
            F.col("__name").alias("name"),
            clean_text("client_desc").alias("description"),
            clean_text("address").alias("billing_address"),
            F.lit(None).cast("string").alias("shipping_address"),
            F.lit("").alias("country"),
            flag,
        ),
        run_ts,
    )
    return JobResult(job, "client", rows, rejects)



# Reference SQL (DuckDB) for the ready-made runs of these jobs over a data folder.
_T = sql_trim

NEW_UNITS_SQL = f"""
WITH src AS (SELECT {_T('name')} AS k FROM {sql_lookup('legacy', 'product_unit')}),
     tgt AS (SELECT DISTINCT {_T('name')} AS k FROM {sql_lookup('target', 'product_unit')} WHERE name IS NOT NULL)
SELECT k AS unit_code, k AS unit_name, {SQL_AUDIT}
FROM src WHERE k IS NOT NULL AND k <> '' AND k NOT IN (SELECT k FROM tgt)
"""

NEW_CATEGORIES_SQL = f"""
WITH src AS (SELECT {_T('name')} AS k FROM {sql_lookup('legacy', 'product_category')}),
     tgt AS (SELECT DISTINCT {_T('name')} AS k FROM {sql_lookup('target', 'product_category')} WHERE name IS NOT NULL)
SELECT lower(replace(k, ' ', '-')) AS category_code, k AS name, {SQL_AUDIT}
FROM src WHERE k IS NOT NULL AND k <> '' AND k NOT IN (SELECT k FROM tgt)
"""

NEW_PRODUCTS_SQL = f"""
WITH umap AS (SELECT l.id AS old_id, t.id AS new_id
              FROM {sql_lookup('legacy', 'product_unit')} l JOIN {sql_lookup('target', 'product_unit')} t
              ON {_T('l.name')} = {_T('t.name')}),
     cmap AS (SELECT l.id AS old_id, t.id AS new_id
              FROM {sql_lookup('legacy', 'product_category')} l JOIN {sql_lookup('target', 'product_category')} t
              ON {_T('l.name')} = {_T('t.name')}),
     sentinel AS (SELECT id FROM {sql_lookup('target', 'product_unit')} WHERE code = 'none'),
     known AS (SELECT DISTINCT {_T('item_no')} AS k FROM sample_product WHERE item_no IS NOT NULL),
     new AS (SELECT p.*, {_T('p.item_no')} AS k FROM legacy_product p
             WHERE {_T('p.item_no')} IS NOT NULL AND {_T('p.item_no')} <> ''
               AND {_T('p.item_no')} NOT IN (SELECT k FROM known))
SELECT new.k AS item_no, new.name, coalesce({_T('new.description')}, '') AS description,
       {_T('new.image_url')} AS image_url, cmap.new_id AS category_id,
       coalesce(umap.new_id, (SELECT id FROM sentinel)) AS unit_id, {SQL_AUDIT}
FROM new JOIN cmap ON new.category = cmap.old_id LEFT JOIN umap ON new.unit = umap.old_id
"""

NEW_PRODUCERS_SQL = f"""
WITH tgt AS (SELECT DISTINCT {_T('name')} AS k FROM {sql_lookup('target', 'producer')} WHERE name IS NOT NULL)
SELECT lower(replace({_T('producer_name')}, ' ', '-')) AS code, {_T('producer_name')} AS name,
       {_T('address')} AS address, {_T('contact_no')} AS contact_info, {_T('producer_desc')} AS description,
       {SQL_AUDIT}
FROM legacy_producer
WHERE {_T('producer_name')} IS NOT NULL AND {_T('producer_name')} <> ''
  AND {_T('producer_name')} NOT IN (SELECT k FROM tgt)
"""

_NEW_CLIENTS = f"""
WITH tgt AS (SELECT DISTINCT {_T('name')} AS k FROM {sql_lookup('target', 'client')} WHERE name IS NOT NULL)
SELECT {_T('client_name')} AS name, {_T('client_desc')} AS description, {_T('address')} AS billing_address,
       CAST(NULL AS VARCHAR) AS shipping_address, '' AS country, FLAG, {SQL_AUDIT}
FROM legacy_client
WHERE {_T('client_name')} IS NOT NULL AND {_T('client_name')} <> ''
  AND {_T('client_name')} NOT IN (SELECT k FROM tgt)
"""
NEW_CLIENTS_SQL = _NEW_CLIENTS.replace("FLAG", "true AS billing_address_same_as_shipping_address")
NEW_CLIENTS_PRODUCER_FLAG_SQL = _NEW_CLIENTS.replace("FLAG", "false AS is_producer")
