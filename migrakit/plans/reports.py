"""Reports that audit a migration before, during and after it runs.

They find what earlier, imperfect runs left behind (orphan or repeated lines, padded or
case-variant keys), what a run would refuse (dangling references), and how far it got.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from migrakit.functions.text import clean_text
from migrakit.functions.values import TOTAL, line_total, lineage_key
from migrakit.operators.joins import skew_join
from migrakit.operators.keys import missing_rows
from migrakit.plans import master
from migrakit.plans.common import REFERENCE_RUN_TS, sql_lookup, sql_trim, union_all


def orphan_receipt_lines(batch_detail_entry: DataFrame, batch_entry: DataFrame) -> DataFrame:
    """Receipt lines whose header does not exist."""
    headers = batch_entry.select(F.col("id").alias("__header_id")).distinct()
    return batch_detail_entry.join(
        headers, F.col("batch_entry_id") == F.col("__header_id"), "left_anti"
    ).select("id", "batch_entry_id", "product_id", "quantity")


def repeated_receipt_lines(batch_detail_entry: DataFrame) -> DataFrame:
    """Headers with two or more detail lines: line count, summed quantity, first line id."""
    return (
        batch_detail_entry.groupBy("batch_entry_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("quantity"),
            F.min("id").alias("first_line_id"),
        )
        .where(F.col("lines") >= 2)
    )


def _dangling(
    df: DataFrame, table: str, column: str, source_id: Column, value: Column, keys: DataFrame, key: Column, *, skewed=False
) -> DataFrame:
    probe = df.select(source_id.alias("source_id"), value.alias("value"), key.alias("__probe")).where(
        F.col("value").isNotNull()
    )
    known = keys.select(F.col(keys.columns[0]).alias("__known")).distinct()
    if skewed:
        missing = skew_join(probe, known, "__probe", "__known", "left_anti")
    else:
        missing = probe.join(known, F.col("__probe").eqNullSafe(F.col("__known")), "left_anti")
    return missing.select(
        F.lit(table).alias("source_table"),
        F.lit(column).alias("source_column"),
        F.col("source_id").cast("long"),
        F.col("value").cast("string"),
    )


def dangling_references(legacy: dict[str, DataFrame]) -> DataFrame:
    """Legacy references that point to nothing: one row per referencing row.

    Units and categories must exist by id, producers by id, products (in receipts and
    shipments) by trimmed item number.
    """
    product, entry, shipping = legacy["product"], legacy["product_entry"], legacy["shipping"]
    items = legacy["product"].select(clean_text("item_no").alias("k"))
    none = F.lit(None).cast("long")
    parts = [
        _dangling(product, "legacy_product", "unit", none, F.col("unit"), legacy["product_unit"].select("id"), F.col("unit")),
        _dangling(
            product, "legacy_product", "category", none, F.col("category"),
            legacy["product_category"].select("id"), F.col("category"),
        ),
        _dangling(
            entry, "product_entry", "producer", F.col("id"), F.col("producer"),
            legacy["producer"].select("id"), F.col("producer"), skewed=True,
        ),
        _dangling(
            entry, "product_entry", "product", F.col("id"), F.col("product"), items, clean_text("product"), skewed=True
        ),
        _dangling(
            shipping, "legacy_shipping", "item_no", F.col("id"), F.col("item_no"), items, clean_text("item_no"), skewed=True
        ),
    ]
    return union_all(parts)


def padded_keys_report(legacy: dict[str, DataFrame]) -> DataFrame:
    """Natural keys that change when trimmed: entity, raw_key, trimmed_key (repeats kept)."""
    sources = [
        ("unit", legacy["product_unit"], "unit_name"),
        ("category", legacy["product_category"], "category_name"),
        ("product", legacy["product"], "item_no"),
        ("producer", legacy["producer"], "producer_name"),
        ("client", legacy["client"], "client_name"),
    ]
    parts = [
        df.select(F.lit(entity).alias("entity"), F.col(key).alias("raw_key"), clean_text(key).alias("trimmed_key"))
        .where(F.col("raw_key").isNotNull() & (F.col("raw_key") != F.col("trimmed_key")))
        for entity, df, key in sources
    ]
    return union_all(parts)


def case_variant_keys(legacy_units: DataFrame, legacy_clients: DataFrame) -> DataFrame:
    """Keys that differ only in letter case: per entity and lower-cased key, with 2+ spellings."""
    keys = union_all(
        [
            legacy_units.select(F.lit("unit").alias("entity"), clean_text("unit_name").alias("key")),
            legacy_clients.select(F.lit("client").alias("entity"), clean_text("client_name").alias("key")),
        ]
    ).where(F.col("key").isNotNull())
    return (
        keys.groupBy("entity", F.lower("key").alias("folded"))
        .agg(F.count_distinct("key").alias("variants"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("variants") >= 2)
    )


def shipment_fanout(shipping: DataFrame, warehouse_inventory: DataFrame) -> DataFrame:
    """Shipments whose trimmed product has two or more inventory rows, with that number."""
    stocked = (
        warehouse_inventory.groupBy(F.col("product_id").alias("__stock_product"))
        .agg(F.count(F.lit(1)).alias("inventory_rows"))
        .where(F.col("inventory_rows") >= 2)
    )
    probe = shipping.select("id", "item_no", clean_text("item_no").alias("__item"))
    return skew_join(probe, stocked, "__item", "__stock_product", "inner", salt_by=["id"]).select(
        "id", "item_no", "inventory_rows"
    )


def inventory_without_product(warehouse_inventory: DataFrame, sample_product: DataFrame) -> DataFrame:
    """Inventory rows whose product_id is, exactly, no catalogue item number."""
    items = sample_product.select(F.col("item_no").alias("__item")).distinct()
    return warehouse_inventory.join(items, F.col("product_id") == F.col("__item"), "left_anti").select(
        "id", "product_id", "quantity"
    )


def id_lineage_map(
    product_entry: DataFrame, batch_entry: DataFrame, shipping: DataFrame, target_shipping: DataFrame
) -> DataFrame:
    """(kind, legacy_id, target_id) for every legacy row and target row sharing a lineage code."""
    receipts = (
        product_entry.select(F.col("id").alias("legacy_id"), lineage_key("id", "product").alias("__code"))
        .where(F.col("__code").isNotNull())
        .join(batch_entry.select(F.col("id").alias("target_id"), F.col("bill_code").alias("__code")), "__code")
        .select(F.lit("receipt").alias("kind"), "legacy_id", "target_id")
    )
    shipments = (
        shipping.select(F.col("id").alias("legacy_id"), lineage_key("id", "item_no").alias("__code"))
        .where(F.col("__code").isNotNull())
        .join(target_shipping.select(F.col("id").alias("target_id"), F.col("batch_code").alias("__code")), "__code")
        .select(F.lit("shipment").alias("kind"), "legacy_id", "target_id")
    )
    return receipts.unionByName(shipments)


def _entity_keys(legacy: dict[str, DataFrame], target: dict[str, DataFrame]) -> list[tuple[str, DataFrame, DataFrame]]:
    """(entity, source keys, target keys) as the migration jobs compare them; NULL keys dropped."""
    def keys(df: DataFrame, c: Column) -> DataFrame:
        return df.select(c.alias("key")).where(F.col("key").isNotNull())

    return [
        ("unit", keys(legacy["product_unit"], clean_text("unit_name")), keys(target["product_unit"], clean_text("unit_name"))),
        (
            "category",
            keys(legacy["product_category"], clean_text("category_name")),
            keys(target["product_category"], clean_text("name")),
        ),
        ("product", keys(legacy["product"], clean_text("item_no")), keys(target["sample_product"], clean_text("item_no"))),
        ("producer", keys(legacy["producer"], clean_text("producer_name")), keys(target["producer"], clean_text("name"))),
        ("client", keys(legacy["client"], clean_text("client_name")), keys(target["client"], clean_text("name"))),
        (
            "receipt",
            keys(legacy["product_entry"], lineage_key("id", "product")),
            keys(target["batch_entry"], F.col("bill_code")),
        ),
        (
            "shipment",
            keys(legacy["shipping"], lineage_key("id", "item_no")),
            keys(target["shipping"], F.col("batch_code")),
        ),
    ]


def _tagged_keys(legacy: dict[str, DataFrame], target: dict[str, DataFrame]) -> DataFrame:
    """(entity, legacy key, target key): each key of either side in the column of its side.

    One more row per entity has neither, so that an entity without keys is reported too.
    """
    entities, nothing = _entity_keys(legacy, target), F.lit(None).cast("string")
    spark = entities[0][1].sparkSession
    rows = [
        df.select(F.lit(entity).alias("entity"), legacy_key.alias("legacy_key"), target_key.alias("target_key"))
        for entity, src, tgt in entities
        for df, legacy_key, target_key in ((src, F.col("key"), nothing), (tgt, nothing, F.col("key")))
    ]
    named = spark.createDataFrame([(entity, None, None) for entity, _, _ in entities], "entity string, legacy_key string, target_key string")
    return union_all([named, *rows])


def migration_progress(legacy: dict[str, DataFrame], target: dict[str, DataFrame]) -> DataFrame:
    """Per entity: distinct legacy keys, how many the target already has, how many are missing.

    The keys of both sides are grouped together, so one shuffle serves all entities.
    """
    keys = (
        _tagged_keys(legacy, target)
        .groupBy("entity", F.coalesce("legacy_key", "target_key"))
        .agg(F.count("legacy_key").alias("legacy"), F.count("target_key").alias("target"))
    )
    return keys.groupBy("entity").agg(
        F.count_if(F.col("legacy") > 0).alias("legacy_keys"),
        F.count_if((F.col("legacy") > 0) & (F.col("target") > 0)).alias("migrated"),
        F.count_if((F.col("legacy") > 0) & (F.col("target") == 0)).alias("missing"),
    )


def approx_missing_counts(
    legacy: dict[str, DataFrame], target: dict[str, DataFrame], log2_entries: int = 18
) -> DataFrame:
    """Per entity, estimates of the distinct legacy keys and of those the target lacks.

    Each task reduces its keys to theta sketches, of which one can be taken from another, so no
    key is shuffled. A sketch keeps up to ``2 ** log2_entries`` keys (8 bytes each) and is exact
    below. Beyond, the relative error of the missing keys is about
    ``(share missing * 2 ** log2_entries) ** -0.5``: 2 % where one key in a hundred is missing.
    """
    sketches = _tagged_keys(legacy, target).groupBy("entity").agg(
        F.theta_sketch_agg("legacy_key", log2_entries).alias("legacy"),
        F.theta_sketch_agg("target_key", log2_entries).alias("target"),
    )
    return sketches.select(
        "entity",
        F.theta_sketch_estimate("legacy").cast("double").alias("legacy_keys"),
        F.theta_sketch_estimate(F.theta_difference("legacy", "target")).cast("double").alias("missing_keys"),
    )


# Reference SQL (DuckDB) for the ready-made runs of these reports over a data folder.
_T = sql_trim

ORPHAN_LINES_SQL = """
SELECT id, batch_entry_id, product_id, quantity FROM batch_detail_entry
WHERE batch_entry_id NOT IN (SELECT id FROM batch_entry)
"""

REPEATED_LINES_SQL = """
SELECT batch_entry_id, count(*) AS lines, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
       min(id) AS first_line_id
FROM batch_detail_entry GROUP BY batch_entry_id HAVING count(*) >= 2
"""

DANGLING_REFERENCES_SQL = f"""
WITH items AS (SELECT DISTINCT {_T('item_no')} AS k FROM legacy_product WHERE item_no IS NOT NULL)
SELECT 'legacy_product' AS source_table, 'unit' AS source_column, CAST(NULL AS BIGINT) AS source_id,
       CAST(unit AS VARCHAR) AS value
FROM legacy_product WHERE unit IS NOT NULL
  AND unit NOT IN (SELECT id FROM lookup_rows WHERE db = 'legacy' AND kind = 'product_unit')
UNION ALL
SELECT 'legacy_product', 'category', NULL, CAST(category AS VARCHAR)
FROM legacy_product WHERE category IS NOT NULL
  AND category NOT IN (SELECT id FROM lookup_rows WHERE db = 'legacy' AND kind = 'product_category')
UNION ALL
SELECT 'product_entry', 'producer', id, CAST(producer AS VARCHAR)
FROM product_entry WHERE producer IS NOT NULL AND producer NOT IN (SELECT id FROM legacy_producer)
UNION ALL
SELECT 'product_entry', 'product', id, product
FROM product_entry WHERE product IS NOT NULL AND {_T('product')} NOT IN (SELECT k FROM items)
UNION ALL
SELECT 'legacy_shipping', 'item_no', id, item_no
FROM legacy_shipping WHERE item_no IS NOT NULL AND {_T('item_no')} NOT IN (SELECT k FROM items)
"""

PADDED_KEYS_SQL = f"""
SELECT entity, raw_key, trimmed_key FROM (
  SELECT 'unit' AS entity, name AS raw_key, {_T('name')} AS trimmed_key
  FROM lookup_rows WHERE db = 'legacy' AND kind = 'product_unit'
  UNION ALL SELECT 'category', name, {_T('name')} FROM lookup_rows WHERE db = 'legacy' AND kind = 'product_category'
  UNION ALL SELECT 'product', item_no, {_T('item_no')} FROM legacy_product
  UNION ALL SELECT 'producer', producer_name, {_T('producer_name')} FROM legacy_producer
  UNION ALL SELECT 'client', client_name, {_T('client_name')} FROM legacy_client)
WHERE raw_key IS NOT NULL AND raw_key <> trimmed_key
"""

CASE_VARIANTS_SQL = f"""
SELECT entity, lower(k) AS folded, count(DISTINCT k) AS variants, count(*) AS rows FROM (
  SELECT 'unit' AS entity, {_T('name')} AS k FROM lookup_rows WHERE db = 'legacy' AND kind = 'product_unit'
  UNION ALL SELECT 'client', {_T('client_name')} FROM legacy_client)
WHERE k IS NOT NULL GROUP BY entity, lower(k) HAVING count(DISTINCT k) >= 2
"""

SHIPMENT_FANOUT_SQL = f"""
WITH stocked AS (SELECT product_id, count(*) AS n FROM warehouse_inventory GROUP BY product_id HAVING count(*) >= 2)
SELECT s.id, s.item_no, stocked.n AS inventory_rows
FROM legacy_shipping s JOIN stocked ON {_T('s.item_no')} = stocked.product_id
"""

INVENTORY_WITHOUT_PRODUCT_SQL = """
SELECT id, product_id, quantity FROM warehouse_inventory
WHERE product_id NOT IN (SELECT item_no FROM sample_product)
"""

ID_LINEAGE_SQL = """
SELECT 'receipt' AS kind, e.id AS legacy_id, b.id AS target_id
FROM product_entry e JOIN batch_entry b ON CAST(e.id AS VARCHAR) || '__' || e.product = b.bill_code
UNION ALL
SELECT 'shipment', s.id, t.id
FROM legacy_shipping s JOIN target_shipping t ON CAST(s.id AS VARCHAR) || '__' || s.item_no = t.batch_code
"""


def _progress_part(entity: str, src: str, tgt: str) -> str:
    return f"""
  SELECT '{entity}' AS entity, count(*) AS legacy_keys,
         count(*) FILTER (WHERE k IN (SELECT k FROM ({tgt}) WHERE k IS NOT NULL)) AS migrated
  FROM (SELECT DISTINCT k FROM ({src}) WHERE k IS NOT NULL)"""


_PROGRESS_PARTS = [
    ("unit", f"SELECT {_T('name')} AS k FROM lookup_rows WHERE db = 'legacy' AND kind = 'product_unit'",
     f"SELECT {_T('name')} AS k FROM lookup_rows WHERE db = 'target' AND kind = 'product_unit'"),
    ("category", f"SELECT {_T('name')} AS k FROM lookup_rows WHERE db = 'legacy' AND kind = 'product_category'",
     f"SELECT {_T('name')} AS k FROM lookup_rows WHERE db = 'target' AND kind = 'product_category'"),
    ("product", f"SELECT {_T('item_no')} AS k FROM legacy_product", f"SELECT {_T('item_no')} AS k FROM sample_product"),
    ("producer", f"SELECT {_T('producer_name')} AS k FROM legacy_producer",
     f"SELECT {_T('name')} AS k FROM lookup_rows WHERE db = 'target' AND kind = 'producer'"),
    ("client", f"SELECT {_T('client_name')} AS k FROM legacy_client",
     f"SELECT {_T('name')} AS k FROM lookup_rows WHERE db = 'target' AND kind = 'client'"),
    ("receipt", "SELECT CAST(id AS VARCHAR) || '__' || product AS k FROM product_entry",
     "SELECT bill_code AS k FROM batch_entry"),
    ("shipment", "SELECT CAST(id AS VARCHAR) || '__' || item_no AS k FROM legacy_shipping",
     "SELECT batch_code AS k FROM target_shipping"),
]

MIGRATION_PROGRESS_SQL = (
    "SELECT entity, legacy_keys, migrated, legacy_keys - migrated AS missing FROM ("
    + " UNION ALL ".join(_progress_part(*p) for p in _PROGRESS_PARTS)
    + ")"
)


def reject_summary(rejects: DataFrame) -> DataFrame:
    """Rejected source rows counted per job and reason, to show why rows stay missing."""
    return rejects.groupBy("job", "reason").agg(F.count(F.lit(1)).alias("rows"))


def inventory_reconciliation(batch_detail_entry: DataFrame, warehouse_inventory: DataFrame) -> DataFrame:
    """Per product: quantity received in receipt lines against quantity held in inventory rows.

    Inventory rows are opening stock and are never updated by later receipts, so products
    whose two figures differ are the ones to recount. Both sides are aggregated before the
    full outer join, so each product is one row on each side however hot it is.
    """
    received = (
        batch_detail_entry.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("received"))
    )
    stocked = warehouse_inventory.groupBy("product_id").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("stocked"),
        F.count(F.lit(1)).alias("inventory_rows"),
    )
    both = received.join(stocked, "product_id", "full_outer")
    return both.select(
        "product_id",
        F.coalesce("received", F.lit(0)).cast("long").alias("received"),
        F.coalesce("stocked", F.lit(0)).cast("long").alias("stocked"),
        F.coalesce("inventory_rows", F.lit(0)).cast("long").alias("inventory_rows"),
    ).withColumn("difference", F.col("received") - F.col("stocked"))


INVENTORY_RECONCILIATION_SQL = """
WITH received AS (SELECT product_id, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS received
                  FROM batch_detail_entry WHERE product_id IS NOT NULL GROUP BY product_id),
     stocked AS (SELECT product_id, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS stocked, count(*) AS inventory_rows
                 FROM warehouse_inventory GROUP BY product_id)
SELECT coalesce(r.product_id, s.product_id) AS product_id, coalesce(r.received, 0) AS received,
       coalesce(s.stocked, 0) AS stocked, coalesce(s.inventory_rows, 0) AS inventory_rows,
       coalesce(r.received, 0) - coalesce(s.stocked, 0) AS difference
FROM received r FULL OUTER JOIN stocked s ON r.product_id = s.product_id
"""


def unmigrated_receipt_value(product_entry: DataFrame, legacy_producers: DataFrame, batch_entry: DataFrame) -> DataFrame:
    """Per legacy producer: receipts whose bill the target still lacks, and their total value.

    A receipt counts when it has a product (so it can be migrated) and its lineage code is
    no target bill code. value = sum of cost_price x quantity in exact decimal; receipts
    with a missing factor add nothing to it and are counted as unpriced. Receipts without
    producer form one row with a NULL producer. The sum is combined map side, so a producer
    holding a large share of the receipts is one partial row per task before the shuffle.
    """
    receipts = product_entry.where(F.col("product").isNotNull()).select(
        "producer", lineage_key("id", "product").alias("bill_code"), line_total("cost_price", "quantity").alias("total")
    )
    pending = missing_rows(receipts, "bill_code", batch_entry, "bill_code")
    per_producer = pending.groupBy("producer").agg(
        F.count(F.lit(1)).alias("receipts"),
        (F.count(F.lit(1)) - F.count("total")).alias("unpriced_receipts"),
        F.coalesce(F.sum("total"), F.lit(0)).cast(TOTAL).alias("value"),
    )
    names = legacy_producers.select(F.col("id").alias("__producer_id"), "producer_name")
    return per_producer.join(names, F.col("producer") == F.col("__producer_id"), "left").select(
        "producer", "producer_name", "receipts", "unpriced_receipts", "value"
    )


UNMIGRATED_RECEIPT_VALUE_SQL = """
WITH pending AS (
  SELECT producer,
         CAST(CAST(cost_price AS DECIMAL(19,2)) * CAST(quantity AS DECIMAL(20,0)) AS DECIMAL(38,2)) AS total
  FROM product_entry e
  WHERE product IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM batch_entry b WHERE b.bill_code = CAST(e.id AS VARCHAR) || '__' || e.product)
), per_producer AS (
  SELECT producer, count(*) AS receipts, count(*) - count(total) AS unpriced_receipts,
         CAST(coalesce(sum(total), 0) AS DECIMAL(38,2)) AS value
  FROM pending GROUP BY producer
)
SELECT p.producer, l.producer_name, p.receipts, p.unpriced_receipts, p.value
FROM per_producer p LEFT JOIN legacy_producer l ON p.producer = l.id
"""


def stock_recount_sheet(
    batch_detail_entry: DataFrame, warehouse_inventory: DataFrame, sample_product: DataFrame
) -> DataFrame:
    """Products whose received and stocked quantities differ, named, for a physical recount.

    The rows of ``inventory_reconciliation`` with a non-zero difference, with the catalogue
    name of the product. Product ids are written trimmed, so the catalogue is matched on its
    trimmed item number; when several catalogue rows match, the smallest name is taken, so
    each product stays one line. Products the catalogue lacks keep a NULL name.
    """
    differing = inventory_reconciliation(batch_detail_entry, warehouse_inventory).where(F.col("difference") != 0)
    names = sample_product.groupBy(clean_text("item_no").alias("__item")).agg(F.min("name").alias("name"))
    return differing.join(names, F.col("product_id") == F.col("__item"), "left").select(
        "product_id", "name", "received", "stocked", "inventory_rows", "difference"
    )


STOCK_RECOUNT_SHEET_SQL = f"""
WITH reconciled AS ({INVENTORY_RECONCILIATION_SQL}),
     names AS (SELECT {sql_trim('item_no')} AS item_no, min(name) AS name FROM sample_product
               GROUP BY {sql_trim('item_no')})
SELECT r.product_id, n.name, r.received, r.stocked, r.inventory_rows, r.difference
FROM reconciled r LEFT JOIN names n ON r.product_id = n.item_no
WHERE r.difference <> 0
"""


def slug_code_collisions(legacy: dict[str, DataFrame], target: dict[str, DataFrame]) -> DataFrame:
    """Category and producer codes that two or more rows would hold once the migration has run.

    New codes are the slugs the category and producer jobs would write (the same change sets,
    so the same trimming, matching and blank-name rules); existing codes are those stored in
    the target. Slugging keeps case apart only through lower-casing, so 'Hand Made' and
    'hand made', or a new name and an existing code, can meet on one code. One row per such
    code: entity, code, distinct trimmed names, existing and new rows holding it.
    """
    new_categories = master.migrate_categories(legacy["product_category"], target["product_category"], REFERENCE_RUN_TS)
    new_producers = master.migrate_producers(legacy["producer"], target["producer"], REFERENCE_RUN_TS)
    held = union_all(
        [
            new_categories.rows.select(
                F.lit("category").alias("entity"), F.col("category_code").alias("code"), "name", F.lit(0).alias("existing")
            ),
            target["product_category"].select(
                F.lit("category").alias("entity"), F.col("category_code").alias("code"),
                clean_text("name").alias("name"), F.lit(1).alias("existing"),
            ),
            new_producers.rows.select(F.lit("producer").alias("entity"), "code", "name", F.lit(0).alias("existing")),
            target["producer"].select(
                F.lit("producer").alias("entity"), "code", clean_text("name").alias("name"), F.lit(1).alias("existing")
            ),
        ]
    ).where(F.col("code").isNotNull())
    return (
        held.groupBy("entity", "code")
        .agg(
            F.count_distinct("name").alias("names"),
            F.sum("existing").cast("long").alias("existing_rows"),
            F.sum(1 - F.col("existing")).cast("long").alias("new_rows"),
        )
        .where(F.col("existing_rows") + F.col("new_rows") >= 2)
    )


def _slug_sql(name: str) -> str:
    return f"lower(replace({name}, ' ', '-'))"


SLUG_CODE_COLLISIONS_SQL = f"""
WITH legacy_categories AS (SELECT {sql_trim('name')} AS k FROM {sql_lookup('legacy', 'product_category')}),
     target_categories AS (SELECT DISTINCT {sql_trim('name')} AS k FROM {sql_lookup('target', 'product_category')}
                           WHERE name IS NOT NULL),
     legacy_producers AS (SELECT {sql_trim('producer_name')} AS k FROM legacy_producer),
     target_producers AS (SELECT DISTINCT {sql_trim('name')} AS k FROM {sql_lookup('target', 'producer')}
                          WHERE name IS NOT NULL),
     held AS (
       SELECT 'category' AS entity, {_slug_sql('k')} AS code, k AS name, 0 AS existing FROM legacy_categories
       WHERE k IS NOT NULL AND k <> '' AND k NOT IN (SELECT k FROM target_categories)
       UNION ALL
       SELECT 'category', code, {sql_trim('name')}, 1 FROM {sql_lookup('target', 'product_category')}
       UNION ALL
       SELECT 'producer', {_slug_sql('k')}, k, 0 FROM legacy_producers
       WHERE k IS NOT NULL AND k <> '' AND k NOT IN (SELECT k FROM target_producers)
       UNION ALL
       SELECT 'producer', code, {sql_trim('name')}, 1 FROM {sql_lookup('target', 'producer')}
     )
SELECT entity, code, count(DISTINCT name) AS names, CAST(sum(existing) AS BIGINT) AS existing_rows,
       CAST(sum(1 - existing) AS BIGINT) AS new_rows
FROM held WHERE code IS NOT NULL
GROUP BY entity, code
HAVING sum(existing) + sum(1 - existing) >= 2
"""


def stock_on_hand(warehouse_inventory: DataFrame, shipping: DataFrame) -> DataFrame:
    """Per product: quantity held in inventory rows, quantity shipped, and what remains.

    Inventory rows are written once and never reduced by shipments, so the stock a shop
    really holds is the inventory quantity less what legacy shipments of the product took
    (matched by trimmed item number; shipments without item are left out). Both sides are
    summed per product before the full outer join, so a product on a large share of the
    shipments is one row on each side. A negative remainder means more was shipped than
    was ever stocked.
    """
    stocked = warehouse_inventory.groupBy("product_id").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("stocked")
    )
    shipped = (
        shipping.select(clean_text("item_no").alias("product_id"), "quantity")
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("shipped"), F.count(F.lit(1)).alias("shipments"))
    )
    both = stocked.join(shipped, "product_id", "full_outer")
    return both.select(
        "product_id",
        F.coalesce("stocked", F.lit(0)).cast("long").alias("stocked"),
        F.coalesce("shipped", F.lit(0)).cast("long").alias("shipped"),
        F.coalesce("shipments", F.lit(0)).cast("long").alias("shipments"),
    ).withColumn("on_hand", F.col("stocked") - F.col("shipped"))


STOCK_ON_HAND_SQL = f"""
WITH stocked AS (SELECT product_id, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS stocked
                 FROM warehouse_inventory GROUP BY product_id),
     shipped AS (SELECT {sql_trim('item_no')} AS product_id, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS shipped,
                        count(*) AS shipments
                 FROM legacy_shipping WHERE item_no IS NOT NULL GROUP BY {sql_trim('item_no')})
SELECT coalesce(s.product_id, h.product_id) AS product_id, coalesce(s.stocked, 0) AS stocked,
       coalesce(h.shipped, 0) AS shipped, coalesce(h.shipments, 0) AS shipments,
       coalesce(s.stocked, 0) - coalesce(h.shipped, 0) AS on_hand
FROM stocked s FULL OUTER JOIN shipped h ON s.product_id IS NOT DISTINCT FROM h.product_id
"""
