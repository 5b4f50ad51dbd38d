"""A part of the legacy database that breaks no reference: all that one producer's goods need."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from migrakit.functions.text import clean_text
from migrakit.operators.keys import semi_filter
from migrakit.plans.common import sql_lookup, sql_trim, union_all
from migrakit.sources.tables import legacy_database


def busiest_producer(product_entry: DataFrame, producers: DataFrame) -> int | None:
    """The producer that most receipts name; of several the smallest id, None if no receipt names one."""
    counts = product_entry.groupBy(F.col("producer").alias("id")).count()
    row = counts.join(producers.select("id"), "id", "left_semi").orderBy(F.desc("count"), "id").first()
    return row["id"] if row else None


def consistent_extract(legacy: dict[str, DataFrame], producer: int | None, path: str) -> DataFrame:
    """Write the producer, its receipts, and the products, shipments, units and categories they need.

    The folder ``path`` can then be read like any landed legacy database. Item numbers are compared
    trimmed; rows are kept whole and as often as they occur. Returns one row per extracted row:
    its table and its id, for products the item number as stored.
    """
    spark = legacy["product_entry"].sparkSession
    receipts = legacy["product_entry"].where(F.col("producer") == F.lit(producer).cast("long"))
    receipts.write.parquet(f"{path}/product_entry.parquet")
    receipts = spark.read.parquet(f"{path}/product_entry.parquet")
    items = receipts.select(clean_text("product").alias("item")).distinct()

    def of_items(df: DataFrame) -> DataFrame:
        return semi_filter(df.withColumn("__item", clean_text("item_no")), "__item", items, "item", skewed=True).drop("__item")

    legacy["producer"].where(F.col("id") == F.lit(producer).cast("long")).write.parquet(f"{path}/legacy_producer.parquet")
    of_items(legacy["product"]).write.parquet(f"{path}/legacy_product.parquet")
    of_items(legacy["shipping"]).write.parquet(f"{path}/legacy_shipping.parquet")
    legacy["client"].limit(0).write.parquet(f"{path}/legacy_client.parquet")
    products = spark.read.parquet(f"{path}/legacy_product.parquet")
    lookups = [
        semi_filter(legacy[table], "id", products, column).select(
            F.lit("legacy").alias("db"), F.lit(table).alias("kind"), "id", F.lit(None).cast("string").alias("code"), F.col(name).alias("name")
        )
        for table, column, name in (("product_unit", "unit", "unit_name"), ("product_category", "category", "category_name"))
    ]
    union_all(lookups).write.parquet(f"{path}/lookup_rows.parquet")
    return extracted_keys(spark, path)


def extracted_keys(spark: SparkSession, path: str) -> DataFrame:
    """(source_table, source_key) of every row in an extract."""
    extract = legacy_database(spark, path)
    return union_all(
        [
            extract[table].select(
                F.lit(table).alias("source_table"), F.col("item_no" if table == "product" else "id").cast("string").alias("source_key")
            )
            for table in ("producer", "product_entry", "product", "shipping", "product_unit", "product_category")
        ]
    )


# Reference SQL (DuckDB) for the extract of the busiest producer.
BUSIEST_PRODUCER_EXTRACT_SQL = f"""
WITH p AS (SELECT producer AS id FROM product_entry WHERE producer IN (SELECT id FROM legacy_producer)
           GROUP BY producer ORDER BY count(*) DESC, producer LIMIT 1),
     r AS (SELECT * FROM product_entry WHERE producer IN (SELECT id FROM p)),
     items AS (SELECT DISTINCT {sql_trim('product')} AS item FROM r WHERE product IS NOT NULL),
     goods AS (SELECT * FROM legacy_product WHERE {sql_trim('item_no')} IN (SELECT item FROM items))
SELECT 'producer' AS source_table, CAST(id AS VARCHAR) AS source_key FROM legacy_producer WHERE id IN (SELECT id FROM p)
UNION ALL SELECT 'product_entry', CAST(id AS VARCHAR) FROM r
UNION ALL SELECT 'product', item_no FROM goods
UNION ALL SELECT 'shipping', CAST(id AS VARCHAR) FROM legacy_shipping WHERE {sql_trim('item_no')} IN (SELECT item FROM items)
UNION ALL SELECT 'product_unit', CAST(id AS VARCHAR) FROM {sql_lookup('legacy', 'product_unit')} WHERE id IN (SELECT unit FROM goods WHERE unit IS NOT NULL)
UNION ALL SELECT 'product_category', CAST(id AS VARCHAR) FROM {sql_lookup('legacy', 'product_category')}
          WHERE id IN (SELECT category FROM goods WHERE category IS NOT NULL)
"""
