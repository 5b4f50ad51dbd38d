"""Stock-sheet import: validation, consolidation by code, new products and inventory intake.

A sheet is text as read from CSV. Code is compared exactly (case, padding and leading zeros
kept). NULL, '' and 'NA' count as missing in the other columns. "First" means first in file
order, taken from the line position column, never from the order rows reach an aggregate.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from migrakit.functions.text import is_present
from migrakit.functions.values import MONEY
from migrakit.operators.aggregates import first_present
from migrakit.operators.columns import audit_columns
from migrakit.operators.keys import missing_rows, sentinel_id
from migrakit.plans.common import SQL_AUDIT, JobResult, rejected, sql_present

QTY_PATTERN = r"^[0-9]+\z"
RATE_PATTERN = r"^[0-9]+([.][0-9]{0,2})?\z"


def bad_line_reason() -> Column:
    """The first failing reason of a sheet line (null_code, bad_qty, bad_rate); NULL when good."""
    return (
        F.when(F.col("Code").isNull(), F.lit("null_code"))
        .when(is_present("Qty") & ~F.col("Qty").rlike(QTY_PATTERN), F.lit("bad_qty"))
        .when(is_present("Rate") & ~F.col("Rate").rlike(RATE_PATTERN), F.lit("bad_rate"))
    )


def unreadable_reason() -> Column:
    """As ``bad_line_reason``, and bad_qty or bad_rate too for a number beyond its target column."""
    return F.coalesce(
        bad_line_reason(),
        F.when(is_present("Qty") & F.col("Qty").try_cast("long").isNull(), F.lit("bad_qty")),
        F.when(is_present("Rate") & F.col("Rate").try_cast(MONEY).isNull(), F.lit("bad_rate")),
    )


def validate_stock_sheet(sheet: DataFrame, order: str = "row_no") -> DataFrame:
    """(order, ok, reason) per line; the first failing reason of null_code, bad_qty, bad_rate."""
    reason = bad_line_reason()
    return sheet.select(order, reason.isNull().alias("ok"), reason.alias("reason"))


def quarantine_lines(sheet: DataFrame) -> DataFrame:
    """The bad lines, all columns as read, with their reason: one filter over the sheet, no join."""
    return sheet.withColumn("reason", bad_line_reason()).where(F.col("reason").isNotNull())


def consolidate_stock_sheet(sheet: DataFrame, order: str = "row_no") -> DataFrame:
    """One row per non-NULL Code: summed Qty (0 if none) and first present Area, Particular, Rate.

    Each column's first value is chosen on its own, by ascending ``order``. Present Qty and
    Rate values that do not parse count as missing; ``validate_stock_sheet`` reports them.
    """
    qty = F.when(is_present("Qty"), F.col("Qty").try_cast("long"))
    rate = F.when(is_present("Rate"), F.col("Rate").try_cast(MONEY))
    pos = F.col(order)
    return (
        sheet.where(F.col("Code").isNotNull())
        .groupBy("Code")
        .agg(
            first_present(F.col("Area"), pos, is_present("Area")).alias("Area"),
            first_present(F.col("Particular"), pos, is_present("Particular")).alias("Particular"),
            F.coalesce(F.sum(qty), F.lit(0)).cast("long").alias("Qty"),
            first_present(rate, pos).alias("Rate"),
        )
    )


def import_stock_products(
    consolidated: DataFrame,
    sample_product: DataFrame,
    target_units: DataFrame,
    target_categories: DataFrame,
    run_ts: datetime,
) -> JobResult:
    """Products, under the placeholder unit and category, for codes the catalogue lacks.

    Stops with an error naming the table unless exactly one unit and one category have the
    code 'none', even when there is nothing to create.
    """
    job = "import_stock_products"
    unit = sentinel_id(target_units, "unit_code", "id", "product_unit")
    category = sentinel_id(target_categories, "category_code", "id", "product_category")
    new = missing_rows(consolidated, "Code", sample_product, "item_no")
    rows = audit_columns(
        new.select(
            F.col("Code").alias("item_no"),
            F.col("Particular").alias("name"),
            F.lit("").alias("description"),
            F.lit("").alias("image_url"),
            F.lit(category).cast("long").alias("category_id"),
            F.lit(unit).cast("long").alias("unit_id"),
        ),
        run_ts,
    )
    return JobResult(job, "sample_product", rows, rejected(new.limit(0), job, F.col("Code"), "none"))


def import_stock_inventory(consolidated: DataFrame, run_ts: datetime) -> JobResult:
    """One inventory intake row per consolidated code, known or new; appended on every run."""
    job = "import_stock_inventory"
    rows = audit_columns(
        consolidated.select(
            F.col("Code").alias("product_id"),
            F.col("Qty").alias("quantity"),
            F.col("Rate").alias("selling_price"),
            F.col("Area").alias("area"),
            F.lit("").alias("comment"),
        ),
        run_ts,
    )
    return JobResult(job, "warehouse_inventory", rows, rejected(consolidated.limit(0), job, F.col("Code"), "none"))


# Reference SQL (DuckDB) for the ready-made runs of these jobs over a data folder.
_P = sql_present
CONSOLIDATED_SHEET_SQL = f"""
SELECT Code,
       arg_min(Area, row_no) FILTER (WHERE {_P('Area')}) AS Area,
       arg_min(Particular, row_no) FILTER (WHERE {_P('Particular')}) AS Particular,
       CAST(coalesce(sum(TRY_CAST(Qty AS BIGINT)) FILTER (WHERE {_P('Qty')}), 0) AS BIGINT) AS Qty,
       arg_min(TRY_CAST(Rate AS DECIMAL(19,2)), row_no)
         FILTER (WHERE {_P('Rate')} AND TRY_CAST(Rate AS DECIMAL(19,2)) IS NOT NULL) AS Rate
FROM stock_sheet WHERE Code IS NOT NULL GROUP BY Code
"""

NEW_SHEET_PRODUCTS_SQL = f"""
WITH sheet AS ({CONSOLIDATED_SHEET_SQL})
SELECT Code AS item_no, Particular AS name, '' AS description, '' AS image_url,
       (SELECT id FROM lookup_rows WHERE db = 'target' AND kind = 'product_category' AND code = 'none') AS category_id,
       (SELECT id FROM lookup_rows WHERE db = 'target' AND kind = 'product_unit' AND code = 'none') AS unit_id,
       {SQL_AUDIT}
FROM sheet WHERE Code NOT IN (SELECT item_no FROM sample_product)
"""

SHEET_INVENTORY_SQL = f"""
WITH sheet AS ({CONSOLIDATED_SHEET_SQL})
SELECT Code AS product_id, Qty AS quantity, Rate AS selling_price, Area AS area, '' AS comment, {SQL_AUDIT}
FROM sheet
"""

SHEET_CHECKS_SQL = f"""
SELECT row_no, reason IS NULL AS ok, reason FROM (
  SELECT row_no,
         CASE WHEN Code IS NULL THEN 'null_code'
              WHEN {_P('Qty')} AND NOT regexp_full_match(Qty, '[0-9]+') THEN 'bad_qty'
              WHEN {_P('Rate')} AND NOT regexp_full_match(Rate, '[0-9]+([.][0-9]{{0,2}})?') THEN 'bad_rate'
         END AS reason
  FROM stock_sheet)
"""
