"""Cost of shipped goods: which receipts each shipment used up, oldest receipt first.

Receipts and shipments of a product are laid end to end on one line of units. A shipment is
supplied by the receipts whose stretch overlaps its own. Overlaps are found by walking the starts
of all stretches in order and carrying the latest receipt and shipment along, so the work grows
with the number of rows, and a product on most of the rows still spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from migrakit.functions.text import clean_text
from migrakit.functions.values import line_total
from migrakit.operators.running import ranges_for, running_max, running_sum
from migrakit.plans.common import sql_trim

_ENDLESS = 2**63 - 1


def _stretches(df: DataFrame, product: str, ranges: int, *columns: str) -> DataFrame:
    """Rows with a product and at least one unit, each with its first unit and the one behind its last."""
    rows = df.select("id", clean_text(product).alias("product"), "quantity", *columns)
    placed = running_sum(rows.where("product IS NOT NULL AND quantity > 0"), "product", ["id"], ranges, end=F.col("quantity"))
    return placed.withColumn("start", F.col("end") - F.col("quantity"))


def _stretch(*columns: str) -> Column:
    return F.struct("start", "end", "id", *columns)


def cost_shipments_fifo(product_entry: DataFrame, shipping: DataFrame) -> DataFrame:
    """One row per shipment and receipt that supplies it: units taken and their cost.

    Per trimmed product, receipts by ascending id supply shipments by ascending id. Units that no
    receipt covers give the shipment one more row without entry_id and cost. Rows without product,
    or with a quantity that is NULL or below 1, take no part.
    """
    ranges = ranges_for(product_entry, shipping)
    received = _stretches(product_entry, "product", ranges, "cost_price")
    shipped = _stretches(shipping, "item_no", ranges)
    # Behind the last receipt of a product lies an endless stretch of units that nobody received.
    unreceived = received.groupBy("product").agg(F.max("end").alias("start")).select(
        "product", "start", F.lit(_ENDLESS).alias("end"), F.lit(None).cast("long").alias("id"),
        F.lit(None).cast(received.schema["cost_price"].dataType).alias("cost_price"),
    )
    supply = received.select("product", "start", "end", "id", "cost_price").unionByName(unreceived)
    starts = (
        supply.select("product", "start", _stretch("cost_price").alias("receipt"))
        .unionByName(shipped.select("product", "start", _stretch().alias("shipment")), allowMissingColumns=True)
        .repartition(ranges, "product", "start")
        .groupBy("product", "start")
        .agg(F.max("receipt").alias("__receipt"), F.max("shipment").alias("__shipment"))
    )
    current = running_max(starts, "product", ["start"], ranges, receipt=F.col("__receipt"), shipment=F.col("__shipment"))
    units = F.least(F.col("shipment.end"), F.coalesce("receipt.end", F.lit(_ENDLESS))) - F.col("start")
    return current.where(F.col("start") < F.col("shipment.end")).select(
        F.col("shipment.id").alias("shipping_id"),
        F.col("receipt.id").alias("entry_id"),
        "product",
        units.alias("quantity"),
        line_total(F.col("receipt.cost_price"), units).alias("cost"),
    )


# Reference SQL (DuckDB): ranges by window sums, joined where they overlap.
SHIPMENT_COSTS_SQL = f"""
WITH received AS (
       SELECT id, {sql_trim('product')} AS product, cost_price, quantity,
              sum(quantity) OVER (PARTITION BY {sql_trim('product')} ORDER BY id) AS upto
       FROM product_entry WHERE product IS NOT NULL AND quantity >= 1),
     shipped AS (
       SELECT id, {sql_trim('item_no')} AS product, quantity,
              sum(quantity) OVER (PARTITION BY {sql_trim('item_no')} ORDER BY id) AS upto
       FROM legacy_shipping WHERE item_no IS NOT NULL AND quantity >= 1),
     supplied AS (
       SELECT s.id AS shipping_id, r.id AS entry_id, s.product, r.cost_price,
              CAST(least(s.upto, r.upto) - greatest(s.upto - s.quantity, r.upto - r.quantity) AS BIGINT) AS quantity
       FROM shipped s JOIN received r
         ON s.product = r.product AND s.upto - s.quantity < r.upto AND r.upto - r.quantity < s.upto)
SELECT shipping_id, entry_id, product, quantity, CAST(cost_price * quantity AS DECIMAL(38,2)) AS cost FROM supplied
UNION ALL
SELECT s.id, NULL, s.product, CAST(s.quantity - coalesce(t.taken, 0) AS BIGINT), NULL
FROM shipped s LEFT JOIN (SELECT shipping_id, sum(quantity) AS taken FROM supplied GROUP BY 1) t ON t.shipping_id = s.id
WHERE s.quantity > coalesce(t.taken, 0)
"""
