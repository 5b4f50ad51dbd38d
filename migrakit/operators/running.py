"""Running totals and maxima per key that stay balanced when one key holds most of the rows.

A window over the whole key would put a hot key's rows in one task. Here the rows are split
into ranges of (key, order), each range is summed up per key, and what the earlier ranges of a
key amount to is added to the values inside the range. Only one row per range and key takes part
in that second step.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from migrakit.session import ensure_checkpoint_dir

_RANGE = "__running_range"
ROWS_PER_RANGE = 500_000


def running(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    values: dict[str, Column],
    over: Callable[[Column], Column],
    join: Callable[[Column, Column], Column],
    ranges: int | None = None,
) -> DataFrame:
    """Add each of ``values``, aggregated by ``over`` from the first row of the key to this one.

    ``join`` makes one value of those of two stretches of rows; it must cope with NULL. ``order``
    must tell the rows of a key apart. A task holds the rows of one of the ``ranges`` (by default
    ``spark.sql.shuffle.partitions``), so their number should grow with the rows: see ``ranges_for``.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranges = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    named = df.withColumns({f"__{name}": value for name, value in values.items()})
    # Fixed before use: ranges drawn anew could cut the rows elsewhere.
    cut = named.repartitionByRange(ranges, key, *order).checkpoint().withColumn(_RANGE, F.spark_partition_id())
    earlier = Window.partitionBy(key).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    sums = cut.groupBy(key, _RANGE).agg(*[over(F.col(f"__{name}")).alias(f"__{name}") for name in values])
    before = sums.select(
        F.col(key).alias("__before_key"),
        F.col(_RANGE).alias("__before_range"),
        F.count(F.lit(1)).over(earlier).alias("__before_ranges"),
        *[over(F.col(f"__{name}")).over(earlier).alias(f"__before_{name}") for name in values],
    )
    # Only the first key of a range can have begun in an earlier one: at most one row per range.
    before = F.broadcast(before.where("__before_ranges > 0"))
    inside = Window.partitionBy(key, _RANGE).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    within = cut.repartition(ranges, key, _RANGE).withColumns({f"__{name}": over(F.col(f"__{name}")).over(inside) for name in values})
    matched = within.join(
        before, within[key].eqNullSafe(before["__before_key"]) & (within[_RANGE] == before["__before_range"]), "left"
    )
    return matched.select(
        *df.columns, *[join(F.col(f"__before_{name}"), F.col(f"__{name}")).alias(name) for name in values]
    )


def ranges_for(*tables: DataFrame) -> int:
    """How many ranges keep the rows of all ``tables`` together to a bounded number per task."""
    rows = sum(df.count() for df in tables)
    return max(int(tables[0].sparkSession.conf.get("spark.sql.shuffle.partitions")), rows // ROWS_PER_RANGE + 1)


def running_sum(df: DataFrame, key: str, order: Sequence[str], ranges: int | None = None, **values: Column) -> DataFrame:
    """Add the running sum of each value per key, the row's own included."""
    return running(df, key, order, values, F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)), ranges)


def running_max(df: DataFrame, key: str, order: Sequence[str], ranges: int | None = None, **values: Column) -> DataFrame:
    """Add the largest value so far of each column per key; NULL until there is one."""
    return running(df, key, order, values, F.max, F.greatest, ranges)
