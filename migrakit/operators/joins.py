"""Joins that stay balanced when a handful of keys carry a large share of the rows.

A goods-receipt table can have one product or one producer on a third of its rows. A plain
shuffle join sends every such row to a single task. ``skew_join`` finds the hottest keys of
the large (left) side with a pre-aggregated count, spreads their rows over ``salts`` buckets
by a hash of the row, and copies only the matching right-side rows into every bucket. Keys
that are not hot keep salt 0 and join as usual, so the result is exactly the plain join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEY = "__join_key"
_SALT = "__join_salt"
_HOT = "__join_hot"


def within_rows(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows; reads no more than ``max_rows + 1`` of them."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only after checking it has at most ``max_rows`` rows.

    Beyond the bound the DataFrame is returned unchanged and the planner decides
    (shuffle join, or an adaptive broadcast if it turns out small at run time).
    """
    return F.broadcast(df) if within_rows(df, max_rows) else df


def hot_keys(df: DataFrame, key: str, candidates: int) -> DataFrame:
    """The ``candidates`` most frequent non-NULL values of ``key``: at most that many rows."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias(_KEY))
        .count()
        .orderBy(F.desc("count"), F.asc(_KEY))
        .limit(candidates)
        .select(_KEY, F.lit(True).alias(_HOT))
    )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: str = "inner",
    *,
    candidates: int = 32,
    salts: int | None = None,
    hot_from: DataFrame | None = None,
    salt_by: list[str] | None = None,
) -> DataFrame:
    """Equi-join ``left[left_key] = right[right_key]`` with salting for hot left keys.

    ``how`` is one of inner, left, left_semi, left_anti. Apart from the two key columns,
    ``left`` and ``right`` must not share column names. Both key columns are kept (for
    semi and anti joins only the left columns). ``hot_from`` may give a cheaper source of
    the same key values (a column of the raw table ``left`` was derived from) to count hot
    keys on; any key set gives the same result, only the balance depends on it. The number
    of ``salts`` grows with the shuffle partitions unless given.
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"skew_join does not support how={how!r}")
    if salts is None:
        salts = max(16, int(left.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 4)
    hot = F.broadcast(hot_keys(left if hot_from is None else hot_from, left_key, candidates))

    salted_left = (
        left.withColumn(_KEY, F.col(left_key))
        .join(hot, _KEY, "left")
        .withColumn(
            _SALT,
            F.when(
                F.col(_HOT) | F.col(_KEY).isNull(),  # NULL keys match nothing, so any salt will do
                F.pmod(F.xxhash64(*[F.col(c) for c in (salt_by or left.columns)]), F.lit(salts)),
            ).otherwise(F.lit(0).cast("long")),
        )
        .drop(_HOT)
    )
    replicated_right = (
        right.withColumn(_KEY, F.col(right_key))
        .join(hot, _KEY, "left")
        .withColumn(
            _SALT,
            F.explode(
                F.when(F.col(_HOT), F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long")))
                .otherwise(F.array(F.lit(0).cast("long")))
            ),
        )
        .drop(_HOT)
    )
    if right_key in left.columns and right_key != left_key:
        raise ValueError(f"right key {right_key!r} clashes with a left column")
    joined = salted_left.join(replicated_right, [_KEY, _SALT], how)
    return joined.drop(_KEY, _SALT)
