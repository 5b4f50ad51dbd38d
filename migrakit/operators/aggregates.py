"""Grouped sums and first values, duplicate detection and uniqueness checks.

All aggregates are partial (combined map side before the shuffle), so a hot key costs one
row per map task in the shuffle, not one row per input row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from migrakit.operators.joins import skew_join


def group_sum(df: DataFrame, key: str, value: str | Column, out: str) -> DataFrame:
    """Sum per key; NULL keys are dropped and a group whose values are all NULL sums to 0."""
    v = F.col(value) if isinstance(value, str) else value
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.coalesce(F.sum(v), F.lit(0)).cast("long").alias(out))
    )


def first_present(value: Column, order: Column, present: Column | None = None) -> Column:
    """Aggregate: the value on the row with the smallest ``order`` among rows where it is present.

    ``present`` defaults to ``value IS NOT NULL``; rows where it is false are skipped, so
    each column is chosen on its own and one output row may mix input rows.
    """
    cond = value.isNotNull() if present is None else present
    return F.min_by(value, F.when(cond, order))


def group_first(df: DataFrame, key: str, value: str, order: str, out: str | None = None) -> DataFrame:
    """Per key, the first non-NULL ``value`` in ``order``; NULL when none. NULL keys are dropped."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(first_present(F.col(value), F.col(order)).alias(out or value))
    )


def duplicate_rows(df: DataFrame, key: str, salt_by: list[str] | None = None) -> DataFrame:
    """Every row, the first included, whose key occurs more than once; NULL is one key.

    Counts are pre-aggregated per key and joined back with ``skew_join``, instead of a
    window partitioned by the key, so a hot key is never held by a single task.
    """
    # NULL is a key of its own: encode (is NULL, value) as one text key so the salted join,
    # which matches on equality, pairs NULL with NULL and never with a real value.
    encoded = F.concat(F.when(F.col(key).isNull(), F.lit("1")).otherwise(F.lit("0")), F.coalesce(F.col(key).cast("string"), F.lit("")))
    counts = (
        df.groupBy(encoded.alias("__dup_key"))
        .count()
        .where(F.col("count") > 1)
        .drop("count")
    )
    probe = df.withColumn("__dup_probe", encoded)
    return skew_join(probe, counts, "__dup_probe", "__dup_key", "left_semi", salt_by=salt_by).drop("__dup_probe")


def unique_key_check(df: DataFrame, key: str) -> DataFrame:
    """One row: lines, distinct_codes (NULL counts as one value) and is_unique."""
    return df.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(F.struct(F.col(key))).alias("distinct_codes"),
    ).withColumn("is_unique", F.col("lines") == F.col("distinct_codes"))


class DuplicateKeyError(RuntimeError):
    """Raised by ``require_unique`` when a key repeats."""


def require_unique(df: DataFrame, key: str, table: str) -> None:
    """Stop the caller with an error naming the table unless ``key`` is unique."""
    row = unique_key_check(df, key).first()
    if not row["is_unique"]:
        raise DuplicateKeyError(
            f"table {table}: {row['lines']} lines but {row['distinct_codes']} distinct {key} values"
        )
