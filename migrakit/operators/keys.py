"""Key operators: set difference, anti and semi joins, lookups, key remapping, sentinels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from migrakit.functions.text import clean_text
from migrakit.operators.joins import skew_join


class SentinelError(RuntimeError):
    """Raised when a target table lacks its single placeholder row, or has several."""


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Distinct values of one column; NULL, if present, is one row."""
    return df.select(key).distinct()


def key_difference(a: DataFrame, a_key: str, b: DataFrame, b_key: str, out: str | None = None) -> DataFrame:
    """EXCEPT DISTINCT of two key columns: distinct ``a`` keys that ``b`` lacks (NULL is a value)."""
    name = out or a_key
    return a.select(F.col(a_key).alias(name)).subtract(b.select(F.col(b_key).alias(name)))


def missing_rows(src: DataFrame, src_key: str, tgt: DataFrame, tgt_key: str) -> DataFrame:
    """Source rows whose exact key is absent from the target; NULL matches only NULL.

    The target side is reduced to its distinct keys first, so repeated target rows do not
    enlarge the shuffle, and the anti-join keeps every repeated source row.
    """
    keys = tgt.select(F.col(tgt_key).alias("__tgt_key")).distinct()
    return src.join(keys, src[src_key].eqNullSafe(keys["__tgt_key"]), "left_anti")


def missing_in_ranges(src: DataFrame, src_key: Column, tgt: DataFrame, tgt_key: str) -> DataFrame:
    """Source rows whose key is absent from the target, or NULL, range-partitioned by that key.

    The target's keys are dealt into the same ranges as the rows, so that one shuffle both finds
    the missing rows and puts them in order. A join and then an ordering would take two.
    """
    known = tgt.where(F.col(tgt_key).isNotNull()).select(F.col(tgt_key).alias("__tgt_key"))
    both = src.withColumn("__tgt_key", F.lit(None).cast("string")).unionByName(known, allowMissingColumns=True)
    key = F.coalesce(F.col("__tgt_key"), src_key)
    ranges = both.repartitionByRange(int(src.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)
    found = ranges.withColumn("__found", F.count("__tgt_key").over(Window.partitionBy(key)))
    return found.where(F.col("__found") == 0).drop("__found", "__tgt_key")


def missing_rows_trimmed(src: DataFrame, src_key: str, tgt: DataFrame, tgt_key: str) -> DataFrame:
    """As ``missing_rows``, comparing keys after trimming white space on both sides."""
    keys = tgt.select(clean_text(tgt_key).alias("__tgt_key")).distinct()
    return src.join(keys, clean_text(src[src_key]).eqNullSafe(keys["__tgt_key"]), "left_anti")


def semi_filter(
    src: DataFrame, src_key: str, keys: DataFrame, key: str, *, skewed: bool = False, salt_by: list[str] | None = None
) -> DataFrame:
    """Rows of ``src`` whose key is in ``keys``; repeated source rows are kept, each once.

    ``skewed=True`` salts the hottest source keys (see ``skew_join``).
    """
    k = keys.select(F.col(key).alias("__semi_key")).distinct()
    if skewed:
        return skew_join(src, k, src_key, "__semi_key", "left_semi", salt_by=salt_by)
    return src.join(k, src[src_key] == k["__semi_key"], "left_semi")


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    *,
    skewed: bool = False,
    salt_by: list[str] | None = None,
) -> DataFrame:
    """Left outer equi-join: unmatched left rows get NULLs and repeated right keys fan out.

    Right columns must not clash with left ones; rename them first.
    """
    if skewed:
        return skew_join(left, right, left_key, right_key, "left", salt_by=salt_by)
    return left.join(right, left[left_key] == right[right_key], "left")


def key_map(
    legacy: DataFrame,
    legacy_id: str,
    legacy_name: str,
    target: DataFrame,
    target_id: str,
    target_name: str,
) -> DataFrame:
    """(old_id, new_id) pairs of rows whose trimmed names are equal, case-sensitive.

    A legacy id may map to several target ids when a trimmed name repeats in the target.
    NULL names never match.
    """
    old = legacy.select(F.col(legacy_id).alias("old_id"), clean_text(legacy_name).alias("__name"))
    new = target.select(F.col(target_id).alias("new_id"), clean_text(target_name).alias("__name"))
    return (
        old.where(F.col("__name").isNotNull())
        .join(new.where(F.col("__name").isNotNull()), "__name", "inner")
        .select("old_id", "new_id")
    )


def remap_foreign_key(
    fact: DataFrame,
    fk: str,
    mapping: DataFrame,
    out: str,
    *,
    fallback: int | None = None,
    skewed: bool = False,
    hot_from: DataFrame | None = None,
    salt_by: list[str] | None = None,
) -> DataFrame:
    """Replace a legacy id by the target id(s) of ``mapping`` (old_id, new_id) as column ``out``.

    Several target ids give one row each. Unmatched, NULL or unknown ids get ``fallback``
    when one is given, else NULL; the caller decides whether that rejects the row.
    """
    m = mapping.select(F.col("old_id").alias(f"__{out}_old"), F.col("new_id").alias(f"__{out}_new"))
    if skewed:
        joined = skew_join(fact, m, fk, f"__{out}_old", "left", hot_from=hot_from, salt_by=salt_by)
    else:
        joined = lookup_join(fact, m, fk, f"__{out}_old")
    new = F.col(f"__{out}_new")
    if fallback is not None:
        new = F.coalesce(new, F.lit(fallback).cast("long"))
    return joined.withColumn(out, new).drop(f"__{out}_old", f"__{out}_new")


def sentinel_id(lookup: DataFrame, code_col: str, id_col: str, table: str, code: str = "none") -> int:
    """Id of the one row whose code equals ``code`` exactly; raise SentinelError otherwise.

    The check runs eagerly so a job stops even when it has nothing to write.
    """
    row = (
        lookup.where(F.col(code_col) == F.lit(code))
        .agg(F.count(F.lit(1)).alias("n"), F.min(id_col).alias("id"))
        .first()
    )
    n = row["n"] if row else 0
    if n != 1:
        raise SentinelError(
            f"table {table} must hold exactly one row with {code_col} = {code!r}, found {n}"
        )
    return int(row["id"])
