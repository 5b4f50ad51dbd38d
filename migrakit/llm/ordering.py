"""Spread rows over ranges of a key, so that each task has a stretch of the table's order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from migrakit.llm.common import shuffle_partitions


def sort_key(column: str) -> Column:
    """An integer id as a key that puts NULL behind all others."""
    return F.coalesce(F.col(column).cast("long"), F.lit(2**63 - 1))


def range_starts(df: DataFrame, key: Column, partitions: int | None = None) -> list[int]:
    """The smallest key of each of about ``partitions`` ranges with like numbers of rows.

    Reads only the key column; one value per range reaches the driver. Empty for no rows.
    """
    keys = df.select(key.alias("key")).repartitionByRange(partitions or shuffle_partitions(df), "key")
    firsts = keys.groupBy(F.spark_partition_id()).agg(F.min("key").alias("key")).collect()
    return sorted(r["key"] for r in firsts)


def range_of(key: Column, starts: list[int]) -> Column:
    """Struct of the number of the range a key lies in, and whether the range starts with it."""
    bounds = np.array(starts, np.int64)

    @F.arrow_udf("place int, first boolean")
    def find(keys: pa.Array) -> pa.Array:
        known = keys.to_numpy(zero_copy_only=False)
        place = np.searchsorted(bounds, known, "right") - 1
        return pa.StructArray.from_arrays(
            [pa.array(place, pa.int32()), pa.array(bounds[place] == known)], ["place", "first"]
        )

    return find(key)
