"""Deal texts into parts of a bounded size, and work through each with a table of its own.

A table for all words or pieces of a corpus outgrows a worker's memory, and a join of every piece
of every text is much larger than the texts. So each part names its distinct pieces, Spark looks
those up, and each part gets back a table of its own pieces only.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART = "__part"


def hashed_parts(docs: DataFrame, text: str, part_bytes: int) -> DataFrame:
    """The rows dealt into parts of about ``part_bytes`` of text by a hash of all their columns.

    A task holds whole parts.
    """
    size = docs.agg(F.sum(F.octet_length(text).cast("long"))).first()[0]
    parts = max(1, ceil((size or 0) / part_bytes))
    return docs.withColumn(PART, F.pmod(F.xxhash64(*docs.columns), F.lit(parts)).cast("int")).repartition(PART)


def work_through(
    parted: DataFrame, own: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str
) -> DataFrame:
    """``work`` on the rows of each part together with those of its own table."""
    return parted.groupBy(PART).cogroup(own.groupBy(PART)).applyInArrow(work, schema)
