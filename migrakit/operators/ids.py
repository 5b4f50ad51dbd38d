"""Surrogate ids for file-backed targets: dense, ordered and stable across reruns.

A database assigns ids on insert; a Parquet target needs them computed. New rows get
``start + r`` with ``r = 1, 2, ...`` in the requested order. A global ``row_number`` would
run in one task, so the rows are range-partitioned and sorted, materialised with a reliable
checkpoint (fixing each partition's contents), counted per partition, and numbered as
partition offset plus position within the partition. Only one count per partition reaches
the driver. The range partitioner's sampling job and the checkpoint run one physical plan,
so the shuffles below the change set are written once and only its last stage runs twice;
caching the input measured slower than that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from migrakit.session import ensure_checkpoint_dir

_PID = "__id_partition"
_MID = "__id_position"
_BEFORE = "__id_offset"


def max_id(df: DataFrame, id_col: str = "id") -> int:
    """Largest id of a table, 0 when it is empty."""
    row = df.agg(F.max(id_col).alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0


def assign_ids(
    df: DataFrame,
    order: Sequence[Column | str],
    start: int,
    id_col: str = "id",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` = start + 1, start + 2, ... following ``order`` (ties must not occur)."""
    return assign_ids_counted(df, order, start, id_col, partitions)[0]


def assign_ids_counted(
    df: DataFrame,
    order: Sequence[Column | str],
    start: int,
    id_col: str = "id",
    partitions: int | None = None,
) -> tuple[DataFrame, int]:
    """As ``assign_ids``, also returning the number of rows numbered."""
    return number_ordered(fix_order(df, order, partitions), start, id_col)


def fix_order(
    df: DataFrame, order: Sequence[Column | str], partitions: int | None = None, *, in_ranges: bool = False
) -> DataFrame:
    """The rows in ``order`` over all partitions, checkpointed so that they stay there.

    Rows ``in_ranges`` are range-partitioned by the first column of the order already.
    """
    ensure_checkpoint_dir(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranges = df if in_ranges else df.repartitionByRange(n, *order_cols)
    return ranges.sortWithinPartitions(*order_cols).checkpoint(eager=True)


def number_ordered(ranked: DataFrame, start: int, id_col: str = "id") -> tuple[DataFrame, int]:
    """Number the rows of ``fix_order``, or those of them that a filter keeps; also return how many they are."""
    spark: SparkSession = ranked.sparkSession
    positioned = ranked.withColumns(
        {_PID: F.spark_partition_id(), _MID: F.monotonically_increasing_id()}
    )
    counts = sorted(
        (r[_PID], r["count"]) for r in positioned.groupBy(_PID).count().collect()
    )
    offsets, running = [], start
    for pid, cnt in counts:
        offsets.append((pid, running))
        running += cnt
    before = F.broadcast(spark.createDataFrame(offsets, f"{_PID} int, {_BEFORE} long"))
    # monotonically_increasing_id puts the partition index in the upper 31 bits.
    within = F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33)
    numbered = positioned.join(before, _PID).withColumn(id_col, (F.col(_BEFORE) + within + 1).cast("long"))
    numbered = numbered.drop(_PID, _MID, _BEFORE)
    return numbered, running - start
