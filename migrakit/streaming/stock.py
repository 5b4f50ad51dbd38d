"""Stock-sheet lines consolidated as they arrive, with per-code state kept by Spark.

The streaming aggregate holds, per code, the running Qty total and, for Area, Particular and
Rate, the value with the smallest line position seen so far, so a late line with a smaller
position replaces an earlier choice. Each micro-batch emits the codes it changed; they are
appended to a change log under the ids of the stream and the batch (staged, then committed by one rename, so a
replayed batch finds its entry and writes nothing), and the current state of a code is its
row from the latest batch. A restart resumes from the checkpoint without counting a line twice.
"""

from __future__ import annotations

import uuid
from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from migrakit.plans.stock import consolidate_stock_sheet
from migrakit.sources import fs

SHEET_SCHEMA = "row_no bigint, Code string, Area string, Particular string, Qty string, Rate string"


def stream_stock_sheet(
    spark: SparkSession, source: str, changes: str, checkpoint: str, *, files_per_batch: int = 1
) -> None:
    """Consume the sheet files in ``source`` until none is left, logging changed codes to ``changes``.

    A change log belongs to one stream, known by the id in its checkpoint; another stream's
    log is refused with an error, as its batches would replace each other.
    """
    stream_id: Future[str] = Future()
    log = changes.rstrip("/")

    def log_batch(batch: DataFrame, batch_id: int) -> None:
        own = f"stream={stream_id.result()}"
        if others := [d for d in fs.list_dirs(spark, log) if d != own]:
            raise ValueError(f"{log} is the change log of another stream ({', '.join(others)})")
        target = f"{log}/{own}/batch={batch_id}"
        if fs.exists(spark, target):
            return
        staging = f"{log}/_staging/batch={batch_id}-{uuid.uuid4().hex[:8]}"
        batch.write.mode("errorifexists").parquet(staging)
        fs.rename(spark, staging, target)

    lines = (
        spark.readStream.schema(SHEET_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    )
    query = (
        consolidate_stock_sheet(lines, "row_no")
        .writeStream.outputMode("update")
        .foreachBatch(log_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    stream_id.set_result(query.id)
    query.awaitTermination()


def current_state(spark: SparkSession, changes: str) -> DataFrame:
    """Per code, the consolidated row from the latest batch that changed it."""
    log = spark.read.parquet(changes)
    latest = F.max_by(F.struct("Area", "Particular", "Qty", "Rate"), F.col("batch"))
    return log.groupBy("Code").agg(latest.alias("s")).select("Code", "s.Area", "s.Particular", "s.Qty", "s.Rate")
