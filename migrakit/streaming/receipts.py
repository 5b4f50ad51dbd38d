"""Goods receipts migrated as they arrive.

Each micro-batch of new ``product_entry`` rows runs the header job against the target as it
stands and appends the headers, and the rejects, under the ids of the stream and the batch. The stream's id
lives in its checkpoint, so streams with checkpoints of their own never take each other's
loads for theirs. A batch that is replayed after a restart finds its load already committed and
writes nothing, and the
anti-join on bill_code skips receipts an earlier batch migrated, so every receipt is
appended once.
"""

from __future__ import annotations

from concurrent.futures import Future
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from migrakit.functions.values import lineage_key
from migrakit.operators.columns import timestamp_literal
from migrakit.operators.joins import bounded_broadcast
from migrakit.plans.receipts import migrate_receipt_headers
from migrakit.sources.schemas import LEGACY
from migrakit.sources.store import TargetStore


def stream_receipt_headers(
    spark: SparkSession,
    source: str,
    legacy_producers: DataFrame,
    store: TargetStore,
    run_ts: datetime,
    checkpoint: str,
    *,
    files_per_batch: int = 1000,
    max_batch_codes: int = 5_000_000,
) -> None:
    """Consume the Parquet files arriving in ``source`` until none is left, appending headers.

    Every batch scans the bill codes of the target once, so batches should be large.
    """
    stream_id: Future[str] = Future()
    producers = legacy_producers.persist()

    def migrate_batch(batch: DataFrame, batch_id: int) -> None:
        # Only headers carrying this batch's codes can make its receipts "already migrated".
        # The batch's codes are bounded by the trigger size, so they are broadcast (after a
        # count check) and the target is scanned once for them instead of being shuffled.
        codes = (
            batch.select(lineage_key("id", "product").alias("bill_code")).where(F.col("bill_code").isNotNull()).distinct()
        )
        present = store.read("batch_entry").join(bounded_broadcast(codes, max_batch_codes), "bill_code", "left_semi")
        result = migrate_receipt_headers(batch, producers, store.read("producer"), present, run_ts)
        token = f"{stream_id.result()}-{batch_id:09d}"
        store.append("batch_entry", result.rows, token=token)
        store.append(
            "rejects",
            result.rejects.withColumn("run_ts", timestamp_literal(run_ts)),
            token=token,
        )

    query = (
        spark.readStream.schema(LEGACY["product_entry"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
        .writeStream.foreachBatch(migrate_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    stream_id.set_result(query.id)
    query.awaitTermination()
    producers.unpersist()
