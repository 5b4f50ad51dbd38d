"""End-to-end runs: jobs chained with an append and a fresh read of the target in between.

Every job reads the target as changed by every earlier append, so products see the units and
categories just added, lines see the headers' generated ids, and shipment lines see the
inventory rolled up from receipts. Each append is all-or-nothing (see ``TargetStore``), and
every job anti-joins on its key or parent id, so a stopped run is finished by starting it
again from the beginning.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from migrakit.operators.aggregates import require_unique
from migrakit.operators.columns import timestamp_literal
from migrakit.plans import master, receipts, shipments, stock
from migrakit.plans.common import JobResult, union_all
from migrakit.session import ensure_checkpoint_dir
from migrakit.sources.schemas import STOCK_SHEET_COLUMNS
from migrakit.sources.snapshot import snapshot_export
from migrakit.sources.store import TargetStore

REPORT_SCHEMA = "job string, target_table string, inserted bigint, rejected bigint"


class MigrationStopped(RuntimeError):
    """Raised when a run is told to stop after a number of appends."""


Job = Callable[[dict[str, DataFrame], TargetStore, datetime], JobResult]


def _units(legacy, store, run_ts):
    return master.migrate_units(legacy["product_unit"], store.read("product_unit"), run_ts)


def _categories(legacy, store, run_ts):
    return master.migrate_categories(legacy["product_category"], store.read("product_category"), run_ts)


def _products(legacy, store, run_ts):
    return master.migrate_products(
        legacy["product"],
        legacy["product_unit"],
        legacy["product_category"],
        store.read("sample_product"),
        store.read("product_unit"),
        store.read("product_category"),
        run_ts,
    )


def _producers(legacy, store, run_ts):
    return master.migrate_producers(legacy["producer"], store.read("producer"), run_ts)


def _clients(legacy, store, run_ts):
    return master.migrate_clients(legacy["client"], store.read("client"), run_ts)


def _receipt_headers(legacy, store, run_ts):
    return receipts.migrate_receipt_headers(
        legacy["product_entry"], legacy["producer"], store.read("producer"), store.read("batch_entry"), run_ts
    )


def _receipt_lines(legacy, store, run_ts):
    return receipts.migrate_receipt_lines(
        legacy["product_entry"], store.read("batch_entry"), store.read("batch_detail_entry"), run_ts
    )


def _rollup(legacy, store, run_ts):
    return receipts.rollup_inventory(store.read("batch_detail_entry"), store.read("warehouse_inventory"), run_ts)


def _shipment_headers(legacy, store, run_ts):
    return shipments.migrate_shipment_headers(legacy["shipping"], store.read("shipping"), run_ts)


def _shipment_lines(legacy, store, run_ts):
    return shipments.migrate_shipment_lines(
        legacy["shipping"],
        store.read("shipping"),
        store.read("shipping_details"),
        store.read("warehouse_inventory"),
        run_ts,
    )


MASTER_JOBS: list[tuple[str, Job]] = [
    ("migrate_units", _units),
    ("migrate_categories", _categories),
    ("migrate_products", _products),
    ("migrate_producers", _producers),
    ("migrate_clients", _clients),
]
RECEIPT_JOBS: list[tuple[str, Job]] = [
    ("migrate_receipt_headers", _receipt_headers),
    ("migrate_receipt_lines", _receipt_lines),
    ("rollup_inventory", _rollup),
]
SHIPMENT_JOBS: list[tuple[str, Job]] = [
    ("migrate_shipment_headers", _shipment_headers),
    ("migrate_shipment_lines", _shipment_lines),
]


def _save_once(store: TargetStore, table: str, rows: DataFrame, saved: Column) -> int:
    """Append those of a run's rows that are not among the rows ``saved`` selects; return the run's total.

    A stopped run that is started again refuses the same rows, and perhaps some more.
    """
    before = store.read(table).where(saved)
    if before.isEmpty():
        return store.append(table, rows)
    ensure_checkpoint_dir(store.spark)
    rows = rows.checkpoint()
    store.append(table, rows.exceptAll(before.select(rows.columns)))
    return rows.count()


class _Run:
    """Appends change sets and rejects, counts them, and stops after a given number of appends."""

    def __init__(self, store: TargetStore, run_ts: datetime, stop_after: int | None):
        self.store = store
        self.run_ts = run_ts
        self.stop_after = stop_after
        self.done = 0
        self.report: list[tuple[str, str, int, int]] = []

    def apply(self, result: JobResult) -> None:
        if self.stop_after is not None and self.done >= self.stop_after:
            raise MigrationStopped(f"stopped after {self.done} appends, before {result.job}")
        stamp = timestamp_literal(self.run_ts)
        of_job = (F.col("job") == result.job) & (F.col("run_ts") == stamp)
        if result.decided is not None:
            inserted, refused = self.store.append_accepted(
                result.target_table, result.decided, self.run_ts, in_ranges=result.in_ranges
            )
            rejects = result.refused_early.unionByName(refused.withColumn("job", F.lit(result.job))).withColumn("run_ts", stamp)
            rejected = _save_once(self.store, "rejects", rejects, of_job)
        else:
            rejects = result.rejects.withColumn("run_ts", stamp)
            # The change set and the rejects go to different tables; write both as concurrent jobs.
            with ThreadPoolExecutor(max_workers=2) as pool:
                rows_done = pool.submit(self.store.append, result.target_table, result.rows)
                rejects_done = pool.submit(_save_once, self.store, "rejects", rejects, of_job)
                inserted, rejected = rows_done.result(), rejects_done.result()
        self.done += 1
        self.report.append((result.job, result.target_table, inserted, rejected))

    def as_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.report, REPORT_SCHEMA)


def import_stock_sheet(
    sheet: DataFrame,
    store: TargetStore,
    run_ts: datetime,
    *,
    order: str = "row_no",
    unique_codes: bool = False,
    _run: _Run | None = None,
) -> DataFrame:
    """Import a sheet: check placeholders and lines, consolidate once, append products, then inventory.

    Lines without a code, and those whose quantity or rate can't be read, go to the store's
    ``quarantine`` table with a reason; the others are imported. With ``unique_codes`` a code on
    two good lines stops the import before anything is written. The consolidated sheet is
    checkpointed, so both appends use one result and a lost executor does not recompute it
    differently.
    """
    run = _run or _Run(store, run_ts, None)
    ensure_checkpoint_dir(sheet.sparkSession)
    checked = sheet.withColumn("reason", stock.unreadable_reason())
    good = checked.where(F.col("reason").isNull()).drop("reason")
    if unique_codes:
        require_unique(good, "Code", "stock_sheet")
    consolidated = stock.consolidate_stock_sheet(good, order).checkpoint(eager=True)
    products = stock.import_stock_products(
        consolidated,
        store.read("sample_product"),
        store.read("product_unit"),
        store.read("product_category"),
        run_ts,
    )
    stamp = timestamp_literal(run_ts)
    bad = checked.where(F.col("reason").isNotNull()).select(
        F.col(order).alias("line_no"), *STOCK_SHEET_COLUMNS, "reason", stamp.alias("run_ts")
    )
    _save_once(store, "quarantine", bad, F.col("run_ts") == stamp)
    run.apply(products)
    run.apply(stock.import_stock_inventory(consolidated, run_ts))
    return run.as_frame(sheet.sparkSession)


def import_checked_stock_sheet(
    sheet: DataFrame, store: TargetStore, run_ts: datetime, *, order: str = "row_no", unique_codes: bool = False
) -> DataFrame:
    """Import a sheet and report, per code, its good and bad lines and what was taken in.

    ``quantity`` is what went to inventory (NULL without a good line), ``new_product`` whether
    the catalogue lacked the code.
    """
    import_stock_sheet(sheet, store, run_ts, order=order, unique_codes=unique_codes)
    good = stock.unreadable_reason().isNull()
    lines = sheet.where(F.col("Code").isNotNull()).groupBy("Code").agg(
        F.count_if(good).alias("good_lines"), F.count_if(~good).alias("bad_lines")
    )
    this_run = F.col("date_created") == timestamp_literal(run_ts)
    taken_in = store.read_loads("warehouse_inventory").where(this_run).select(F.col("product_id").alias("Code"), "quantity")
    created = store.read_loads("sample_product").where(this_run).select(F.col("item_no").alias("Code"), F.lit(True).alias("new"))
    return (
        lines.join(taken_in, "Code", "left")
        .join(created, "Code", "left")
        .select("Code", "good_lines", "bad_lines", "quantity", F.coalesce("new", F.lit(False)).alias("new_product"))
    )


def migrate_all(
    legacy: dict[str, DataFrame],
    store: TargetStore,
    run_ts: datetime,
    *,
    receipts_and_shipments: bool = False,
    sheet: DataFrame | None = None,
    sheet_order: str = "row_no",
    export_root: str | None = None,
    stop_after: int | None = None,
) -> DataFrame:
    """Run the whole migration and report (job, target_table, inserted, rejected) per job.

    Order: units, categories, products, producers, clients; then, if switched on, receipt
    headers, receipt lines, opening inventory, shipment headers, shipment lines; then, if a
    sheet is given, its products and inventory. ``export_root`` first snapshots the legacy
    tables as CSV. ``stop_after`` raises MigrationStopped once that many appends are done.
    """
    spark = store.spark
    if export_root:
        snapshot_export(spark, legacy, export_root)
    run = _Run(store, run_ts, stop_after)
    jobs = list(MASTER_JOBS)
    if receipts_and_shipments:
        jobs += RECEIPT_JOBS + SHIPMENT_JOBS
    for _, job in jobs:
        run.apply(job(legacy, store, run_ts))
    if sheet is not None:
        import_stock_sheet(sheet, store, run_ts, order=sheet_order, _run=run)
    return run.as_frame(spark)


def load_receipts(legacy: dict[str, DataFrame], store: TargetStore, run_ts: datetime) -> DataFrame:
    """Receipt headers, then lines against the new header ids, then opening inventory."""
    run = _Run(store, run_ts, None)
    for _, job in RECEIPT_JOBS:
        run.apply(job(legacy, store, run_ts))
    return run.as_frame(store.spark)


def load_shipments(legacy: dict[str, DataFrame], store: TargetStore, run_ts: datetime) -> DataFrame:
    """Shipment headers, then lines linked to the new header ids and to inventory rows."""
    run = _Run(store, run_ts, None)
    for _, job in SHIPMENT_JOBS:
        run.apply(job(legacy, store, run_ts))
    return run.as_frame(store.spark)


def migration_rejects(legacy: dict[str, DataFrame], target: dict[str, DataFrame], run_ts: datetime) -> DataFrame:
    """Every row each job would refuse against the given target, without appending anything."""
    read_only = _ReadOnly(target)
    results = [job(legacy, read_only, run_ts) for _, job in MASTER_JOBS + RECEIPT_JOBS + SHIPMENT_JOBS]
    return union_all([r.rejects for r in results])


class _ReadOnly:
    """The target tables as given, readable like a store."""

    def __init__(self, tables: dict[str, DataFrame]):
        self.tables = tables

    def read(self, name: str) -> DataFrame:
        return self.tables[name]


TARGET_TABLES = (
    "product_unit",
    "product_category",
    "sample_product",
    "producer",
    "client",
    "batch_entry",
    "batch_detail_entry",
    "warehouse_inventory",
    "shipping",
    "shipping_details",
)


def rerun_inserts_nothing(legacy: dict[str, DataFrame], store: TargetStore, run_ts: datetime) -> DataFrame:
    """Run everything (no sheet) twice against one store; report (job, inserted) of the second run."""
    migrate_all(legacy, store, run_ts, receipts_and_shipments=True)
    second = migrate_all(legacy, store, run_ts, receipts_and_shipments=True)
    return second.select("job", "inserted")


def resume_after_stop(
    legacy: dict[str, DataFrame], store: TargetStore, run_ts: datetime, stop_after: int
) -> DataFrame:
    """Stop a run after ``stop_after`` appends, start it again, and report rows per target table."""
    try:
        migrate_all(legacy, store, run_ts, receipts_and_shipments=True, stop_after=stop_after)
    except MigrationStopped:
        pass
    migrate_all(legacy, store, run_ts, receipts_and_shipments=True)
    counts = [(t, store.read(t).count()) for t in TARGET_TABLES]
    return store.spark.createDataFrame(counts, "target_table string, rows bigint")
