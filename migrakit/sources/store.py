"""A file-backed target database with all-or-nothing appends.

The store overlays a folder on the target tables as they were landed. Each table is the
union of its landed rows (``base``) and the committed loads in ``<root>/<table>/<load>``.
An append writes the change set to ``<root>/_staging/<table>/<load>`` first, counts rows from
that copy, and then moves the whole folder into the table in one rename. A write that stops
half way leaves only its own staging folder, which readers never see and no later run
touches; rerunning the job (whose anti-join skips what was committed) finishes the work. Generated ids follow
``migrakit.operators.ids``.

Corrections replace whole tables. ``replace`` writes the new copies into one staging folder and
moves it to ``<root>/_revisions/<revision>`` in one rename, so all of its tables change or none.
From then on the table lives in that folder, later loads included, and its landed rows and
earlier loads are no longer read.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from migrakit.operators.columns import audit_columns
from migrakit.operators.ids import fix_order, max_id, number_ordered
from migrakit.session import ensure_checkpoint_dir
from migrakit.sources import fs
from migrakit.sources.schemas import ID_ORDER, TARGET, struct

COMPRESSION = "zstd"


class TargetStore:
    """Target tables: landed rows plus the loads appended under ``root``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base: Mapping[str, DataFrame] | None = None,
        layouts: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = dict(base or {})
        self.layouts = dict(TARGET)
        self.layouts.update(layouts or {})
        self.appends = 0
        # Largest id per table: scanned once, then advanced by each numbered append, so an
        # append (or a stream's micro-batch) does not rescan the whole id column.
        self._max_ids: dict[str, int] = {}
        self._lock = threading.Lock()

    def _table_dirs(self, table: str) -> list[str]:
        """Every folder the table has lived in; the last one is the current one."""
        revisions = f"{self.root}/_revisions"
        moved = [f"{revisions}/{name}/{table}" for name in fs.list_dirs(self.spark, revisions)]
        return [f"{self.root}/{table}", *[path for path in moved if fs.exists(self.spark, path)]]

    def _table_dir(self, table: str) -> str:
        return self._table_dirs(table)[-1]

    def loads(self, table: str) -> list[str]:
        """Committed load folders of a table, oldest first."""
        return fs.list_dirs(self.spark, self._table_dir(table))

    def read(self, table: str) -> DataFrame:
        """The table as it stands: landed rows and every committed load, in the table layout."""
        schema = struct(self.layouts[table])
        parts = []
        folders = self._table_dirs(table)
        if table in self.base and len(folders) == 1:
            parts.append(self.base[table])
        loads = fs.list_dirs(self.spark, folders[-1])
        if loads:
            parts.append(self.spark.read.schema(schema).parquet(*[f"{folders[-1]}/{name}" for name in loads]))
        if not parts:
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p, allowMissingColumns=True)
        return out.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])

    def _id_order(self, table: str, rows: DataFrame) -> list[str] | None:
        """The columns by which new rows get their ids; None if they need no generated ones."""
        if "id" not in struct(self.layouts[table]).names or "id" in rows.columns:
            return None
        return [c for c in ID_ORDER.get(table, ()) if c in rows.columns] or rows.columns

    def append_accepted(
        self, table: str, decided: DataFrame, run_ts: datetime, *, in_ranges: bool = False
    ) -> tuple[int, DataFrame]:
        """Append the rows whose ``reason`` is NULL, stamped ``run_ts``; return how many, and (source_key, reason) of the others.

        What led to the decisions is worked out once for both. Rows ``in_ranges`` are range-partitioned
        by the first column of the table's id order already.
        """
        order = self._id_order(table, decided.drop("source_key", "reason"))
        if order is None:
            ensure_checkpoint_dir(self.spark)
            fixed = decided.checkpoint()
        else:
            # Refused rows are alike in all of the order, so their keys spread them over the partitions.
            fixed = fix_order(decided, [*order, "source_key"], in_ranges=in_ranges)
        accepted = audit_columns(fixed.where("reason IS NULL").drop("source_key", "reason"), run_ts)
        return self.append(table, accepted, in_order=True), fixed.where("reason IS NOT NULL").select("source_key", "reason")

    def append(self, table: str, rows: DataFrame, token: str | None = None, *, in_order: bool = False) -> int:
        """Append a change set; return the rows added. An empty change set adds nothing.

        Tables with a generated id get ``max(id) + 1, ...`` in the table's id order. With a
        ``token`` (such as a stream's batch id) the append happens at most once: a second
        call with the same token returns the committed count and writes nothing. ``in_order``
        rows come from ``fix_order`` in the order of their ids.
        """
        if token is not None:
            for folder in self._table_dirs(table):
                if fs.exists(self.spark, f"{folder}/load-{token}"):
                    return self.spark.read.parquet(f"{folder}/load-{token}").count()
        numbered = None
        order = self._id_order(table, rows)
        if order is not None:
            start = self.max_id(table)
            rows, numbered = number_ordered(rows if in_order else fix_order(rows, order), start)
            if numbered == 0:
                return 0
        aligned = self._aligned(table, rows)
        load = f"load-{token}" if token is not None else f"load-{len(self.loads(table)) + 1:06d}-{uuid.uuid4().hex[:8]}"
        staging = f"{self.root}/_staging/{table}/{load}-{uuid.uuid4().hex[:8]}"
        aligned.write.mode("errorifexists").parquet(staging, compression=COMPRESSION)
        # Numbered rows come from a checkpoint, so their count is known; others are counted
        # from the staged copy (Parquet footers), never by recomputing the change set.
        added = numbered if numbered is not None else self.spark.read.parquet(staging).count()
        if added == 0:
            fs.delete_own(self.spark, staging)
            return 0
        fs.rename(self.spark, staging, f"{self._table_dir(table)}/{load}")
        if numbered is not None:
            with self._lock:
                self._max_ids[table] = start + numbered
        self.appends += 1
        return added

    def _aligned(self, table: str, rows: DataFrame) -> DataFrame:
        """The rows in the layout of the table; columns they lack are NULL."""
        fields = struct(self.layouts[table]).fields
        return rows.select(
            *[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in fields]
        )

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Put new contents in place of whole tables, all of them at once or none.

        The new rows may be derived from the tables' present ones. Generated ids are kept as given.
        """
        if not tables:
            return
        revisions = f"{self.root}/_revisions"
        number = len(fs.list_dirs(self.spark, revisions)) + 1
        staging = f"{self.root}/_staging/revision-{uuid.uuid4().hex}"

        def write(item: tuple[str, DataFrame]) -> None:
            table, rows = item
            self._aligned(table, rows).write.mode("errorifexists").parquet(f"{staging}/{table}/load-000000-replaced", compression=COMPRESSION)

        with ThreadPoolExecutor(max_workers=4) as pool:
            list(pool.map(write, tables.items()))
        fs.rename(self.spark, staging, f"{revisions}/revision-{number:06d}")
        with self._lock:
            for table in tables:
                self._max_ids.pop(table, None)

    def max_id(self, table: str) -> int:
        """Largest id of a table (0 when empty); scanned on first use, then kept up to date.

        The store assumes it is the only writer of its folder, as every append goes through it.
        """
        with self._lock:
            known = self._max_ids.get(table)
        if known is None:
            known = max_id(self.read(table))
            with self._lock:
                known = self._max_ids.setdefault(table, known)
        return known

    def read_loads(self, table: str) -> DataFrame:
        """Only the rows written through this store: the landed ones are left out until the table is replaced."""
        schema = struct(self.layouts[table])
        loads = self.loads(table)
        if not loads:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self._table_dir(table)}/{n}" for n in loads])

    def row_counts(self, tables: list[str] | None = None) -> dict[str, int]:
        return {t: self.read(t).count() for t in (tables or sorted(self.layouts))}
