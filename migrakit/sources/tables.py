"""Scans under a declared schema, and the legacy and target databases of a data folder.

A folder holds one Parquet dataset per landed table: ``legacy_product``, ``legacy_producer``,
``legacy_client``, ``product_entry``, ``legacy_shipping``, ``stock_sheet`` on the legacy side;
``sample_product``, ``batch_entry``, ``batch_detail_entry``, ``warehouse_inventory`` and
``target_shipping`` on the target side; and ``lookup_rows``, which carries the small unit,
category, producer and client tables of both databases, told apart by ``db`` and ``kind``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType, StructType

from migrakit.sources.schemas import LEGACY, TARGET, struct


class SchemaMismatch(ValueError):
    """A source lacks a declared column or holds it in a type that cannot be read as declared."""


_INTEGRAL_RANK = {"byte": 1, "short": 2, "integer": 3, "long": 4}


def _readable_as(actual: DataType, declared: DataType) -> bool:
    if actual == declared:
        return True
    if isinstance(actual, IntegralType) and isinstance(declared, IntegralType):
        return _INTEGRAL_RANK[actual.typeName()] <= _INTEGRAL_RANK[declared.typeName()]
    if isinstance(declared, DecimalType):
        if isinstance(actual, DecimalType):
            return actual.scale <= declared.scale and (
                actual.precision - actual.scale <= declared.precision - declared.scale
            )
        if isinstance(actual, IntegralType):
            digits = {"byte": 3, "short": 5, "integer": 10, "long": 19}[actual.typeName()]
            return digits <= declared.precision - declared.scale
    return actual.simpleString() == declared.simpleString()


def conform(df: DataFrame, schema: StructType | str, table: str) -> DataFrame:
    """Select the declared columns in declared order and types; extra columns are ignored.

    Raises SchemaMismatch naming the table and column when one is missing or has a type that
    cannot be widened to the declared one without loss.
    """
    declared = struct(schema) if isinstance(schema, str) else schema
    actual = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in declared.fields:
        if field.name not in actual:
            raise SchemaMismatch(f"table {table}: column {field.name} is missing")
        if not _readable_as(actual[field.name], field.dataType):
            raise SchemaMismatch(
                f"table {table}: column {field.name} is {actual[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
        c = F.col(field.name)
        if actual[field.name] != field.dataType:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def table_scan(spark: SparkSession, path: str, schema: StructType | str, table: str) -> DataFrame:
    """Read a Parquet table and check it against its declared schema (see ``conform``)."""
    return conform(spark.read.parquet(path), schema, table)


def landed_scan(spark: SparkSession, data_dir: str, name: str, schema: StructType | str) -> DataFrame:
    """A landed table of a data folder under its declared schema."""
    return conform(read_landed(spark, data_dir, name), schema, name)


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


class LazyTables(Mapping):
    """Named tables that are opened on first use, so a job only lists the files it reads."""

    def __init__(self, loaders: Mapping[str, Callable[[], DataFrame]]):
        self._loaders = dict(loaders)
        self._open: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._open:
            self._open[name] = self._loaders[name]()
        return self._open[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._loaders)

    def __len__(self) -> int:
        return len(self._loaders)


def read_landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table of a data folder, with all files that have landed by now."""
    return spark.read.parquet(_path(data_dir, name))


def _lookup(spark: SparkSession, data_dir: str, db: str, kind: str) -> DataFrame:
    return read_landed(spark, data_dir, "lookup_rows").where(
        (F.col("db") == F.lit(db)) & (F.col("kind") == F.lit(kind))
    )


def legacy_database(spark: SparkSession, data_dir: str) -> LazyTables:
    """The seven legacy tables, named as in the legacy database, under their declared schemas."""
    landed = {
        "product": "legacy_product",
        "producer": "legacy_producer",
        "client": "legacy_client",
        "product_entry": "product_entry",
        "shipping": "legacy_shipping",
    }

    def lookup(kind: str, table: str, name_col: str) -> Callable[[], DataFrame]:
        return lambda: conform(
            _lookup(spark, data_dir, "legacy", kind).select("id", F.col("name").alias(name_col)),
            LEGACY[table],
            table,
        )

    def scan(table: str) -> Callable[[], DataFrame]:
        return lambda: conform(read_landed(spark, data_dir, landed[table]), LEGACY[table], table)

    loaders = {
        "product_unit": lookup("product_unit", "product_unit", "unit_name"),
        "product_category": lookup("product_category", "product_category", "category_name"),
    }
    loaders.update({name: scan(name) for name in landed})
    return LazyTables({name: loaders[name] for name in LEGACY})


# Target table -> landed dataset that holds it; shipping_details has none yet.
LANDED_TARGET = {
    "product_unit": "lookup_rows",
    "product_category": "lookup_rows",
    "producer": "lookup_rows",
    "client": "lookup_rows",
    "sample_product": "sample_product",
    "batch_entry": "batch_entry",
    "batch_detail_entry": "batch_detail_entry",
    "warehouse_inventory": "warehouse_inventory",
    "shipping": "target_shipping",
}


def with_landed_names(report: DataFrame, column: str = "target_table") -> DataFrame:
    """A report on target tables with each table named like the landed dataset that holds it."""
    return report.replace(LANDED_TARGET, subset=[column])


def _with_audit(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"version": F.lit(0).cast("long"), "last_updated": F.col("date_created")}
    )


def target_database(spark: SparkSession, data_dir: str) -> LazyTables:
    """The target tables as landed by earlier runs, in the full target layout.

    Unit, category, producer and client rows come from ``lookup_rows`` and carry only what
    it holds (id, code, name, creation time); other columns are NULL. ``shipping_details``
    starts empty.
    """
    def from_lookup(kind: str, table: str, mapping: dict[str, str]) -> DataFrame:
        base = _lookup(spark, data_dir, "target", kind)
        df = _with_audit(base.select("id", "code", "name", "date_created"))
        cols = {f.name: f.dataType for f in struct(TARGET[table]).fields}
        out = []
        for name, dtype in cols.items():
            src = mapping.get(name, name)
            out.append((F.col(src) if src in df.columns else F.lit(None)).cast(dtype).alias(name))
        return df.select(*out)

    landed = {table: name for table, name in LANDED_TARGET.items() if name != "lookup_rows"}

    def scan(table: str) -> Callable[[], DataFrame]:
        return lambda: conform(read_landed(spark, data_dir, landed[table]), TARGET[table], table)

    loaders: dict[str, Callable[[], DataFrame]] = {
        "product_unit": lambda: from_lookup("product_unit", "product_unit", {"unit_code": "code", "unit_name": "name"}),
        "product_category": lambda: from_lookup(
            "product_category", "product_category", {"category_code": "code", "name": "name"}
        ),
        "producer": lambda: from_lookup("producer", "producer", {"code": "code", "name": "name"}),
        "client": lambda: from_lookup("client", "client", {"name": "name"}),
        "shipping_details": lambda: spark.createDataFrame([], struct(TARGET["shipping_details"])),
    }
    loaders.update({name: scan(name) for name in landed})
    return LazyTables(loaders)


def stock_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed stock sheet: row_no (file position) and the five text columns."""
    return landed_scan(
        spark, data_dir, "stock_sheet", "row_no bigint, Code string, Area string, Particular string, Qty string, Rate string"
    )
