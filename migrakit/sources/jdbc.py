"""Relational sources and targets over JDBC.

Reads are split on a numeric column so that a large table is read by many tasks; appends
use batched inserts with one transaction per partition. The target database assigns ids,
which the jobs learn by reading the table again after each append.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    *,
    split_column: str | None = None,
    partitions: int = 64,
) -> DataFrame:
    """Read a table, in ``partitions`` ranges of ``split_column`` when one is given."""
    props = dict(properties or {})
    if split_column is None:
        return spark.read.jdbc(url, table, properties=props)
    bounds = (
        spark.read.jdbc(url, f"(select min({split_column}) lo, max({split_column}) hi from {table}) b", properties=props)
        .first()
    )
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=split_column,
        lowerBound=int(bounds["lo"]),
        upperBound=int(bounds["hi"]) + 1,
        numPartitions=partitions,
        properties=props,
    )


def read_query(spark: SparkSession, url: str, sql: str, properties: Mapping[str, str] | None = None) -> DataFrame:
    """The result of any SQL statement the database accepts."""
    return spark.read.format("jdbc").options(url=url, query=sql, **dict(properties or {})).load()


def list_tables(spark: SparkSession, url: str, schema: str, properties: Mapping[str, str] | None = None) -> DataFrame:
    """Table names of one schema, from the standard information_schema catalog."""
    sql = (
        "select table_name from information_schema.tables "
        f"where table_schema = '{schema}' and table_type = 'BASE TABLE'"
    )
    return read_query(spark, url, sql, properties).select(F.lower("table_name").alias("table_name"))


def append_table(
    df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None, batch_size: int = 5000
) -> None:
    """Append rows; the generated id column must be left out of ``df``."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.mode("append").jdbc(url, table, properties=props)


class JdbcTargetStore:
    """A relational target database with the interface of ``TargetStore`` (read / append).

    The database assigns generated ids, so an append leaves ``id`` out and the next job's
    ``read`` learns the new ids. Each change set is checkpointed to the shared checkpoint
    folder first, so the rows counted are the rows written and a retried write does not
    recompute them. Spark writes one transaction per partition; a run stopped mid-write is
    finished by running it again, since every job anti-joins on its key or parent id.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        *,
        tables: Mapping[str, str] | None = None,
        partitions: int = 64,
    ):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.tables = dict(tables or {})
        self.partitions = partitions

    def _name(self, table: str) -> str:
        return self.tables.get(table, table)

    def read(self, table: str) -> DataFrame:
        df = read_table(self.spark, self.url, self._name(table), self.properties)
        if "id" in df.columns:
            df = read_table(
                self.spark, self.url, self._name(table), self.properties, split_column="id", partitions=self.partitions
            )
        return df

    def append_accepted(
        self, table: str, decided: DataFrame, run_ts: datetime, *, in_ranges: bool = False
    ) -> tuple[int, DataFrame]:
        """As ``TargetStore.append_accepted``; the database numbers the rows, so their order does not matter."""
        from migrakit.operators.columns import audit_columns
        from migrakit.session import ensure_checkpoint_dir

        ensure_checkpoint_dir(self.spark)
        fixed = decided.checkpoint()
        accepted = audit_columns(fixed.where("reason IS NULL").drop("source_key", "reason"), run_ts)
        return self.append(table, accepted), fixed.where("reason IS NOT NULL").select("source_key", "reason")

    def append(self, table: str, rows: DataFrame, token: str | None = None) -> int:
        from migrakit.session import ensure_checkpoint_dir

        ensure_checkpoint_dir(self.spark)
        staged = rows.drop("id").checkpoint(eager=True)
        added = staged.count()
        if added:
            append_table(staged, self.url, self._name(table), self.properties)
        return added
