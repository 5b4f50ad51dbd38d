"""Which columns of a database refer to which keys, found from their values alone.

All values of all columns are grouped once. A value's row then lists the columns that hold it, so
matches between columns are counted without joining any two tables.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from migrakit.functions.text import clean_text
from migrakit.plans.common import union_all


def find_references(
    tables: Mapping[str, DataFrame], *, unique: float = 0.9, found: float = 0.9, used: float = 0.1
) -> DataFrame:
    """One row per column that refers to a key of another table: its values, and those not in the key.

    A key has at least 2 values, a share ``unique`` of them distinct. A column refers to it if a
    share ``found`` of its values occur there, and a share ``used`` of the key's distinct values occur
    in the column. Text and integer columns count. Texts are compared trimmed and never equal an
    integer; NULL and blank texts are no values.
    """
    columns = [
        (table, field.name, isinstance(field.dataType, StringType))
        for table, df in tables.items()
        for field in df.schema.fields
        if isinstance(field.dataType, (StringType, IntegralType))
    ]
    values = union_all(
        [
            tables[table].select(
                F.lit(number).alias("column"), F.lit(is_text).alias("is_text"),
                (clean_text(name) if is_text else F.col(name).cast("string")).alias("value"),
            )
            for number, (table, name, is_text) in enumerate(columns)
        ]
    ).where("value <> ''")
    counted = values.groupBy("is_text", "value", "column").agg(F.count(F.lit(1)).alias("n"))
    # One entry per column at most, however often it holds the value.
    holders = counted.groupBy("is_text", "value").agg(F.collect_list(F.struct("column", "n")).alias("held"))
    pairs = holders.select(F.explode("held").alias("a"), "held").select("a", F.explode("held").alias("b"))
    matches = pairs.groupBy(F.col("a.column").alias("a"), F.col("b.column").alias("b")).agg(
        F.sum("a.n").alias("matched"), F.count(F.lit(1)).alias("shared")
    )
    rows = matches.collect()  # one row per pair of columns
    size = {r["a"]: (r["matched"], r["shared"]) for r in rows if r["a"] == r["b"]}
    report = []
    for r in rows:
        (table, name, _), (key_table, key, _) = columns[r["a"]], columns[r["b"]]
        filled, (key_values, key_distinct) = size[r["a"]][0], size[r["b"]]
        is_key = key_values >= 2 and key_distinct >= unique * key_values
        if table != key_table and is_key and r["matched"] >= found * filled and r["shared"] >= used * key_distinct:
            report.append((table, name, key_table, key, filled, filled - r["matched"]))
    return holders.sparkSession.createDataFrame(
        report, "from_table string, from_column string, to_table string, to_column string, filled long, broken long"
    )
