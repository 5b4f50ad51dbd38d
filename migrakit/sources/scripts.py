"""INSERT scripts: render a change set as one SQL statement per row, for review or replay.

Text values become double-quoted literals with backslash and double quote doubled (MySQL
style), NULL becomes the bare word NULL, numbers and booleans stay unquoted, and times are
written to whole seconds. The rendering is one ``concat`` per row inside Spark.

A script that people have reviewed and corrected can be replayed: its statements are read back into
rows, all of them or none.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from migrakit.functions.text import sql_literal
from migrakit.functions.values import format_timestamp
from migrakit.operators.running import running_sum
from migrakit.session import ensure_checkpoint_dir
from migrakit.sources import fs
from migrakit.sources.schemas import struct
from migrakit.sources.store import TargetStore

# Literals as written below. Possessive, so that long texts need no stack.
TEXT_LITERAL = r'"(?:[^"\\]++|""|\\\\)*+"'
_LITERAL = rf"(?:{TEXT_LITERAL}|NULL|-?[0-9]++(?:\.[0-9]++)?+)"


class UnreadableScript(ValueError):
    """A statement of a script can't be turned into a row of its table."""


def _value(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return sql_literal(format_timestamp(c))
    if isinstance(dtype, DateType):
        return sql_literal(F.date_format(c, "yyyy-MM-dd"))
    if isinstance(dtype, BooleanType):
        return F.when(c.isNull(), F.lit("NULL")).otherwise(F.when(c, F.lit("1")).otherwise(F.lit("0")))
    if isinstance(dtype, (NumericType, DecimalType)):
        return F.coalesce(c.cast("string"), F.lit("NULL"))
    return sql_literal(c.cast("string"))


def insert_statements(df: DataFrame, table: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One ``insert into table(cols) values (...);`` per row, as column ``statement``."""
    cols = list(columns or df.columns)
    values = [_value(df, c) for c in cols]
    parts: list[Column] = [F.lit(f"insert into {table}({','.join(cols)}) values (")]
    for i, v in enumerate(values):
        if i:
            parts.append(F.lit(","))
        parts.append(v)
    parts.append(F.lit(");"))
    return df.select(F.concat(*parts).alias("statement"))


def read_statements(spark: SparkSession, path: str) -> DataFrame:
    """The statements of the current script under ``path``, as column ``statement``; blank lines are skipped.

    A text value may hold line breaks, so a line ends its statement only where the double quotes up
    to there are even in number. Files are split as usual: quotes are summed up per stretch of lines.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    lines = (
        spark.read.option("lineSep", "\n")
        .text(fs.latest_generation(spark, path))
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("line"),
            "value",
            (quotes % 2).alias("odd"),
        )
    )
    counted = running_sum(lines, "file", ["block", "line"], odd_so_far=F.col("odd")).checkpoint()
    open_end = counted.groupBy("file").agg(F.sum("odd").alias("odd")).where("odd % 2 = 1").first()
    if open_end:
        raise UnreadableScript(f"{open_end.file}: a text value has no closing quote")
    whole = (F.col("odd") == 0) & (F.col("odd_so_far") % 2 == 0)
    # The lines of a broken statement start and end with an odd number of quotes, in turns.
    statement = F.floor((F.col("odd_so_far") - F.col("odd")) / 2)
    pieces = F.array_sort(F.collect_list(F.struct("block", "line", "value")))
    joined = (
        counted.where(~whole)
        .groupBy("file", statement.alias("number"))
        .agg(F.array_join(F.transform(pieces, lambda p: p["value"]), "\n").alias("statement"))
    )
    single = counted.where(whole & (F.btrim("value", F.lit(" \t\r")) != "")).select(F.col("value").alias("statement"))
    return single.union(joined.select("statement"))


def parse_inserts(statements: DataFrame, table: str, layout: str) -> DataFrame:
    """Rows of ``table`` from INSERT statements, in any order of columns; columns not named are NULL.

    Raises UnreadableScript if a statement has another form, names a column that ``layout`` (DDL)
    lacks or names one twice, or holds a value that doesn't fit its column.
    """
    ensure_checkpoint_dir(statements.sparkSession)
    fields = struct(layout).fields
    form = rf"\Ainsert into {re.escape(table)}\(([^()]*+)\) values \(({_LITERAL}(?:,{_LITERAL})*+)\);\s*\z"
    parts = statements.select(
        "statement",
        F.split(F.regexp_extract("statement", form, 1), ",").alias("names"),
        F.regexp_extract_all(F.regexp_extract("statement", form, 2), F.lit(_LITERAL), F.lit(0)).alias("literals"),
    )
    known = F.array(*[F.lit(f.name) for f in fields])
    readable = (
        (F.size("names") == F.size("literals"))
        & (F.size(F.array_distinct("names")) == F.size("names"))
        & (F.size(F.array_except("names", known)) == 0)
    )
    values = []
    for field in fields:
        place = F.array_position("names", field.name)
        literal = F.when(place > 0, F.try_element_at("literals", place.cast("int")))
        inner = F.replace(F.substr(literal, F.lit(2), F.length(literal) - 2), F.lit('""'), F.lit('"'))
        text = F.when(literal.startswith('"'), F.replace(inner, F.lit("\\\\"), F.lit("\\"))).when(literal != "NULL", literal)
        value = text if isinstance(field.dataType, StringType) else text.try_cast(field.dataType)
        readable = readable & (text.isNull() | value.isNotNull())
        values.append(value.alias(field.name))
    parsed = parts.select("statement", readable.alias("readable"), F.struct(*values).alias("row")).checkpoint()
    wrong = parsed.where("NOT readable").select(F.left("statement", F.lit(300))).first()
    if wrong:
        raise UnreadableScript(f"not a row of {table}: {wrong[0]}")
    return parsed.select("row.*")


def replay_inserts(store: TargetStore, table: str, path: str) -> int:
    """Append the rows of the script under ``path`` to a table, one per statement; return their number.

    Repeated statements count each. One that can't be read stops the replay before anything is appended.
    """
    return store.append(table, parse_inserts(read_statements(store.spark, path), table, store.layouts[table]))
