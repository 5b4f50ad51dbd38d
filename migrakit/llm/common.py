"""Small helpers shared by the corpus operations."""

from __future__ import annotations

import ctypes
import os
from collections.abc import Callable
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def utf8(text: str | Column) -> Column:
    """A text column as UTF-8 bytes, NULL as empty."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column, F.lit("")).cast("binary")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Contents of a tokenizer file, read once on the driver and shipped with the tasks.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def give_back_memory() -> None:
    """Return freed memory to the machine, since Spark keeps Python workers for later tasks.

    Does what it can: not every C library has ``malloc_trim``.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def giving_back_memory(function: Callable[[pa.Array], pa.Array]) -> Callable[[pa.Array], pa.Array]:
    """The function of an Arrow UDF, which returns what it has freed after each batch."""

    @wraps(function)
    def run(column: pa.Array) -> pa.Array:
        result = function(column)
        give_back_memory()
        return result

    return run
