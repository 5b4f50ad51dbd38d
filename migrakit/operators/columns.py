"""Projection helpers: column mapping, constant defaults, audit stamps, NULL defaults."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def map_columns(df: DataFrame, mapping: Mapping[str, str | Column]) -> DataFrame:
    """Select, rename and reorder: output column ``name`` <- source column or expression."""
    return df.select(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in mapping.items()])


def constant_defaults(df: DataFrame, defaults: Mapping[str, tuple[object, str]]) -> DataFrame:
    """Add target-only columns holding a typed constant: {name: (value, spark type)}."""
    return df.withColumns({k: F.lit(v).cast(t) for k, (v, t) in defaults.items()})


def run_timestamp(value: datetime | None = None) -> datetime:
    """The one audit time of a run: the given value, or now, to whole seconds."""
    return (value or datetime.now()).replace(microsecond=0)


def timestamp_literal(value: datetime) -> Column:
    """A wall-clock time as a ``timestamp_ntz`` literal, the same on every machine.

    A naive datetime given to ``F.lit`` is read in the machine's time zone and cast back in the
    session's, which shifts it wherever the two differ; going through its text does not. An
    aware datetime keeps its wall-clock reading.
    """
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def audit_columns(df: DataFrame, run_ts: datetime) -> DataFrame:
    """Stamp version = 0 and date_created = last_updated = ``run_ts`` (one value per run)."""
    ts = timestamp_literal(run_ts)
    return df.withColumns(
        {"version": F.lit(0).cast("long"), "date_created": ts, "last_updated": ts}
    )


def null_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL by a default per column; present values, '' included, are kept.

    Floating point NaN counts as missing too, since ``coalesce`` alone would keep it.
    """
    out = {}
    types = dict(df.dtypes)
    for name, value in defaults.items():
        c = F.col(name)
        if types[name] in ("double", "float"):
            c = F.when(F.isnan(c), F.lit(None)).otherwise(c)
        out[name] = F.coalesce(c, F.lit(value).cast(types[name]))
    return df.withColumns(out)
