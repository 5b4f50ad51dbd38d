"""What every job returns, and how refused rows are recorded."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from migrakit.operators.columns import audit_columns
from migrakit.operators.ids import max_id
from migrakit.operators.keys import missing_rows

REJECT_COLUMNS = ("job", "source_key", "reason")


@dataclass
class JobResult:
    """Rows to append to ``target_table`` and the source rows the job refused.

    A job that finds both by the same joins also gives them together, as ``decided`` (without
    audit columns), for a run that needs both; ``refused_early`` are the rejects not among them.
    ``in_ranges`` tells that ``decided`` is range-partitioned by the first column that orders new ids.
    """

    job: str
    target_table: str
    rows: DataFrame
    rejects: DataFrame
    decided: DataFrame | None = None
    refused_early: DataFrame | None = None
    in_ranges: bool = False


def rejected(df: DataFrame, job: str, key: Column, reason: Column | str) -> DataFrame:
    """Reject rows of ``df``: one (job, source_key, reason) row each."""
    return df.select(
        F.lit(job).alias("job"), key.cast("string").alias("source_key"), F.lit(reason).alias("reason")
    )


def decide(
    job: str,
    target_table: str,
    source: DataFrame,
    row: dict[str, Column],
    reason: Column,
    refused_early: DataFrame,
    run_ts: datetime,
    ranges: DataFrame | None = None,
) -> JobResult:
    """Make a target ``row`` of each source row without a ``reason`` to refuse it, and rejects, named by id, of the others.

    ``ranges`` may give the same source rows range-partitioned as a run needs them to number the new ones.
    """
    accepted = reason.isNull()
    rows = audit_columns(source.where(accepted).select(*[c.alias(name) for name, c in row.items()]), run_ts)
    refused = rejected(source.where(~accepted), job, F.col("id"), reason)
    decided = (source if ranges is None else ranges).select(
        *[F.when(accepted, c).alias(name) for name, c in row.items()],
        F.when(~accepted, F.col("id").cast("string")).alias("source_key"),
        reason.alias("reason"),
    )
    return JobResult(job, target_table, rows, refused_early.unionByName(refused), decided, refused_early, ranges is not None)


def mark_headers_with_lines(headers: DataFrame, header_id: str, lines: DataFrame) -> DataFrame:
    """Add ``__has_lines``: true for headers that a line names in its column ``header_id``, else NULL.

    Headers with a higher id than any header that has lines, such as those just loaded, need no join
    for that. Lines that name an id beyond all headers belong to none of them.
    """
    newest = max_id(lines.where(F.col(header_id) <= max_id(headers, header_id)), header_id)
    have_lines = lines.select(header_id).distinct().withColumn("__has_lines", F.lit(True))
    older = headers.where(F.col(header_id) <= newest).join(have_lines, header_id, "left")
    newer = headers.where(F.col(header_id).isNull() | (F.col(header_id) > newest))
    return older.unionByName(newer.withColumn("__has_lines", F.lit(None).cast("boolean")))


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def blank_key(c: Column) -> Column:
    """A natural key that is NULL, or empty once trimmed."""
    return c.isNull() | (c == F.lit(""))


def missing_by_key(src: DataFrame, src_key: str, tgt: DataFrame, tgt_key: Column) -> DataFrame:
    """Rows of ``src`` whose (already cleaned) key equals no ``tgt_key`` value of ``tgt``."""
    return missing_rows(src, src_key, tgt.select(tgt_key.alias("__target_key")), "__target_key")


def sql_trim(expr: str) -> str:
    """The trim used in reference SQL (DuckDB), with the same white-space set as ``clean_text``."""
    from migrakit.functions.text import WHITESPACE

    return f"trim({expr}, '{WHITESPACE}')"


# The stamp the reference SQL below assumes; ready-made runs use it when no run_ts is given.
REFERENCE_RUN_TS = datetime(2024, 1, 1, 0, 0, 0)
SQL_TS = f"TIMESTAMP '{REFERENCE_RUN_TS:%Y-%m-%d %H:%M:%S}'"
SQL_AUDIT = f"CAST(0 AS BIGINT) AS version, {SQL_TS} AS date_created, {SQL_TS} AS last_updated"


def sql_present(c: str) -> str:
    """SQL test that a sheet value is neither NULL, '' nor 'NA'."""
    return f"({c} IS NOT NULL AND {c} NOT IN ('', 'NA'))"


def sql_lookup(db: str, kind: str) -> str:
    return f"(SELECT * FROM lookup_rows WHERE db = '{db}' AND kind = '{kind}')"
