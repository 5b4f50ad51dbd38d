"""Column expressions used by the migration jobs; all run inside Spark's generated code."""

from migrakit.functions.text import (
    WHITESPACE,
    clean_text,
    is_present,
    present_or_null,
    slug_code,
    sql_literal,
)
from migrakit.functions.values import (
    format_timestamp,
    line_total,
    lineage_key,
    recode_status,
    status_id,
)

__all__ = [
    "WHITESPACE",
    "clean_text",
    "format_timestamp",
    "is_present",
    "line_total",
    "lineage_key",
    "present_or_null",
    "recode_status",
    "slug_code",
    "sql_literal",
    "status_id",
]
