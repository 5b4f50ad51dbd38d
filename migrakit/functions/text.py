"""Text cleaning and rendering as native column expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters Python's str.isspace() accepts, in code point order: U+0009-000D,
# U+001C-001F, U+0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F,
# U+205F, U+3000. Spark's trim() strips only U+0020 and the regex class \s misses
# several of them, so trimming uses this explicit set.
WHITESPACE = (
    "\t\n\x0b\x0c\r"
    "\x1c\x1d\x1e\x1f"
    " "
    "\x85"
    "\xa0"
    "\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029"
    "\u202f"
    "\u205f"
    "\u3000"
)

# Values a stock sheet uses for "no value" besides SQL NULL.
MISSING_TOKENS = ("", "NA")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Strip leading and trailing white space (the set above); inner text is kept, NULL stays NULL."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def slug_code(c: Column | str) -> Column:
    """Trim, turn each U+0020 into '-', then lower-case: 'Hand  Made & Co' -> 'hand--made-&-co'."""
    return F.lower(F.replace(clean_text(c), F.lit(" "), F.lit("-")))


def sql_literal(c: Column | str) -> Column:
    """Render text as a double-quoted SQL literal, doubling backslashes and double quotes.

    NULL becomes the bare word NULL. Apostrophes and white space are left alone.
    """
    c = _col(c)
    escaped = F.replace(F.replace(c, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('""'))
    return F.when(c.isNull(), F.lit("NULL")).otherwise(F.concat(F.lit('"'), escaped, F.lit('"')))


def is_present(c: Column | str, missing: Iterable[str] = MISSING_TOKENS) -> Column:
    """True when a text value is neither NULL nor one of the missing-value tokens."""
    c = _col(c)
    tokens = list(missing)
    cond = c.isNotNull()
    if tokens:
        cond = cond & ~c.isin(tokens)
    return cond


def present_or_null(c: Column | str, missing: Iterable[str] = MISSING_TOKENS) -> Column:
    """The value when present, else NULL."""
    return F.when(is_present(c, missing), _col(c))
