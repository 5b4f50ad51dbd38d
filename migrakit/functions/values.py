"""Keys, money, status codes and time rendering as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(19,2)"
TOTAL = "decimal(38,2)"

# Shipment status words and the target's numeric status ids.
STATUS_CODES = {"accepted": 1, "pending": 2, "rejected": 3}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lineage_key(legacy_id: Column | str, item: Column | str) -> Column:
    """'<id>__<item>', the code a target row keeps to recognise its legacy source.

    The id is written in plain decimal digits and the item exactly as stored. A NULL item
    gives NULL, never the text 'None'.
    """
    return F.concat(_col(legacy_id).cast("string"), F.lit("__"), _col(item))


def line_total(price: Column | str, quantity: Column | str) -> Column:
    """price x quantity in exact decimal arithmetic, as decimal(38,2); NULL if a factor is NULL."""
    return (_col(price).cast(MONEY) * _col(quantity).cast("decimal(20,0)")).cast(TOTAL)


def recode_status(c: Column | str) -> Column:
    """Map the exact words accepted/pending/rejected to '1'/'2'/'3'; other text passes through."""
    c = _col(c)
    out = c
    for word, code in reversed(list(STATUS_CODES.items())):
        out = F.when(c == F.lit(word), F.lit(str(code))).otherwise(out)
    return out


def status_id(c: Column | str) -> Column:
    """Numeric status id: a known word, or text made only of digits; NULL for anything else."""
    recoded = recode_status(c)
    return F.when(recoded.rlike(r"^[0-9]+\z"), recoded.try_cast("int"))


def format_timestamp(c: Column | str) -> Column:
    """Render a time as yyyy-MM-dd HH:mm:ss; fractions are dropped, not rounded.

    Taken from the time's own text, so a time without zone does not shift with the session's.
    """
    return F.substring_index(_col(c).cast("string"), ".", 1)
