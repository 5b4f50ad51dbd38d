from datetime import datetime
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from migrakit.functions import (
    WHITESPACE,
    clean_text,
    format_timestamp,
    line_total,
    lineage_key,
    recode_status,
    slug_code,
    sql_literal,
    status_id,
)


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first()["r"]


def test_whitespace_set_is_pythons():
    assert WHITESPACE == "".join(chr(i) for i in range(0x110000) if chr(i).isspace())


def test_clean_text_strips_every_unicode_space_but_keeps_inner(spark):
    assert one(spark, clean_text, WHITESPACE + "Felt  Toys" + WHITESPACE) == "Felt  Toys"
    assert one(spark, clean_text, "　\xa0") == ""
    assert one(spark, clean_text, None) is None
    assert one(spark, clean_text, "​x") == "​x"


@settings(max_examples=25, deadline=None)
@given(st.text(alphabet=st.sampled_from(list(WHITESPACE) + list("ab C#'\"")), max_size=12))
def test_clean_text_matches_str_strip_and_is_idempotent(spark, s):
    got = spark.createDataFrame([(s,)], "v string").select(
        clean_text("v").alias("once"), clean_text(clean_text("v")).alias("twice")
    ).first()
    assert got["once"] == s.strip()
    assert got["twice"] == got["once"]


def test_slug_keeps_runs_and_punctuation(spark):
    assert one(spark, slug_code, " Hand  Made & Co ") == "hand--made-&-co"
    assert one(spark, slug_code, "Qamorqa House #49") == "qamorqa-house-#49"


def test_sql_literal_escapes_and_round_trips(spark):
    value = 'it\'s 5" wide \\ ok'
    lit = one(spark, sql_literal, value)
    assert lit == '"it\'s 5"" wide \\\\ ok"'
    assert lit[1:-1].replace('""', '"').replace("\\\\", "\\") == value
    assert one(spark, sql_literal, None) == "NULL"


def test_lineage_key_is_null_for_missing_item(spark):
    df = spark.createDataFrame([(7, None), (-3, " P1 ")], "id bigint, p string")
    assert [r[0] for r in df.select(lineage_key("id", "p")).collect()] == [None, "-3__ P1 "]


def test_line_total_is_exact(spark):
    df = spark.createDataFrame([(Decimal("0.10"), 3), (None, 2), (Decimal("1.25"), None)], "c decimal(19,2), q bigint")
    out = df.select(line_total("c", "q").alias("t"))
    assert out.schema["t"].dataType.simpleString() == "decimal(38,2)"
    assert [r["t"] for r in out.collect()] == [Decimal("0.30"), None, None]


def test_status_recode_is_exact_and_passes_others_through(spark):
    values = ["accepted", "pending", "rejected", "Pending", " accepted", "2", "lost", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select(recode_status("s").alias("r"), status_id("s").alias("i")).collect()
    assert [r["r"] for r in rows] == ["1", "2", "3", "Pending", " accepted", "2", "lost", None]
    assert [r["i"] for r in rows] == [1, 2, 3, None, None, 2, None, None]


def test_format_timestamp_drops_fractions(spark):
    df = spark.createDataFrame([(datetime(2024, 3, 1, 7, 5, 9, 999999),)], "t timestamp_ntz")
    assert df.select(format_timestamp("t")).first()[0] == "2024-03-01 07:05:09"
