import pytest
from pyspark.sql import functions as F

from migrakit.operators.aggregates import (
    DuplicateKeyError,
    duplicate_rows,
    group_first,
    group_sum,
    require_unique,
    unique_key_check,
)
from migrakit.operators.ids import assign_ids
from migrakit.operators.joins import skew_join
from migrakit.operators.keys import (
    SentinelError,
    key_difference,
    key_map,
    missing_rows,
    missing_rows_trimmed,
    remap_foreign_key,
    semi_filter,
    sentinel_id,
)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


@pytest.fixture(scope="module")
def skewed(spark):
    # A third of the left rows carry key "hot"; NULL keys and unmatched keys are included.
    left = [(i, "hot" if i % 3 == 0 else (None if i % 17 == 0 else f"k{i % 11}")) for i in range(600)]
    right = [("hot", 1), ("hot", 2), ("k1", 3), ("k2", 4), ("nomatch", 5), (None, 6)]
    return (
        spark.createDataFrame(left, "lid bigint, lk string"),
        spark.createDataFrame(right, "rk string, rv bigint"),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_equals_plain_join(skewed, how):
    left, right = skewed
    plain = left.join(right, left["lk"] == right["rk"], how)
    salted = skew_join(left, right, "lk", "rk", how, candidates=2, salts=5)
    assert rows(salted.select(*plain.columns)) == rows(plain)


def test_skew_join_spreads_the_hot_key(skewed):
    left, right = skewed
    salted = skew_join(left, right, "lk", "rk", "inner", candidates=1, salts=4)
    assert "Cartesian" not in salted._jdf.queryExecution().executedPlan().toString()
    assert salted.where(F.col("lk") == "hot").count() == 400


def test_missing_rows_is_null_safe_and_keeps_repeats(spark):
    src = spark.createDataFrame([("a",), ("a",), (None,), ("B",)], "k string")
    tgt = spark.createDataFrame([("b",), ("x",)], "k string")
    assert rows(missing_rows(src, "k", tgt, "k")) == [("B",), ("a",), ("a",), (None,)]
    tgt_null = spark.createDataFrame([(None,)], "k string")
    assert rows(missing_rows(src, "k", tgt_null, "k")) == [("B",), ("a",), ("a",)]


def test_missing_rows_trimmed_compares_trimmed_keys(spark):
    src = spark.createDataFrame([(" P1",), ("P2 ",)], "k string")
    tgt = spark.createDataFrame([("P1　",)], "k string")
    assert rows(missing_rows_trimmed(src, "k", tgt, "k")) == [("P2 ",)]


def test_semi_filter_keeps_each_source_row_once(spark):
    src = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "id bigint, k string")
    keys = spark.createDataFrame([("a",), ("a",)], "k string")
    assert rows(semi_filter(src, "k", keys, "k", skewed=True)) == [(1, "a"), (2, "a")]


def test_key_difference_is_distinct_and_treats_null_as_value(spark):
    a = spark.createDataFrame([("x",), ("x",), (None,), ("y",)], "k string")
    b = spark.createDataFrame([("y",)], "k string")
    assert rows(key_difference(a, "k", b, "k")) == [("x",), (None,)]


def test_remap_with_fallback_and_fan_out(spark):
    legacy = spark.createDataFrame([(1, " kg"), (2, "box")], "id bigint, name string")
    target = spark.createDataFrame([(10, "kg"), (11, "kg "), (12, "Box")], "id bigint, name string")
    fact = spark.createDataFrame([("p1", 1), ("p2", 2), ("p3", None), ("p4", 99)], "item string, unit bigint")
    mapping = key_map(legacy, "id", "name", target, "id", "name")
    out = remap_foreign_key(fact, "unit", mapping, "unit_id", fallback=1)
    assert rows(out) == [("p1", 1, 10), ("p1", 1, 11), ("p2", 2, 1), ("p3", None, 1), ("p4", 99, 1)]


@pytest.mark.parametrize("codes", [["kg"], ["none", "none"]])
def test_sentinel_must_exist_once(spark, codes):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(codes)], "id bigint, code string")
    with pytest.raises(SentinelError, match="product_unit"):
        sentinel_id(df, "code", "id", "product_unit")


def test_group_sum_drops_null_keys_and_zero_fills(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("b", 2), ("b", 3), (None, 9)], "k string, q bigint")
    assert rows(group_sum(df, "k", "q", "q")) == [("a", 0), ("b", 5)]


def test_group_first_follows_order_not_arrival(spark):
    df = spark.createDataFrame([(3, "p", "late"), (1, "p", None), (2, "p", ""), (5, "q", None)], "id bigint, k string, v string")
    assert rows(group_first(df.repartition(3), "k", "v", "id")) == [("p", ""), ("q", None)]


def test_duplicate_rows_and_uniqueness(spark):
    df = spark.createDataFrame([(1, "A"), (2, "A"), (3, None), (4, None), (5, "B")], "n bigint, k string")
    assert [r[0] for r in sorted(duplicate_rows(df, "k").collect())] == [1, 2, 3, 4]
    check = unique_key_check(df, "k").first()
    assert (check["lines"], check["distinct_codes"], check["is_unique"]) == (5, 3, False)
    with pytest.raises(DuplicateKeyError, match="sheet"):
        require_unique(df, "k", "sheet")


def test_assign_ids_dense_ordered_and_stable(spark):
    df = spark.createDataFrame([(f"c{i:03d}", i % 4) for i in range(97)], "code string, p bigint")
    first = assign_ids(df.repartition(7), ["code"], 40, partitions=5)
    second = assign_ids(df.repartition(3), ["code"], 40, partitions=4)
    got = sorted((r["code"], r["id"]) for r in first.collect())
    assert [i for _, i in got] == list(range(41, 138))
    assert got == sorted((r["code"], r["id"]) for r in second.collect())


def test_assign_ids_on_empty_input(spark):
    df = spark.createDataFrame([], "code string")
    assert assign_ids(df, ["code"], 5).count() == 0


def test_assign_ids_leaves_the_callers_cache_as_it_was(spark):
    from pyspark import StorageLevel

    plain = spark.createDataFrame([("b",), ("a",)], "code string")
    assign_ids(plain, ["code"], 0).count()
    assert plain.storageLevel == StorageLevel.NONE
    cached = spark.createDataFrame([("d",), ("c",)], "code string").persist(StorageLevel.MEMORY_ONLY)
    cached.count()
    got = sorted((r["code"], r["id"]) for r in assign_ids(cached, ["code"], 0).collect())
    assert got == [("c", 1), ("d", 2)]
    assert cached.storageLevel == StorageLevel.MEMORY_ONLY
    cached.unpersist()


from hypothesis import given, settings
from hypothesis import strategies as st

keys_strategy = st.lists(st.one_of(st.none(), st.sampled_from(["a", "b", "c", "d"])), min_size=0, max_size=40)


@settings(max_examples=12, deadline=None)
@given(left_keys=keys_strategy, right_keys=keys_strategy, how=st.sampled_from(["inner", "left", "left_semi", "left_anti"]))
def test_skew_join_property(spark, left_keys, right_keys, how):
    left = spark.createDataFrame([(i, k) for i, k in enumerate(left_keys)], "lid bigint, lk string")
    right = spark.createDataFrame([(k, i) for i, k in enumerate(right_keys)], "rk string, rv bigint")
    plain = left.join(right, left["lk"] == right["rk"], how)
    salted = skew_join(left, right, "lk", "rk", how, candidates=2, salts=3, hot_from=left.select("lk"))
    assert rows(salted.select(*plain.columns)) == rows(plain)


def test_recommended_settings_fill_only_what_is_unset(spark):
    from migrakit.session import apply_recommended

    key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    assert apply_recommended(spark) == {}
    spark.conf.unset(key)
    assert apply_recommended(spark) == {key: "true"}
    spark.conf.set(key, "false")
    assert apply_recommended(spark) == {}
    assert spark.conf.get(key) == "false"
    spark.conf.set(key, "true")


def test_audit_stamp_does_not_shift_with_the_session_time_zone(spark):
    from datetime import datetime

    from migrakit.operators.columns import audit_columns

    run_ts = datetime(2024, 3, 10, 2, 30, 0)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/New_York", "Asia/Kolkata", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = audit_columns(spark.range(1), run_ts).first()
            assert (row.version, row.date_created, row.last_updated) == (0, run_ts, run_ts)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_within_rows_bound_is_inclusive(spark):
    from migrakit.operators.joins import bounded_broadcast, within_rows

    df = spark.range(3)
    assert within_rows(df, 3) and not within_rows(df, 2) and within_rows(df.limit(0), 0)
    assert "broadcast" not in bounded_broadcast(df, 2)._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" in bounded_broadcast(df, 3)._jdf.queryExecution().analyzed().toString().lower()
