"""Similar names, references, extracts and changes since a snapshot, on small tables made up here."""

import random

from pyspark.sql import functions as F

from migrakit.plans import extract, runner
from migrakit.plans.names import similar_names
from migrakit.plans.references import find_references
from migrakit.sources.store import TargetStore
from migrakit.sources.tables import legacy_database, target_database
from tests.test_corrections import RUN


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_names_equal_comparing_all_pairs(spark):
    rng = random.Random(11)
    names = ["", "ab", "Ab", "żółć", "aaaaa"]
    for length in (4, 5, 9, 10, 12, 30, 31, 32, 33, 34, 35, 60):
        for _ in range(4):
            base = "".join(rng.choices("abc é", k=length))
            names.append(base)
            for _ in range(4):
                text = list(base)
                for _ in range(rng.randint(1, 3)):
                    at = rng.randrange(len(text))
                    text[at : at + rng.randint(0, 1)] = rng.choices("abcX", k=rng.randint(0, 1))
                names.append("".join(text))
    rows = [("client", n, i % 2 == 0) for i, n in enumerate([*names, *names[:9]])] + [("client", None, True), ("producer", names[9], True)]
    got = similar_names(spark.createDataFrame(rows, "entity string, name string, in_target boolean")).collect()
    in_target = {n: any(t for _, m, t in rows[:-1] if m == n) for n in names}
    expected, distinct = set(), sorted(set(names))
    for i, a in enumerate(distinct):
        for b in distinct[i + 1 :]:
            distance = edits(a.lower(), b.lower())
            if distance <= 2 and 5 * distance <= min(len(a), len(b)):
                expected.add(("client", a, b, distance, in_target[a], in_target[b]))
    assert {tuple(r) for r in got} == expected and len(got) == len(expected) > 50


def test_references_are_found_with_their_broken_values(spark):
    parent = spark.createDataFrame([(i, f"k{i}") for i in range(100, 120)], "id long, code string")
    child = spark.createDataFrame([(100 + i % 10, f" k{100 + i % 7} ", i % 3) for i in range(95)] + [(7, "", None)] * 5, "parent int, code string, n int")
    found = {tuple(r) for r in find_references({"parent": parent, "child": child}).collect()}
    assert found == {("child", "parent", "parent", "id", 100, 5), ("child", "code", "parent", "code", 95, 0)}
    assert find_references({"parent": parent.limit(0), "child": child}).count() == 0


def test_extract_can_be_migrated_and_breaks_no_reference(spark, small_dir, tmp_path):
    legacy = legacy_database(spark, small_dir)
    producer = extract.busiest_producer(legacy["product_entry"], legacy["producer"])
    rows = extract.consistent_extract(legacy, producer, str(tmp_path / "extract"))
    part = legacy_database(spark, str(tmp_path / "extract"))
    assert rows.count() == sum(df.count() for df in part.values()) > 0
    for table, column, parent in (("product", "unit", "product_unit"), ("product", "category", "product_category"), ("product_entry", "producer", "producer")):
        open_here, open_there = (
            db[table].where(F.col(column).isNotNull()).join(db[parent].select(F.col("id").alias(column)), column, "left_anti").select(column).distinct()
            for db in (part, legacy)
        )
        assert open_here.subtract(open_there).isEmpty()
    store = TargetStore(spark, str(tmp_path / "target"), target_database(spark, small_dir))
    assert runner.migrate_all(part, store, RUN).count() == 5
    assert extract.consistent_extract(legacy, None, str(tmp_path / "none")).count() == 0


def test_forms_of_similar_names_are_never_broadcast(spark, tmp_path):
    # A short file of names, which the planner would broadcast; their forms are hundreds of times as many.
    names = spark.createDataFrame([("client", f"Made Up Trading {n}", False) for n in range(40)], "entity string, name string, in_target boolean")
    names.write.parquet(str(tmp_path / "names"))
    plan = similar_names(spark.read.parquet(str(tmp_path / "names")))._jdf.queryExecution().sparkPlan().toString()
    joins = [line for line in plan.splitlines() if "Join [" in line and "form#" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
