import glob
import os

import pytest
from migrakit.sources.scripts import UnreadableScript, insert_statements, replay_inserts
from migrakit.sources.store import TargetStore
from migrakit.sources.tables import SchemaMismatch, conform


def test_insert_statements(spark):
    df = spark.createDataFrame([(0, 'a"b\\', None)], "version bigint, unit_code string, unit_name string")
    got = insert_statements(df, "product_unit").first().statement
    assert got == 'insert into product_unit(version,unit_code,unit_name) values (0,"a""b\\\\",NULL);'


@pytest.mark.parametrize(
    "wrong",
    ['insert into notes(n,x) values (1,"a");', 'insert into notes(n) values (1,"a");', 'insert into notes(n,n) values (1,2);',
     'insert into notes(n) values ("one");', 'insert into notes(a) values ("a"b");', "insert into other(n) values (1);", "delete from notes;"],
)
def test_an_unreadable_statement_stops_the_replay(spark, tmp_path, wrong):
    script = tmp_path / "script.sql"
    script.write_text(f'insert into notes(n,a) values (1,"a");\n\n{wrong}\n')
    store = TargetStore(spark, str(tmp_path / "store"), layouts={"notes": "n bigint, a string"})
    with pytest.raises(UnreadableScript):
        replay_inserts(store, "notes", str(script))
    assert store.loads("notes") == []


def test_schema_check_names_table_and_column(spark):
    df = spark.createDataFrame([(1, "x")], "id int, product string")
    ok = conform(df, "id bigint, product string", "product_entry")
    assert ok.schema["id"].dataType.simpleString() == "bigint"
    for ddl, col in [("id bigint, missing string", "missing"), ("id bigint, product bigint", "product")]:
        try:
            conform(df, ddl, "product_entry")
        except SchemaMismatch as e:
            assert "product_entry" in str(e) and col in str(e)
        else:
            raise AssertionError("mismatch not detected")
