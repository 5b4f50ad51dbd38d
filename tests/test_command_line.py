"""The command line runs the whole migration over a landed folder, a CSV sheet included."""

from migrakit.__main__ import main
from migrakit.sources.store import TargetStore


def test_command_line_migrates_and_imports_a_sheet(spark, small_dir, tmp_path, capsys):
    sheet = tmp_path / "sheet.csv"
    # A made-up stock sheet: a new code on two lines (quantities add up), a code with a
    # quoted comma, and a line without code.
    sheet.write_text('Code,Area,Particular,Qty,Rate\nZX-1,A1,Widget,2,1.50\nZX-1,,Widget,3,\nZX-2,B1,"Nut, small",1,0.25\n,C1,x,9,1\n')
    target = tmp_path / "target"
    main(["--data", small_dir, "--target", str(target), "--sheet", str(sheet), "--run-ts", "2024-01-01 00:00:00"])
    out = capsys.readouterr().out
    for job in ("migrate_units", "migrate_products", "migrate_clients", "import_stock_products", "import_stock_inventory"):
        assert job in out
    store = TargetStore(spark, str(target))
    intake = sorted((r.product_id, r.quantity, r.area) for r in store.read_loads("warehouse_inventory").collect())
    assert intake == [("ZX-1", 5, "A1"), ("ZX-2", 1, "B1")]
    products = sorted((r.item_no, r.name) for r in store.read_loads("sample_product").where("item_no LIKE 'ZX-%'").collect())
    assert products == [("ZX-1", "Widget"), ("ZX-2", "Nut, small")]
