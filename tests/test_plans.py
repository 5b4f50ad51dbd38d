"""Job plans stay inside the JVM and never pair rows blindly."""

import pytest

from migrakit import runs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")
JOBS = [
    "migrate_products", "migrate_receipt_headers", "enrich_receipts", "rollup_inventory",
    "migrate_shipment_headers", "consolidate_stock_sheet", "dangling_references", "migration_progress",
    "lookup_join", "semi_filter", "shipment_fanout", "approx_missing_counts",
    "unmigrated_receipt_value", "stock_recount_sheet", "slug_code_collisions", "stock_on_hand",
]


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_python_or_cartesian_nodes(spark, small_dir, name):
    plan = getattr(runs, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert not [f for f in FORBIDDEN if f in plan]


def test_scan_prunes_columns_and_pushes_filters(spark, small_dir):
    plan = runs.migrate_units(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(db), IsNotNull(kind), EqualTo(db,legacy)" in plan
    assert "ReadSchema: struct<db:string,kind:string,name:string>" in plan
