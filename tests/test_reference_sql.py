"""Every ready-made run that has reference SQL returns exactly the SQL's rows (DuckDB)."""

import os

import pytest

from migrakit import runs
from migrakit.oracles import ORACLE_SQL
from tests.compare import diff, duckdb_views
from tests.conftest import DATA_ROOT

# Query names whose ready-made run has another function name.
RUN_NAMES = {
    "table_scan": "table_scan_receipts",
    "clean_text": "clean_text_names",
    "slug_code": "slug_codes",
    "lineage_key": "lineage_keys",
    "line_total": "line_totals",
    "format_timestamp": "format_timestamps",
}
# Streaming runs need their input split into arriving files; tests/test_streaming.py covers them.
STREAMED = {"stream_receipt_headers", "stream_stock_sheet_inventory"}
CHECKED = sorted(set(ORACLE_SQL) - STREAMED)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dataset(request):
    path = os.path.join(DATA_ROOT, request.param)
    return path, duckdb_views(path)


@pytest.mark.parametrize("name", CHECKED)
def test_run_matches_reference_sql(spark, dataset, name):
    path, con = dataset
    run = getattr(runs, RUN_NAMES.get(name, name))
    problem = diff(run(spark, path), con, ORACLE_SQL[name])
    assert problem is None, problem
