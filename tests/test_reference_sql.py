"""Each query that has reference SQL returns exactly the rows the SQL states."""

from __future__ import annotations

import os

import pytest

from shelfscan import catalog
from shelfscan.oracles import oracle_queries
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_root

SQL = oracle_queries()
FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, folder, name):
    tables_dir = os.path.join(data_root(), folder)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {folder} tables")
    got = getattr(catalog, name)(spark, tables_dir).collect()
    want = duckdb_rows(SQL[name], tables_dir)
    assert_same_rows(got, want)
