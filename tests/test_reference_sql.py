"""Every query that has reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import os

import pytest

from sirocco.plans import runs
from sirocco.plans.sql import REFERENCE_SQL
from tests.compare import assert_same_rows, duckdb_views

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    return duckdb_views(folder)


LIBRARY_QUERIES = sorted(n for n in REFERENCE_SQL if hasattr(runs, n))


@pytest.mark.parametrize("name", LIBRARY_QUERIES)
def test_query_matches_reference_sql(spark, folder, duck, name):
    result = getattr(runs, name)(spark, folder)
    expected = duck.sql(REFERENCE_SQL[name])
    assert_same_rows(result, expected)
