"""Every query that has a SQL statement of its result returns exactly that result."""

from __future__ import annotations

import pytest

from contrail.plans import jobs
from contrail.plans.oracle import oracle_queries
from tests.compare import assert_same_rows
from tests.conftest import duckdb_over

STATEMENTS = oracle_queries()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_its_sql(spark, data_root, folder, name):
    tables_dir = f"{data_root}/{folder}"
    got = getattr(jobs, name)(spark, tables_dir).toPandas()
    expected = duckdb_over(tables_dir).execute(STATEMENTS[name]).df()
    assert_same_rows(got, expected)
