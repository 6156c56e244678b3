"""Each query with a DuckDB statement beside its code returns the same rows as the statement."""

import os

import pytest

from botsift import jobs
from botsift.reference_sql import reference_sql
from tests.support import diff_rows, duckdb_rows

STATEMENTS = reference_sql()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_statement(spark, name):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    df = getattr(jobs, name)(spark, tables)
    cols, want = duckdb_rows(STATEMENTS[name], tables)
    assert list(cols) == df.columns
    assert diff_rows([tuple(r) for r in df.collect()], want) == ""
