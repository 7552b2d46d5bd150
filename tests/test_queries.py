"""Tests for catalog queries against brute force on typical, edge-case, one-row and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from farflung.queries.catalog import get_all_queries, get_sql_definitions
from farflung.sources.dataset import SCHEMAS
from tests import expected, guarantees
from tests.support import assert_same_rows, get_physical_plan

QUERIES = get_all_queries()
SQL = get_sql_definitions()


def run_sql(statement, tables):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.register(
                name, pq.read_table(Path(tables.folder, f"{name}.parquet"))
            )
        return connection.sql(statement).fetchall()


@pytest.fixture(scope="module")
def outcomes(request, spark, tables):
    """Yield a (DataFrame, rows) future per selected query, run concurrently to keep cores busy."""

    def run_query(name):
        result_df = QUERIES[name](spark, tables.folder)
        return result_df, result_df.collect()

    selected_tests = (
        item for item in request.session.items if item.function is test_query
    )
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name) for name in query_names}


@pytest.mark.parametrize("name", QUERIES)
def test_query(tables, outcomes, name):
    if name == "diverse_subset" and len(tables.points()) < 15 * 32:
        with pytest.raises(ValueError, match="needs 480 points"):
            outcomes[name].result()
        return

    result_df, rows = outcomes[name].result()
    if hasattr(expected, name):
        assert_same_rows(rows, getattr(expected, name)(tables))
    else:
        getattr(guarantees, name)(rows, tables)
    if name in SQL:
        assert_same_rows(rows, run_sql(SQL[name], tables))

    plan = get_physical_plan(result_df)
    assert "Physical Plan" in plan
    assert not any(
        operator in plan for operator in ("Cartesian", "NestedLoop", "BatchEvalPython")
    )


def test_every_sql_definition_has_a_query():
    assert set(SQL) <= set(QUERIES)
