"""Test traversal and matching queries against brute force, using the plans chosen for large tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from farflung.plans.limits import BLOCK_BYTES_KEY, BROADCAST_BYTES_KEY, TILE_POINTS_KEY
from farflung.queries.catalog import get_all_queries
from tests import expected
from tests.odd_tables import write_edge_case_tables
from tests.support import assert_same_rows, get_physical_plan, record_calls

QUERY_NAMES = [
    "kcenter",
    "kcenter_extend",
    "greedy_matching",
    "diverse_subset",
    "diversity_sweep",
]


@pytest.fixture(scope="module")
def skewed_tables(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("skewed"), 600)


def test_queries_with_small_blocks_and_no_broadcasts(
    spark, configure, skewed_tables, monkeypatch
):
    configure({BLOCK_BYTES_KEY: 16_000, TILE_POINTS_KEY: 100, BROADCAST_BYTES_KEY: 0})
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    checkpoint_calls = record_calls(monkeypatch, type(spark.range(0)), "checkpoint")

    def run_query(name):
        return get_all_queries()[name](spark, skewed_tables.folder).collect()

    with ThreadPoolExecutor(len(QUERY_NAMES)) as pool:
        for name, rows in zip(QUERY_NAMES, pool.map(run_query, QUERY_NAMES)):
            assert_same_rows(rows, getattr(expected, name)(skewed_tables))

    plans = "".join(get_physical_plan(df) for df, *_ in checkpoint_calls)
    assert "SortMergeJoin" in plans and "InMemoryTableScan" in plans
    assert not any(
        operator in plans for operator in ("Cartesian", "NestedLoop", "BatchEvalPython")
    )
