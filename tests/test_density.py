"""Test neighbour counts and density clustering when neighbourhoods cross cell boundaries."""

import numpy as np
import pytest

from farflung.jobs.screening import screen_points
from farflung.operators import cells
from farflung.operators.density import density_clusters, with_neighbour_counts
from farflung.plans.limits import BROADCAST_BYTES_KEY
from farflung.queries.validation import isolated_points
from farflung.sources.dataset import read_table
from tests import brute_force as bf
from tests import shapes
from tests.support import (
    assert_same_rows,
    list_checkpoint_dirs,
    create_df,
    make_indexed_points,
    create_points_df,
)


@pytest.fixture
def n_visits(monkeypatch):
    """Record the number of rows shuffled to cells in each ``CellIndex.meet`` call."""
    counts, original_meet = [], cells.CellIndex.meet

    def meet_spy(index, probe_df, *args):
        counts.append(probe_df.count())
        return original_meet(index, probe_df, *args)

    monkeypatch.setattr(cells.CellIndex, "meet", meet_spy)
    return counts


def test_isolated_points_have_exact_neighbour_counts_across_cells(spark, tiny_blocks):
    points = shapes.copies(1200, 8)
    counts = bf.neighbour_counts(points, 3)
    assert min(counts) < 3 <= max(counts)
    actual_df = with_neighbour_counts(create_points_df(spark, points), 3, 3).select(
        "id", "n_neighbours"
    )
    assert_same_rows(
        actual_df.collect(), [(i, n if n < 3 else None) for i, n in enumerate(counts)]
    )


def test_clusters_span_cells_and_border_points_break_ties_by_id(spark, tiny_blocks):
    points = make_indexed_points(np.random.default_rng(0).integers(-30, 30, (1300, 2)))
    expected = list(bf.density_clusters(points, 2, 5))
    assert {role for _, role, _ in expected} == {"core", "border", "noise"}
    assert_same_rows(
        density_clusters(create_points_df(spark, points), 2, 5).collect(), expected
    )


def test_only_points_with_too_few_local_neighbours_are_shuffled(
    spark, tiny_blocks, n_visits
):
    points = shapes.strays(2000, 8)
    initial_checkpoints = set(list_checkpoint_dirs(spark))
    actual_df = with_neighbour_counts(create_points_df(spark, points), 5, 3).where(
        "n_neighbours IS NOT NULL"
    )
    expected = [(i, n) for i, n in enumerate(bf.neighbour_counts(points, 5)) if n < 3]
    assert_same_rows(actual_df.select("id", "n_neighbours").collect(), expected)
    assert sum(n_visits) < len(points) / 4
    assert len(set(list_checkpoint_dirs(spark)) - initial_checkpoints) == 1


def test_dense_multi_cell_cluster_within_radius_shuffles_few_rows(
    spark, tiny_blocks, n_visits
):
    rng = np.random.default_rng(1)
    points = make_indexed_points(
        [*rng.normal(0, 0.01, (3000, 2)), [0.9, 0.0], [1.8, 0.0], [9.0, 9.0]]
    )
    expected = [(i, "core", 0) for i in range(3001)] + [
        (3001, "border", 0),
        (3002, "noise", None),
    ]
    assert_same_rows(
        density_clusters(create_points_df(spark, points), 1, 5).collect(), expected
    )
    assert sum(n_visits) < len(points) / 10


def test_clustering_with_multilevel_partitioning_and_no_broadcasts(
    spark, tiny_blocks, configure, monkeypatch
):
    monkeypatch.setattr(cells, "_MAX_DEPTH_PER_LEVEL", 2)
    configure({BROADCAST_BYTES_KEY: 0})
    points = make_indexed_points(np.random.default_rng(2).integers(-7, 7, (600, 3)))
    expected = list(bf.density_clusters(points, 1.5, 4))
    assert len({cluster for _, _, cluster in expected}) > 3
    assert_same_rows(
        density_clusters(create_points_df(spark, points), 1.5, 4).collect(), expected
    )


def test_screening_writes_every_row_exactly_once(spark, odd, tmp_path):
    isolated_points(spark, odd.folder, str(tmp_path))
    input_df = read_table(spark, odd.folder, "points")
    valid_df, quarantine_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("points", "quarantine")
    )
    output_df = valid_df.union(quarantine_df.select(*input_df.columns))
    assert sorted(map(str, output_df.collect())) == sorted(map(str, input_df.collect()))
    assert {row.reason for row in quarantine_df.collect()} <= {"isolated", "faulty_vec"}


def test_screening_preserves_input_columns_with_conflicting_names(spark, tmp_path):
    rows = [
        (i, vec, "a", "b", "c") for i, vec in enumerate([[0.0], [1.0], [9.0], None])
    ]
    schema = "id long, vec array<double>, Reason string, input_reason string, n_neighbours string"
    quarantine_df = screen_points(
        create_df(spark, rows, schema), str(tmp_path), 1, 2.0, 1
    )
    assert quarantine_df.columns[2:5] == [
        "input_input_Reason",
        "input_reason",
        "input_n_neighbours",
    ]
    assert_same_rows(
        quarantine_df.collect(),
        [(*rows[2], "isolated", 0), (*rows[3], "faulty_vec", None)],
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/points").collect(), rows[:2])
