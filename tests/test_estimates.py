"""Test the guarantees of estimators and trained models on tables larger than a tile or block."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from farflung.operators import estimates, kmedoids
from farflung.operators.estimates import (
    approx_average_distance,
    approx_distance_quantiles,
)
from farflung.operators.outliers import kcenter_with_outliers
from farflung.operators.prototypes import accuracy, classify, learn_prototypes
from farflung.operators.sampling import sample_points
from farflung.operators.sketches import approx_top_classes
from farflung.plans.limits import BLOCK_BYTES_KEY, TILE_POINTS_KEY
from farflung.queries.catalog import get_all_queries
from tests import brute_force as bf
from tests import expected, guarantees, shapes
from tests.odd_tables import write_edge_case_tables
from tests.support import (
    assert_same_rows,
    make_indexed_points,
    get_physical_plan,
    create_points_df,
    record_calls,
)


@pytest.fixture(scope="module")
def larger_tables(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("larger"), 3000, span=50)


@pytest.mark.parametrize(
    "name",
    ["approx_silhouette", "diversity_local_search", "kmedoid_representatives"],
)
def test_guarantees_hold_across_blocks(spark, configure, larger_tables, name):
    configure({BLOCK_BYTES_KEY: 100_000})
    rows = get_all_queries()[name](spark, larger_tables.folder).collect()
    getattr(guarantees, name)(rows, larger_tables)


@pytest.mark.parametrize("name", ["shortlist_scores"])
def test_pairwise_statistics_aggregate_across_tiles(
    spark, configure, larger_tables, name
):
    configure({TILE_POINTS_KEY: 8})
    rows = get_all_queries()[name](spark, larger_tables.folder).collect()
    assert_same_rows(rows, getattr(expected, name)(larger_tables))


@pytest.mark.parametrize(
    "shape", [shapes.clouds, shapes.copies, shapes.strays, shapes.line]
)
def test_average_distance_is_robust_to_heavy_tails(spark, shape):
    points = shape(3000, 3)
    estimate = (
        approx_average_distance(create_points_df(spark, points)).first().avg_distance
    )
    assert estimate == pytest.approx(bf.pair_distances(points).mean(), rel=0.02)


@pytest.mark.parametrize("shape", [shapes.clouds, shapes.copies, shapes.grid])
def test_quantile_rank_error_is_below_half_a_percent(spark, shape):
    points = shape(3000, 3)
    distances = bf.pair_distances(points)
    rows = approx_distance_quantiles(
        create_points_df(spark, points), [1, 50, 99]
    ).collect()
    assert sorted(row.pct for row in rows) == [1, 50, 99]
    for pct, value in rows:
        assert (
            100 * (distances < value).mean() < pct + 0.5
            and 100 * (distances <= value).mean() > pct - 0.5
        )


def test_quantiles_use_tree_aggregation_and_estimates_are_independent_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(estimates, "_FAN_IN", 2)
    points = shapes.clouds(3000, 3)
    input_dfs = create_points_df(spark, points, 1), create_points_df(
        spark, points[::-1], 7
    )
    first_df, second_df = (approx_distance_quantiles(df, [50]) for df in input_dfs)
    assert get_physical_plan(first_df).count("FlatMapGroupsInArrow") == 2
    assert "rangepartitioning" not in get_physical_plan(first_df)
    ((_, median),) = first_df.collect()
    assert second_df.first().dist == median
    assert (bf.pair_distances(points) <= median).mean() == pytest.approx(0.5, abs=0.005)
    assert len({approx_average_distance(df).first() for df in input_dfs}) == 1


def test_top_classes_finds_and_counts_low_frequency_labels(spark):
    label = (
        "CASE WHEN id % 3 = 0 THEN NULL WHEN id % 9000 < 30 THEN id % 9000 ELSE id END"
    )
    records_df = spark.range(900_000, numPartitions=3).selectExpr(
        f"string({label}) AS label"
    )
    runner_up_labels = sorted(str(label) for label in range(30) if label % 3)[:19]
    expected_counts = [(None, 300_000), *((label, 100) for label in runner_up_labels)]
    assert [
        row[1:3] for row in sorted(approx_top_classes(records_df, 20).collect())
    ] == expected_counts


def test_sample_depends_on_seed_but_not_on_partitioning(spark):
    points = shapes.clouds(5000, 1)

    def collect_sample(rows, n_partitions, seed):
        return sorted(
            sample_points(
                create_points_df(spark, rows, n_partitions), 50, seed
            ).collect()
        )

    assert (
        collect_sample(points, 1, seed=1)
        == collect_sample(points[::-1], 7, seed=1)
        != collect_sample(points, 1, seed=2)
    )


def test_samples_uniformly_with_replacement(spark):
    sample = sample_points(create_points_df(spark, shapes.spot(4, 1)), 2000).collect()
    assert sorted(Counter(row.id for row in sample).values()) == pytest.approx(
        [500] * 4, abs=80
    )


def test_kcenter_excludes_outliers_and_covers_clusters(spark):
    inliers = shapes.clouds(2000, 3)
    outliers = [[1000.0 * i, -500.0 * i, 0.0] for i in range(1, 9)]
    points_df = create_points_df(
        spark, make_indexed_points([*(point.vec for point in inliers), *outliers])
    )
    rows = kcenter_with_outliers(points_df, k=5, z=8).collect()
    assert {row.id for row in rows if row.role == "outlier"} == set(range(2000, 2008))
    assert rows[0].radius <= bf.radius(inliers, bf.traverse(inliers, 5))


def test_kcenter_covers_small_clusters_despite_many_outliers(spark):
    rng = np.random.default_rng(5)
    centers = rng.uniform(-300, 300, (8, 4))
    offsets = rng.normal(size=(20_210, 4))
    inliers = np.repeat(centers, [20_000] + [30] * 7, axis=0) + offsets
    points = make_indexed_points([*inliers, *rng.uniform(-5000, 5000, (3000, 4))])
    result_df = kcenter_with_outliers(create_points_df(spark, points), k=8, z=3000)
    assert result_df.first().radius <= 2 * np.linalg.norm(offsets, axis=1).max()


def test_centers_and_outliers_are_independent_of_partitioning(spark, tiny_blocks):
    points = shapes.clouds(900, 3)
    input_dfs = create_points_df(spark, points, 2), create_points_df(
        spark, points[::-1], 7
    )
    assert_same_rows(*(kcenter_with_outliers(df, 3, 10).collect() for df in input_dfs))


def test_centers_and_outliers_are_independent_of_block_size(spark, configure):
    points_df = create_points_df(spark, shapes.clouds(4000, 3))
    results = []
    for block_bytes in 20_000, 8 << 20:
        configure({BLOCK_BYTES_KEY: block_bytes})
        results.append(kcenter_with_outliers(points_df, 3, 10).collect())
    assert_same_rows(*results)


def test_medoids_are_initialized_from_summary_of_all_points(spark, monkeypatch):
    calls = record_calls(monkeypatch, kmedoids, "_typical")
    kmedoids.kmedoids(
        create_points_df(spark, shapes.strays(500, 2)), 3, summary_size=16
    )
    ((summary, _),) = calls
    assert len(summary) <= 16 and summary.field("n_points").sum() == 500
    assert {5, 6, 7} & set(summary.ids)


def test_prototypes_are_robust_to_label_noise(spark, tiny_blocks):
    true_label = expr("string(floor(vec[0] / 100))")
    vectors = [
        [50 + 100 * (p.id % 3) + p.vec[0], p.vec[1]] for p in shapes.sphere(900, 2)
    ]
    points_df = create_points_df(spark, make_indexed_points(vectors))
    noisy_df = points_df.withColumn(
        "label", when(col("id") % 10 == 0, "0").otherwise(true_label)
    )
    model = learn_prototypes(noisy_df.where("id < 600"), per_label=4, fit_points=100)
    assert max(Counter(row.label for row in model.collect()).values()) <= 4
    held_out_df = points_df.where("id >= 600").withColumn("label", true_label)
    assert accuracy(classify(held_out_df, model)).first().accuracy >= 0.98


def test_rare_labels_do_not_increase_model_size(spark):
    points_df = create_points_df(spark, shapes.strays(2000, 2))
    train_df = points_df.withColumn("label", expr("if(id < 10, string(id), 'common')"))
    assert learn_prototypes(train_df, per_label=2).count() <= 2
    assert learn_prototypes(train_df, per_label=2, rare_share=0).count() > 2
