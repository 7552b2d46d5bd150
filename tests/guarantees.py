"""Brute-force invariant and error-bound checks for queries with non-unique or approximate results."""

import math
from collections import Counter

import numpy as np
from pytest import approx

from tests import brute_force as bf
from tests.brute_force import Point
from tests.expected import (
    compute_average_distances,
    sort_by_frequency,
    group_by_label,
    group_centers_by_set,
    count_labels,
    group_distances_by_nearest_site,
)
from tests.support import assert_same_rows


def chosen(rows, points, k):
    """Assert ``rows`` lists ``min(k, len(points))`` distinct points ranked by ID and return them."""
    ids = {row.point_id for row in rows}
    selected = [point for point in points if point.id in ids]
    assert len(selected) == min(k, len(points))
    assert sorted(row[:2] for row in rows) == [
        (pos, point.id) for pos, point in enumerate(selected)
    ]
    return selected


def approx_top_classes(rows, tables):
    counts = count_labels(tables)
    estimates = {row.label: row.n_estimate for row in rows}
    assert len(estimates) == min(20, len(counts))
    ranked = enumerate(sort_by_frequency(estimates))
    assert_same_rows(
        rows, [(pos, *estimate, counts.total()) for pos, estimate in ranked]
    )
    max_omitted_count = max(
        (n for label, n in counts.items() if label not in estimates), default=0
    )
    for label, n in estimates.items():
        assert label in counts and abs(n - counts[label]) <= 0.001 * counts.total()
        assert max_omitted_count - counts[label] <= 0.002 * counts.total()


def approx_distinct_classes(rows, tables):
    records_by_day = bf.group_by(
        tables.rows("class_records"), lambda row: row["arrived_at"].date()
    )
    assert_same_rows(
        [row[:2] for row in rows],
        [(day, len(records_by_day[day])) for day in records_by_day],
    )
    seen = set()
    for row in sorted(rows):
        labels = {record["label"] for record in records_by_day[row.day]} - {None}
        seen |= labels
        assert row.n_classes == approx(len(labels), rel=0.05, abs=2)
        assert row.n_classes_so_far == approx(len(seen), rel=0.05, abs=2)


def rebalance_records(rows, tables):
    total = len(tables.rows("class_records"))
    sizes = [row.n_rows for row in sorted(rows)]
    assert_same_rows(rows, [(i, sizes[i], max(sizes), total) for i in range(16)])
    assert sum(sizes) == total
    assert sizes == approx([total / 16] * 16, rel=0.02, abs=50)


def max_partition_size(rows, tables):
    ((size,),), mean_size = rows, len(tables.rows("class_records")) / 16
    assert mean_size <= size <= mean_size + 50


def partition_class_counts(rows, tables):
    assert_same_rows([row[:2] for row in rows], count_labels(tables).items())
    for row in rows:
        assert 1 <= row.n_partitions <= min(row.n, 16)
        assert (
            row.n / row.n_partitions
            <= row.max_in_partition
            <= row.n - row.n_partitions + 1
        )


def approx_average_distance(rows, tables):
    groups = {
        (False, label): points
        for label, points in group_by_label(tables.points()).items()
    }
    groups[True, None] = tables.points()
    assert_same_rows(
        [row[:3] for row in rows], [(*key, len(groups[key])) for key in groups]
    )
    for row in rows:
        exact, _ = compute_average_distances(groups[row[:2]])
        assert row.avg_distance == (exact and approx(exact, rel=0.02))


def approx_distance_quantiles(rows, tables):
    dist = np.sort(bf.pair_distances(tables.points("wide_points")))
    assert sorted(row.pct for row in rows) == (
        [1, 5, 25, 50, 75, 95, 99] if len(dist) else []
    )
    for row in rows:
        low, high = (
            math.ceil((row.pct + offset) * len(dist) / 100) - 1
            for offset in (-0.5, 0.5)
        )
        assert dist[low] <= row.dist <= dist[high]


def approx_farthest_neighbours(rows, tables):
    points = {point.id: point for point in tables.points("wide_points")}
    exact = bf.neighbours(tables.points("wide_points"), farthest=True)
    assert sorted(row.point_id for row in rows) == list(points)
    for point_id, neighbour_id, dist in rows:
        if len(points) < 2:
            assert neighbour_id is None and dist is None
        else:
            assert neighbour_id != point_id and dist >= 0.9 * exact[point_id][1]
            assert dist == approx(
                math.dist(points[point_id].vec, points[neighbour_id].vec)
            )


def approx_silhouette(rows, tables):
    center_sets = group_centers_by_set(tables)
    assert sorted(row.center_set for row in rows) == sorted(center_sets)
    for row in rows:
        assignments, _ = bf.nearest(tables.points(), center_sets[row.center_set])
        assert row.n_clusters == len(set(assignments))
        exact = (
            bf.silhouette(tables.points(), assignments) if row.n_clusters > 1 else None
        )
        assert row.silhouette == (exact and approx(exact, abs=0.02))


def diameter_sampled(rows, tables):
    points = tables.points("wide_points")
    assert sorted(row.pick for row in rows) == list(range(10 if points else 0))
    for row in rows:
        dist = bf.distances(
            points, [point for point in points if point.id == row.point_id]
        )
        assert (row.farthest_id, row.dist) == (points[dist.argmax()].id, dist.max())
        assert row.diameter == max(other.dist for other in rows)


def enclosing_ball(rows, tables):
    points = tables.points()
    assert sorted(row.pos for row in rows) == list(range(8 if points else 0))
    if points:
        radius = bf.radius(points, [Point(0, tuple(row.x for row in sorted(rows)))])
        assert {row[2:] for row in rows} == {(radius, len(points))}
        # The standard deviation of any multiset of the points is a lower bound on the radius.
        matrix = bf.coords(points)
        visited = [points[0].vec]
        for _ in range(1000):
            visited.append(
                matrix[
                    bf.squared_distances_to(matrix, np.mean(visited, axis=0)).argmax()
                ]
            )
        assert radius <= 1.02 * np.sqrt(np.var(visited, axis=0).sum())


def sample_points(rows, tables):
    ids = [point.id for point in tables.points()]
    sampled_ids = sorted(row.point_id for row in rows)
    assert sorted(row.pick for row in rows) == list(range(1000 if ids else 0))
    assert set(sampled_ids) <= set(ids)
    for n_points, n_draws in enumerate(
        np.searchsorted(sampled_ids, ids, side="right"), 1
    ):
        assert abs(n_draws / 1000 - n_points / len(ids)) <= 0.08


def diversity_local_search(rows, tables):
    selection = chosen(rows, tables.points(), 10)
    score = bf.pair_distances(selection).sum()
    assert [row.score for row in rows] == approx([score] * len(rows))
    dist_to_selected = bf.distances(
        [p for p in tables.points() if p not in selection], selection
    )
    for swap_idx in range(len(selection)):
        retained_score = bf.pair_distances(
            selection[:swap_idx] + selection[swap_idx + 1 :]
        ).sum()
        candidate_gains = np.delete(dist_to_selected, swap_idx, axis=1).sum(axis=1)
        assert (retained_score + candidate_gains <= 1.001 * score).all()


def kmedoid_representatives(rows, tables):
    points = tables.points()
    medoids = chosen(rows, points, 16)
    clusters = enumerate(zip(medoids, group_distances_by_nearest_site(points, medoids)))
    assert_same_rows(
        rows, [(pos, m.id, len(dist), dist.sum()) for pos, (m, dist) in clusters]
    )
    cost, (assignments, _), min_cost = (
        sum(row.cost for row in rows),
        bf.nearest(points, medoids),
        0.0,
    )
    for cluster in set(assignments):
        members = bf.coords(points)[assignments == cluster]
        min_cost += min(
            np.sqrt(bf.squared_distances_to(members, vec)).sum() for vec in members
        )
    assert cost <= 1.03 * min_cost
    assert cost <= bf.nearest(points, bf.traverse(points, 16))[1].sum() * (1 + 1e-12)


def kcenter_with_outliers(rows, tables):
    points = tables.points()
    rows_by_role = bf.group_by(sorted(rows), lambda row: row.role)
    center_ids = {row.point_id for row in rows_by_role.get("center", [])}
    centers = [point for point in points if point.id in center_ids]
    assert len(centers) == min(16, len(points))
    if points:
        (radius,) = {row.radius for row in rows}
        dist = bf.nearest(points, centers)[1]
        outliers = sorted(
            (-d, point.id) for point, d in zip(points, dist) if d > radius
        )
        assert [
            (-row.dist, row.point_id) for row in rows_by_role.get("outlier", [])
        ] == outliers
        assert radius == np.sort(dist)[:-100].max(initial=0.0)
        assert radius <= bf.radius(points, bf.traverse(points, 16))


def prototype_classifier(rows, tables):
    splits = bf.group_by(
        tables.points(), lambda p: p.row["label"] is not None and p.id % 5 != 0
    )
    training = splits.get(True, [])
    held_out = splits.get(False, [])
    assert_same_rows(
        [row[:2] for row in rows], [(p.id, p.row["label"]) for p in held_out]
    )
    assert {row.predicted_label for row in rows} <= (
        set(group_by_label(training)) or {None}
    )
    if training:
        matrix, outcomes = bf.coords(training), Counter()
        for point in (point for point in held_out if point.row["label"] is not None):
            neighbour = training[bf.squared_distances_to(matrix, point.vec).argmin()]
            outcomes[neighbour.row["label"] == point.row["label"]] += 1
        n_correct = sum(row.label == row.predicted_label for row in rows)
        assert n_correct >= outcomes[True] - 0.05 * outcomes.total()
