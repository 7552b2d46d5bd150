"""Brute-force, single-machine reference implementations for tests."""

import math
import re
from collections import defaultdict
from typing import NamedTuple

import numpy as np

DECIMAL_PATTERN = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")


class Point(NamedTuple):
    id: int
    vec: tuple[float, ...]
    row: dict | None = None


def coords(points):
    return np.array([point.vec for point in points], dtype=float, order="F")


def squared_distances_to(matrix, vec):
    return sum(
        (matrix[:, axis] - x) * (matrix[:, axis] - x) for axis, x in enumerate(vec)
    )


def squared_distances(points, others):
    """Return the matrix of squared distances between ``points`` and ``others``."""
    if not points or not others:
        return np.zeros((len(points), len(others)))
    matrix = coords(points)
    return np.column_stack(
        [squared_distances_to(matrix, other.vec) for other in others]
    )


def distances(points, others):
    return np.sqrt(squared_distances(points, others))


def pair_distances(points):
    return distances(points, points)[np.triu_indices(len(points), 1)]


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)


def label_order(label):
    return label is None, (label or "").encode()


def nearest(points, sites):
    """Return the index of and distance to each point's nearest site, breaking ties by lowest index."""
    dist = distances(points, sites)
    return (
        (dist.argmin(axis=1), dist.min(axis=1))
        if points
        else (np.zeros(0, int), np.zeros(0))
    )


def radius(points, sites):
    return nearest(points, sites)[1].max()


def iter_farthest_first(points, sites=()):
    """Yield points in farthest-first order, with the distance to the nearest earlier point or site."""
    points = sorted(points)
    matrix = coords(points)
    min_dist = distances(points, sites).min(axis=1, initial=np.inf)
    for _ in points:
        i = min_dist.argmax()
        yield points[i], min_dist[i]
        min_dist = np.minimum(
            min_dist, np.sqrt(squared_distances_to(matrix, points[i].vec))
        )
        min_dist[i] = -1


def traverse(points, k):
    return [point for _, (point, _) in zip(range(k), iter_farthest_first(points))]


def group_by_bucket(points, n_buckets):
    return dict(sorted(group_by(points, lambda point: point.id % n_buckets).items()))


def coreset(points, k, n_buckets):
    return [
        point
        for bucket in group_by_bucket(points, n_buckets).values()
        for point in traverse(bucket, k)
    ]


def farthest_pair(points, group_key=lambda point: point.id):
    """Return the farthest pair of points from different groups, if any, breaking ties by input order."""
    codes = {value: code for code, value in enumerate(map(group_key, points))}
    matrix = coords(points)
    group_ids = np.array([codes[group_key(point)] for point in points])
    best_pair, max_sq_dist = [], -1
    for i, point in enumerate(points[:-1]):
        tail = slice(i + 1, None)
        sq_dist = np.where(
            group_ids[tail] == group_ids[i],
            -1,
            squared_distances_to(matrix[tail], point.vec),
        )
        if sq_dist.max() > max_sq_dist:
            best_pair = [point, points[i + 1 + sq_dist.argmax()]]
            max_sq_dist = sq_dist.max()
    return best_pair


def match(points, k):
    """Select up to ``k`` points by greedy matching, breaking ties by input order."""
    if len(points) <= k:
        return list(points)
    selected, remaining = [], list(points)
    for _ in range(k // 2):
        selected += farthest_pair(remaining)
        remaining = [point for point in remaining if point not in selected[-2:]]
    return selected + remaining[: k % 2]


def diameter(points):
    return pair_distances(farthest_pair(points)).max(initial=0.0)


def neighbours(points, farthest=False):
    """Map each ID to its nearest or farthest neighbour's ID and distance, breaking ties by lowest ID."""
    if len(points) < 2:
        return {point.id: (None, None) for point in points}
    points, neighbour_by_id = sorted(points), {}
    matrix = coords(points)
    for i, point in enumerate(points):
        dist = np.sqrt(squared_distances_to(matrix, point.vec))
        dist[i] = -1 if farthest else np.inf
        neighbour_idx = dist.argmax() if farthest else dist.argmin()
        neighbour_by_id[point.id] = points[neighbour_idx].id, dist[neighbour_idx]
    return neighbour_by_id


def silhouette(points, cluster_ids):
    """Return the mean silhouette coefficient, given each point's cluster ID."""
    _, cluster_ids, sizes = np.unique(
        cluster_ids, return_inverse=True, return_counts=True
    )
    matrix, total = coords(points), 0.0
    for point, cluster_id in zip(points, cluster_ids):
        dist_sums = np.bincount(
            cluster_ids, np.sqrt(squared_distances_to(matrix, point.vec))
        )
        if sizes[cluster_id] > 1:
            a = dist_sums[cluster_id] / (sizes[cluster_id] - 1)
            b = np.delete(dist_sums / sizes, cluster_id).min()
            total += (b - a) / max(a, b) if a or b else 0
    return total / len(points)


def parse_record(line):
    """Parse a line into ``(status, id, label)``."""
    tokens = line.rstrip(" ").split(" ")
    if tokens == [""]:
        return "blank", None, None
    if (
        not re.fullmatch(r"[+-]?[0-9]{1,4000}", tokens[0])
        or not -(2**63) <= int(tokens[0]) < 2**63
    ):
        return "bad_id", None, None
    return (
        ("ok", int(tokens[0]), tokens[1])
        if len(tokens) > 1
        else ("no_label", None, None)
    )


def parse_point(line):
    """Parse a line into coordinates, or return None if it is malformed."""
    tokens = line.rstrip(",").split(",")
    if all(
        DECIMAL_PATTERN.fullmatch(token) and math.isfinite(float(token))
        for token in tokens
    ):
        return tuple(map(float, tokens))
    return None


def neighbour_counts(points, radius):
    return (
        (squared_distances(points, points) <= radius * radius).sum(axis=1) - 1
    ).tolist()


def density_clusters(points, radius, min_neighbours):
    """Run DBSCAN and yield ``(id, role, cluster)`` for each point. ``points`` must be sorted by ID."""
    is_core = np.array(neighbour_counts(points, radius)) >= min_neighbours
    sq_dist_to_core = np.where(is_core, squared_distances(points, points), np.inf)
    is_core_neighbour = sq_dist_to_core <= radius * radius
    cluster_ids = {}
    for seed_idx in np.flatnonzero(is_core):
        stack = [seed_idx]
        while stack:
            if (i := stack.pop()) not in cluster_ids:
                cluster_ids[i] = points[seed_idx].id
                stack.extend(np.flatnonzero(is_core_neighbour[i]))
    for i, point in enumerate(points):
        if is_core_neighbour[i].any():
            yield point.id, "core" if is_core[i] else "border", cluster_ids[
                sq_dist_to_core[i].argmin()
            ]
        else:
            yield point.id, "noise", None
