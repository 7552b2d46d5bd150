"""Brute-force reference implementations of the queries that have an exact expected result."""

from collections import Counter
from itertools import combinations, islice

import numpy as np

from tests import brute_force as bf
from tests.brute_force import Point


def count_labels(tables):
    return Counter(row["label"] for row in tables.rows("class_records"))


def sort_by_frequency(counts):
    return sorted(counts.items(), key=lambda item: (-item[1], bf.label_order(item[0])))


def group_by_label(points):
    return bf.group_by(points, lambda point: point.row["label"])


def group_centers_by_set(tables):
    return bf.group_by(
        tables.points("centers"), lambda center: center.row["center_set"]
    )


def group_lines_by_file(tables, name):
    rows = sorted(
        tables.rows(name), key=lambda row: (row["file_name"].encode(), row["line_id"])
    )
    files = bf.group_by(rows, lambda row: row["file_name"])
    return {
        file_name: [row["line"] for row in lines] for file_name, lines in files.items()
    }


def get_shortlist_members(tables):
    points_by_id = {point.id: point for point in tables.points()}
    shortlists = {}
    for row in sorted(tables.rows("shortlists"), key=lambda row: row["slot"]):
        shortlists.setdefault(row["list_id"], {})[row["point_id"]] = None
    return {
        list_id: [points_by_id[i] for i in ids if i in points_by_id]
        for list_id, ids in shortlists.items()
    }


def compute_average_distances(points):
    m = len(points)
    total = bf.pair_distances(points).sum()
    return (
        (total / (m * (m - 1) / 2), total / ((m * m - 1) / 2))
        if m > 1
        else (None, None)
    )


def span(points):
    pair = bf.farthest_pair(points)
    return (
        len(points),
        *([point.id for point in pair] or [None, None]),
        bf.diameter(pair),
    )


def group_distances_by_nearest_site(points, sites):
    """Assign each point to its nearest site and return the distances per site, in site order."""
    assignments, dist = bf.nearest(points, sites)
    return [dist[assignments == site_idx] for site_idx in range(len(sites))]


def check_points(tables):
    vectors = [row["vec"] for row in tables.rows("points")]
    n = len(tables.points())
    lengths = [len(vec) for vec in vectors if vec is not None]
    invalid_counts = (
        vectors.count(None),
        len(lengths) - lengths.count(8),
        lengths.count(8) - n,
    )
    n_distinct = len({point.vec for point in tables.points()})
    dims = min(lengths, default=None), max(lengths, default=None)
    yield len(vectors), *invalid_counts, n, n_distinct, *dims, n // 16, n // 16 >= 10


def point_file_audit(tables):
    for file_name, lines in group_lines_by_file(tables, "point_lines").items():
        dims = [len(bf.parse_point(line) or ()) for line in lines]
        n_malformed = dims.count(0)
        n_points = dims.count(5)
        first_invalid_line = next(
            (line_no for line_no, dim in enumerate(dims) if dim != 5), None
        )
        n_wrong_dim = len(dims) - n_malformed - n_points
        yield file_name, len(
            dims
        ), n_malformed, n_wrong_dim, n_points, first_invalid_line


def class_counts(tables):
    return count_labels(tables).items()


def class_counts_by_buckets(tables):
    return class_counts(tables)


def bucket_class_counts(tables):
    counts = Counter((bucket, label) for _, label, bucket in bucket_records(tables))
    return [(*key, n) for key, n in counts.items()]


def bucket_records(tables):
    rows = tables.rows("class_records")
    return [(row["record_id"], row["label"], row["record_id"] % 16) for row in rows]


def sorted_class_counts(tables):
    counts = count_labels(tables)
    labels = sorted(counts, key=bf.label_order)
    return [(pos, label, counts[label]) for pos, label in enumerate(labels)]


def most_frequent_class(tables):
    return sort_by_frequency(count_labels(tables))[:1]


def top_classes(tables):
    counts = count_labels(tables)
    for pos, (label, n) in enumerate(sort_by_frequency(counts)[:10]):
        yield pos, label, n, n / counts.total()


def bucket_skew_sweep(tables):
    ids = [row["record_id"] for row in tables.rows("class_records")]
    for n_buckets in {row["n_buckets"] or 0 for row in tables.rows("run_settings")}:
        if n_buckets > 0 and ids:
            sizes = Counter(record_id % n_buckets for record_id in ids)
            largest_bucket = min(sizes, key=lambda bucket: (-sizes[bucket], bucket))
            skew = sizes[largest_bucket] * n_buckets / len(ids)
            yield n_buckets, n_buckets - len(sizes), sizes[
                largest_bucket
            ], largest_bucket, skew


def merge_class_counts(tables):
    for label, rows in bf.group_by(
        tables.rows("class_records"), lambda row: row["label"]
    ).items():
        days = {row["arrived_at"].date() for row in rows}
        yield label, len(rows), len(days), min(days), max(days)


def pairwise_distances(tables):
    points = tables.points("embeddings")
    sq_dist = bf.squared_distances(points, points)
    for a, b in combinations(range(len(points)), 2):
        yield points[a].id, points[b].id, sq_dist[a, b], sq_dist[a, b] ** 0.5


def average_distance(tables):
    yield len(tables.points("embeddings")), *compute_average_distances(
        tables.points("embeddings")
    )


def distance_histogram(tables):
    bins = np.floor(bf.pair_distances(tables.points("embeddings")) * 50).astype(int)
    bins, n_pairs = np.unique(bins, return_counts=True)
    return zip(bins, n_pairs, n_pairs.cumsum() / n_pairs.sum())


def class_separation(tables):
    classes = group_by_label(tables.points("embeddings"))
    labels = sorted(label for label in classes if label is not None)
    pairs = {
        (a, b): bf.distances(classes[a], classes[b]) for a, b in combinations(labels, 2)
    }
    pairs |= {(a, a): bf.pair_distances(classes[a]) for a in labels}
    return [
        (*key, d.size, d.min(), d.mean(), d.max()) for key, d in pairs.items() if d.size
    ]


def class_medoids(tables):
    for label, points in group_by_label(tables.points("embeddings")).items():
        dist = bf.distances(points, points)
        totals = dist.sum(axis=1)
        medoid_idx = (totals <= totals.min() * (1 + 1e-9)).argmax()
        yield label, len(points), points[medoid_idx].id, totals[medoid_idx], dist[
            medoid_idx
        ].max()


def farthest_pair(tables):
    yield span(tables.points("wide_points"))


def diameter_by_class(tables):
    return [
        (label, *span(points))
        for label, points in group_by_label(tables.points()).items()
    ]


def diameter_kcenter(tables):
    points = tables.points("wide_points")
    if centers := bf.traverse(points, 10):
        yield len(centers), bf.diameter(centers), bf.radius(points, centers)


def nearest_neighbours(tables):
    return [
        (i, *neighbour)
        for i, neighbour in bf.neighbours(tables.points("plane_points")).items()
    ]


def farthest_neighbours(tables):
    return [
        (i, *neighbour)
        for i, neighbour in bf.neighbours(tables.points("plane_points"), True).items()
    ]


def probe_distances(tables):
    for probe in tables.points("probes"):
        for point, (sq_dist,) in zip(
            tables.points(), bf.squared_distances(tables.points(), [probe])
        ):
            yield probe.id, point.id, sq_dist, sq_dist**0.5


def nearest_center(tables):
    points = tables.points()
    centers = tables.points("centers")
    if not centers:
        return [(point.id, None, None) for point in points]
    matches = zip(points, *bf.nearest(points, centers))
    return [
        (point.id, centers[center_idx].id, dist) for point, center_idx, dist in matches
    ]


def farthest_point(tables):
    for name, centers in group_centers_by_set(tables).items():
        assignments, dist = bf.nearest(tables.points(), centers)
        if len(dist):
            max_idx = dist.argmax()
            yield name, tables.points()[max_idx].id, centers[
                assignments[max_idx]
            ].id, dist[max_idx]


def top_outliers(tables):
    labels = {point.id: point.row["label"] for point in tables.points()}
    rows = nearest_center(tables) if tables.points("centers") else []
    for pos, (i, center_id, dist) in enumerate(
        sorted(rows, key=lambda row: -row[2])[:100]
    ):
        yield pos, i, labels[i], center_id, dist


def center_majority_class(tables):
    points = tables.points()
    for centers in group_centers_by_set(tables).values():
        assignments, _ = bf.nearest(points, centers)
        for center_idx, center in enumerate(centers):
            labels = [
                points[i].row["label"]
                for i in np.flatnonzero(assignments == center_idx)
            ]
            counts = Counter(label for label in labels if label is not None)
            top_label, n = sort_by_frequency(counts)[0] if counts else (None, None)
            yield center.id, len(
                labels
            ), counts.total(), top_label, n and n / counts.total()


def kcenter_extend(tables):
    for name, centers in group_centers_by_set(tables).items():
        for pick, (point, dist) in enumerate(
            islice(bf.iter_farthest_first(tables.points(), centers), 5)
        ):
            yield name, pick, point.id, dist


def kcenter(tables):
    for pick, (point, dist) in enumerate(
        islice(bf.iter_farthest_first(tables.points()), 32)
    ):
        yield pick, point.id, dist if pick else None


def kcenter_until_radius(tables):
    traversal = bf.iter_farthest_first(tables.points("plane_points"))
    radii = []
    point, _ = next(traversal, (None, 0.0))
    while point and not (radii and radii[-1] <= radii[0] / 8):
        next_point, radius = next(traversal, (None, 0.0))
        yield len(radii), point.id, radius
        point = next_point
        radii.append(radius)


def kcenter_by_class(tables):
    for label, points in group_by_label(tables.points()).items():
        centers = bf.traverse(points, 8)
        radius = bf.radius(points, centers)
        yield from (
            (label, pick, point.id, radius) for pick, point in enumerate(centers)
        )


def kcenter_two_round(tables):
    points = tables.points("wide_points")
    if centers := bf.traverse(bf.coreset(points, 20, 16), 20):
        radius = bf.radius(points, centers)
        yield from ((pick, center.id, radius) for pick, center in enumerate(centers))


def kcenter_clusters(tables):
    points = tables.points("wide_points")
    centers = bf.traverse(points, 16)
    for pick, (center, dist) in enumerate(
        zip(centers, group_distances_by_nearest_site(points, centers))
    ):
        radius, avg_dist = (dist.max(), dist.mean()) if len(dist) else (None, None)
        yield pick, center.id, len(dist), radius, avg_dist


def kcenter_curve(tables):
    centers = bf.traverse(tables.points(), 24)
    dist_to_centers = bf.distances(tables.points(), centers)
    for k in range(1, len(centers) + 1):
        dist = dist_to_centers[:, :k].min(axis=1)
        yield k, dist.max(), dist.mean(), bf.diameter(
            centers[:k]
        ), compute_average_distances(centers[:k])[0]


def kcenter_coreset(tables):
    for bucket, points in bf.group_by_bucket(tables.points(), 64).items():
        yield from (
            (bucket, pick, point.id)
            for pick, point in enumerate(bf.traverse(points, 20))
        )


def weighted_coreset(tables):
    for bucket, points in bf.group_by_bucket(tables.points(), 16).items():
        centers = bf.traverse(points, 20)
        for pick, (point, dist) in enumerate(
            zip(centers, group_distances_by_nearest_site(points, centers))
        ):
            yield bucket, pick, point.id, len(dist), max(dist, default=None)


def coreset_tree(tables):
    nodes = bf.group_by_bucket(tables.points(), 256)
    for level in range(3):
        parents = {}
        for node, points in nodes.items():
            centers = bf.traverse(points, 16)
            parents.setdefault(node // 16, []).extend(centers)
            yield from (
                (level, node, pick, point.id) for pick, point in enumerate(centers)
            )
        nodes = parents


def daily_novelty(tables):
    points_by_day = bf.group_by(
        tables.points(), lambda point: point.row["arrived_at"].date()
    )
    prior_centers = []
    for day, points in sorted(points_by_day.items()):
        if prior_centers:
            _, novelty = bf.nearest(points, prior_centers)
            yield day, len(points), points[
                novelty.argmax()
            ].id, novelty.max(), novelty.mean()
        else:
            yield day, len(points), None, None, None
        prior_centers += bf.traverse(points, 10)


def diverse_subset(tables):
    selected = bf.match(bf.coreset(tables.points(), 15, 32), 15)
    return [(pos, point.id, point.id % 32) for pos, point in enumerate(selected)]


def greedy_matching(tables):
    return [(pick, point.id) for pick, point in enumerate(bf.match(tables.points(), 7))]


def diverse_batches(tables):
    remaining = tables.points()
    for batch in range(3):
        selected = bf.match(bf.coreset(remaining, 10, 16), 10)
        remaining = [point for point in remaining if point not in selected]
        yield from ((batch, pos, point.id) for pos, point in enumerate(selected))


def diverse_subset_by_class(tables):
    for label, points in group_by_label(tables.points()).items():
        selected = bf.match(bf.coreset(points, 6, 8), 6)
        yield from ((label, pos, point.id) for pos, point in enumerate(selected))


def diverse_subset_delegates(tables):
    candidates = []
    for points in bf.group_by_bucket(tables.points(), 8).values():
        centers = sorted(bf.traverse(points, 10))
        non_centers = [point for point in points if point not in centers]
        assignments, dist = bf.nearest(non_centers, centers)
        for center_idx, center in enumerate(centers):
            members = sorted(
                np.flatnonzero(assignments == center_idx), key=lambda i: dist[i]
            )
            candidates += [
                (center, center.id),
                *((non_centers[i], center.id) for i in members[:9]),
            ]
    selected_ids = [
        point.id for point in bf.match(sorted(point for point, _ in candidates), 10)
    ]
    for point, center_id in candidates:
        yield point.id, center_id, (
            selected_ids.index(point.id) if point.id in selected_ids else None
        )


def diverse_subset_distinct_classes(tables):
    classes = group_by_label(
        point for point in tables.points() if point.row["label"] is not None
    )
    candidates, selected = (
        sorted(
            center
            for members in classes.values()
            for center in bf.traverse(members, 10)
        ),
        [],
    )
    for _ in range(5):
        selected += bf.farthest_pair(candidates, lambda point: point.row["label"])
        labels = {point.row["label"] for point in selected}
        candidates = [point for point in candidates if point.row["label"] not in labels]
    return [(pos, point.id, point.row["label"]) for pos, point in enumerate(selected)]


def diversity_sweep(tables):
    for run in tables.rows("run_settings"):
        k = run["k"] or 0
        n_buckets = run["n_buckets"] or 0
        accepted = k > 0 and n_buckets > 0 and k * n_buckets <= len(tables.points())
        selected = (
            bf.match(bf.coreset(tables.points(), k, n_buckets), k) if accepted else []
        )
        yield run["run_id"], accepted, compute_average_distances(selected)[0]


def selection_comparison(tables):
    points = tables.points("wide_points")
    coreset = bf.coreset(points, 10, 4)
    methods = {
        "kcenter": bf.traverse(points, 10),
        "two_round": bf.traverse(coreset, 10),
        "diverse": bf.match(coreset, 10),
    }
    for method, selection in methods.items() if len(points) > 1 else ():
        dist = bf.pair_distances(selection)
        yield method, dist.min(), dist.mean(), bf.radius(points, selection)


def exclude_selected(tables):
    excluded_ids = {row["point_id"] for row in tables.rows("shortlists")}
    rows = tables.rows("points")
    return [
        (row["point_id"], row["label"])
        for row in rows
        if row["point_id"] not in excluded_ids
    ]


def shortlist_scores(tables):
    for list_id, members in get_shortlist_members(tables).items():
        dist = bf.pair_distances(members)
        min_dist = dist.min() if len(dist) else None
        yield list_id, len(members), min_dist, dist.max(
            initial=0.0
        ), *compute_average_distances(members)


def shortlist_diversify(tables):
    for list_id, members in get_shortlist_members(tables).items():
        yield from (
            (list_id, pos, point.id) for pos, point in enumerate(bf.match(members, 5))
        )


def kmeans_from_kcenter(tables):
    points = tables.points()
    matrix = bf.coords(points)
    centroids = bf.traverse(points, 16)
    for _ in range(10):
        assignments, _ = bf.nearest(points, centroids)
        for cluster in set(assignments):
            centroids[cluster] = Point(
                cluster, tuple(matrix[assignments == cluster].mean(axis=0))
            )
    for cluster, (centroid, dist) in enumerate(
        zip(centroids, group_distances_by_nearest_site(points, centroids))
    ):
        yield from (
            (cluster, pos, x, len(dist), dist @ dist)
            for pos, x in enumerate(centroid.vec)
        )


def density_clusters(tables):
    return bf.density_clusters(tables.points("plane_points"), 25, 10)


def isolated_points(tables):
    neighbour_counts = zip(tables.points(), bf.neighbour_counts(tables.points(), 30))
    return [
        (point.id, point.row["label"], n) for point, n in neighbour_counts if n < 10
    ]
