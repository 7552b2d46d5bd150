"""Fixed-radius neighbour counts and connected components for blocks of points.

Neither enumerates all neighbour pairs. Counting stops once a point reaches its threshold, and the
component search skips boxes that lie entirely in the point's own component, so dense regions are
the cheapest to process.
"""

import numpy as np

from farflung.functions.boxes import BoundingBox
from farflung.functions.geometry import sq_distances


def sum_neighbour_weights(
    coords: np.ndarray, weights: np.ndarray, sq_radius: float, threshold: int
) -> np.ndarray:
    """Sum each point's neighbour weights, including its own; exact only below ``threshold``."""
    tree = BoundingBox.around(coords)
    totals = np.empty_like(weights)
    for node in tree.pieces(sq_radius):
        node_weights = weights[node.rows]
        is_clique = node.is_within(sq_radius)
        totals[node.rows] = (
            node_weights.sum()
            if is_clique
            else _adjacency_matrix(node, sq_radius) @ node_weights
        )
    below_threshold = np.flatnonzero(totals < threshold)
    totals[below_threshold] = sum_nearby_site_weights(
        coords[below_threshold],
        tree,
        weights,
        sq_radius,
        np.full(len(below_threshold), threshold),
    )
    return totals


def sum_nearby_site_weights(
    coords: np.ndarray,
    sites: BoundingBox,
    weights: np.ndarray,
    sq_radius: float,
    thresholds: np.ndarray,
) -> np.ndarray:
    """Sum the site weights within the radius of each point; exact only below its threshold."""
    totals = np.zeros(len(coords), np.int64)

    def get_sq_radii(rows: np.ndarray, _: BoundingBox) -> np.ndarray:
        return np.where(totals[rows] < thresholds[rows], sq_radius, -1.0)

    for rows, leaf in sites.leaves_in_reach(coords, get_sq_radii):
        is_neighbour = sq_distances(coords[rows, None], leaf.coords) <= sq_radius
        totals[rows] += is_neighbour @ weights[leaf.rows]
    return totals


def label_connected_components(coords: np.ndarray, sq_radius: float) -> np.ndarray:
    """Label each point with the smallest row index in its connected component."""
    tree = BoundingBox.around(coords)
    min_rows = np.empty(len(coords), np.int64)
    for node in tree.pieces(sq_radius):
        is_clique = node.is_within(sq_radius)
        min_rows[node.rows] = (
            node.rows.min() if is_clique else _label_leaf_components(node, sq_radius)
        )
    min_rows, labels = np.unique(min_rows, return_inverse=True)
    return min_rows[
        merge_linked_components(coords, labels, tree, labels, sq_radius)[labels]
    ]


def merge_linked_components(
    coords: np.ndarray,
    labels: np.ndarray,
    sites: BoundingBox,
    site_labels: np.ndarray,
    sq_radius: float,
) -> np.ndarray:
    """Merge components connected by a point and a site within the radius of each other.

    Returns an array mapping each zero-based label to the smallest label in its merged component.
    """
    roots = np.arange(max(labels.max(), site_labels.max()) + 1)

    def get_sq_radii(rows: np.ndarray, box: BoundingBox) -> np.ndarray:
        point_roots = roots[labels[rows]]
        site_roots = roots[site_labels[box.rows]]
        return np.where(
            (point_roots == site_roots.min()) & (point_roots == site_roots.max()),
            -1.0,
            sq_radius,
        )

    for rows, leaf in sites.leaves_in_reach(coords, get_sq_radii):
        point_roots, site_roots = roots[labels[rows]], roots[site_labels[leaf.rows]]
        is_neighbour = sq_distances(coords[rows, None], leaf.coords) <= sq_radius
        a, b = np.nonzero(is_neighbour & (point_roots[:, None] != site_roots))
        _union_sets(roots, point_roots[a], site_roots[b])
    return roots


def _adjacency_matrix(leaf: BoundingBox, sq_radius: float) -> np.ndarray:
    return sq_distances(leaf.coords[:, None], leaf.coords) <= sq_radius


def _label_leaf_components(leaf: BoundingBox, sq_radius: float) -> np.ndarray:
    is_neighbour = _adjacency_matrix(leaf, sq_radius)
    roots = np.arange(len(leaf.rows))
    # Union one edge per point first, which leaves few edges between components to process.
    _union_sets(roots, roots.copy(), is_neighbour.argmax(axis=1))
    _union_sets(roots, *np.nonzero(is_neighbour & (roots[:, None] < roots)))
    min_rows = leaf.rows.copy()
    np.minimum.at(min_rows, roots, leaf.rows)
    return min_rows[roots]


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of ``a[i]`` and ``b[i]`` in place.

    ``roots`` is a union-find array that maps each node to the smallest node in its set.
    """
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
