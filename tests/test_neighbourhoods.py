"""Tests that per-block neighbour weights and components are exact without an all-pairs scan."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from farflung.functions import neighbourhoods
from farflung.functions.geometry import sq_distances


@settings(deadline=None, max_examples=40)
@given(
    st.integers(1, 700),
    st.integers(1, 4),
    st.sampled_from([2, 12, 300]),
    st.integers(1, 50),
)
def test_neighbour_weights_and_components_match_brute_force(
    n_points, dim, span, sq_steps
):
    rng = np.random.default_rng(n_points)
    # Floating-point rounding of tenths puts many distances just above or below the radius.
    coords = rng.integers(-span, span, (n_points, dim)) / 10
    sq_radius = sq_steps / 100
    weights = rng.integers(1, 4, n_points)
    adjacency = sq_distances(coords[:, None], coords) <= sq_radius
    actual = neighbourhoods.sum_neighbour_weights(coords, weights, sq_radius, 12)
    assert (actual.clip(max=12) == (adjacency @ weights).clip(max=12)).all()

    labels = np.arange(n_points)
    while (
        (min_labels := np.where(adjacency, labels, n_points).min(axis=1)) != labels
    ).any():
        labels = min_labels[min_labels]
    assert (
        neighbourhoods.label_connected_components(coords, sq_radius) == labels
    ).all()


def test_distance_computations_do_not_increase_with_density(monkeypatch):
    distance_counts = []

    def instrumented_sq_distances(a, b):
        distance_counts[-1] += (sq_dists := sq_distances(a, b)).size
        return sq_dists

    monkeypatch.setattr(neighbourhoods, "sq_distances", instrumented_sq_distances)
    coords = np.random.default_rng(0).random((20_000, 2))
    for radius in 0.03, 0.3:
        distance_counts.append(0)
        assert not neighbourhoods.label_connected_components(coords, radius**2).any()
        assert (
            neighbourhoods.sum_neighbour_weights(
                coords, np.ones(20_000, int), radius**2, 5
            ).min()
            >= 5
        )
    assert distance_counts[1] <= distance_counts[0] < 400 * len(coords)
