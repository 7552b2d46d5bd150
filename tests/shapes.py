"""Synthetic point distributions that exercise different edge cases."""

import numpy as np

from tests.support import make_indexed_points


def clouds(n, dim, seed=0):
    """Generate five well-separated Gaussian clusters."""
    rng = np.random.default_rng(seed)
    centers = rng.normal(0, 10, (5, dim))
    return make_indexed_points(
        centers[rng.integers(5, size=n)] + rng.normal(size=(n, dim))
    )


def grid(n, dim):
    """Generate points on a small integer grid, which produces many tied distances."""
    return make_indexed_points(np.random.default_rng(1).integers(-3, 4, (n, dim)))


def copies(n, dim):
    """Generate clusters with a third of the points replaced by duplicates of one distant point."""
    return make_indexed_points(
        [60.0] * dim if point.id % 3 == 1 else point.vec for point in clouds(n, dim)
    )


def strays(n, dim):
    """Generate clusters with three extreme outliers that lie close to each other."""
    return make_indexed_points(
        np.add(p.vec, 1e9 if p.id in (5, 6, 7) else 0) for p in clouds(n, dim)
    )


def sphere(n, dim):
    """Generate points on the unit sphere, all equidistant from the origin."""
    vectors = np.random.default_rng(2).normal(size=(n, dim))
    return make_indexed_points(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))


def line(n, dim):
    """Generate collinear points with exponentially increasing spacing."""
    return make_indexed_points([1.05 ** (7 * i % n)] * dim for i in range(n))


def spot(n, dim):
    """Generate equal points at the origin, alternating between 0.0 and -0.0."""
    return make_indexed_points([[-0.0 if i % 2 else 0.0] * dim for i in range(n)])


ALL_SHAPES = [clouds, grid, copies, strays, sphere, line, spot]
