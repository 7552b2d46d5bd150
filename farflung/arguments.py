"""Argument validation for jobs and operators."""


def require_positive(**values: int) -> None:
    """Raise ``ValueError`` if any keyword argument is None or less than 1."""
    for name, value in values.items():
        if value is None or value < 1:
            raise ValueError(f"{name} must be at least 1, got {value}")


def require_min_points(n_points: int, k: int, n_buckets: int = 1) -> None:
    """Raise ``ValueError`` if there are fewer than ``k * n_buckets`` points."""
    if k * n_buckets > n_points:
        raise ValueError(
            f"k = {k} in {n_buckets} bucket(s) needs {k * n_buckets} points, but there are {n_points}"
        )
