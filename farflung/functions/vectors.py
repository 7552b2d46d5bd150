"""Column expressions over vectors stored as ``ARRAY<DOUBLE>``."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, sqrt

# Longer unrolled sums exceed the JVM's JIT method size limit and run slower than a loop.
MAX_UNROLLED_DIM = 16


def all_finite(vec_column: str) -> Column:
    """Check that a vector is non-empty and has no null, NaN or infinite values. Never null."""
    # NaN sorts above infinity, and array_contains yields null for an array that contains a null.
    # Unlike forall, both functions support codegen.
    return expr(
        f"(array_max({vec_column}) < double('inf') AND NOT array_contains({vec_column}, double('-inf'))) IS TRUE"
    )


def is_valid_point(vec_column: str, dim: int) -> Column:
    """Check that a vector has exactly ``dim`` coordinates, all finite. Never null."""
    return all_finite(vec_column) & expr(f"array_size({vec_column}) = {dim:d}")


def sq_distance(a: str, b: str, dim: int | None = None) -> Column:
    """Return the squared Euclidean distance of two vector columns, summed in coordinate order.

    Vectors of different lengths raise an error. If ``dim`` is given and small enough, the sum is
    unrolled for codegen, which is several times faster.
    """
    if dim and dim <= MAX_UNROLLED_DIM:
        total = " + ".join(f"pow({a}[{axis}] - {b}[{axis}], 2)" for axis in range(dim))
        mismatch = f"array_size({a}) != {dim} OR array_size({b}) != {dim}"
    else:
        total = f"aggregate(zip_with({a}, {b}, (x, y) -> pow(x - y, 2)), 0D, (s, t) -> s + t)"
        mismatch = f"array_size({a}) != array_size({b})"
    return expr(f"IF({mismatch}, raise_error('vectors differ in length'), {total})")


def distance(a: str, b: str, dim: int | None = None) -> Column:
    """Return the Euclidean distance of two vector columns; see :func:`sq_distance`."""
    return sqrt(sq_distance(a, b, dim))


def mean_vector(vec_column: str, dim: int) -> Column:
    """Return an aggregate expression for the element-wise mean of a vector column."""
    means = ", ".join(f"avg({vec_column}[{axis}])" for axis in range(dim))
    return expr(f"CAST(array({means}) AS ARRAY<DOUBLE>)")
