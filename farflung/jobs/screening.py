"""Quarantine invalid vectors and outliers that would distort downstream jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull, lit, struct

from farflung.functions.vectors import is_valid_point
from farflung.operators.density import with_neighbour_counts
from farflung.operators.validation import as_points
from farflung.plans.joins import union_all
from farflung.sources.parquet import store, write_table

_QUARANTINE_COLUMNS = ("reason", "n_neighbours")


def screen_points(
    df: DataFrame,
    output: str,
    dim: int,
    radius: float,
    min_neighbours: int,
    id_column: str = "id",
) -> DataFrame:
    """Split the input into the ``points`` and ``quarantine`` tables and return ``quarantine``.

    Each row is written to exactly one table, with all its columns. The quarantine ``reason`` is
    ``faulty_vec`` for an invalid vector, or ``isolated`` if ``n_neighbours`` within ``radius`` is
    below ``min_neighbours``. Isolated points still count as neighbours. In ``quarantine``, input
    columns named ``reason`` or ``n_neighbours`` are prefixed with ``input_`` to avoid collisions.
    """
    points = as_points(df, dim, struct("*").alias("row"), id_column=id_column)
    with_counts = with_neighbour_counts(points, radius, min_neighbours)
    write_table(
        with_counts.where(isnull("n_neighbours")).select("row.*"), output, "points"
    )
    isolated = with_counts.where(isnotnull("n_neighbours"))
    invalid = df.where(~is_valid_point("vec", dim))
    rejected = union_all(
        [
            isolated.select("row", lit("isolated").alias("reason"), "n_neighbours"),
            invalid.select(struct("*").alias("row"), lit("faulty_vec").alias("reason")),
        ]
    )
    names = [_unique_column_name(name, df.columns) for name in df.columns]
    quarantine = rejected.select("row.*", *_QUARANTINE_COLUMNS).toDF(
        *names, *_QUARANTINE_COLUMNS
    )
    return store(quarantine, output, "quarantine")


def _unique_column_name(name: str, columns: list[str]) -> str:
    if name.lower() in _QUARANTINE_COLUMNS:
        while name.lower() in map(str.lower, columns):
            name = f"input_{name}"
    return name
