"""Convert raw tables to points and report data quality metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    when,
)

from farflung.arguments import require_positive
from farflung.functions.lines import MALFORMED, OK, WRONG_DIM
from farflung.functions.vectors import is_valid_point
from farflung.plans.checkpoints import snapshot
from farflung.plans.joins import lookup_join


def as_points(
    df: DataFrame,
    dim: int,
    *extra_columns: Column | str,
    id_column: str = "id",
    vec_column: str = "vec",
) -> DataFrame:
    """Return rows with exactly ``dim`` finite coordinates as ``id, vec`` plus ``extra_columns``."""
    require_positive(dim=dim)
    return df.where(is_valid_point(vec_column, dim)).select(
        col(id_column).cast("long").alias("id"),
        col(vec_column).cast("array<double>").alias("vec"),
        *extra_columns,
    )


def check_points(df: DataFrame, dim: int, k: int, buckets: int) -> DataFrame:
    """Return a single-row summary of valid and invalid ``vec`` values, with a minimum size check.

    Each invalid row is counted under the first check it fails. ``max_k`` is the largest ``k`` that
    the table can supply for each of ``buckets`` buckets.
    """
    require_positive(dim=dim, k=k, buckets=buckets)
    length = array_size("vec")
    is_valid = is_valid_point("vec", dim)
    return (
        df.agg(
            count("*").alias("n_rows"),
            count_if(isnull("vec")).alias("n_missing"),
            count_if(length != dim).alias("n_wrong_dim"),
            count_if((length == dim) & ~is_valid).alias("n_not_finite"),
            count_if(is_valid).alias("n_points"),
            count_distinct(when(is_valid, col("vec"))).alias("n_distinct"),
            F.min(length).cast("long").alias("min_dim"),
            F.max(length).cast("long").alias("max_dim"),
        )
        .withColumn("max_k", expr(f"n_points DIV {buckets:d}"))
        .withColumn("size_ok", col("max_k") >= k)
    )


def audit_point_lines(parsed: DataFrame, order: str = "line_no") -> DataFrame:
    """Count lines by parse status for each ``file_name`` and locate the first invalid line.

    ``first_bad_line`` is where strict parsing would fail. It is computed by counting the lines
    that precede the first invalid one in ``order``, which avoids sorting each file.
    """
    status = col("status")
    file_stats = snapshot(
        parsed.groupBy("file_name").agg(
            count("*").alias("n_lines"),
            count_if(status == MALFORMED).alias("n_malformed"),
            count_if(status == WRONG_DIM).alias("n_wrong_dim"),
            count_if(status == OK).alias("n_points"),
            F.min(when(status != OK, col(order))).alias("_first_bad"),
        )
    )
    precedes_first_error = (col(order) < col("_first_bad")).cast("long")
    return (
        lookup_join(parsed.select("file_name", order), file_stats, ["file_name"])
        .groupBy(*file_stats.df.drop("_first_bad").columns)
        .agg(F.sum(precedes_first_error).alias("first_bad_line"))
    )
