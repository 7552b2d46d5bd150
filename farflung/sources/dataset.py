"""Schemas and readers for the directory of Parquet tables used by the built-in queries."""

from pyspark.sql import Column, DataFrame, SparkSession

from farflung.operators.validation import as_points

_TIMESTAMP_FIELDS = "made_at timestamp_ntz, arrived_at timestamp_ntz"
_LINE_SCHEMA = "line_id long, file_name string, line string"

# Explicit schemas avoid a schema inference job on every read.
SCHEMAS = {
    "record_lines": _LINE_SCHEMA,
    "point_lines": _LINE_SCHEMA,
    "class_records": f"record_id long, label string, {_TIMESTAMP_FIELDS}",
    "points": f"point_id long, vec array<double>, label string, {_TIMESTAMP_FIELDS}",
    "plane_points": "point_id long, vec array<double>",
    "wide_points": "point_id long, vec array<double>",
    "embeddings": "vec_id long, embedding array<double>, label long",
    "centers": "center_id long, center_set string, vec array<double>",
    "probes": "probe_id long, vec array<double>",
    "shortlists": "list_id long, slot long, point_id long",
    "run_settings": "run_id long, k long, n_buckets long",
}

# Vector dimension required for a valid point in each table.
DIMENSIONS = {
    "point_lines": 5,
    "points": 8,
    "plane_points": 2,
    "wide_points": 50,
    "embeddings": 64,
    "centers": 8,
    "probes": 8,
}


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read ``folder/table_name.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{folder}/{table_name}.parquet"
    )


def extract_valid_points(
    df: DataFrame, table_name: str, *keep: Column | str
) -> DataFrame:
    """Return the named table's valid points in ``df`` as ``id``, ``vec`` and the ``keep`` columns."""
    vec_column = "embedding" if table_name == "embeddings" else "vec"
    id_column = df.columns[0]
    return as_points(
        df, DIMENSIONS[table_name], *keep, id_column=id_column, vec_column=vec_column
    )


def read_point_table(
    spark: SparkSession, folder: str, table_name: str, *keep: Column | str
) -> DataFrame:
    """Read valid points from ``folder/table_name.parquet``; see :func:`extract_valid_points`."""
    return extract_valid_points(
        read_table(spark, folder, table_name), table_name, *keep
    )
