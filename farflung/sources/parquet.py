"""Parquet writers for job output."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from farflung.sources import files

# Override the session config: jobs rely on one file per task and on the _SUCCESS marker.
_WRITE_OPTIONS = {
    "maxRecordsPerFile": "0",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


def store(
    df: DataFrame, folder: str, table: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` with :func:`write_table` and return a DataFrame that reads it back."""
    write_table(df, folder, table, partition_by)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(f"{folder}/{table}")
        .select(*df.columns)
    )


def write_table(
    df: DataFrame, folder: str, table: str, partition_by: Sequence[str] = ()
) -> None:
    """Write ``df`` to ``folder/table``, replacing any existing table.

    The existing table stays readable until the new one is complete. It is then archived under
    ``folder/_previous``, which readers ignore, so a mistyped output path causes no data loss.
    """
    spark, path = df.sparkSession, f"{folder}/{table}"
    writer = df.write.options(**_WRITE_OPTIONS).partitionBy(*partition_by)
    if not files.exists(spark, path):
        writer.parquet(path)
        return
    with files.staging_folder(spark, folder) as staging_dir:
        writer.parquet(f"{staging_dir}/table")
        publish_table(spark, f"{staging_dir}/table", folder, table)


def publish_table(
    spark: SparkSession, staged_path: str, folder: str, table: str
) -> None:
    """Move a staged table to ``folder/table``, archiving any existing one in ``folder/_previous``."""
    path = f"{folder}/{table}"
    if files.exists(spark, path):
        files.move(spark, path, f"{folder}/_previous/{table}-{uuid.uuid4().hex}")
    files.move(spark, staged_path, path)
