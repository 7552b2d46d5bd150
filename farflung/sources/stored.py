"""Parquet tables that incremental jobs update with exactly-once semantics."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StructField, StructType

from farflung.plans.checkpoints import Snapshot, snapshot
from farflung.plans.joins import lookup_join
from farflung.plans.literals import empty_frame
from farflung.sources import files
from farflung.sources.parquet import publish_table, write_table


class VersionedTable:
    """A versioned, merge-on-read table with a few rows per key.

    Each version is a directory holding the rows of the keys it changes, and is committed once Spark
    writes its ``_SUCCESS`` marker. A job derives version ``v`` from ``read(before=v)``, so retries
    after a crash are idempotent: they rewrite the same directory without double counting.

    Every ``compact_every`` versions, the table is compacted into a full version that supersedes all
    earlier ones. Without keys, every version is a full version. Superseded versions are deleted
    only if this instance wrote them.
    """

    compact_every = 16

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.keys = list(keys)
        self._own_folders = files.ManagedFolders(spark)

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if there is none."""
        return max(self._live_versions(None), default=-1) + 1

    def read(
        self, before: int | None = None, matching: Snapshot | None = None
    ) -> DataFrame:
        """Read the current table, or its state prior to version ``before``.

        If ``matching`` is given, semi-join the rows with it on the key columns it contains.
        """
        version_paths = self._live_versions(before).values()
        if not version_paths:
            return empty_frame(self.spark, self.schema)
        read_schema = StructType([*self.schema, StructField("version", LongType())])
        df = (
            self.spark.read.schema(read_schema)
            .option("basePath", self.path)
            .parquet(*version_paths)
        )
        if matching:
            join_keys = [key for key in self.keys if key in matching.df.columns]
            df = lookup_join(df, matching, join_keys, "left_semi")
        if len(version_paths) > 1:
            latest_version = F.max("version").over(Window.partitionBy(*self.keys))
            df = df.withColumn("_newest", latest_version).where(
                col("version") == col("_newest")
            )
        return df.select(*self.schema.names)

    def upsert(self, df: DataFrame, version: int) -> None:
        """Replace all existing rows for the keys present in ``df``."""
        df = df.to(self.schema)
        live_versions = self._live_versions(version)
        is_full_version = not (self.keys and live_versions)
        if len(live_versions) >= self.compact_every:
            updates = snapshot(df)
            unchanged_df = lookup_join(
                self.read(version), updates, self.keys, "left_anti"
            )
            df = updates.df.unionByName(unchanged_df)
            is_full_version = True
        version_path = f"{self.path}/version={version}"
        self._own_folders.create(version_path)
        write_table(
            df, version_path, "scope=all" if is_full_version else "scope=changes"
        )
        self._own_folders.keep_only(
            f"{self.path}/version={v}" for v in (*live_versions, version)
        )

    def accumulate(self, partials: Snapshot, version: int, **agg_exprs: Column) -> None:
        """Aggregate ``partials`` with the existing rows for the same keys and upsert the result."""
        combined_df = self.read(version, matching=partials).unionByName(partials.df)
        aggregates = (expr.alias(name) for name, expr in agg_exprs.items())
        self.upsert(combined_df.groupBy(*self.keys).agg(*aggregates), version)

    def _live_versions(self, before: int | None) -> dict[int, str]:
        """Map committed versions to their paths, back to and including the latest full version."""
        name_parts = (
            name.partition("=") for name in files.list_folder(self.spark, self.path)
        )
        versions = [
            int(number) for prefix, _, number in name_parts if prefix == "version"
        ]
        live_versions = {}
        for version in sorted(
            (v for v in versions if before is None or v < before), reverse=True
        ):
            full_path = f"{self.path}/version={version}/scope=all"
            delta_path = f"{self.path}/version={version}/scope=changes"
            if files.exists(self.spark, f"{full_path}/_SUCCESS"):
                return live_versions | {version: full_path}
            if files.exists(self.spark, f"{delta_path}/_SUCCESS"):
                live_versions[version] = delta_path
        return live_versions


class AppendOnlyTable:
    """An append-only table partitioned by batch. Replaying a batch overwrites its partition."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` to the partition for ``batch_id``."""
        write_table(df.select(*self.schema.names), self.path, f"batch={batch_id}")

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        if not files.exists(self.spark, self.path):
            return empty_frame(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )


class DayPartitionedTable:
    """Like :class:`AppendOnlyTable`, but partitioned by ``day`` and then by batch.

    Reads list only the requested day partitions, however much history the table holds.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self._own_folders = files.ManagedFolders(spark)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write the rows of a batch to their day partitions."""
        with files.staging_folder(self.spark, self.path) as staging_dir:
            write_table(df.select(*self.schema.names), staging_dir, "rows", ["day"])
            for name in files.list_folder(self.spark, f"{staging_dir}/rows"):
                if name.startswith("day="):
                    staged_path, partition_path = (
                        f"{staging_dir}/rows/{name}",
                        f"{self.path}/{name}",
                    )
                    self._own_folders.create(partition_path)
                    publish_table(
                        self.spark, staged_path, partition_path, f"batch={batch_id}"
                    )

    def read(self, days: Iterable[date], before: int) -> DataFrame:
        """Read the rows for ``days`` from batches with an ID less than ``before``."""
        partition_paths = [
            path for path in self._folders(days) if files.exists(self.spark, path)
        ]
        if not partition_paths:
            return empty_frame(self.spark, self.schema)
        read_schema = StructType([*self.schema, StructField("batch", LongType())])
        df = (
            self.spark.read.schema(read_schema)
            .option("basePath", self.path)
            .parquet(*partition_paths)
        )
        return df.where(col("batch") < before).select(*self.schema.names)

    def keep_only(self, days: Iterable[date]) -> None:
        """Delete the day partitions created by this instance, except those for ``days``."""
        self._own_folders.keep_only(self._folders(days))

    def _folders(self, days: Iterable[date]) -> list[str]:
        return [f"{self.path}/day={day}" for day in days]
