"""File system helpers that use the Hadoop API to support any shared storage."""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    file_system, hadoop_path = resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory, creating the target's parent directories if needed."""
    file_system, target_path = resolve_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(resolve_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


class ManagedFolders:
    """Tracks the directories it creates, so cleanup only deletes directories it owns."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._created: set[str] = set()

    def create(self, folder: str) -> None:
        """Create a directory and track it for cleanup. Pre-existing directories are not tracked."""
        file_system, hadoop_path = resolve_path(self._spark, folder)
        if not file_system.exists(hadoop_path) and file_system.mkdirs(hadoop_path):
            self._created.add(folder)

    def keep_only(self, folders_to_keep: Iterable[str]) -> None:
        """Delete all tracked directories except ``folders_to_keep``."""
        for folder in self._created.difference(folders_to_keep):
            file_system, hadoop_path = resolve_path(self._spark, folder)
            file_system.delete(hadoop_path, True)
            self._created.remove(folder)


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new staging directory under ``parent``, ignored by readers and deleted on exit."""
    managed_folders = ManagedFolders(spark)
    folder = f"{parent}/_staging-{uuid.uuid4().hex}"
    managed_folders.create(folder)
    try:
        yield folder
    finally:
        managed_folders.keep_only([])
