"""Checkpointing and caching of intermediate results, tolerant of executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from farflung.plans.limits import Limits
from farflung.plans.session import SMALL_ARROW_BATCH_CONF, settings
from farflung.sources import files

_PARTITION_BYTES = 1 << 20
_VARIABLE_SIZE_TYPES = (StringType, BinaryType, StructType, ArrayType)
# Checkpoint directories created in the current `short_lived_checkpoints` context.
_temporary_checkpoints: ContextVar[set[str] | None] = ContextVar(
    "short_lived", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors reach, which the cluster names in ``spark.checkpoint.dir``.

    Only a local session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="farflung-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path under the checkpoint directory, for a run with no output path."""
    return f"{get_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class Snapshot:
    """A checkpointed or literal DataFrame with a measured upper bound on its size."""

    df: DataFrame
    n_bytes: int
    metrics: Mapping[str, Any] = field(default_factory=dict)

    @property
    def is_small(self) -> bool:
        """Whether the snapshot is small enough to broadcast."""
        return self.n_bytes <= Limits.of(self.df.sparkSession).broadcast_bytes

    @property
    def is_empty(self) -> bool:
        """Whether the snapshot has no rows."""
        return self.n_bytes == 0

    def where(self, condition: Column) -> Snapshot:
        """Filter the rows, retaining the unfiltered snapshot's metrics.

        A snapshot too large to broadcast is checkpointed and measured again, in case it now fits.
        """
        filtered = self.df.where(condition)
        if self.is_small:
            return replace(self, df=filtered)
        return replace(snapshot(filtered), metrics=self.metrics)

    def select(self, *columns: Column | str) -> Snapshot:
        """Select the given columns, retaining the size bound and metrics."""
        return replace(self, df=self.df.select(*columns))


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint directory and truncate its lineage."""
    get_checkpoint_dir(df.sparkSession)
    checkpointed = df.checkpoint()
    if (temp_dirs := _temporary_checkpoints.get()) is not None:
        temp_dirs.update(_checkpoint_folders(checkpointed))
    return _with_bounded_estimate(checkpointed)


def pin_partitioning(df: DataFrame) -> DataFrame:
    """Pin a scan's partitioning by planning it once, without materializing its rows.

    Otherwise Spark recomputes file splits for every job, and they vary with the executor count.
    """
    return _wrap_jvm_rows(df, df._jdf.queryExecution().toRdd())


@contextmanager
def short_lived_checkpoints(
    spark: SparkSession,
) -> Iterator[Callable[[Snapshot], Snapshot]]:
    """On exit, delete the checkpoints that this thread created within the context.

    Yields a function that excludes a snapshot from this context's cleanup and returns it.
    """
    outer_dirs = _temporary_checkpoints.get()
    token = _temporary_checkpoints.set(temp_dirs := set())

    def retain(result: Snapshot) -> Snapshot:
        retained_dirs = temp_dirs.intersection(_checkpoint_folders(result.df))
        temp_dirs.difference_update(retained_dirs)
        if outer_dirs is not None:
            outer_dirs.update(retained_dirs)
        return result

    try:
        yield retain
    finally:
        _temporary_checkpoints.reset(token)
        for temp_dir in temp_dirs:
            file_system, path = files.resolve_path(spark, temp_dir)
            file_system.delete(path, True)


def snapshot(df: DataFrame, **metrics: Column) -> Snapshot:
    """Checkpoint ``df``, computing its size and the given aggregates in the same job."""
    observation = Observation()
    row_bytes = " + ".join(
        _byte_size_sql(f"`{column.name}`", column.dataType) for column in df.schema
    )
    aggregates = {"n_bytes": expr(f"sum({row_bytes})"), **metrics}
    checkpointed = checkpoint(
        df.observe(observation, *(v.alias(name) for name, v in aggregates.items()))
    )
    observed = observation.get
    return Snapshot(checkpointed, observed["n_bytes"] or 0, observed)


def compact_snapshot(df: DataFrame, **metrics: Column) -> Snapshot:
    """Snapshot a DataFrame of narrow rows and coalesce its partitions based on measured size."""
    result = snapshot(df, **metrics)
    return replace(
        result, df=result.df.coalesce(1 + result.n_bytes // _PARTITION_BYTES)
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a large input to disk for reuse across passes; lost partitions are recomputed.

    Within the context, Arrow batches are limited to a few megabytes regardless of partition size.
    """
    # The OS page cache is almost as fast as the heap, which multi-megabyte rows would fragment.
    df.persist(StorageLevel.DISK_ONLY)
    try:
        with settings(df.sparkSession, SMALL_ARROW_BATCH_CONF):
            yield df
    finally:
        df.unpersist()


def _with_bounded_estimate(checkpointed: DataFrame) -> DataFrame:
    """Reset the optimizer's size estimate if it exceeds the range of a long.

    A checkpoint inherits its plan's estimate, and a join multiplies the estimates of its inputs. In
    a loop the number of digits doubles every iteration, until planning takes longer than execution.
    """
    plan = checkpointed._jdf.queryExecution().analyzed()
    return (
        checkpointed
        if plan.stats().sizeInBytes() < 1 << 63
        else _wrap_jvm_rows(checkpointed, plan.rdd())
    )


def _wrap_jvm_rows(template_df: DataFrame, jvm_rows: Any) -> DataFrame:
    spark = template_df.sparkSession
    jdf = spark._jsparkSession.internalCreateDataFrame(
        jvm_rows, template_df._jdf.schema(), False
    )
    return DataFrame(jdf, spark)


def _checkpoint_folders(df: DataFrame) -> Iterator[str]:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    for leaf in map(leaves.apply, range(leaves.size())):
        if (
            leaf.nodeName() == "LogicalRDD"
            and (file := leaf.rdd().getCheckpointFile()).isDefined()
        ):
            yield file.get()


def _byte_size_sql(value: str, data_type: DataType) -> str:
    """Build SQL estimating a value's bytes in memory: 8 if fixed-width, else 16 plus content."""
    if not isinstance(data_type, _VARIABLE_SIZE_TYPES):
        return "8L"
    if isinstance(data_type, StructType):
        content = " + ".join(
            _byte_size_sql(f"{value}.`{f.name}`", f.dataType) for f in data_type
        )
    elif not isinstance(data_type, ArrayType):
        content = f"octet_length({value})"
    elif isinstance(data_type.elementType, _VARIABLE_SIZE_TYPES):
        content = f"aggregate({value}, 0L, (n, x) -> n + {_byte_size_sql('x', data_type.elementType)})"
    else:
        content = f"8L * array_size({value})"
    return f"16L + coalesce({content}, 0)"
