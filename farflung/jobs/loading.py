"""Validate text files and load them into typed tables or blocks of points."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from farflung.functions.lines import OK, parse_points, parse_records
from farflung.operators.placement import with_bucket
from farflung.operators.validation import audit_point_lines
from farflung.plans.blocks import Groups, pack, repartition_for_parallelism
from farflung.plans.checkpoints import checkpoint
from farflung.plans.concurrency import side_by_side
from farflung.sources import text
from farflung.sources.parquet import store, write_table


class LoadResult(NamedTuple):
    """The tables written by a load: valid rows and quarantined lines."""

    table: DataFrame
    quarantine: DataFrame


def load_records(
    spark: SparkSession, path: str, output: str, strict: bool = False
) -> LoadResult:
    """Load ``<id> <class>`` lines as ``file_name, line_no, record_id, label``.

    Writes the ``records`` and ``quarantine`` tables under ``output``. With ``strict``, an invalid
    line fails the job before anything is written.
    """
    columns = ["file_name", "line_no", "record_id", "label"]
    return _load(
        text.read_lines(spark, path), parse_records, columns, output, "records", strict
    )


def load_points(
    spark: SparkSession,
    path: str,
    output: str,
    dim: int | None = None,
    strict: bool = False,
) -> LoadResult:
    """Load comma-separated points as ``id, vec``; the id is the line number across all files.

    Writes the ``points`` and ``quarantine`` tables under ``output``. If ``dim`` is set, lines with
    a different number of coordinates are invalid. With ``strict``, an invalid line fails the job
    before anything is written.
    """
    parse = partial(parse_points, dim=dim)
    columns = [col("position").alias("id"), "vec"]
    return _load(text.read_lines(spark, path), parse, columns, output, "points", strict)


def load_point_blocks(
    spark: SparkSession,
    path: str,
    output: str,
    buckets: int | None = None,
    dim: int | None = None,
    strict: bool = False,
) -> Groups:
    """Load points as blocks for multi-pass operators, optionally grouped by id ``bucket``.

    Lines are counted, then parsed once directly into checkpointed blocks. The checkpoint is the
    only copy and survives executor loss. Invalid lines are captured in the same pass and written
    to the ``quarantine`` table under ``output``, or fail the job if ``strict`` is set. ``dim``
    defaults to the most frequent number of coordinates.
    """
    dim = dim or infer_dimension(spark, path)
    keys = ["bucket"] if buckets else []
    lines = text.read_lines(spark, path)
    numbering = text.count_lines(lines)
    bad_line = when(col("status") != OK, struct(*text.BAD_LINE_COLUMNS)).alias(
        "bad_line"
    )
    parsed = text.parse_lines(lines, partial(parse_points, dim=dim), numbering)
    points = parsed.select(col("position").alias("id"), "vec", bad_line)
    points, _ = repartition_for_parallelism(
        points, numbering.n_lines, dim, numbering.n_splits
    )
    packed = pack(
        with_bucket(points, buckets) if keys else points, keys, aside="bad_line"
    )
    checkpointed = checkpoint(
        packed.observe(metrics := Observation(), count("bad_line").alias("n_bad"))
    )

    blocks = checkpointed.where(isnull("bad_line")).drop("bad_line")
    has_bad_lines = lit(metrics.get["n_bad"] > 0)
    bad_lines = checkpointed.where(has_bad_lines & isnotnull("bad_line")).select(
        "bad_line.*"
    )
    if strict:
        text.raise_on_bad_lines(bad_lines)
    groups, _ = side_by_side(
        spark,
        lambda: Groups.of_blocks(blocks, keys),
        lambda: write_table(bad_lines, output, "quarantine"),
    )
    return groups


def infer_dimension(spark: SparkSession, path: str) -> int:
    """Return the most frequent dimension in the point files, or 1 if there are no valid points."""
    by_dim = parse_points(text.read_lines(spark, path)).groupBy(
        array_size("vec").alias("dim")
    )
    most_frequent = by_dim.count().orderBy(isnull("dim"), desc("count"), "dim").first()
    return (most_frequent and most_frequent.dim) or 1


def audit_point_files(
    spark: SparkSession, path: str, dim: int | None = None
) -> DataFrame:
    """Report each point file's line counts by error type and its first line to fail strict mode."""
    parse = partial(parse_points, dim=dim or infer_dimension(spark, path))
    lines = text.read_lines(spark, path)
    return checkpoint(
        audit_point_lines(text.parse_lines(lines, parse, text.count_lines(lines)))
    )


def _load(
    lines: DataFrame,
    parse: text.Parser,
    columns: Sequence[Column | str],
    output: str,
    table: str,
    strict: bool,
) -> LoadResult:
    """Load in two passes: count lines and find invalid ones, then write the valid rows."""
    summary = text.parse_and_count_lines(lines, parse, {}, strict)
    valid_rows = text.filter_valid_lines(
        text.parse_lines(lines, parse, summary.numbering)
    ).select(*columns)
    return LoadResult(
        store(valid_rows, output, table), store(summary.bad_lines, output, "quarantine")
    )
