"""Read and parse text files with line numbers.

Spark reads a large file in independent splits, so a task doesn't know its line numbers. We count
the lines in each split, then number each line as its index within the split plus the line count of
the preceding splits. This avoids shuffling or persisting lines, or reading a whole file in one task.
"""

import re
from collections.abc import Callable, Mapping
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import unquote_to_bytes

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from farflung.functions.lines import OK
from farflung.plans.checkpoints import Snapshot, compact_snapshot, pin_partitioning
from farflung.plans.joins import lookup_join

QUARANTINE_SCHEMA = "file_name string, line_no long, status string, line string"
BAD_LINE_COLUMNS = ["file_name", "line_no", "position", "status", "line"]

Parser = Callable[[DataFrame], DataFrame]

_SPLIT_COLUMNS = ["file_path", "split_start"]
_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_WILDCARD_PATTERN = r"[][{}*?\\]"


class BadLineError(ValueError):
    """Raised in strict mode when a line cannot be parsed."""


class LineNumbering(NamedTuple):
    """Per-split offsets and totals used to number the lines of a set of files.

    Attributes:
        shifts: per-split offsets that convert row IDs to line numbers.
        n_lines: total number of lines across all files.
        n_splits: number of non-empty splits.
    """

    shifts: Snapshot
    n_lines: int
    n_splits: int


class LineCounts(NamedTuple):
    """Partial ``counts`` of valid lines, the malformed lines, and the numbering for all lines."""

    counts: DataFrame
    bad_lines: DataFrame
    numbering: LineNumbering


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read UTF-8 files, directories or globs into one row per ``line``, with its split metadata.

    Partitioning is pinned, so every scan of the result assigns the same splits to the same tasks.
    """
    split_start = col("_metadata.file_block_start").alias("split_start")
    lines = spark.read.text(list(paths))
    return pin_partitioning(
        lines.select(col("value").alias("line"), "_metadata.file_path", split_start)
    )


def stream_files(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Return a streaming DataFrame with the ``path`` of each file that arrives in ``folder``."""
    reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch).load(folder).select("path")
    )


def read_listed_files(batch_df: DataFrame) -> DataFrame:
    """Call :func:`read_lines` on the files in one micro-batch from :func:`stream_files`."""
    # Spark duplicates a batch's files if a file name contains a glob character. Streaming paths
    # lets us deduplicate them, which isn't possible when streaming lines.
    escaped_paths = {
        re.sub(_WILDCARD_PATTERN, r"\\\g<0>", row.path) for row in batch_df.collect()
    }
    return read_lines(batch_df.sparkSession, *sorted(escaped_paths))


def count_lines(lines: DataFrame) -> LineNumbering:
    """Count the lines in each split without parsing them."""
    return _compute_line_numbering(_with_row_id(lines), lit(1))


def parse_lines(
    lines: DataFrame, parser: Parser, numbering: LineNumbering
) -> DataFrame:
    """Parse and number lines as they are read.

    In addition to the parser's columns, each row has its ``file_name``, a zero-based ``line_no``
    within the file and a zero-based ``position`` across all files in path order. The raw text is
    retained only for malformed lines.
    """
    return _with_line_numbers(_apply_parser(lines, parser), numbering)


def parse_and_count_lines(
    lines: DataFrame, parser: Parser, keys: Mapping[str, Column], strict: bool = False
) -> LineCounts:
    """Pre-aggregate valid lines into counts ``n`` by ``keys`` during the scan.

    Only malformed lines are retained as individual rows. With ``strict``, raise
    :class:`BadLineError` for the first one.
    """
    is_bad = col("status") != OK
    aggregated_df = compact_snapshot(
        _apply_parser(lines, parser)
        .withColumns(keys)
        .groupBy(
            *_SPLIT_COLUMNS,
            *keys,
            "status",
            "line",
            when(is_bad, col("_row")).alias("_bad_row"),
        )
        .agg(count("*").alias("n"), F.min("_row").alias("_row"))
    ).df
    numbering = _compute_line_numbering(aggregated_df, col("n"))
    bad_lines = _with_line_numbers(aggregated_df.where(is_bad), numbering).select(
        *BAD_LINE_COLUMNS
    )
    if strict:
        raise_on_bad_lines(bad_lines)
    return LineCounts(
        filter_valid_lines(aggregated_df).select(*keys, "n"), bad_lines, numbering
    )


def filter_valid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that parsed successfully."""
    return parsed_df.where(col("status") == OK)


def raise_on_bad_lines(bad_lines: DataFrame) -> None:
    """Raise :class:`BadLineError` describing the first malformed line, if there is one."""
    if first := bad_lines.orderBy("position").first():
        raise BadLineError(
            f"{bad_lines.count()} bad line(s); the first is line {first.line_no} "
            f"of {first.file_name} ({first.status}): {first.line!r}"
        )


def _with_row_id(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_row", monotonically_increasing_id())


def _apply_parser(lines: DataFrame, parser: Parser) -> DataFrame:
    # Adding the row ID last blocks predicate pushdown, which would parse each line again.
    bad_line_text = when(col("status") != OK, col("line"))
    return _with_row_id(parser(lines).withColumn("line", bad_line_text))


def _compute_line_numbering(df: DataFrame, n_lines: Column) -> LineNumbering:
    """Compute per-split offsets from rows that each represent ``n_lines`` lines.

    ``_row`` must be the row ID of the first of those lines. Collecting one row per split is safe,
    since the driver already holds the list of splits.
    """
    agg_exprs = xxhash64(*_SPLIT_COLUMNS), F.min("_row"), F.sum(n_lines)
    split_stats = df.groupBy(*_SPLIT_COLUMNS).agg(*agg_exprs).collect()
    splits = sorted((unquote_to_bytes(uri), *rest) for uri, *rest in split_stats)
    offsets, position = [], 0
    for _, file_splits in groupby(splits, itemgetter(0)):
        file_start = position
        for *_, split_id, first_row_id, line_count in file_splits:
            offsets.append(
                (
                    split_id,
                    position - file_start - first_row_id,
                    position - first_row_id,
                )
            )
            position += line_count
    columns = np.array(offsets, np.int64).reshape(-1, 3).T
    table = pa.table(list(columns), ["_split", "line_no", "position"])
    offsets = Snapshot(df.sparkSession.createDataFrame(table), table.nbytes)
    return LineNumbering(offsets, position, len(splits))


def _with_line_numbers(df: DataFrame, numbering: LineNumbering) -> DataFrame:
    # Spark reports the path as a URI, where "+" is literal. Escape it so it isn't decoded as a space.
    file_name = "url_decode(replace(substring_index(file_path, '/', -1), '+', '%2B'))"
    location_exprs = {
        "file_name": file_name,
        "line_no": "_row + line_no",
        "position": "_row + position",
    }
    return (
        lookup_join(
            df.withColumn("_split", xxhash64(*_SPLIT_COLUMNS)),
            numbering.shifts,
            ["_split"],
        )
        .withColumns({name: F.expr(expr) for name, expr in location_exprs.items()})
        .drop(*_SPLIT_COLUMNS, "_split", "_row")
    )
