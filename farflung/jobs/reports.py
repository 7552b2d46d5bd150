"""End-to-end jobs that read text files and produce a report.

Each job takes an input ``path`` (a file, directory or glob pattern) and an ``output`` directory for
its tables. Malformed lines are written to the ``quarantine`` table, or fail the job in ``strict``
mode.

Jobs on points parse the input once into a temporary copy that every pass reuses.
"""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from farflung.arguments import require_min_points, require_positive
from farflung.functions.ids import DEFAULT_SEED, bucket_of
from farflung.functions.lines import parse_records
from farflung.jobs.loading import load_point_blocks
from farflung.operators.counts import class_summary
from farflung.operators.diameter import (
    farthest_pair,
    kcenter_diameter,
    sampled_diameter,
)
from farflung.operators.diversity import match_coreset, require_selection_size
from farflung.operators.pairwise import average_distance
from farflung.operators.traversal import farthest_first
from farflung.plans.blocks import Groups
from farflung.plans.checkpoints import checkpoint, short_lived_checkpoints
from farflung.plans.concurrency import side_by_side
from farflung.sources.parquet import write_table
from farflung.sources.text import read_lines, parse_and_count_lines

_log = logging.getLogger(__name__)


class Report(NamedTuple):
    """A job's result rows and the elapsed time of each phase."""

    rows: DataFrame
    seconds: dict[str, float]


def class_report(
    spark: SparkSession, path: str, output: str, buckets: int, strict: bool = False
) -> Report:
    """Count ``<id> <class>`` records per class, ordered by label.

    Also flags the most frequent class and reports the size of the largest of the ``buckets`` id
    buckets.
    """
    require_positive(buckets=buckets)
    seconds = {}
    with _timed(seconds, "counting"):
        group_keys = {"bucket": bucket_of("record_id", buckets), "label": col("label")}
        parsed = parse_and_count_lines(
            read_lines(spark, path), parse_records, group_keys, strict
        )
        write_table(parsed.bad_lines, output, "quarantine")
        summary = class_summary(parsed.counts)
    return Report(summary.orderBy("pos"), seconds)


def diameter_report(
    spark: SparkSession,
    path: str,
    output: str,
    k: int,
    dim: int | None = None,
    seed: int = DEFAULT_SEED,
    strict: bool = False,
    in_turn: bool = False,
) -> Report:
    """Compute the exact diameter and estimates from ``k`` random points and from ``k`` centers.

    ``dim`` defaults to the most common dimension in the input. The three methods run concurrently,
    so their timings overlap; set ``in_turn`` to run them sequentially for comparable timings.
    """
    require_positive(k=k)
    methods = {
        "exact": farthest_pair,
        "sampled": partial(sampled_diameter, k=k, seed=seed),
        "kcenter": partial(kcenter_diameter, k=k),
    }
    seconds = dict.fromkeys(["loading", *methods], 0.0)

    def compute_diameter(method: str, points: Groups) -> tuple[str, float]:
        with _timed(seconds, method):
            return f"{method}_diameter", methods[method](points).first().diameter

    with short_lived_checkpoints(spark):
        with _timed(seconds, "loading"):
            points = load_point_blocks(spark, path, output, dim=dim, strict=strict)
        require_min_points(points.n_points, k)
        actions = [partial(compute_diameter, method, points) for method in methods]
        results = (
            [action() for action in actions]
            if in_turn
            else side_by_side(spark, *actions)
        )
    return Report(
        _single_row_df(spark, n_points=points.n_points, k=k, **dict(results)), seconds
    )


def diversity_report(
    spark: SparkSession,
    path: str,
    output: str,
    k: int,
    buckets: int,
    dim: int | None = None,
    strict: bool = False,
) -> Report:
    """Select ``k`` mutually distant points in two rounds and report their average distance.

    Writes the points to the ``selection`` table. ``dim`` defaults to the most common dimension in
    the input.
    """
    require_positive(k=k, buckets=buckets)
    seconds = {}
    with short_lived_checkpoints(spark):
        with _timed(seconds, "loading"):
            points = load_point_blocks(spark, path, output, buckets, dim, strict)
        require_min_points(points.n_points, k, buckets)
        with _timed(seconds, "coreset"):
            coreset = checkpoint(farthest_first(points, k, ["bucket"]))
        with _timed(seconds, "matching"):
            selection = require_selection_size(match_coreset(coreset, k, buckets), k)
        metrics, _ = side_by_side(
            spark,
            lambda: average_distance(selection, at_most=k).first(),
            lambda: write_table(selection, output, "selection"),
        )
    averages = {name: metrics[name] for name in ("avg_distance", "avg_distance_compat")}
    summary = _single_row_df(
        spark, n_points=points.n_points, k=k, buckets=buckets, **averages
    )
    return Report(summary, seconds)


def _single_row_df(spark: SparkSession, **values: int | float | None) -> DataFrame:
    columns = (
        lit(value).cast("long" if isinstance(value, int) else "double").alias(name)
        for name, value in values.items()
    )
    return spark.range(1, numPartitions=1).select(*columns)


@contextmanager
def _timed(seconds: dict[str, float], phase: str) -> Iterator[None]:
    start = time.perf_counter()
    yield
    seconds[phase] = time.perf_counter() - start
    _log.info("%s took %.3f s", phase, seconds[phase])
