"""Test helpers for creating DataFrames and for collecting and comparing rows."""

import math
import uuid
from contextlib import contextmanager, redirect_stdout
from functools import cache
from io import StringIO
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farflung.plans.checkpoints import get_checkpoint_dir
from farflung.sources.dataset import DIMENSIONS
from tests.brute_force import Point


class Tables:
    """A directory of Parquet tables, read without Spark."""

    def __init__(self, folder):
        self.folder = str(folder)

    @cache
    def rows(self, name):
        return pq.read_table(Path(self.folder, f"{name}.parquet")).to_pylist()

    @cache
    def points(self, name="points"):
        """Return the valid points, sorted by id."""
        valid_points = []
        for row in self.rows(name):
            vec = row["embedding" if name == "embeddings" else "vec"] or []
            if (
                len(vec) == DIMENSIONS[name]
                and None not in vec
                and all(map(math.isfinite, vec))
            ):
                valid_points.append(Point(next(iter(row.values())), tuple(vec), row))
        return sorted(valid_points)


def create_arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark, rows, schema, n_partitions=3):
    return spark.createDataFrame(create_arrow_table(rows, schema), schema).repartition(
        n_partitions
    )


def create_points_df(spark, points, n_partitions=3):
    rows = [(point.id, list(map(float, point.vec))) for point in points]
    return create_df(spark, rows, "id long, vec array<double>", n_partitions)


def make_indexed_points(vectors):
    return [
        Point(point_id, tuple(map(float, vec))) for point_id, vec in enumerate(vectors)
    ]


def collect_ordered_ids(df, order_col):
    return [row.id for row in sorted(df.collect(), key=lambda row: row[order_col])]


def get_physical_plan(df):
    with redirect_stdout(StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, comparing floats with a relative tolerance of 1e-9."""

    def sort_key(row):
        return [(value is None, 0 if value is None else value) for value in row]

    def values_match(a, b):
        both_floats = isinstance(a, float) and isinstance(b, float)
        return (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) if both_floats else a == b
        )

    actual, expected = (
        sorted(map(tuple, rows), key=sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} is not {expected_row}"


def write_files(output_dir, files):
    """Write each list of lines as a text file and return the directory path."""
    output_dir.mkdir(exist_ok=True)
    for name, lines in files.items():
        text = "".join(f"{line}\n" for line in lines)
        # A leading U+FEFF is only read as part of the first line if a byte order mark precedes it.
        (output_dir / name).write_bytes(
            text.encode("utf-8-sig" if text[:1] == "\ufeff" else "utf-8")
        )
    return str(output_dir)


def list_checkpoint_dirs(spark):
    """Return the session's current checkpoint directories."""
    get_checkpoint_dir(spark)
    return set(
        Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")).iterdir()
    )


def evict_cached_partitions(spark):
    """Evict cached blocks to simulate executor loss. Return whether any RDD was persisted."""
    jsc = spark.sparkContext._jsc
    rdd_ids = list(jsc.getPersistentRDDs().keys())
    for rdd_id in rdd_ids:
        jsc.sc().env().blockManager().master().removeRdd(rdd_id, True)
    return bool(rdd_ids)


@contextmanager
def spark_jobs(spark):
    """Yield a list that is populated on exit with the ids of the jobs started in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


def record_calls(monkeypatch, target, name):
    """Spy on a function or method and return a list that records each call's positional arguments."""
    original, calls = getattr(target, name), []

    def spy(*args, **kwargs):
        calls.append(args)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, spy)
    return calls
