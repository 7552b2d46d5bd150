"""Tests for line numbering in text sources and crash safety of stored tables."""

import gzip
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from farflung.functions.lines import parse_records
from farflung.jobs.loading import (
    audit_point_files,
    load_point_blocks,
    load_points,
    load_records,
)
from farflung.plans.checkpoints import snapshot
from farflung.sources.parquet import store
from farflung.sources.stored import VersionedTable
from farflung.sources.text import BadLineError, count_lines, parse_lines, read_lines
from tests.support import assert_same_rows, create_df, write_files

COUNTS_SCHEMA = "label string, n long"


def test_lines_are_numbered_across_splits_and_files(spark, configure, tmp_path):
    configure(
        {"spark.sql.files.maxPartitionBytes": 300, "spark.sql.files.openCostInBytes": 1}
    )
    names = ["B.txt", "a b.txt", "a!.txt", "a+%20.txt", "ü.txt"]
    files = {
        name: [str(200 * i + j) for j in range(200)] for i, name in enumerate(names)
    }
    points_df = load_points(
        spark, write_files(tmp_path / "in", files), str(tmp_path / "out")
    ).table
    assert_same_rows(points_df.collect(), [(i, [float(i)]) for i in range(1000)])


def test_line_numbers_are_stable_when_split_size_changes(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": 300})
    lines = read_lines(
        spark, write_files(tmp_path, {"a": [f"{i} x" for i in range(300)]})
    )
    parsed_df = parse_lines(lines, parse_records, count_lines(lines))
    # Spark would now pick different split boundaries, as when executors are added or removed.
    for split_bytes in 700, 100:
        configure({"spark.sql.files.maxPartitionBytes": split_bytes})
        actual = parsed_df.select("line_no", "record_id").collect()
        assert_same_rows(actual, [(i, i) for i in range(300)])


@pytest.mark.parametrize("buckets", [None, 3])
def test_load_point_blocks_packs_each_point_once_and_quarantines_bad_lines(
    spark, configure, tiny_blocks, tmp_path, buckets
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 1500,
            "spark.sql.files.openCostInBytes": 1,
        }
    )
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    bad_line_mask = [i % 7 == 0 or 900 <= i < 1100 for i in range(2000)]
    lines = [f"bad {i}" if is_bad else str(i) for i, is_bad in enumerate(bad_line_mask)]
    input_dir = write_files(
        tmp_path / "in", {"a b": lines[:800], "b": [], "ü+": lines[800:]}
    )
    groups = load_point_blocks(spark, input_dir, str(tmp_path / "out"), buckets)

    valid_ids = [i for i, is_bad in enumerate(bad_line_mask) if not is_bad]
    keys = [(i % buckets,) if buckets else () for i in valid_ids]
    assert_same_rows(
        groups.points.collect(), [(*key, i, [i]) for key, i in zip(keys, valid_ids)]
    )
    assert (groups.n_points, groups.largest) == (
        len(valid_ids),
        max(Counter(keys).values()),
    )
    block_sizes = groups.blocks().df.select(F.size("points"), *groups.keys).collect()
    assert max(size for size, *_ in block_sizes) <= groups.capacity
    assert groups.blocks().most_per_group == max(
        Counter(row[1:] for row in block_sizes).values()
    )
    locations = [("a b", i) if i < 800 else ("ü+", i - 800) for i in range(2000)]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect(),
        [
            (*locations[i], i, "malformed", lines[i])
            for i, is_bad in enumerate(bad_line_mask)
            if is_bad
        ],
    )


def test_unsplittable_file_is_packed_by_multiple_tasks(spark, tiny_blocks, tmp_path):
    (tmp_path / "a.gz").write_bytes(
        gzip.compress("\n".join(map(str, range(900))).encode())
    )
    groups = load_point_blocks(spark, str(tmp_path / "a.gz"), str(tmp_path / "out"))
    assert groups.n_partitions > 1
    assert_same_rows(groups.points.collect(), [(i, [i]) for i in range(900)])


def test_load_records_is_idempotent_and_preserves_unrelated_files(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"a+1 .txt": ["1 x", "", "2"], "b": ["x 1", "+3  y"]}
    )
    output_dir = write_files(tmp_path / "out", {"notes": ["kept"]})
    for _ in range(2):
        load_records(spark, input_dir, output_dir)
    records = spark.read.parquet(f"{output_dir}/records").collect()
    assert_same_rows(records, [("a+1 .txt", 0, 1, "x"), ("b", 1, 3, "")])
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/quarantine").drop("position").collect(),
        [
            ("a+1 .txt", 1, "blank", ""),
            ("a+1 .txt", 2, "no_label", "2"),
            ("b", 0, "bad_id", "x 1"),
        ],
    )
    assert (tmp_path / "out" / "notes").exists()


def test_store_backs_up_existing_files_at_target_path(spark, tmp_path):
    write_files(tmp_path / "numbers", {"precious": ["kept"]})
    assert store(spark.range(3), str(tmp_path), "numbers").count() == 3
    assert [path.read_text() for path in tmp_path.glob("_previous/*/precious")] == [
        "kept\n"
    ]


def test_failed_overwrite_preserves_existing_table(spark, tmp_path):
    store(spark.range(3), str(tmp_path), "numbers")
    failing_df = spark.range(99, numPartitions=1).selectExpr(
        "if(id < 50, id, raise_error('no')) AS id"
    )
    with pytest.raises(PySparkException):
        store(failing_df, str(tmp_path), "numbers")
    assert spark.read.parquet(str(tmp_path / "numbers")).count() == 3
    assert [path.name for path in tmp_path.iterdir()] == ["numbers"]


@pytest.mark.parametrize(
    "name, n_points", [("a.csv", 2), ("*.csv", 3), ("c.gz", 4), ("", 7)]
)
def test_load_points_accepts_file_glob_or_directory(spark, tmp_path, name, n_points):
    input_dir = write_files(
        tmp_path / "in", {"a.csv": ["1,2,,\r", "1, 2"], "b.csv": ["3"]}
    )
    (tmp_path / "in" / "c.gz").write_bytes(gzip.compress(b"4\n5\n6\n7"))
    points_df = load_points(spark, f"{input_dir}/{name}", str(tmp_path / "out")).table
    assert sorted(row.id for row in points_df.collect()) == list(range(n_points))


@pytest.mark.parametrize(
    "load, good",
    [(load_records, "1 a"), (load_points, "1,2"), (load_point_blocks, "1,2")],
)
def test_strict_mode_reports_first_bad_line_and_writes_nothing(
    spark, tmp_path, load, good
):
    input_dir = write_files(tmp_path / "in", {"a": [good], "b": [good, "oops", ""]})
    with pytest.raises(BadLineError, match="2 bad line.* line 1 of b .*oops"):
        load(spark, input_dir, str(tmp_path / "out"), strict=True)
    assert not (tmp_path / "out").exists()


def test_audit_infers_most_common_dimension(spark, tmp_path):
    input_dir = write_files(tmp_path, {"a": ["1,2", "3,4"], "b": ["5,6", "7", "NaN,1"]})
    expected = [("a", 2, 0, 0, 2, None), ("b", 3, 1, 1, 1, 1)]
    assert_same_rows(audit_point_files(spark, input_dir).collect(), expected)


def test_accumulate_is_idempotent_per_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["label"])
    for version, rows in (0, [("a", 1), (None, 2)]), (1, [(None, 3)]), (1, [(None, 3)]):
        table.accumulate(
            snapshot(create_df(spark, rows, COUNTS_SCHEMA)), version, n=F.sum("n")
        )
    assert_same_rows(table.read().collect(), [("a", 1), (None, 5)])
    assert_same_rows(table.read(before=1).collect(), [("a", 1), (None, 2)])


def test_uncommitted_version_is_ignored(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["label"])
    for version in 0, 1:
        table.upsert(create_df(spark, [("a", version)], COUNTS_SCHEMA), version)
    (tmp_path / "version=1" / "scope=changes" / "_SUCCESS").unlink()
    assert table.read().collect() == [("a", 0)]
    assert table.next_version() == 1


def test_compaction_preserves_rows_and_removes_only_current_run_versions(
    spark, tmp_path
):
    previous_run, table = (
        VersionedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["label"]) for _ in range(2)
    )
    previous_run.upsert(create_df(spark, [("old", 0), ("a", 0)], COUNTS_SCHEMA), 0)
    table.compact_every = 2
    for version in 1, 2, 3:
        table.upsert(
            create_df(spark, [("a", version), ("a", -version)], COUNTS_SCHEMA), version
        )
    assert_same_rows(table.read().collect(), [("old", 0), ("a", 3), ("a", -3)])
    assert {path.name for path in tmp_path.iterdir()} == {
        "version=0",
        "version=2",
        "version=3",
    }
