"""Tests for the output tables and input validation of batch jobs and the CLI."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from farflung import cli
from farflung.jobs import loading, records, reports
from farflung.plans import blocks
from farflung.plans.limits import BLOCK_BYTES_KEY
from farflung.queries.catalog import get_all_queries
from tests import expected_of_files as expected
from tests import guarantees_of_files as guarantees
from tests.expected import group_lines_by_file
from tests.support import (
    assert_same_rows,
    list_checkpoint_dirs,
    create_df,
    record_calls,
    spark_jobs,
    write_files,
)

FRUIT_RECORDS = [
    "0 pear",
    "1 apple",
    "2 pear",
    "3 fig",
    "4 pear",
    "5 apple",
    "6 Fig",
    "7 fig",
    "8 apple",
]
COLLINEAR_POINTS = ["5", "0", "9", "2", "20", "11", "1", "7"]


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a CLI command on input lines and reads one output table."""

    def run_command(command, lines, table="result"):
        name, *options = command.split()
        input_dir = write_files(tmp_path / "in", {"lines.txt": lines})
        cli.main([name, input_dir, "--output", str(tmp_path / "out"), *options])
        return [
            tuple(row.values())
            for row in pq.read_table(tmp_path / "out" / table).to_pylist()
        ]

    return run_command


def test_class_report_is_sorted_by_label(run, tmp_path):
    assert run("class-report --buckets 4", [*FRUIT_RECORDS, "no id"]) == [
        ("Fig", 1, 0, False, 3),
        ("apple", 3, 1, True, 3),
        ("fig", 2, 2, False, 3),
        ("pear", 3, 3, False, 3),
    ]
    assert pq.read_table(tmp_path / "out" / "quarantine")["line"].to_pylist() == [
        "no id"
    ]


@pytest.mark.parametrize("option", ["", "--in-turn"])
def test_diameter_report_prints_timings_for_each_method(
    run, capsys, monkeypatch, option
):
    concurrent_calls = record_calls(monkeypatch, reports, "side_by_side")
    (row,) = run(f"diameter-report --k 3 {option}", [*COLLINEAR_POINTS, "1,2"])
    n_points, k, exact, sampled, kcenter = row
    assert len(concurrent_calls) == (0 if option else 1)
    assert (n_points, k, exact, kcenter) == (8, 3, 20, 15) and 10 <= sampled <= 20
    stdout = capsys.readouterr().out
    assert all(f"{phase}: " in stdout for phase in ("exact", "sampled", "kcenter"))


def test_diversity_report_prints_phase_timings(run, capsys):
    assert_same_rows(
        run("diversity-report --k 3 --buckets 2", COLLINEAR_POINTS),
        [(8, 3, 2, 40 / 3, 10.0)],
    )
    stdout = capsys.readouterr().out
    assert all(f"{phase}: " in stdout for phase in ("loading", "coreset", "matching"))


def test_average_distance_is_null_for_single_selected_point(run):
    assert run("diversity-report --k 1 --buckets 2", COLLINEAR_POINTS) == [
        (8, 1, 2, None, None)
    ]


def test_class_report_handles_edge_case_files(spark, odd, either_join, tmp_path):
    input_dir = write_files(tmp_path / "in", group_lines_by_file(odd, "record_lines"))
    report = reports.class_report(spark, input_dir, str(tmp_path / "out"), buckets=16)
    assert report.rows.collect() == list(expected.class_report(odd))


def test_point_jobs_handle_edge_case_files(spark, odd, tmp_path):
    io_dirs = write_files(
        tmp_path / "in", group_lines_by_file(odd, "point_lines")
    ), str(tmp_path / "out")
    points_df = loading.load_points(spark, *io_dirs).table.selectExpr(
        "id", "posexplode(vec)"
    )
    assert_same_rows(points_df.collect(), expected.read_points(odd))
    guarantees.diameter_report(
        reports.diameter_report(spark, *io_dirs, k=10).rows.collect(), odd
    )
    report = reports.diversity_report(spark, *io_dirs, k=10, buckets=16)
    assert_same_rows(report.rows.collect(), expected.diversity_report(odd))


def test_reports_avoid_redundant_work_and_limit_spark_jobs(
    spark, tmp_path, monkeypatch
):
    records_dir, points_dir = (
        write_files(tmp_path / f"{len(x)}", {"a": x})
        for x in (FRUIT_RECORDS, COLLINEAR_POINTS)
    )
    persist_calls = record_calls(monkeypatch, type(spark.range(0)), "persist")
    with spark_jobs(spark) as jobs:
        reports.class_report(
            spark, records_dir, str(tmp_path / "classes"), 4
        ).rows.collect()
    assert len(jobs) <= 10 and not persist_calls

    count_calls = record_calls(monkeypatch, type(spark.range(0)), "count")
    pack_calls = [
        record_calls(monkeypatch, module, "pack") for module in (loading, blocks)
    ]
    with spark_jobs(spark) as jobs:
        reports.diameter_report(
            spark, points_dir, str(tmp_path / "diameter"), 3, 1
        ).rows.collect()
    assert len(jobs) <= 22 and sum(map(len, pack_calls)) == 1 and not count_calls
    with spark_jobs(spark) as jobs:
        reports.diversity_report(
            spark, points_dir, str(tmp_path / "diversity"), 3, 2, 1
        ).rows.collect()
    assert len(jobs) <= 16 and not count_calls and not persist_calls


def test_multi_block_point_reports_do_not_cache_or_leak_checkpoints(
    spark, odd, configure, tmp_path, monkeypatch
):
    configure({BLOCK_BYTES_KEY: 8000})
    io_dirs = write_files(
        tmp_path / "in", group_lines_by_file(odd, "point_lines")
    ), str(tmp_path / "out")
    persist_calls = record_calls(monkeypatch, type(spark.range(0)), "persist")
    initial_checkpoints = list_checkpoint_dirs(spark)
    diameters = reports.diameter_report(spark, *io_dirs, k=10, dim=5)
    diversity = reports.diversity_report(spark, *io_dirs, k=10, buckets=16, dim=5)
    assert not persist_calls and list_checkpoint_dirs(spark) <= initial_checkpoints
    guarantees.diameter_report(diameters.rows.collect(), odd)
    assert_same_rows(diversity.rows.collect(), expected.diversity_report(odd))


def test_watch_points_stops_after_processing_available_input(run):
    assert len(run("watch-points --dim 1", COLLINEAR_POINTS, table="points")) == len(
        COLLINEAR_POINTS
    )


@pytest.mark.parametrize(
    "command, message",
    [
        ("class-report", "required: --buckets"),
        ("class-report --buckets 0", "at least 1"),
        ("class-report --buckets 1 --strict", "bad line"),
        ("diameter-report --k 9", "needs 9 points"),
        ("diversity-report --k 5", "required: --buckets"),
        ("diversity-report --k 5 --buckets 2", "needs 10 points"),
    ],
)
def test_cli_rejects_invalid_arguments_and_input(run, capsys, command, message):
    with pytest.raises(SystemExit) as exc_info:
        run(command, COLLINEAR_POINTS)
    assert (
        exc_info.value.code
        and message in f"{exc_info.value.code} {capsys.readouterr().err}"
    )


def test_query_command_writes_intermediate_tables_and_result(
    spark, given_tables, tmp_path
):
    cli.main(
        [
            "query",
            given_tables.folder,
            "--name",
            "diverse_subset",
            "--output",
            str(tmp_path),
        ]
    )
    selection, result = (
        pq.read_table(tmp_path / name) for name in ("selection", "result")
    )
    vectors_by_id = {point.id: list(point.vec) for point in given_tables.points()}
    assert len(result) == 15 and set(selection["id"]) == set(result["point_id"])
    assert all(row["vec"] == vectors_by_id[row["id"]] for row in selection.to_pylist())


@pytest.mark.parametrize(
    "name, columns",
    [
        ("weighted_coreset", {"coreset": "weight"}),
        ("coreset_tree", {"level_0": "vec", "level_1": "vec", "level_2": "vec"}),
        ("kcenter_clusters", {"centers": "vec", "assignment": "dist"}),
        ("prototype_classifier", {"prototypes": "label", "accuracy": "accuracy"}),
    ],
)
def test_queries_write_output_tables(spark, given_tables, tmp_path, name, columns):
    get_all_queries()[name](spark, given_tables.folder, str(tmp_path))
    assert all(
        len(pq.read_table(tmp_path / table)[column])
        for table, column in columns.items()
    )


def test_write_balanced_splits_skewed_records_evenly(spark, tmp_path):
    skewed_df = spark.range(1000, numPartitions=2).selectExpr(
        "16L AS record_id", "'hot' AS label"
    )
    sizes = (
        records.write_balanced(skewed_df, str(tmp_path), 5)
        .orderBy("partition_id")
        .collect()
    )
    files = sorted((tmp_path / "records").glob("part-*"))
    assert [len(pq.read_table(file)) for file in files] == [200] * 5
    assert [row.n_rows for row in sizes] == [200] * 5


def test_overwrite_with_fewer_buckets_removes_stale_partitions(
    spark, configure, tmp_path
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    df = spark.range(-4, 4).selectExpr(
        "id AS record_id", "'' AS label", "id * 2 AS extra"
    )
    for buckets in 4, 2:
        stored_df = records.write_buckets(df, str(tmp_path), buckets)
    assert stored_df.count() == 8
    bucket_df = spark.read.parquet(str(tmp_path / "records" / "bucket=1"))
    assert_same_rows(bucket_df.collect(), [(i, "", 2 * i) for i in (-3, -1, 1, 3)])


def test_partition_profile_matches_partition_counts_table(spark, tmp_path):
    df = spark.range(100).selectExpr("'a' AS label")
    (profile,) = records.profile_partitions(df, str(tmp_path), 4).collect()
    counts = pq.read_table(tmp_path / "partition_counts")["n"].to_pylist()
    assert profile == ("a", sum(counts), len(counts), max(counts)) and len(counts) == 4


@pytest.mark.parametrize("job", [records.write_balanced, records.write_buckets])
def test_writers_reject_zero_partitions(spark, tmp_path, job):
    with pytest.raises(ValueError, match="at least 1"):
        job(spark.range(1).toDF("record_id"), str(tmp_path), 0)


def test_merge_handles_repeated_overlapping_and_out_of_order_loads(spark, tmp_path):
    labels_by_day = {1: ["a", "a", None], 2: ["a", "b"], 3: [None]}
    for days in [3], [1], [1], [1, 2, 3]:
        rows = [
            (label, datetime(2025, 3, day))
            for day in days
            for label in labels_by_day[day]
        ]
        totals = records.ClassTotals(spark, str(tmp_path))
        totals.merge(create_df(spark, rows, "label string, arrived_at timestamp_ntz"))
    day1, day2, day3 = (date(2025, 3, day) for day in labels_by_day)
    expected_rows = [
        ("a", 3, 2, day1, day2),
        ("b", 1, 1, day2, day2),
        (None, 2, 2, day1, day3),
    ]
    assert_same_rows(totals.read().collect(), expected_rows)
