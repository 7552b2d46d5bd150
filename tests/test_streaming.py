"""Streaming jobs match brute-force results across incremental input and crash recovery."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from farflung.sources import files
from farflung.sources.dataset import SCHEMAS, extract_valid_points, read_point_table
from farflung.sources.text import stream_files
from farflung.streaming.centers import CoveringCenters
from farflung.streaming.counts import (
    ClassCounts,
    HourlyTopClass,
    DeduplicatedClassCounts,
)
from farflung.streaming.coverage import CenterCoverage, ClassDiameters
from farflung.streaming.diversity import DiverseSubset, WindowDiversity
from farflung.streaming.ingest import PointIngest
from tests import brute_force as bf
from tests import expected_of_files as expected
from tests import guarantees_of_files as guarantees
from tests import shapes
from tests.expected import group_lines_by_file
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    create_points_df,
    record_calls,
    write_files,
)


@pytest.fixture
def run(spark, odd, tmp_path):
    """Run a job on two input batches, crashing before the second commit and then restarting."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def stage_input(table, batch_index):
        if table.endswith("_lines"):
            write_files(
                input_dir,
                dict(list(group_lines_by_file(odd, table).items())[batch_index::2]),
            )
            return stream_files(spark, str(input_dir))
        rows = sorted(odd.rows(table), key=lambda row: row.get("arrived_at", 0))
        rows = rows[len(rows) // 2 :] if batch_index else rows[: len(rows) // 2]
        pq.write_table(
            create_arrow_table(map(dict.values, rows), SCHEMAS[table]),
            input_dir / f"{batch_index}",
        )
        stream = spark.readStream.schema(SCHEMAS[table]).parquet(str(input_dir))
        return (
            extract_valid_points(stream, table, *stream.columns[2:])
            if "points" in table
            else stream
        )

    def run_job(job_class, table, *settings):
        class CrashingJob(job_class):
            def absorb(self, batch_df, batch_id):
                super().absorb(batch_df, batch_id)
                raise InterruptedError("stopped before the batch was committed")

        job_args = spark, str(tmp_path / "job"), *settings
        job_class(*job_args).catch_up(stage_input(table, 0))
        stream = stage_input(table, 1)
        with pytest.raises(StreamingQueryException, match="stopped before"):
            CrashingJob(*job_args).catch_up(stream)
        job = job_class(*job_args)
        job.catch_up(stream)
        return job

    return run_job


def test_class_counts(run, odd):
    job = run(ClassCounts, "record_lines")
    assert_same_rows(job.result().collect(), expected.stream_class_counts(odd))
    invalid_rows = [row[:3] for row in expected.read_records(odd) if row[2] != "ok"]
    assert_same_rows(job.quarantine.read().drop("line").collect(), invalid_rows)


def test_deduplicated_class_counts(run, odd):
    job = run(DeduplicatedClassCounts, "class_records")
    assert_same_rows(job.result().collect(), expected.stream_unique_class_counts(odd))


def test_hourly_top_class(run, odd):
    job = run(HourlyTopClass, "class_records")
    hourly_rows = job.result().collect()
    assert_same_rows(hourly_rows, expected.stream_hourly_top_class(odd))
    n_counted = sum(row.n_records for row in hourly_rows)
    assert (
        0 < job.set_aside.read().count() == len(odd.rows("class_records")) - n_counted
    )


def test_point_ingest(run, odd):
    job = run(PointIngest, "point_lines", 5)
    points = [(*row[:2], *row.vec) for row in job.result().collect()]
    assert_same_rows(points, expected.stream_point_ingest(odd))
    assert job.quarantine.read().count() == len(odd.rows("point_lines")) - len(points)


def test_center_coverage(spark, run, odd):
    job = run(CenterCoverage, "points", read_point_table(spark, odd.folder, "centers"))
    assert_same_rows(job.result().collect(), expected.stream_center_coverage(odd))


def test_class_diameters(run, odd):
    guarantees.stream_diameter(run(ClassDiameters, "points").result().collect(), odd)


def test_covering_centers(run, odd):
    centers = run(CoveringCenters, "plane_points", 64).result()
    guarantees.stream_kcenter(
        centers.withColumnRenamed("id", "point_id").collect(), odd
    )


def test_diverse_subset(run, odd):
    selection = run(DiverseSubset, "points", 10, 40).result()
    assert_same_rows(
        selection.drop("vec").collect(), expected.stream_diverse_subset(odd)
    )


def test_window_diversity(run, odd):
    selections = run(WindowDiversity, "points", 6, 7).result()
    assert_same_rows(
        selections.drop("vec").collect(), expected.stream_window_diversity(odd)
    )


def test_day_too_large_for_one_task_uses_distributed_processing(
    spark, tiny_blocks, tmp_path
):
    points, summary = shapes.clouds(400, 2), []
    for start, end in (0, 30), (30, 60), (60, 390), (390, 400):
        summary = bf.traverse(summary + points[start:end], 8)
    day_expr = "1 + int(id >= 30) + int(id >= 60) + int(id >= 390)"
    batch_df = create_points_df(spark, points).selectExpr(
        "*", f"make_date(2025, 3, {day_expr}) AS arrived_at"
    )
    job = DiverseSubset(spark, str(tmp_path), k=4, summary_size=8)
    job.absorb(batch_df, 0)
    expected_rows = [(pos, point.id) for pos, point in enumerate(bf.match(summary, 4))]
    assert_same_rows(job.result().drop("vec").collect(), expected_rows)


@pytest.mark.parametrize("dim", [2, 8])
def test_covering_centers_keep_a_bounded_summary(spark, tmp_path, dim):
    points = shapes.copies(6000, dim)
    job = CoveringCenters(spark, str(tmp_path), k=3)
    for batch_id in range(3):
        job.absorb(create_points_df(spark, points[2000 * batch_id :][:2000]), batch_id)
    summary = job.summary.read().collect()
    assert len(summary) <= job.size < 1000
    assert (
        bf.radius(points, [points[row.id] for row in summary]) <= 2 * summary[0].spacing
    )
    centers = [points[row.id] for row in job.result().collect()]
    assert bf.radius(points, centers) <= 2.5 * bf.radius(points, bf.traverse(points, 3))
    assert len(centers) == 3 and len(list((tmp_path / "summary").iterdir())) == 2


def test_micro_batches_do_not_leak_checkpoints_or_broadcasts(
    spark, tmp_path, monkeypatch
):
    schema = "id long, vec array<double>, made_at timestamp_ntz"
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for i in range(20):
        pq.write_table(
            create_arrow_table([(i, [float(i)], datetime(2025, 3, 3))], schema),
            input_dir / f"{i}",
        )
    job = CenterCoverage(
        spark, str(tmp_path / "job"), create_points_df(spark, shapes.spot(1, 1))
    )
    initial_checkpoints = files.list_folder(
        spark, spark.sparkContext.getCheckpointDir()
    )
    broadcasts = record_calls(monkeypatch, spark.sparkContext, "broadcast")
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(str(input_dir))
    )
    assert job.catch_up(stream).first().n_points == 20
    assert (
        files.list_folder(spark, spark.sparkContext.getCheckpointDir())
        == initial_checkpoints
    )
    assert not broadcasts


def test_pending_points_are_written_once_and_deleted_after_day_closes(spark, tmp_path):
    job = DiverseSubset(spark, str(tmp_path), k=2, summary_size=4)
    points = shapes.clouds(40, 2)
    stored_counts = []
    for batch_id, day in enumerate([1, 1, 2, 2]):
        batch_df = create_points_df(spark, points[batch_id::4], 1)
        job.absorb(
            batch_df.selectExpr("*", f"make_date(2025, 3, {day}) AS arrived_at"),
            batch_id,
        )
        stored_counts.append(len(pq.read_table(tmp_path / "waiting")))
    assert stored_counts == [10, 20, 30, 20]


def test_read_lists_only_requested_day_partitions(spark, tmp_path):
    table = WindowDiversity(spark, str(tmp_path), k=2, n_days=2).points
    dated_df = create_points_df(spark, shapes.clouds(9, 2)).selectExpr(
        "*", "make_date(2025, 3, 1 + id % 3)"
    )
    table.append(dated_df.toDF("id", "vec", "day"), 0)
    result_df = table.read([datetime(2025, 3, 2).date()], before=1)
    assert result_df.count() == 3 and all(
        "day=2025-03-02" in path for path in result_df.inputFiles()
    )
