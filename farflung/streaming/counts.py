"""Class counts over streams of records."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    hour,
    isnull,
    lit,
    make_dt_interval,
    min_by,
    struct,
)

from farflung.functions.lines import parse_records
from farflung.operators.counts import merge_class_counts
from farflung.plans.checkpoints import snapshot
from farflung.sources import text
from farflung.streaming.job import StreamJob


class ClassCounts(StreamJob):
    """Maintain running counts (``label, n``) of the records in text files.

    Consumes the stream from :func:`farflung.sources.text.stream_files`. Malformed lines are written
    to ``quarantine``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.counts = self._stored("counts", "label string, n long", ["label"])
        self.quarantine = self._appended("quarantine", text.QUARANTINE_SCHEMA)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        lines = text.read_listed_files(batch_df)
        line_counts = text.parse_and_count_lines(
            lines, parse_records, {"label": col("label")}
        )
        self.quarantine.append(line_counts.bad_lines, batch_id)
        self.counts.accumulate(
            snapshot(merge_class_counts(line_counts.counts)), batch_id, n=F.sum("n")
        )

    def result(self) -> DataFrame:
        return self.counts.read()


class DeduplicatedClassCounts(StreamJob):
    """Maintain running counts (``label, n_records, n_repeats``) under at-least-once delivery.

    Rows are deduplicated on ``record_id``, ``label`` and ``made_at`` with no watermark, so Spark's
    state store retains every record seen. Use the RocksDB state store provider at scale.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "label string, n_records long, n_repeats long"
        self.counts = self._stored("counts", schema, ["label"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        records_df = stream_df.select("record_id", "label", "made_at")
        locally_deduped_df = records_df.mapInArrow(
            _deduplicate_chunks, records_df.schema
        )
        distinct_df = locally_deduped_df.dropDuplicates().select(
            "label", lit(True).alias("is_new")
        )
        all_rows_df = records_df.select("label", lit(False).alias("is_new"))
        n_records = count_if("is_new")
        n_rows = count_if(~col("is_new"))
        return (
            distinct_df.unionByName(all_rows_df)
            .groupBy("label")
            .agg(n_records.alias("n_records"), (n_rows - n_records).alias("n_repeats"))
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


class HourlyTopClass(StreamJob):
    """Track the most frequent label per hour of event time (``made_at``).

    Records with a null ``made_at``, or with an ``arrived_at`` more than ``max_delay_hours`` after
    it, are written to ``set_aside``. Unlike a watermark, this check depends only on the record
    itself, so the result is independent of micro-batch boundaries.
    """

    def __init__(self, spark: SparkSession, folder: str, max_delay_hours: int = 24):
        super().__init__(spark, folder)
        self.max_delay_hours = max_delay_hours
        self.counts = self._stored(
            "counts",
            "hour_start timestamp_ntz, label string, n long",
            ["hour_start", "label"],
        )
        self.hours = self._stored(
            "hours",
            "hour_start timestamp_ntz, n_records long, top_label string, top_n long",
            ["hour_start"],
        )
        self.set_aside = self._appended(
            "set_aside",
            "record_id long, label string, made_at timestamp_ntz, arrived_at timestamp_ntz",
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        deadline = col("made_at") + make_dt_interval(hours=lit(self.max_delay_hours))
        is_on_time = coalesce(col("arrived_at") <= deadline, lit(False))
        self.set_aside.append(batch_df.where(~is_on_time), batch_id)

        # Avoid date_trunc, which converts through the session time zone and is affected by DST.
        midnight = col("made_at").cast("date").cast("timestamp_ntz")
        hour_start = (midnight + make_dt_interval(hours=hour("made_at"))).alias(
            "hour_start"
        )
        partials = snapshot(
            batch_df.where(is_on_time)
            .groupBy(hour_start, "label")
            .agg(count("*").alias("n"))
        )
        self.counts.accumulate(partials, batch_id, n=F.sum("n"))

        # Counts only increase, so an hour's top label is either unchanged or present in this batch.
        updated_counts_df = self.counts.read(batch_id + 1, matching=partials)
        changes_df = updated_counts_df.toDF(
            "hour_start", "top_label", "top_n"
        ).unionByName(
            partials.df.select("hour_start", col("n").alias("n_records")), True
        )
        sort_key = struct(-coalesce("top_n", lit(0)), isnull("top_label"), "top_label")
        agg_exprs = {
            "n_records": F.sum("n_records"),
            "top_label": min_by("top_label", sort_key),
            "top_n": F.max("top_n"),
        }
        hourly_df = changes_df.groupBy("hour_start").agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        )
        self.hours.accumulate(snapshot(hourly_df), batch_id, **agg_exprs)

    def result(self) -> DataFrame:
        return self.hours.read()


def _deduplicate_chunks(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle.

    Streaming deduplication has no map-side step and would send every copy of a record to one task.
    """
    for chunk in chunks:
        yield from pa.table(chunk).group_by(chunk.schema.names).aggregate(
            []
        ).to_batches()
