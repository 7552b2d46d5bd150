"""Streaming ingestion of point files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from farflung.arguments import require_positive
from farflung.functions.lines import parse_points
from farflung.sources import text
from farflung.streaming.job import StreamJob


class PointIngest(StreamJob):
    """Append each ``dim``-dimensional point exactly once, as ``file_name, line_no, vec``.

    Consumes the stream from :func:`farflung.sources.text.stream_files`. Malformed lines are written
    to ``quarantine``.
    """

    def __init__(self, spark: SparkSession, folder: str, dim: int):
        require_positive(dim=dim)
        super().__init__(spark, folder)
        self.dim = dim
        self.points = self._appended(
            "points", "file_name string, line_no long, vec array<double>"
        )
        self.quarantine = self._appended("quarantine", text.QUARANTINE_SCHEMA)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        parser = partial(parse_points, dim=self.dim)
        lines = text.read_listed_files(batch_df)
        line_counts = text.parse_and_count_lines(lines, parser, {})
        self.quarantine.append(line_counts.bad_lines, batch_id)
        points_df = text.filter_valid_lines(
            text.parse_lines(lines, parser, line_counts.numbering)
        )
        self.points.append(points_df, batch_id)

    def result(self) -> DataFrame:
        return self.points.read()
