"""Diverse subset selection over streams of points."""

from collections.abc import Iterator
from datetime import date
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    greatest,
    lit,
    sequence,
    to_date,
    unix_date,
)

from farflung.arguments import require_positive
from farflung.functions.kernels import Block, SelectionKernel, group_indices_by_value
from farflung.operators.matching import greedy_matching
from farflung.operators.traversal import farthest_first, net
from farflung.plans.blocks import Groups, pack_groups
from farflung.plans.checkpoints import checkpoint
from farflung.streaming.job import StreamJob

_SELECTION_SCHEMA = "pos long, id long, vec array<double>"
_PICKS_SCHEMA = "pick long, id long, vec array<double>"
_DATED_POINTS_SCHEMA = "id long, vec array<double>, day date"


class DiverseSubset(StreamJob):
    """Maintain ``k`` mutually distant points over the entire stream.

    For each ``arrived_at`` date in order, ``summary`` is replaced by ``summary_size`` points chosen
    by farthest-first traversal of the previous summary and that day's points. The latest day may be
    incomplete, so its points are buffered in ``waiting`` and contribute to ``selection``
    provisionally. Closed days are never reread; late points are assigned to the open day.
    """

    def __init__(self, spark: SparkSession, folder: str, k: int, summary_size: int):
        require_positive(k=k, summary_size=summary_size)
        super().__init__(spark, folder)
        self.k = k
        self.summary_size = summary_size
        self.summary = self._stored("summary", "id long, vec array<double>")
        self.open_day = self._stored("open_day", "day date")
        self.waiting = self._daily("waiting", _DATED_POINTS_SCHEMA)
        self.selection = self._stored("selection", _SELECTION_SCHEMA)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        open_days = [row.day for row in self.open_day.read(batch_id).dropna().collect()]
        self.waiting.keep_only(open_days)
        effective_day = greatest(
            to_date("arrived_at"), lit(max(open_days, default=None))
        )
        new_points_df = batch_df.select("id", "vec", effective_day.alias("day"))
        points_df = self.waiting.read(open_days, batch_id).unionByName(new_points_df)
        day_groups = Groups.measure(points_df, ["day"])
        day_counts = sorted(day_groups.sizes.df.collect())

        summary_df = self.summary.read(batch_id)
        for start_day, end_day, n_points in _batch_day_ranges(
            day_counts[:-1], day_groups.capacity
        ):
            range_df = points_df.where(col("day").between(start_day, end_day))
            summary_df = self._close_days(
                summary_df, range_df, fits_a_task=n_points <= day_groups.capacity
            )
        self.summary.upsert(summary_df, batch_id)

        last_day = lit(day_counts[-1].day if day_counts else None).cast("date")
        self.waiting.append(new_points_df.where(col("day") == last_day), batch_id)
        self.open_day.upsert(
            self.spark.range(0, 1, 1, 1).select(last_day.alias("day")), batch_id
        )
        last_day_df = points_df.where(col("day") == last_day)
        candidates_df = farthest_first(
            summary_df.unionByName(last_day_df.drop("day")), self.summary_size
        )
        selected_df = greedy_matching(
            candidates_df, self.k, order="pick", at_most=self.summary_size
        )
        self.selection.upsert(selected_df, batch_id)

    def result(self) -> DataFrame:
        return self.selection.read()

    def _close_days(
        self, summary_df: DataFrame, points_df: DataFrame, fits_a_task: bool
    ) -> DataFrame:
        """Merge days into the summary: several small days in one task, or a large day across the cluster."""
        if fits_a_task:
            sequenced_df = points_df.select("id", "vec", unix_date("day").alias("turn"))
            block = pack_groups(
                sequenced_df.unionByName(summary_df, allowMissingColumns=True)
            )
            selected_df = SelectionKernel(
                partial(_update_summary_sequentially, size=self.summary_size)
            ).rows(block)
        else:
            selected_df = farthest_first(
                summary_df.unionByName(points_df.drop("day")), self.summary_size
            )
        return checkpoint(selected_df.select("id", "vec"))


class WindowDiversity(StreamJob):
    """Maintain ``k`` mutually distant points per sliding window of ``n_days`` days on ``made_at``.

    A window ends on each day that has data. Its selection is a greedy matching over the ``k``
    farthest-first points of each of its days. A single late point can change all of its day's
    candidates, so ``points`` are retained, partitioned by day, and each batch recomputes only the
    affected days and windows.
    """

    def __init__(self, spark: SparkSession, folder: str, k: int, n_days: int):
        require_positive(k=k, n_days=n_days)
        super().__init__(spark, folder)
        self.k = k
        self.n_days = n_days
        self.points = self._daily("points", _DATED_POINTS_SCHEMA)
        self.picks = self._stored("picks", f"day date, {_PICKS_SCHEMA}", ["day"])
        self.selections = self._stored(
            "selections", f"last_day date, {_SELECTION_SCHEMA}", ["last_day"]
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        dated_df = batch_df.select("id", "vec", to_date("made_at").alias("day")).dropna(
            subset="day"
        )
        affected_days = [row.day for row in dated_df.select("day").distinct().collect()]
        if not affected_days:
            return
        is_affected = col("day").isin(affected_days)
        self.points.append(dated_df, batch_id)
        candidates_df = farthest_first(
            self.points.read(affected_days, batch_id + 1), self.k, ["day"]
        )
        self.picks.upsert(candidates_df, batch_id)

        window_ends = explode(sequence("day", date_add("day", self.n_days - 1)))
        windowed_df = self.picks.read(batch_id + 1).withColumn("last_day", window_ends)
        window = Window.partitionBy("last_day")
        has_last_day = F.max(col("day") == col("last_day")).over(window)
        affected_df = windowed_df.withColumn(
            "due", has_last_day & F.max(is_affected).over(window)
        ).where("due")
        sort_key = unix_date("day").cast("long") * self.k + col("pick")
        max_candidates = self.k * self.n_days
        selected_df = greedy_matching(
            affected_df, self.k, ["last_day"], order=sort_key, at_most=max_candidates
        )
        self.selections.upsert(selected_df, batch_id)

    def result(self) -> DataFrame:
        return self.selections.read()


def _batch_day_ranges(
    day_counts: list[tuple[date, int]], capacity: int
) -> Iterator[tuple[date, date, int]]:
    """Yield ``(start_day, end_day, n_points)`` for ranges of successive days that fit in one block.

    A day with more than ``capacity`` points forms its own range.
    """
    day_range = None
    for day, n_points in day_counts:
        if day_range and day_range[2] + n_points > capacity:
            yield day_range
            day_range = None
        day_range = (
            (day_range[0], day, day_range[2] + n_points)
            if day_range
            else (day, day, n_points)
        )
    if day_range:
        yield day_range


def _update_summary_sequentially(block: Block, size: int) -> Block:
    """Update the summary by farthest-first traversal, one day (``turn``) at a time.

    Points with a null ``turn`` form the initial summary.
    """
    epoch_days = block.field("turn")
    summary_idx = np.flatnonzero(np.isnan(epoch_days))
    new_idx = np.flatnonzero(~np.isnan(epoch_days))
    for _, day_idx in group_indices_by_value(epoch_days[new_idx]):
        summary_idx = np.searchsorted(
            block.ids, net(block[np.union1d(summary_idx, new_idx[day_idx])], size).ids
        )
    return block[summary_idx]
