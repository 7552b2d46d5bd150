"""Jobs that select points and write them, with their vectors, to an ``output`` directory."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from farflung.arguments import require_min_points
from farflung.operators.assignment import assign, describe_clusters
from farflung.operators.coresets import kcenter_coreset, merge_coresets
from farflung.operators.diversity import match_coreset, require_selection_size
from farflung.operators.traversal import UNLIMITED, farthest_first
from farflung.plans.checkpoints import snapshot
from farflung.plans.joins import union_all
from farflung.sources.parquet import store
from farflung.sources.stored import VersionedTable


def select_centers(
    points: DataFrame, output: str, k: int = UNLIMITED, until_ratio: float | None = None
) -> DataFrame:
    """Select up to ``k`` centers by farthest-first traversal and write them to ``centers``.

    The centers selected so far are checkpointed to ``progress`` after each pass over the points.
    An interrupted job resumes from that checkpoint when rerun with the same ``output``.

    Args:
        until_ratio: stop once the covering radius is at most this fraction of the first center's.
    """
    if k == UNLIMITED and until_ratio is None:
        raise ValueError("give k, until_ratio or both")
    schema = "pick long, id long, vec array<double>"
    progress = VersionedTable(points.sparkSession, f"{output}/progress", schema)
    centers = farthest_first(
        points,
        k,
        until_ratio=until_ratio,
        resume_from=progress.read(),
        on_progress=lambda selected: progress.upsert(selected, progress.next_version()),
    )
    return store(centers, output, "centers")


def select_diverse(points: DataFrame, output: str, k: int, buckets: int) -> DataFrame:
    """Write exactly ``k`` mutually distant points to ``selection``; raise if there are too few."""
    coreset = snapshot(kcenter_coreset(points, k, buckets), n=count("*"))
    if coreset.metrics["n"] < k * buckets:
        require_min_points(points.count(), k, buckets)
    selection = require_selection_size(match_coreset(coreset.df, k, buckets), k)
    return store(selection, output, "selection")


def build_coreset_tree(
    points: DataFrame, output: str, k: int, leaves: int, fan_in: int
) -> DataFrame:
    """Merge the coresets of ``leaves`` buckets, ``fan_in`` at a time, until one remains.

    Writes one table per level (``level_0``, ``level_1``, ...). Returns the selected points of all
    levels with a ``level`` column.
    """
    if fan_in < 2:
        raise ValueError(f"fan_in must be at least 2, got {fan_in}")
    levels = [store(kcenter_coreset(points, k, leaves), output, "level_0")]
    while fan_in ** (len(levels) - 1) < leaves:
        levels.append(
            store(merge_coresets(levels[-1], k, fan_in), output, f"level_{len(levels)}")
        )
    return union_all(
        df.withColumn("level", lit(level).cast("long"))
        for level, df in enumerate(levels)
    )


def cluster_around_centers(points: DataFrame, output: str, k: int) -> DataFrame:
    """Cluster the points around ``k`` centers and return a summary of each cluster.

    Writes the ``centers`` and ``assignment`` tables. A point's ``site_id`` is the ``pick`` of its
    nearest center; ties go to the center selected first.
    """
    centers = select_centers(points, output, k)
    assignment = store(
        assign(points, centers, site_id="pick").drop("vec"), output, "assignment"
    )
    return describe_clusters(assignment, centers, "pick")
