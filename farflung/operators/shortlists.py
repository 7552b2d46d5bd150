"""Score and diversify candidate lists in bulk, given as ``list_id, slot, point_id`` rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from farflung.operators.matching import greedy_matching
from farflung.operators.pairwise import pair_statistics
from farflung.plans.checkpoints import checkpoint, snapshot
from farflung.plans.joins import lookup_join


def get_list_members(lists: DataFrame, points: DataFrame) -> DataFrame:
    """Join list entries to their points, returning ``list_id, slot, id, vec``.

    Drops unmatched ids and deduplicates points within each list, keeping the lowest slot.
    """
    entries = lists.select("list_id", "slot", col("point_id").alias("id"))
    matched = points.select("id", "vec").join(
        entries.select("id").distinct(), "id", "left_semi"
    )
    first_entries = entries.groupBy("list_id", "id").agg(F.min("slot").alias("slot"))
    return checkpoint(lookup_join(first_entries, snapshot(matched), ["id"]))


def score_lists(lists: DataFrame, points: DataFrame) -> DataFrame:
    """Compute :func:`pair_statistics` for every list, including lists with no matching points."""
    scores = pair_statistics(get_list_members(lists, points), ["list_id"])
    list_ids = lists.select("list_id").distinct()
    return list_ids.join(scores, "list_id", "left").fillna(0, ["n_points", "diameter"])


def diversify_lists(lists: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """Select ``k`` mutually distant points from each list, breaking ties by lowest slot."""
    return greedy_matching(
        get_list_members(lists, points), k, ["list_id"], order="slot"
    )
