"""k-medoids: select representative points with a low total distance to all points.

Finding a cluster's best member by brute force is quadratic. However, the cost of a location (the
sum of its distances to the members) is convex, so the exact cost and gradient at a few *trial*
members give a lower bound on the cost of every other member. One pass evaluates the trials, and the
next samples new ones from the members that the bounds have not pruned. When none remain, each
cluster's medoid is nearly as good as its best member.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farflung.arguments import require_positive
from farflung.functions.geometry import find_best_match, distance_matrix
from farflung.functions.kernels import (
    Block,
    SelectionKernel,
    group_indices_by_value,
    flat_map_blocks,
)
from farflung.operators.assignment import collect_weighted_sites
from farflung.operators.sampling import sample_block, sample_blocks
from farflung.operators.traversal import farthest_first, net
from farflung.plans.blocks import Blocks, Groups, unpack
from farflung.plans.literals import points_frame

_TRIALS_PER_CLUSTER = 64


@dataclass(frozen=True)
class _MedoidTrials:
    """Trial medoids with their exact cost and its gradient (``slope``) within their ``cluster``."""

    ids: np.ndarray
    coords: np.ndarray
    cluster: np.ndarray
    cost: np.ndarray
    slope: np.ndarray


def kmedoids(
    points: DataFrame, k: int, tolerance: float = 0.025, summary_size: int = 1024
) -> DataFrame:
    """Return up to ``k`` medoids as ``id, vec``, with their ``pos`` in id order.

    Their total cost is at most that of the farthest-first centers. Replacing each medoid with its
    cluster's best member would lower the cost by at most a factor of ``1 + tolerance``.

    The search is initialized from a summary of about ``summary_size`` sites, half spread across
    the dataset and half sampled, each weighted by the number of points nearest to it.
    """
    require_positive(k=k, summary_size=summary_size)
    points = points.select("id", "vec")
    half_size = max(k, summary_size // 2)
    with Groups.measure(points).packed_once() as groups:
        blocks = groups.blocks()
        centers = Block.collect(farthest_first(groups, k))
        ids, coords = centers.ids, centers.coords
        if len(centers) == k:
            net_blocks = blocks.reduce(
                SelectionKernel(partial(net, size=half_size)), half_size
            )
            sites = unpack(
                net_blocks.union(sample_blocks(blocks, half_size))
            ).dropDuplicates(["id"])
            summary = collect_weighted_sites(points, sites)
            initial = _select_lowest_cost(blocks, [centers, _typical(summary, k)])
            updated = initial.ids, initial.coords
            while updated:
                ids, coords = updated
                updated = _improve_medoids(
                    blocks, ids, coords, summary, np.sqrt(1 + tolerance)
                )
    return points_frame(points.sparkSession, ids, coords)


def _typical(summary: Block, k: int) -> Block:
    """Greedily select ``k`` medoids from a weighted summary, then re-optimize each in turn."""
    weighted_dist = distance_matrix(summary.coords, summary.coords) * summary.field(
        "n_points"
    )
    selected = []
    for _ in range(3 * k):
        selected = selected[1:] if len(selected) == k else selected
        cost = np.minimum(
            weighted_dist, weighted_dist[selected].min(axis=0, initial=np.inf)
        ).sum(axis=1)
        available = np.setdiff1d(np.arange(len(summary)), selected)
        selected.append(available[cost[available].argmin()])
    return summary[np.sort(selected)]


def _select_lowest_cost(blocks: Blocks, options: list[Block]) -> Block:
    def compute_costs(block: Block) -> tuple:
        totals = [
            find_best_match(block.coords, option.coords)[1].sum() for option in options
        ]
        return np.arange(len(options)), totals

    totals = flat_map_blocks(
        blocks.df, compute_costs, schema="option long, cost double"
    ).groupBy("option")
    return options[
        min((cost, option) for option, cost in totals.sum("cost").collect())[1]
    ]


def _improve_medoids(
    blocks: Blocks, ids: np.ndarray, coords: np.ndarray, summary: Block, slack: float
) -> tuple[np.ndarray, np.ndarray] | None:
    """Return medoids that lower the cost by more than a factor of ``slack``, or None.

    None guarantees that no members of the current clusters lower it by more than ``slack**2``.
    """
    history: list[_MedoidTrials] = []
    best_ids = ids.copy()
    best_coords = coords.copy()
    best_cost = np.full(len(ids), np.inf)
    candidates = _select_trial_candidates(
        summary[~np.isin(summary.ids, ids)], coords, history, best_cost
    )
    while candidates or not history:
        trial_points = np.concatenate([ids, candidates.ids]), np.vstack(
            [coords, candidates.coords]
        )
        history.append(trials := _evaluate_trials(blocks, coords, *trial_points))
        for i, cluster in enumerate(trials.cluster):
            if trials.cost[i] < best_cost[cluster]:
                best_ids[cluster], best_coords[cluster] = (
                    trials.ids[i],
                    trials.coords[i],
                )
                best_cost[cluster] = trials.cost[i]
        select_candidates = partial(
            _select_trial_candidates,
            medoids=coords,
            history=history,
            target=best_cost / slack,
        )
        candidates = blocks.collect(
            SelectionKernel(select_candidates), len(ids) * _TRIALS_PER_CLUSTER
        )
    if not best_cost.sum() * slack < history[0].cost[: len(ids)].sum():
        return None
    order = best_ids.argsort()
    return best_ids[order], best_coords[order]


def _evaluate_trials(
    blocks: Blocks, medoids: np.ndarray, ids: np.ndarray, coords: np.ndarray
) -> _MedoidTrials:
    """Compute each trial's cost and gradient in one pass. The current medoids must come first."""
    cluster, _ = find_best_match(coords, medoids)
    cluster[: len(medoids)] = np.arange(len(medoids))

    def compute_partial_sums(block: Block) -> tuple:
        sums = np.zeros((len(ids), 1 + coords.shape[1]))
        for cluster_id, rows in group_indices_by_value(
            find_best_match(block.coords, medoids)[0]
        ):
            in_cluster = cluster == cluster_id
            origin = medoids[cluster_id]
            dist = distance_matrix(block.coords[rows], coords[in_cluster]).T
            inverse_dist = np.divide(1, dist, out=np.zeros_like(dist), where=dist > 0)
            gradient = (coords[in_cluster] - origin) * inverse_dist.sum(
                axis=1, keepdims=True
            )
            gradient -= inverse_dist @ (block.coords[rows] - origin)
            sums[in_cluster] = np.column_stack([dist.sum(axis=1), gradient])
        return np.arange(sums.size), sums.ravel()

    partial_sums = flat_map_blocks(
        blocks.df, compute_partial_sums, schema="cell long, value double"
    )
    totals = (
        partial_sums.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    sums = totals["value"].to_numpy().reshape(len(ids), -1)
    return _MedoidTrials(ids, coords, cluster, sums[:, 0], sums[:, 1:])


def _select_trial_candidates(
    block: Block, medoids: np.ndarray, history: list[_MedoidTrials], target: np.ndarray
) -> Block:
    """Sample unevaluated members of each cluster whose cost could be below its ``target``."""
    candidate_ids = []
    for cluster_id, rows in group_indices_by_value(
        find_best_match(block.coords, medoids)[0]
    ):
        members, origin = block[rows], medoids[cluster_id]
        for trials in history:
            in_cluster = trials.cluster == cluster_id
            gradient = trials.slope[in_cluster]
            intercept = trials.cost[in_cluster] - np.sum(
                (trials.coords[in_cluster] - origin) * gradient, axis=1
            )
            lower_bound = ((members.coords - origin) @ gradient.T + intercept).max(
                axis=1
            )
            members = members[
                (lower_bound < target[cluster_id]) & ~np.isin(members.ids, trials.ids)
            ]
        candidate_ids.extend(sample_block(members, _TRIALS_PER_CLUSTER).ids)
    return block[np.isin(block.ids, candidate_ids)]
