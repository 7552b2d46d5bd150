"""Greedy matching: repeatedly select the farthest pair of unmatched points.

The selected points have at least half the maximum possible sum of distances (Hassin, Rubinstein and
Tamir, 1997), and the first pair spans the diameter.

The result is exact, although most pairs are never compared. Linear passes prune points that cannot
be selected until the remainder fits in one task. Pruning stalls when no point lies much farther out
than the others, which is common in high dimensions. The remaining points are then searched tile by
tile, in a single quadratic pass that covers every pair of the matching.
"""

import logging
from collections import Counter
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, expr, lit

from farflung.arguments import require_positive
from farflung.functions.geometry import (
    find_best_match,
    distance_chunks,
    distances,
    sq_distances,
)
from farflung.functions.kernels import Block, SelectionKernel, flat_map_blocks
from farflung.operators.pruning import N_PIVOTS, contenders, get_family_ids, witnesses
from farflung.operators.traversal import net
from farflung.plans.blocks import Blocks, Groups, can_skip_count, pack_groups, unpack
from farflung.plans.checkpoints import Snapshot, snapshot
from farflung.plans.joins import lookup_join
from farflung.plans.limits import Limits
from farflung.plans.ordering import first_rows
from farflung.plans.tiles import tile_pairs

# Up to this many points, brute-force comparison is faster than pruning.
_SMALL_GROUP_POINTS = 2048
# Cap the tiles per task, since a task that cannot prune its group compares all pairs.
_TILES_PER_TASK = 16
_PAIR_SCHEMA = "id_a long, id_b long, family_a long, family_b long, length double"

_log = logging.getLogger(__name__)


def greedy_matching(
    points: DataFrame,
    k: Column | int,
    by: Sequence[str] = (),
    *,
    order: Column | str = "id",
    at_most: int | None = None,
) -> DataFrame:
    """Select ``k`` mutually distant points per group and return their rows with a 0-based ``pos``.

    A group of at most ``k`` points is returned in full, in order. Otherwise ``k // 2`` pairs are
    selected, earlier member first, plus the earliest remaining point if ``k`` is odd. Distance ties
    are broken by the earliest first member, then by the earliest second member.

    If the points have an integer ``family`` column, only pairs are selected, and each family is
    used at most once.

    Args:
        k: a number, or an expression over the ``by`` columns.
        order: the sort key that defines "earlier"; an integer that is unique within a group.
        at_most: a known upper bound on group size, which can avoid a count.
    """
    if not isinstance(k, Column):
        require_positive(k=k)
    rank = col(order) if isinstance(order, str) else order
    ranked = points.withColumns({"_id": col("id"), "id": rank.cast("long")})
    if can_skip_count(points, at_most):
        selected = _match_small_groups(pack_groups(ranked, by), lit(k), by)
    else:
        selected = _match_groups(Groups.measure(ranked, by), lit(k))
    return selected.withColumn("id", col("_id")).drop("_id")


def farthest_pairs(groups: Groups) -> DataFrame:
    """Return each group's farthest pair in id order, or its only point (a matching with k=2)."""
    return _match_groups(groups, lit(2))


def _match_groups(groups: Groups, k: Column) -> DataFrame:
    """Prune large groups while each round halves their size, then search for their pairs."""
    keys = groups.keys
    limits = Limits.of(groups.points.sparkSession)
    limit = min(groups.capacity, _TILES_PER_TASK * limits.tile_points)

    def match_large_groups(blocks: Blocks) -> DataFrame:
        remaining, bounds = _prune_groups(blocks, k)
        _log.info(
            "pruned the largest group from %d to %d points",
            blocks.largest,
            remaining.largest,
        )
        if remaining.largest <= max(limit, blocks.largest // 2):
            return _match_groups(remaining, k)
        witness_points = unpack(bounds.df, keys, "witnesses").drop("floor")
        candidates = (
            _search(remaining, bounds, k)
            .unionByName(witness_points)
            .dropDuplicates([*keys, "id"])
        )
        return _match_small_groups(pack_groups(candidates, keys), k, keys)

    return groups.solve(
        partial(_match_small_groups, k=k, keys=keys), match_large_groups, limit
    )


def _match_small_groups(blocks: DataFrame, k: Column, keys: Sequence[str]) -> DataFrame:
    return SelectionKernel(_match_block, k, adding="pos long").rows(blocks, keys)


def _prune_groups(blocks: Blocks, k: Column) -> tuple[Groups, Snapshot]:
    """Find the candidates and witnesses in three passes. Witnesses include the earliest points."""
    keys = blocks.keys
    with blocks.cached():
        pivots = blocks.reduce(SelectionKernel(partial(net, size=N_PIVOTS)), N_PIVOTS)
        pivots = snapshot(pivots.withColumnRenamed("points", "pivots"))
        witness_blocks = blocks.reduce(
            SelectionKernel(witnesses, "pivots", k), 2 * N_PIVOTS**2, pivots
        )
        with_bounds = SelectionKernel(
            _with_lower_bound, k, adding="floor double"
        ).blocks(witness_blocks, [*keys, "pivots"])
        bounds = snapshot(with_bounds.withColumnRenamed("points", "witnesses"))
        prune_kernel = SelectionKernel(
            contenders, "pivots", "witnesses", expr("witnesses[0].floor"), k
        )
        # Co-locate duplicate vectors so the next pruning round can drop the redundant ones.
        candidates = prune_kernel.rows(
            lookup_join(blocks.df, bounds, keys), keys
        ).repartition("vec")
        return Groups.store(candidates, keys), bounds


def _search(groups: Groups, bounds: Snapshot, k: Column) -> DataFrame:
    """Return a small superset of the matched points, using one pass over tile pairs.

    Fewer than ``k`` families are used before any pair is selected. That pair is therefore among the
    ``k`` longest for both its families, and among the ``2 * k**2`` longest of all such pairs.
    """
    keys = groups.keys
    order = [desc("length"), "id_a", "id_b"]
    lower_bounds = bounds.select(*keys, expr("witnesses[0].floor AS floor"))
    tiles = lookup_join(tile_pairs(groups), lower_bounds, keys)
    pairs = flat_map_blocks(
        tiles,
        _find_candidate_pairs,
        "others",
        "floor",
        k,
        schema=_PAIR_SCHEMA,
        keys=keys,
    )
    max_k = min(groups.largest, bounds.df.agg(F.max(k)).first()[0])
    for n, by in (
        (1, ["family_a", "family_b"]),
        (max_k, ["family_a"]),
        (max_k, ["family_b"]),
    ):
        pairs = first_rows(pairs, n, order, [*keys, *by])
    pairs = first_rows(pairs, min(2 * max_k**2, (1 << 31) - 1), order, keys)
    members = snapshot(pairs.select(*keys, explode(array("id_a", "id_b")).alias("id")))
    return lookup_join(groups.points, members, [*keys, "id"], "left_semi")


def _match_block(block: Block, k: int) -> tuple[Block, np.ndarray]:
    if len(block) <= k and not block.has("family"):
        return block, np.arange(len(block))
    remaining, selected = _prune_block(block, k), []
    while n_missing := (k - len(selected)) // 2:
        candidates, n_pairs = (
            (remaining, n_missing)
            if len(remaining) <= _SMALL_GROUP_POINTS
            else (_prune_block(remaining, 2), 1)
        )
        if not (members := _select_greedy_pairs(candidates, n_pairs)):
            break
        selected.extend(np.searchsorted(block.ids, members.ids))
        remaining = remaining[
            ~np.isin(get_family_ids(remaining), get_family_ids(members))
        ]
    if k % 2 and not block.has("family"):
        selected.append(min(set(range(k)).difference(selected)))
    return block[selected], np.arange(len(selected))


def _prune_block(block: Block, k: int) -> Block:
    n_before = np.inf
    while _SMALL_GROUP_POINTS < len(block) < n_before / 2:
        n_before = len(block)
        pivots = net(block, N_PIVOTS)
        witness_points = witnesses(block, pivots, k)
        block = contenders(
            block, pivots, witness_points, _compute_lower_bound(witness_points, k), k
        )
    return block


def _select_greedy_pairs(block: Block, n_pairs: int) -> Block:
    """Return the members of up to ``n_pairs`` greedy pairs, in selection order.

    A point's farthest partner is recomputed only when that partner becomes unavailable.
    """
    coords = block.coords
    family = get_family_ids(block)
    available = stale = np.arange(len(block))
    partner = np.zeros_like(available)
    sq_dist = np.zeros(len(block))
    selected = []
    while (
        len(selected) < 2 * n_pairs
        and (family[available] != family[available[:1]]).any()
    ):
        tags = family[stale], family[available]
        match_idx, sq_dist[stale] = find_best_match(
            coords[stale], coords[available], farthest=True, squared=True, tags=tags
        )
        partner[stale] = available[match_idx]
        first = available[sq_dist[available].argmax()]
        selected += [first, partner[first]]
        is_used = (family == family[first]) | (family == family[partner[first]])
        available = available[~is_used[available]]
        stale = available[is_used[partner[available]]]
    return block[selected]


def _compute_lower_bound(sample: Block, k: int) -> float:
    """Compute a lower bound on every pair distance in a group's matching, from a sample.

    Before the last of ``m`` pairs, ``2m - 2`` points have been selected. At least one of any
    ``2m - 1`` disjoint pairs is therefore still available.
    """
    n_pairs = 2 * (k // 2) - 1
    if n_pairs < 1:
        return np.inf
    members = _select_greedy_pairs(sample, n_pairs)
    return (
        float(distances(*members.coords[-2:])) if len(members) == 2 * n_pairs else 0.0
    )


def _with_lower_bound(sample: Block, k: int) -> tuple[Block, np.ndarray]:
    return sample, np.full(len(sample), _compute_lower_bound(sample, k))


def _find_candidate_pairs(
    tile: Block, others: Block | None, floor: float, k: int
) -> tuple:
    """Find candidate pairs for a matching of ``k`` points, across two tiles or within one."""
    others = tile if others is None else others
    endpoints = np.empty((0, 2, 2), np.int64)
    sq_dist = np.empty(0)
    for chunk, dist in distance_chunks(tile.coords, others.coords):
        chunk_points = tile[chunk]
        different_family = get_family_ids(chunk_points)[:, None] != get_family_ids(
            others
        )
        rows, columns = np.nonzero(different_family & (dist >= floor * (1 - 1e-9)))
        a, b = chunk_points[rows], others[columns]
        new_endpoints = np.sort(
            [(a.ids, b.ids), (get_family_ids(a), get_family_ids(b))], axis=1
        ).transpose(2, 0, 1)
        endpoints = np.concatenate([endpoints, new_endpoints])
        sq_dist = np.append(sq_dist, sq_distances(a.coords, b.coords))
        order = np.lexsort((endpoints[:, 0, 1], endpoints[:, 0, 0], -sq_dist))
        eligible = order[_select_eligible_pairs(endpoints[order, 1], k)]
        endpoints = endpoints[eligible]
        sq_dist = sq_dist[eligible]
    return *endpoints.reshape(-1, 4).T, sq_dist


def _select_eligible_pairs(pairs: np.ndarray, k: int) -> list[int]:
    """Return the indices of the first ``k**2`` distinct family pairs, capping pairs per family.

    ``pairs`` must be sorted by descending distance.
    """
    selected = []
    n_partners = Counter()
    remaining = np.arange(len(pairs))
    while len(remaining) and len(selected) < k * k:
        selected.append(remaining[0])
        pair = pairs[remaining[0]]
        n_partners.update(pair)
        saturated = [family for family in pair if n_partners[family] >= k - 1]
        is_excluded = np.isin(pairs[remaining], np.array(saturated, np.int64)).any(
            axis=1
        )
        remaining = remaining[~is_excluded & (pairs[remaining] != pair).any(axis=1)]
    return selected
