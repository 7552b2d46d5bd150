"""Kernels that prune points that cannot belong to one of the farthest pairs.

A few well-separated *pivots* partition a group into cells. The distance between two points is at
most the sum of their distances to the midpoint of their cells' pivots, and for distant cells this
bound is nearly tight. The *witnesses* of a group are

* the points in each cell that are farthest from each midpoint, which bound all pair distances, and
* the farthest partners of each pivot. Pairs containing a pivot therefore need no bound, and a
  single outlier that is far from all other points doesn't prevent them from being pruned.
"""

import numpy as np
import pandas as pd

from farflung.functions.geometry import rounding_error_bound, sq_distances
from farflung.functions.kernels import Block, group_indices_by_value

N_PIVOTS = 32


def get_family_ids(block: Block) -> np.ndarray:
    """Return each point's ``family``, defaulting to its id. A matching uses each at most once."""
    return block.field("family") if block.has("family") else block.ids


def witnesses(block: Block, pivots: Block, k: int) -> Block:
    """Return the block's witnesses, plus its first ``k + 1`` points as a fallback for matching."""
    pivot_sq_dist, cell, midpoint_dist = _assign_to_pivots(block, pivots)
    selected = [np.arange(min(k + 1, len(block)))]
    selected += [
        rows[midpoint_dist[:, rows].argmax(axis=1)]
        for _, rows in group_indices_by_value(cell)
    ]
    family = get_family_ids(block)
    for _ in range(min(k, len(block))):
        selected.append(partners := pivot_sq_dist.argmax(axis=1))
        pivot_sq_dist[family[partners, None] == family] = -1
    return block[np.unique(np.concatenate(selected))]


def contenders(
    block: Block, pivots: Block, group_witnesses: Block, floor: float, k: int
) -> Block:
    """Return candidates for a matching of ``k`` points with no pair distance below ``floor``."""
    _, cell, midpoint_dist = _assign_to_pivots(group_witnesses, pivots)
    max_midpoint_dist = np.full((len(pivots), len(pivots)), -np.inf)
    np.maximum.at(max_midpoint_dist, cell, midpoint_dist.T)
    _, cell, midpoint_dist = _assign_to_pivots(block, pivots)
    below_bound = (midpoint_dist + max_midpoint_dist[:, cell]).max(axis=0) < floor
    at_pivot = np.isneginf(midpoint_dist[0])
    candidates = block[
        ~below_bound | at_pivot | np.isin(block.ids, group_witnesses.ids)
    ]
    return _limit_duplicates(candidates, k + 1)


def _limit_duplicates(block: Block, n: int) -> Block:
    """Deduplicate by vector and family, then keep the first ``n`` rows per vector.

    Tie-breaking never selects a later duplicate.
    """
    rows = (
        pd.DataFrame(block.coords + 0.0)
        .assign(family=get_family_ids(block))
        .drop_duplicates()
    )
    return block[
        rows.groupby(list(rows.columns[:-1]), sort=False).head(n).index.to_numpy()
    ]


def _assign_to_pivots(
    block: Block, pivots: Block
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the squared pivot-to-point distances, each point's cell, and its midpoint distances.

    Midpoint distances are rounded up, and are ``-inf`` for a point that coincides with its pivot.
    """
    pivot_sq_dist = np.array(
        [sq_distances(block.coords, pivot) for pivot in pivots.coords]
    )
    cell = pivot_sq_dist.argmin(axis=0)
    inter_pivot_sq_dist = sq_distances(pivots.coords[:, None], pivots.coords)
    # Apollonius's theorem gives the length of a triangle's median from its three sides.
    padded_half = 0.5 + rounding_error_bound(block.coords.shape[1])
    midpoint_dist = np.sqrt(
        (pivot_sq_dist + pivot_sq_dist.min(axis=0)) * padded_half
        - (inter_pivot_sq_dist / 4)[:, cell]
    )
    midpoint_dist[:, (block.coords == pivots.coords[cell]).all(axis=1)] = -np.inf
    return pivot_sq_dist, cell, midpoint_dist
