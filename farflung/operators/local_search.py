"""Improve a diverse selection by single-swap local search.

One pass over the dataset finds the best replacements for each selected point. Swaps are then made
within this small candidate pool, so a pass usually yields many. The search ends when a new pass
finds no swap with sufficient gain.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from farflung.functions.geometry import distances
from farflung.functions.kernels import Block, SelectionKernel
from farflung.plans.blocks import Groups
from farflung.plans.literals import points_frame

_CANDIDATES_PER_POINT = 64


def improve_selection(
    points: DataFrame, selection: DataFrame, min_gain: float = 1e-4
) -> DataFrame:
    """Swap points of ``selection`` until no swap has a relative score gain above ``min_gain``.

    The score is the sum of pairwise distances between selected points. Returns ``id, vec``, the
    ``pos`` in id order and the ``score``.
    """
    if min_gain <= 0:
        raise ValueError(f"min_gain must be positive, got {min_gain}")
    initial = Block.collect(selection.select("id", "vec"))
    ids = initial.ids.copy()
    coords = initial.coords.copy()
    with Groups.measure(points.select("id", "vec")).blocks().cached() as blocks:
        improving = len(ids) > 1
        while improving:
            kernel = SelectionKernel(
                partial(_select_swap_candidates, ids=ids.copy(), coords=coords.copy())
            )
            candidates = blocks.collect(kernel, len(ids) * _CANDIDATES_PER_POINT)
            improving = False
            while (
                gains := _compute_swap_gains(candidates, ids, coords)
            ).max() > min_gain * _sum_pairwise_distances(coords):
                swap_out, swap_in = np.unravel_index(gains.argmax(), gains.shape)
                ids[swap_out], coords[swap_out] = (
                    candidates.ids[swap_in],
                    candidates.coords[swap_in],
                )
                improving = True
    order = ids.argsort()
    improved = points_frame(points.sparkSession, ids[order], coords[order])
    return improved.withColumn("score", lit(_sum_pairwise_distances(coords[order])))


def _sum_pairwise_distances(coords: np.ndarray) -> float:
    return float(distances(coords[:, None], coords).sum() / 2)


def _compute_swap_gains(
    block: Block, ids: np.ndarray, coords: np.ndarray
) -> np.ndarray:
    """Compute the score gain from swapping each selected point with each point in the block."""
    candidate_dist = np.array([distances(block.coords, vec) for vec in coords])
    removal_loss = distances(coords[:, None], coords).sum(axis=1, keepdims=True)
    return np.where(
        np.isin(block.ids, ids),
        -np.inf,
        sum(candidate_dist) - candidate_dist - removal_loss,
    )


def _select_swap_candidates(block: Block, ids: np.ndarray, coords: np.ndarray) -> Block:
    ranking = np.argsort(
        -_compute_swap_gains(block, ids, coords), axis=1, kind="stable"
    )
    return block[np.unique(ranking[:, :_CANDIDATES_PER_POINT])]
