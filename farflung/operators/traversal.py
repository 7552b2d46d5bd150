"""Exact farthest-first traversal (Gonzalez, 1985) of a table, or of each of its groups.

The traversal starts at the smallest id, then repeatedly selects the point farthest from its nearest
previous pick. The first ``k`` picks cover the points within twice the optimal radius.

A naive implementation needs one pass over the data per pick. Instead, groups too large for one task
are traversed speculatively and then verified:

1. Each group has a *path*, a speculative sequence of picks. Each block replays the path and keeps
   its *candidates*: the farthest point after every step, plus the closest runners-up.
2. Traversing the candidates from all blocks produces the next path.

The candidates include the true successor of every prefix of the previous path. The new path is
therefore correct up to and including its first change, and an unchanged path is the exact
traversal. Each pass confirms at least one pick, usually many, and shuffles only the candidates.
"""

import logging
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from farflung.arguments import require_positive
from farflung.functions.geometry import distances
from farflung.functions.kernels import Block, SelectionKernel
from farflung.plans.blocks import Blocks, Groups, can_skip_count, pack_groups, unpack
from farflung.plans.checkpoints import Snapshot, snapshot
from farflung.plans.joins import union_all

UNLIMITED = (1 << 63) - 1

_STEP_FIELDS = "pick long, dist double, radius double"
_INITIAL_SPECULATIVE_STEPS = 128
_POINTS_PER_RUNNER_UP = 128
# Scale runners-up with path length. Otherwise a long path would leave no capacity for them and
# grow by only one pick per pass.
_STEPS_PER_RUNNER_UP = 4

_log = logging.getLogger(__name__)


def farthest_first(
    points: DataFrame | Groups,
    k: Column | int,
    by: Sequence[str] = (),
    *,
    until_ratio: float | None = None,
    at_most: int | None = None,
    resume_from: DataFrame | None = None,
    on_progress: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Select up to ``k`` distinct points per group, farthest first, breaking ties by smallest id.

    Returns the selected rows with a zero-based ``pick`` index, the ``dist`` to the nearest earlier
    pick (infinite for the first) and the covering ``radius`` of the picks so far. An optional
    ``gap`` column gives each point's initial distance to previously selected centers.

    Args:
        k: a number, or an expression over the ``by`` columns.
        until_ratio: stop early once the radius is at most this fraction of the first radius.
        at_most: a known upper bound on group size, which can avoid a count.
        resume_from: the picks from an interrupted run. They only seed the speculative path, so
            stale picks cost time but don't change the result.
        on_progress: called with the current picks after each non-final pass. Setting this or
            ``resume_from`` forces multi-pass traversal regardless of group size.
    """
    if not isinstance(k, Column):
        require_positive(k=k)
    k = lit(k)
    traverse = SelectionKernel(
        partial(walk, until_ratio=until_ratio), k, adding=_STEP_FIELDS
    )

    def traverse_small_groups(blocks: DataFrame) -> DataFrame:
        return traverse.rows(blocks, by)

    def traverse_large_groups(blocks: Blocks) -> DataFrame:
        with blocks.cached():
            return _traverse_speculatively(
                blocks, k, traverse, resume_from, on_progress
            )

    if resume_from is not None or on_progress:
        return traverse_large_groups(Groups.of(points, by).blocks())
    if isinstance(points, DataFrame) and can_skip_count(points, at_most):
        return traverse_small_groups(pack_groups(points, by))
    return Groups.of(points, by).solve(traverse_small_groups, traverse_large_groups)


def walk(block: Block, k: int, until_ratio: float | None = None) -> tuple:
    """Traverse one block farthest first. Return the picks and their ranks, distances and radii."""
    min_dists = _initial_min_distances(block)
    picks, pick_dists = [], []
    farthest_idx = min_dists.argmax()
    for _ in range(min(k, len(block))):
        picks.append(farthest_idx)
        pick_dists.append(min_dists[farthest_idx])
        np.minimum(
            min_dists,
            distances(block.coords, block.coords[farthest_idx]),
            out=min_dists,
        )
        min_dists[farthest_idx] = -1
        farthest_idx = min_dists.argmax()
        first_radius = pick_dists[1] if len(pick_dists) > 1 else min_dists[farthest_idx]
        if (
            until_ratio is not None
            and min_dists[farthest_idx] <= until_ratio * first_radius
        ):
            break
    radii = [*pick_dists[1:], max(min_dists[farthest_idx], 0.0)]
    return block[picks], np.arange(len(picks)), np.array(pick_dists), np.array(radii)


def net(block: Block, size: int) -> Block:
    """Return up to ``size`` well-separated points that cover the block, in selection order."""
    return walk(block, size)[0]


def _traverse_speculatively(
    blocks: Blocks,
    k: Column,
    traverse: SelectionKernel,
    resume_from: DataFrame | None,
    on_progress: Callable[[DataFrame], None] | None,
) -> DataFrame:
    keys, finished = blocks.keys, []
    if resume_from is None or resume_from.isEmpty():
        paths = _next_paths(blocks, k, traverse, None)
    else:
        resumed = pack_groups(resume_from.select(*keys, "id", "vec", "pick"), keys)
        initial_paths = resumed.selectExpr(*keys, "points AS path", "0 AS sure")
        initial_paths = snapshot(initial_paths, longest=F.max(F.size("path")))
        paths = _next_paths(blocks, k, traverse, initial_paths, "left")
    while paths.metrics["n_open"]:
        _log.info("checking the picks of %d large group(s)", paths.metrics["n_open"])
        if on_progress:
            on_progress(union_all([*finished, unpack(paths.df, keys, "path")]))
        if paths.metrics["n_done"]:
            finished.append(unpack(paths.df.where("done"), keys, "path"))
        paths = _next_paths(blocks, k, traverse, paths.where(~col("done")))
    return union_all([*finished, unpack(paths.df, keys, "path")])


def _next_paths(
    blocks: Blocks,
    k: Column,
    traverse: SelectionKernel,
    guess: Snapshot | None,
    how: str = "inner",
) -> Snapshot:
    """Run one pass and return each group's updated ``path``.

    ``done`` marks converged paths. For the rest, ``sure`` is the length of the verified prefix.
    """
    n_steps = (
        max(guess.metrics["longest"] if guess else 0, _INITIAL_SPECULATIVE_STEPS) + 1
    )
    n_candidates = n_steps + max(
        blocks.capacity // _POINTS_PER_RUNNER_UP, n_steps // _STEPS_PER_RUNNER_UP
    )
    kernel = SelectionKernel(
        _select_candidates, k, "room", *(("path", "sure") if guess else ())
    )
    candidates = blocks.condense(kernel, n_candidates, guess, how)

    old_ids = expr("path.id" if guess else "CAST(NULL AS ARRAY<LONG>)")
    first_change = (
        "array_position(zip_with(old_ids, points.id, (a, b) -> a <=> b), false)"
    )
    paths = (
        traverse.blocks(
            candidates.withColumn("old_ids", old_ids), [*blocks.keys, "old_ids"]
        )
        .selectExpr(
            *blocks.keys, "points AS path", f"int(coalesce({first_change}, 1)) AS sure"
        )
        .selectExpr("*", "sure = 0 AS done")
    )
    return snapshot(
        paths,
        n_done=count_if("done"),
        n_open=expr("count_if(NOT done)"),
        longest=F.max(F.size("path")),
    )


def _select_candidates(
    block: Block, k: int, room: int, path: Block | None = None, sure: int | None = None
) -> Block:
    """Select the block's farthest point after each step of the path, plus the closest runners-up.

    If no path is given, use the block's local traversal.
    """
    if path is None:
        path = net(block, min(k, _INITIAL_SPECULATIVE_STEPS))
        sure = 0
    else:
        path = path.sorted_by("pick")
    min_dists = _initial_min_distances(block)
    farthest = [min_dists.argmax()]
    scores = np.zeros(len(block))
    for n_picks, (point_id, vec) in enumerate(zip(path.ids, path.coords), 1):
        np.minimum(min_dists, distances(block.coords, vec), out=min_dists)
        min_dists[block.ids == point_id] = -1
        farthest.append(min_dists.argmax())
        if n_picks >= sure and min_dists[farthest[-1]] > 0:
            np.fmax(scores, min_dists / min_dists[farthest[-1]], out=scores)
    min_runners_up = max(
        len(block) // _POINTS_PER_RUNNER_UP, len(farthest) // _STEPS_PER_RUNNER_UP
    )
    n_runners_up = max(room - len(farthest), min_runners_up)
    # Deduplicate by score: duplicate points score the same, and only the first can be selected.
    runners_up = np.unique(-scores, return_index=True)[1][:n_runners_up]
    return block[np.union1d(farthest, runners_up)]


def _initial_min_distances(block: Block) -> np.ndarray:
    return block.field("gap") if block.has("gap") else np.full(len(block), np.inf)
