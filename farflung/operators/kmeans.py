"""Lloyd's k-means with farthest-first initialization.

MLlib's DataFrame API does not accept initial centroids and leaves tie-breaking undefined. Here each
iteration is one pass over cached blocks and shuffles only ``k`` partial sums per task.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farflung.functions.geometry import find_best_match
from farflung.functions.kernels import Block, flat_map_blocks
from farflung.operators.traversal import farthest_first
from farflung.plans.blocks import pack
from farflung.plans.checkpoints import cached
from farflung.plans.literals import points_frame


def kmeans(points: DataFrame, k: int, iterations: int) -> DataFrame:
    """Return up to ``k`` centroids as ``id, vec``, numbered from 0 in initialization order.

    Assignment ties are broken by smallest id. The centroid of an empty cluster is left unchanged.
    """
    points = points.select("id", "vec")
    means = Block.collect(farthest_first(points, k)).sorted_by("pick").coords
    with cached(pack(points)) as blocks:
        for _ in range(iterations):
            previous, means = means, _update_centroids(blocks, means)
            if np.array_equal(previous, means):
                break
    return points_frame(points.sparkSession, np.arange(len(means)), means).drop("pos")


def _update_centroids(blocks: DataFrame, means: np.ndarray) -> np.ndarray:
    schema = "cluster long, axis long, n long, total double"
    averages = (
        flat_map_blocks(blocks, partial(_sum_by_cluster, means=means), schema=schema)
        .groupBy("cluster", "axis")
        .agg(F.sum("total") / F.sum("n"))
    )
    updated_means = means.copy()
    for cluster, axis, average in averages.collect():
        updated_means[cluster, axis] = average
    return updated_means


def _sum_by_cluster(block: Block, means: np.ndarray) -> tuple:
    nearest, _ = find_best_match(block.coords, means)
    sizes = np.bincount(nearest)
    totals = np.column_stack(
        [np.bincount(nearest, column) for column in block.coords.T]
    )
    cluster, axis = np.nonzero(np.broadcast_to(sizes[:, None], totals.shape))
    return cluster, axis, sizes[cluster], totals[cluster, axis]
