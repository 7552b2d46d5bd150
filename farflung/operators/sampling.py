"""Fixed-size uniform sampling that is deterministic given the seed and the point ids."""

import random
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_sort, col, collect_list, size, struct

from farflung.arguments import require_positive
from farflung.functions.ids import DEFAULT_SEED, uniform_hash
from farflung.functions.kernels import Block, SelectionKernel
from farflung.plans.blocks import Blocks


def sample_points(
    points: DataFrame, k: int, seed: int = DEFAULT_SEED, n_points: int | None = None
) -> DataFrame:
    """Sample ``k`` points uniformly with replacement, returning ``pick`` and the point columns.

    Drawing ``k`` indices below the point count determines which draws are duplicates. The distinct
    indices are then mapped to the points with the lowest hashes, which avoids numbering or
    shuffling the table. Triggers a count unless ``n_points`` is given.
    """
    require_positive(k=k)
    n_points = max(1, points.count() if n_points is None else n_points)
    indices = random.Random(seed).choices(range(n_points), k=k)
    slot_by_index = {index: slot for slot, index in enumerate(dict.fromkeys(indices))}
    slots = ", ".join(str(slot_by_index[index]) for index in indices)
    # The probability that fewer than k hashes fall under this threshold is below 1e-50.
    hash_threshold = (2 * k + 200) / n_points
    return (
        points.withColumn("_lot", uniform_hash("id", seed))
        .where(col("_lot") < hash_threshold)
        .orderBy("_lot", "id")
        .limit(len(slot_by_index))
        .agg(array_sort(collect_list(struct("_lot", *points.columns))).alias("sample"))
        .where(size("sample") > 0)
        .selectExpr(f"posexplode(transform(array({slots}), slot -> sample[slot]))")
        .selectExpr("bigint(pos) AS pick", "col.*")
        .drop("_lot")
    )


def sample_blocks(blocks: Blocks, n: int) -> DataFrame:
    """Sample up to ``n`` points per group without replacement, returning one block per group."""
    return blocks.reduce(SelectionKernel(partial(sample_block, n=n)), n)


def sample_block(block: Block, n: int) -> Block:
    """Return the ``n`` points with the lowest id hashes.

    Samples are mergeable: resampling their union is equivalent to sampling the full input.
    """
    return block[np.sort(pd.util.hash_array(block.ids).argsort()[:n])]
