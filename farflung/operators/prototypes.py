"""A nearest-prototype classifier that represents each label with a few vectors.

Candidate prototypes come from a small k-means run on each label's points. Mislabelled points can
shift candidates into other labels' clusters, so a majority vote over all training points follows.
Each candidate is assigned the most frequent label among the points nearest to it and moved to the
mean of those with that label. The candidates with the highest support are kept for each label.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    isnotnull,
    size,
    try_divide,
    zeroifnull,
)

from farflung.arguments import require_positive
from farflung.functions.geometry import find_best_match
from farflung.functions.kernels import Block, group_indices_by_value, flat_map_blocks
from farflung.functions.vectors import mean_vector
from farflung.operators.assignment import assign
from farflung.operators.sampling import sample_block, sample_blocks
from farflung.operators.traversal import net
from farflung.plans.blocks import Groups
from farflung.plans.checkpoints import snapshot
from farflung.plans.joins import lookup_join
from farflung.plans.ordering import first_rows

_ITERATIONS = 10


def learn_prototypes(
    training: DataFrame,
    per_label: int,
    rare_share: float = 0.005,
    fit_points: int = 2048,
) -> DataFrame:
    """Return up to ``per_label`` prototypes for each label, as ``id, label, vec, support``.

    Candidates are fitted on at most ``fit_points`` points per label, sampled by id. The final
    prototypes are means computed from the full training set.

    The rarest labels, which together account for at most ``rare_share`` of the points, count in the
    vote but generate no candidates. This keeps model size and prediction cost from growing with a
    long tail of labels.
    """
    require_positive(per_label=per_label, fit_points=fit_points)
    training = training.select("label", "id", "vec").where(isnotnull("label"))
    groups = Groups.measure(training, ["label"])
    rare_threshold = _get_rare_label_threshold(groups, rare_share)

    def fit_candidates(blocks: DataFrame) -> DataFrame:
        fit_block = partial(_fit_kmeans, k=per_label, fit_points=fit_points)
        return flat_map_blocks(blocks, fit_block, schema="id long, vec array<double>")

    candidates = groups.solve(
        lambda small_groups: fit_candidates(
            small_groups.where(size("points") > rare_threshold)
        ),
        lambda large_groups: fit_candidates(sample_blocks(large_groups, fit_points)),
    )
    votes = (
        assign(training, candidates)
        .groupBy(col("site_id").alias("id"), "label")
        .agg(mean_vector("vec", groups.dim).alias("vec"), count("*").alias("support"))
    )
    labelled_candidates = first_rows(votes, 1, [desc("support"), "label"], ["id"])
    return first_rows(
        labelled_candidates, per_label, [desc("support"), "id"], ["label"]
    ).drop("pos")


def classify(points: DataFrame, prototypes: DataFrame) -> DataFrame:
    """Add ``predicted_label``, the label of each point's nearest prototype."""
    model = snapshot(prototypes)
    labels = model.select(
        col("id").alias("site_id"), col("label").alias("predicted_label")
    )
    predictions = lookup_join(assign(points, model), labels, ["site_id"], "left")
    return predictions.select(*points.columns, "predicted_label")


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with ``n_labelled``, ``n_correct`` and the ``accuracy`` on labelled rows."""
    n_labelled = count("label")
    n_correct = count_if(col("label") == col("predicted_label"))
    return predictions.agg(
        n_labelled.alias("n_labelled"),
        n_correct.alias("n_correct"),
        try_divide(n_correct, n_labelled).alias("accuracy"),
    )


def _get_rare_label_threshold(labels: Groups, rare_share: float) -> int:
    # The unpartitioned window stays small: n points have at most about sqrt(2n) distinct group sizes.
    by_size = labels.sizes.df.groupBy("n_points").agg(F.sum("n_points").alias("total"))
    cumulative = by_size.withColumn(
        "total", F.sum("total").over(Window.orderBy("n_points"))
    )
    rare_sizes = cumulative.where(col("total") <= rare_share * labels.n_points)
    return rare_sizes.agg(zeroifnull(F.max("n_points"))).first()[0]


def _fit_kmeans(points: Block, k: int, fit_points: int) -> tuple:
    """Run k-means on a sample, with half the seeds sampled and half chosen to be far apart."""
    sample = sample_block(points, fit_points)
    seeds = np.union1d(sample_block(sample, k // 2).ids, net(sample, k - k // 2).ids)
    means = sample.coords[np.searchsorted(sample.ids, seeds)]
    for _ in range(_ITERATIONS if len(seeds) < len(sample) else 0):
        for cluster, rows in group_indices_by_value(
            find_best_match(sample.coords, means)[0]
        ):
            means[cluster] = sample.coords[rows].mean(axis=0)
    return seeds, means
