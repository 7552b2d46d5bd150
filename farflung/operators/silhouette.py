"""Linear-time estimation of the mean silhouette score of clusterings.

Every point is scored, but its mean distance to a cluster is estimated from a weighted sample
(``panel``) of that cluster's members. Members far from the centroid are sampled with higher
probability, as in a lightweight coreset (Bachem, Lucic and Krause, 2018), and small clusters are
used in full. Different points use different samples, so the sampling errors largely cancel.
"""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from farflung.functions.geometry import distance_chunks, distance_matrix
from farflung.functions.ids import hash_bucket_of, uniform_hash
from farflung.functions.kernels import Block, group_indices_by_value, flat_map_blocks
from farflung.functions.vectors import mean_vector, sq_distance
from farflung.operators.assignment import assign_per_site_set
from farflung.plans.blocks import pack_groups, pack
from farflung.plans.checkpoints import Snapshot, cached, checkpoint, snapshot
from farflung.plans.joins import null_safe_join, lookup_join, union_all
from farflung.plans.limits import Limits, get_parallelism

_N_SAMPLES = 8


def approx_silhouette(
    points: DataFrame, sites: DataFrame, site_set: str, dim: int, sample_size: int = 256
) -> DataFrame:
    """Return the non-empty cluster count (``n_clusters``) and mean ``silhouette`` per site set.

    A point's silhouette is ``(b - a) / max(a, b)``, where ``a`` is its mean distance to the rest
    of its cluster and ``b`` is its minimum mean distance to another cluster. Points in singleton
    clusters score 0. The mean is null if there are fewer than two clusters.
    """
    # Repartition so that each task's points use a single sample. The shuffle is cheap compared
    # with scoring.
    n_tasks = _N_SAMPLES * math.ceil(get_parallelism(points.sparkSession) / _N_SAMPLES)
    bucketed = points.repartitionById(
        n_tasks, hash_bucket_of("id", n_tasks).cast("int")
    )
    assigned = assign_per_site_set(bucketed, sites, site_set).select(
        site_set, "site_id", "id", "vec"
    )
    with cached(assigned):
        clusters = _cluster_moments(assigned, site_set, dim)
        by_site_set = union_all([clusters.df, sites.select(site_set)]).groupBy(site_set)
        counts = snapshot(by_site_set.agg(count("site_id").alias("n_clusters")))
        members = lookup_join(
            assigned, counts.where(col("n_clusters") > 1), [site_set], "left_semi"
        )
        samples = _sample_clusters(members, clusters, site_set, dim, sample_size)
        capacity = Limits.of(points.sparkSession).block_points(dim)
        n_shards = 1 + clusters.metrics["n_clusters"] * sample_size // capacity
        scores = checkpoint(
            _compute_mean_silhouettes(members, samples, site_set, n_shards)
        )
    return null_safe_join(counts.df, scores, [site_set], "left")


def _cluster_moments(assigned: DataFrame, site_set: str, dim: int) -> Snapshot:
    variance = expr(" + ".join(f"var_pop(vec[{axis}])" for axis in range(dim)))
    moments = assigned.groupBy(site_set, "site_id").agg(
        count("*").alias("n"),
        mean_vector("vec", dim).alias("mean"),
        variance.alias("variance"),
    )
    return snapshot(moments, n_clusters=count("*"))


def _compute_mean_silhouettes(
    members: DataFrame, panels: DataFrame, site_set: str, n_shards: int
) -> DataFrame:
    """Score each block of points against all clusters' samples, split into block-sized shards."""
    keys = [site_set, "panel"]
    sharded = panels.withColumn("shard", hash_bucket_of("site_id", n_shards))
    shards = snapshot(
        pack_groups(sharded, [*keys, "shard"]).withColumnRenamed("points", "panels")
    )
    blocks = pack(members.withColumn("panel", hash_bucket_of("id", _N_SAMPLES)), keys)
    means = flat_map_blocks(
        lookup_join(blocks, shards, keys),
        _mean_distances,
        "panels",
        schema="id long, a double, b double",
        keys=[site_set],
    )
    if n_shards > 1:
        means = means.groupBy(site_set, "id").agg(
            F.min("a").alias("a"), F.min("b").alias("b")
        )
    score = try_divide(col("b") - col("a"), greatest("a", "b"))
    score = coalesce(when(col("a") < np.inf, score), lit(0.0))
    return means.groupBy(site_set).agg(avg(score).alias("silhouette"))


def _sample_clusters(
    members: DataFrame, clusters: Snapshot, site_set: str, dim: int, sample_size: int
) -> DataFrame:
    n = col("n")
    scaled_sq_dist = coalesce(
        try_divide(sq_distance("vec", "mean", dim), "variance"), lit(1.0)
    )
    prob = least(
        when(n > sample_size, sample_size * (1 + scaled_sq_dist) / (2 * n)), lit(1.0)
    )
    is_sampled = (col("lot") + col("panel") / _N_SAMPLES) % 1 < col("chance")
    return (
        lookup_join(members, clusters, [site_set, "site_id"])
        .withColumns({"chance": prob, "lot": uniform_hash("id")})
        .withColumn("panel", explode(lit(list(range(_N_SAMPLES))).cast("array<long>")))
        .where(is_sampled)
        .select(
            site_set,
            "panel",
            "site_id",
            "id",
            "vec",
            (1 / col("chance")).alias("weight"),
        )
    )


def _mean_distances(block: Block, panels: Block) -> tuple:
    """Estimate each point's ``a`` and ``b`` from the given samples, or infinity if unavailable.

    The distance to a sample's centroid is a lower bound on the mean distance to its points. The
    cluster with the nearest centroid is evaluated first, and the bound prunes most of the rest.
    """
    site_ids, cluster_indices = zip(*group_indices_by_value(panels.field("site_id")))
    weights = panels.field("weight")
    centroids = np.array(
        [np.average(panels.coords[idx], 0, weights[idx]) for idx in cluster_indices]
    )

    def sum_weighted_distances(rows: np.ndarray, idx: np.ndarray) -> np.ndarray:
        chunks = distance_chunks(block.coords[rows], panels.coords[idx])
        return np.concatenate([[], *(dist @ weights[idx] for _, dist in chunks)])

    is_own_cluster = np.array(site_ids)[:, None] == block.field("site_id")
    lower_bounds = np.where(
        is_own_cluster, np.inf, distance_matrix(centroids, block.coords)
    )
    is_nearest = lower_bounds == lower_bounds.min(axis=0)
    a, b = np.full((2, len(block)), np.inf)
    for mask in is_nearest, ~is_nearest:
        for cluster, idx in enumerate(cluster_indices):
            rows = np.flatnonzero(mask[cluster] & (lower_bounds[cluster] < b))
            b[rows] = np.minimum(
                b[rows], sum_weighted_distances(rows, idx) / weights[idx].sum()
            )
    for rows, idx in zip(is_own_cluster, cluster_indices):
        if (n_others := weights[idx].sum() - 1) > 0:
            a[rows] = sum_weighted_distances(rows, idx) / n_others
    return block.ids, a, b
