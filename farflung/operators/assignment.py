"""Assign points to *sites*: cluster centers, probes, or previously selected points."""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count,
    desc,
    isnan,
    isnotnull,
    lit,
    min_by,
    size,
    sqrt,
    struct,
    try_divide,
    when,
)

from farflung.functions.geometry import find_best_match
from farflung.functions.kernels import (
    Block,
    SelectionKernel,
    as_matrix,
    group_indices_by_value,
)
from farflung.functions.vectors import sq_distance
from farflung.plans.blocks import pack
from farflung.plans.checkpoints import Snapshot, snapshot
from farflung.plans.joins import fan_out, lookup_join
from farflung.plans.ordering import first_rows

_MATCH_FIELDS = "site_id long, dist double"
_MatchArrays = tuple[np.ndarray, np.ndarray]


def assign(
    points: DataFrame,
    sites: DataFrame | Snapshot,
    on: str | None = None,
    **options: str | bool,
) -> DataFrame:
    """Add the ``site_id`` and exact ``dist`` of each point's nearest (or farthest) site.

    Both columns are null for unmatched points. See :func:`make_assigner` for the options.
    """
    return make_assigner(sites, on, **options)(points)


def make_assigner(
    sites: DataFrame | Snapshot,
    on: str | None = None,
    *,
    site_id: str = "id",
    farthest: bool = False,
    exclude_self: bool = False,
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable function that applies :func:`assign` to a DataFrame of points.

    A small sites table is broadcast once, so the points are not shuffled. A large one is split
    into blocks, each of which is joined with every block of points.

    Args:
        on: a join key in both tables; points only match sites with the same value.
        site_id: the 64-bit column that identifies a site. Ties go to the smallest value.
        exclude_self: whether to skip the site that has the same id as the point.
    """
    sites = sites if isinstance(sites, Snapshot) else snapshot(sites)
    keys = [on] if on else []
    sites_df = sites.df.select(*keys, col(site_id).alias("id"), "vec")
    match = partial(_match_sites, farthest=farthest, exclude_self=exclude_self)
    if sites.is_small:
        return _make_broadcast_assigner(sites_df, keys, match)
    return lambda points: _select_best_matches(
        _find_candidates_by_block(points, sites_df, keys, match), keys, farthest
    )


def assign_per_site_set(
    points: DataFrame, sites: DataFrame, site_set: str
) -> DataFrame:
    """Run :func:`assign` for each set of sites, returning one row per point and ``site_set``."""
    sites = snapshot(sites)
    set_keys = snapshot(sites.df.select(site_set).distinct())
    return assign(fan_out(points, set_keys), sites, on=site_set)


def describe_clusters(
    assigned: DataFrame, sites: DataFrame, site_id: str = "id", by: Sequence[str] = ()
) -> DataFrame:
    """Add cluster statistics to each site from the output of :func:`assign`.

    ``n_points`` counts the assigned points. ``radius`` and ``avg_dist`` are their maximum and mean
    distance, null for empty clusters. ``cost`` is the sum of distances and ``sq_error`` is the sum
    of squared distances.
    """
    cluster_stats = assigned.groupBy(*by, col("site_id").alias(site_id)).agg(
        count("*").alias("n_points"),
        F.max("dist").alias("radius"),
        avg("dist").alias("avg_dist"),
        F.sum("dist").alias("cost"),
        F.sum(col("dist") * col("dist")).alias("sq_error"),
    )
    return (
        sites.drop("radius")
        .join(cluster_stats, [*by, site_id], "left")
        .fillna(0, ["n_points", "cost", "sq_error"])
    )


def collect_weighted_sites(points: DataFrame, sites: DataFrame) -> Block:
    """Collect a bounded set of sites to the driver, weighted by cluster size (``n_points``)."""
    sites_snapshot = snapshot(sites.select("id", "vec"))
    weighted = describe_clusters(assign(points, sites_snapshot), sites_snapshot.df)
    return Block.collect(weighted.select("id", "vec", "n_points"))


def site_purity(points: DataFrame, sites: DataFrame, site_set: str) -> DataFrame:
    """Find the most common label among the points assigned to each site within its set.

    Returns ``id, n_points, n_labelled, top_label`` and ``purity``, the top label's share of the
    labelled points. Null labels are not counted, and ties go to the smallest label.
    """
    label_stats = (
        assign_per_site_set(points, sites, site_set)
        .groupBy(col("site_id").alias("id"), "label")
        .agg(count("*").alias("n"), count("label").alias("votes"))
        .groupBy("id")
        .agg(
            F.sum("n").alias("n_points"),
            F.sum("votes").alias("n_labelled"),
            min_by("label", struct(-col("votes"), "label")).alias("top_label"),
            try_divide(F.max("votes"), F.sum("votes")).alias("purity"),
        )
    )
    return (
        sites.select("id")
        .join(label_stats, "id", "left")
        .fillna(0, ["n_points", "n_labelled"])
    )


def farthest_points(
    points: DataFrame, sites: DataFrame | Snapshot, n: int = 1
) -> DataFrame:
    """Return the ``n`` points farthest from their nearest site, with ``pos, site_id, dist``."""
    top_n = first_rows(assign(points, sites), n, [desc("dist"), "id"])
    return top_n.where(isnotnull("dist"))


def farthest_point_per_site_set(
    points: DataFrame, sites: DataFrame, site_set: str
) -> DataFrame:
    """Return the point ``id`` farthest from each site set; its ``dist`` is the covering radius."""
    farthest = min_by(struct("id", "site_id", "dist"), struct(-col("dist"), "id"))
    return (
        assign_per_site_set(points, sites, site_set)
        .groupBy(site_set)
        .agg(farthest.alias("worst"))
        .select(site_set, "worst.*")
    )


def covering_radius(points: DataFrame, sites: DataFrame | Snapshot) -> DataFrame:
    """Return one row with ``radius``, the maximum distance from a point to its nearest site."""
    return assign(points, sites).agg(F.max("dist").alias("radius"))


def probe_distances(points: DataFrame, probes: DataFrame) -> DataFrame:
    """Return ``probe_id, id, sq_dist, dist`` for every probe-point pair. Expects few probes."""
    renamed = probes.select(col("id").alias("probe_id"), col("vec").alias("probe"))
    probes_snapshot = snapshot(renamed, dim=F.max(size("probe")))
    sq_dist = sq_distance("vec", "probe", probes_snapshot.metrics["dim"])
    return (
        fan_out(points, probes_snapshot)
        .select("probe_id", "id", sq_dist.alias("sq_dist"))
        .withColumn("dist", sqrt("sq_dist"))
    )


def exclude_selected(
    points: DataFrame, selected: DataFrame, id_column: str = "id"
) -> DataFrame:
    """Drop points whose id is in ``selected``. Duplicate vectors with other ids are kept."""
    return points.join(selected.select(id_column).distinct(), id_column, "left_anti")


def _match_sites(
    points: _MatchArrays, sites: _MatchArrays, farthest: bool, exclude_self: bool
) -> _MatchArrays:
    (ids, coords), (site_ids, site_coords) = points, sites
    tags = (ids, site_ids) if exclude_self else None
    idx, dist = find_best_match(coords, site_coords, farthest=farthest, tags=tags)
    return site_ids[idx], dist


def _make_broadcast_assigner(
    sites: DataFrame, keys: Sequence[str], match: Callable
) -> Callable[[DataFrame], DataFrame]:
    key = col(*keys) if keys else lit(0)
    site_block = Block.collect(sites.select("id", "vec", key.alias("key")))
    encoded_keys = site_block.source.field("key").dictionary_encode(
        null_encoding="encode"
    )
    codes = encoded_keys.indices.to_numpy()[site_block.at]
    by_code = {
        code: (site_block.ids[idx], site_block.coords[idx])
        for code, idx in group_indices_by_value(codes)
    }
    broadcast_sites = sites.sparkSession.sparkContext.broadcast(
        (encoded_keys.dictionary, by_code)
    )

    def assign_batch(keys: pa.Array, ids: pa.Array, vectors: pa.Array) -> pa.Array:
        known_keys, sites_by_code = broadcast_sites.value
        ids, coords = ids.to_numpy(), as_matrix(vectors)
        site_id = np.zeros(len(ids), np.int64)
        dist = np.full(len(ids), np.nan)
        for code, idx in group_indices_by_value(
            pc.index_in(keys, known_keys).fill_null(-1).to_numpy()
        ):
            if code >= 0:
                site_id[idx], dist[idx] = match(
                    (ids[idx], coords[idx]), sites_by_code[code]
                )
        fields = [pa.array(values, mask=np.isnan(dist)) for values in (site_id, dist)]
        return pa.StructArray.from_arrays(fields, ["site_id", "dist"])

    # Nondeterministic so that Catalyst doesn't inline the UDF into filters and evaluate it twice.
    match_col = arrow_udf(assign_batch, _MATCH_FIELDS).asNondeterministic()(
        key, "id", "vec"
    )
    return lambda points: points.withColumn("_found", match_col).select(
        *points.columns, "_found.*"
    )


def _find_candidates_by_block(
    points: DataFrame, sites: DataFrame, keys: Sequence[str], match: Callable
) -> DataFrame:
    def match_block(block: Block, site_block: Block | None) -> tuple:
        if site_block is None:
            return block, block.ids, np.full(len(block), np.nan)
        return block, *match(
            (block.ids, block.coords), (site_block.ids, site_block.coords)
        )

    blocks = pack(points, keys)
    site_blocks = snapshot(pack(sites, keys).withColumnRenamed("points", "sites"))
    pairs = (
        lookup_join(blocks, site_blocks, keys, "left")
        if keys
        else fan_out(blocks, site_blocks)
    )
    candidates = SelectionKernel(match_block, "sites", adding=_MATCH_FIELDS).rows(
        pairs, keys
    )
    return candidates.select(*points.columns, "site_id", "dist")


def _select_best_matches(
    candidates: DataFrame, keys: Sequence[str], farthest: bool
) -> DataFrame:
    # NaN means no match and sorts after every valid distance.
    sort_key = struct(-col("dist") if farthest else "dist", "site_id")
    best = candidates.groupBy(*keys, "id").agg(
        min_by(struct("*"), sort_key).alias("best")
    )
    match_cols = {name: when(~isnan("dist"), col(name)) for name in ("site_id", "dist")}
    return best.select("best.*").withColumns(match_cols)
