"""Fixed-radius neighbour counts and density-based clustering.

Duplicate vectors are collapsed into one weighted *location*, so they cost the same as one point.
Locations are first counted and linked within their own cell. Only those with too few local
neighbours, or near a cell with another cluster, are sent to other cells. Location pairs are never
materialized as rows.
"""

from dataclasses import replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    isnull,
    lit,
    min_by,
    size,
    struct,
    when,
    xxhash64,
)

from farflung.arguments import require_positive
from farflung.functions.boxes import BoundingBox, find_nearest_within_radius
from farflung.functions.kernels import Block, SelectionKernel
from farflung.functions.neighbourhoods import (
    label_connected_components,
    merge_linked_components,
    sum_neighbour_weights,
    sum_nearby_site_weights,
)
from farflung.functions.vectors import sq_distance
from farflung.operators.cells import CellIndex, distinct_locations
from farflung.plans.blocks import unpack
from farflung.plans.checkpoints import (
    Snapshot,
    checkpoint,
    compact_snapshot,
    short_lived_checkpoints,
    snapshot,
)
from farflung.plans.components import connected_components, distinct_pairs
from farflung.plans.joins import lookup_join

# This many random edges per cell are almost always enough to connect a dense region.
_SHORTCUTS_PER_CELL = 3


def with_neighbour_counts(
    points: DataFrame, radius: float, min_neighbours: int
) -> DataFrame:
    """Add ``n_neighbours``, the number of other points within ``radius``, including duplicates.

    The count is exact for *isolated* points (fewer than ``min_neighbours``) and null otherwise.
    """
    sq_radius = _validate_and_square_radius(radius, min_neighbours)
    with short_lived_checkpoints(points.sparkSession) as keep:
        index = CellIndex.build(distinct_locations(points))
        sparse = keep(_find_sparse_locations(index, sq_radius, min_neighbours))
    return lookup_join(points, sparse.select("vec", "n_neighbours"), ["vec"], "left")


def density_clusters(
    points: DataFrame, radius: float, min_neighbours: int
) -> DataFrame:
    """Return ``id, role, cluster_id`` for every point using exact DBSCAN (Ester et al., 1996).

    A ``core`` point has at least ``min_neighbours`` others within ``radius``. Connected core points
    form a cluster, identified by their smallest id. A ``border`` point joins the cluster of its
    nearest core neighbour, with ties broken by id. The rest are ``noise``, with a null cluster.
    """
    sq_radius = _validate_and_square_radius(radius, min_neighbours)
    with short_lived_checkpoints(points.sparkSession) as keep:
        index = CellIndex.build(distinct_locations(points))
        sparse = _find_sparse_locations(index, sq_radius, min_neighbours).df.drop(
            "n_neighbours"
        )
        core_index = _build_core_index(index, sparse, sq_radius)
        assigned = unpack(core_index.blocks).withColumn("role", lit("core"))
        assigned = assigned.unionByName(
            _attach_to_nearest_core(sparse, core_index, sq_radius)
        )
        if core_index.levels:
            assigned = _relabel_by_component(
                assigned, _merge_clusters_across_cells(core_index, sq_radius)
            )
        roles = keep(snapshot(assigned.withColumnRenamed("node", "cluster_id")))
        duplicate_roles = keep(roles.where(col("n") > 1)).select(
            "vec", "role", "cluster_id"
        )
    duplicates = lookup_join(points.select("id", "vec"), duplicate_roles, ["vec"]).drop(
        "vec"
    )
    return roles.df.where("n = 1").select(*duplicates.columns).union(duplicates)


def _validate_and_square_radius(radius: float, min_neighbours: int) -> float:
    require_positive(min_neighbours=min_neighbours)
    if not 0 < radius < np.inf:
        raise ValueError(f"radius must be positive and finite, got {radius}")
    return float(radius) * radius


def _find_sparse_locations(
    index: CellIndex, sq_radius: float, min_neighbours: int
) -> Snapshot:
    """Return locations whose ``n_neighbours`` is below ``min_neighbours``, with their ``cell``."""
    min_weight = min_neighbours + 1

    def select_locally_sparse(sites: Block) -> tuple:
        weight = sum_neighbour_weights(
            sites.coords, sites.field("n"), sq_radius, min_weight
        )
        return sites[weight < min_weight], weight[weight < min_weight]

    def sum_remote_weights(points: Block, sites: Block) -> tuple:
        box = BoundingBox.around(sites.coords)
        remaining_weight = min_weight - points.field("at_home")
        weight = sum_nearby_site_weights(
            points.coords, box, sites.field("n"), sq_radius, remaining_weight
        )
        return points.ids[weight > 0], weight[weight > 0]

    candidates = compact_snapshot(
        SelectionKernel(select_locally_sparse, adding="at_home long").rows(
            index.blocks, ["cell"]
        )
    ).df
    queries = index.visits(candidates.withColumn("sq_reach", lit(sq_radius)))
    remote_weights = index.meet(queries, sum_remote_weights, "id long, weight long")
    return compact_snapshot(
        candidates.join(
            remote_weights.groupBy("id").agg(F.sum("weight").alias("abroad")),
            "id",
            "left",
        )
        .withColumn("n_neighbours", expr("at_home + coalesce(abroad, 0) - 1"))
        .where(col("n_neighbours") < min_neighbours)
        .drop("at_home", "abroad")
    )


def _build_core_index(
    index: CellIndex, sparse: DataFrame, sq_radius: float
) -> CellIndex:
    """Index the core locations, setting ``node`` to the minimum id of each cell-local component."""

    def label_core_points(sites: Block, sparse_ids: list[int] | None) -> tuple:
        cores = sites[~np.isin(sites.ids, np.array(sparse_ids or [], np.int64))]
        return cores, (
            cores.ids[label_connected_components(cores.coords, sq_radius)]
            if cores
            else cores.ids
        )

    sparse_by_cell = compact_snapshot(
        sparse.groupBy("cell").agg(collect_list("id").alias("sparse_ids"))
    )
    joined = lookup_join(index.blocks, sparse_by_cell, ["cell"], "left")
    blocks = SelectionKernel(
        label_core_points, "sparse_ids", adding="node long"
    ).blocks(joined, ["cell"])
    return replace(index, blocks=checkpoint(blocks.where(size("points") > 0)))


def _attach_to_nearest_core(
    sparse: DataFrame, core_index: CellIndex, sq_radius: float
) -> DataFrame:
    """Add each sparse location's ``role`` and the ``node`` of its nearest core neighbour."""

    def find_nearest_core(points: Block, sites: Block) -> tuple:
        box = BoundingBox.around(sites.coords)
        sq_reach = points.field("sq_reach")
        nearest, sq_dists = find_nearest_within_radius(
            points, sites, box, sq_reach, squared=True
        )
        in_range = sq_dists <= sq_radius
        nearest_cores = sites[nearest[in_range]]
        return (
            points.ids[in_range],
            sq_dists[in_range],
            nearest_cores.ids,
            nearest_cores.field("node"),
        )

    local_queries = sparse.withColumn("sq_reach", lit(sq_radius))
    queries = local_queries.union(core_index.visits(local_queries))
    candidates = core_index.meet(
        queries, find_nearest_core, "id long, square double, anchor long, node long"
    )
    best_matches = candidates.groupBy("id").agg(
        min_by("node", struct("square", "anchor")).alias("node")
    )
    role = when(isnull("node"), "noise").otherwise("border")
    return sparse.drop("cell").join(best_matches, "id", "left").withColumn("role", role)


def _merge_clusters_across_cells(core_index: CellIndex, sq_radius: float) -> Snapshot:
    """Return ``node, component`` for clusters that span multiple cells.

    Cells narrower than the radius have many neighbours. Using each cell's first point as its
    representative links most of them, and no points are exchanged between two cells that then
    belong entirely to the same cluster.
    """
    single_cluster_expr = "array_min(points.node) = array_max(points.node) AS is_whole"
    first_point_exprs = "points[0].vec AS vec", "points[0].node AS node"
    representatives = compact_snapshot(
        core_index.blocks.selectExpr("cell", *first_point_exprs, single_cluster_expr)
    )
    cell_pairs = core_index.neighbouring_cells(sq_radius)

    linked_pairs = _join_cell_representatives(cell_pairs, representatives).where(
        sq_distance("home_vec", "vec", core_index.dim) <= sq_radius
    )
    sample_keys = (
        xxhash64(lit(seed), "home", "cell") for seed in range(_SHORTCUTS_PER_CELL)
    )
    sampled_neighbours = explode(
        array(*(min_by("other", key) for key in sample_keys))
    ).alias("other")
    directed_edges = linked_pairs.selectExpr(
        "*", "stack(2, home_node, node, node, home_node) AS (own, other)"
    )
    shortcuts = compact_snapshot(
        distinct_pairs(
            directed_edges.groupBy("own").agg(sampled_neighbours), "own", "other"
        )
    )

    merged = replace(
        representatives,
        df=_relabel_by_component(representatives.df, connected_components(shortcuts)),
    )
    is_unresolved = "NOT (home_is_whole AND is_whole AND home_node = node)"
    routes = compact_snapshot(
        _join_cell_representatives(cell_pairs, merged)
        .where(is_unresolved)
        .select("home", "cell")
    )
    core_points = unpack(core_index.blocks, ["cell"]).withColumn(
        "sq_reach", lit(sq_radius)
    )
    queries = core_index.visits(core_points, routes).drop("n", "sq_reach")
    edges = core_index.meet(
        queries, partial(_find_spanning_edges, sq_radius=sq_radius), "a long, b long"
    )
    return connected_components(
        compact_snapshot(distinct_pairs(edges.union(shortcuts.df), "a", "b"))
    )


def _join_cell_representatives(
    cell_pairs: DataFrame, representatives: Snapshot
) -> DataFrame:
    home_cols = (
        col(name).alias(f"home_{name}") for name in ("vec", "node", "is_whole")
    )
    home_representatives = representatives.select(col("cell").alias("home"), *home_cols)
    return lookup_join(
        lookup_join(cell_pairs, home_representatives, ["home"]),
        representatives,
        ["cell"],
    )


def _find_spanning_edges(points: Block, sites: Block, sq_radius: float) -> tuple:
    """Return a spanning forest of the nodes linked in this cell, with at most one edge per node."""
    nodes = np.append(points.field("node"), sites.field("node"))
    nodes, labels = np.unique(nodes, return_inverse=True)
    point_labels, site_labels = np.split(labels, [len(points)])
    roots = nodes[
        merge_linked_components(
            points.coords,
            point_labels,
            BoundingBox.around(sites.coords),
            site_labels,
            sq_radius,
        )
    ]
    return roots[roots != nodes], nodes[roots != nodes]


def _relabel_by_component(df: DataFrame, components: Snapshot) -> DataFrame:
    """Replace each ``node`` with the minimum node id in its connected component."""
    joined = lookup_join(df, components, ["node"], "left")
    return joined.withColumn("node", coalesce("component", "node")).drop("component")
