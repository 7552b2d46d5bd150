"""Find the exact nearest neighbour of every point.

Duplicate vectors are each other's neighbours and are resolved by grouping. Each distinct location
searches its own cell first, then only the cells that could contain an equally close or closer point.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnan, isnotnull, struct, when

from farflung.functions.boxes import BoundingBox, find_nearest_within_radius
from farflung.functions.geometry import find_best_match
from farflung.functions.kernels import Block, SelectionKernel
from farflung.operators.assignment import assign
from farflung.operators.cells import CellIndex, distinct_locations
from farflung.plans.checkpoints import Snapshot, checkpoint
from farflung.plans.joins import lookup_join
from farflung.plans.limits import get_parallelism

# In higher dimensions the search radius crosses most splits, so spatial partitioning doesn't help.
_MAX_SPLIT_DIM = 3
# Squared distances within this factor of each other may round to the same square root.
_SAFETY_FACTOR = 1 + 1e-9


def nearest_neighbours(points: DataFrame) -> DataFrame:
    """Return each point's nearest neighbour as ``id, nearest_id, dist``.

    Ties are broken by smallest id. A point with no neighbours gets nulls.
    """
    points = points.select("id", "vec")
    locations = distinct_locations(points)
    duplicates = locations.where(col("n") > 1).select("vec", col("id").alias("first"))
    # Pair each later duplicate with the first point at its location, in both directions.
    duplicate_pairs = (
        lookup_join(points, duplicates, ["vec"])
        .where(col("id") != col("first"))
        .selectExpr("stack(2, id, first, first, id) AS (id, site_id)", "0D AS dist")
    )
    valid_match = when(isnotnull("site_id") & ~isnan("dist"), struct("dist", "site_id"))
    return (
        duplicate_pairs.unionByName(_find_nearest_candidates(locations))
        .groupBy("id")
        .agg(F.min(valid_match).alias("best"))
        .select("id", col("best.site_id").alias("nearest_id"), "best.dist")
    )


def _find_nearest_candidates(locations: Snapshot) -> DataFrame:
    """Return ``id, site_id, dist`` candidates that include each location's nearest neighbour."""
    locations = locations.select("id", "vec")
    if locations.metrics["dim"] > _MAX_SPLIT_DIM:
        repartitioned = locations.df.repartition(
            get_parallelism(locations.df.sparkSession), "id"
        )
        return assign(repartitioned, locations.df, exclude_self=True).drop("vec")

    index = CellIndex.build(locations)
    kernel = SelectionKernel(
        _find_nearest_within_cell, adding="site_id long, dist double, sq_reach double"
    )
    in_cell_matches = checkpoint(kernel.rows(index.blocks, ["cell"]))
    probes = index.visits(in_cell_matches.drop("site_id", "dist"))
    cross_cell_matches = index.meet(
        probes, _find_nearest_across_cells, "id long, site_id long, dist double"
    )
    return in_cell_matches.select(*cross_cell_matches.columns).union(cross_cell_matches)


def _find_nearest_within_cell(sites: Block) -> tuple:
    """Find each site's nearest neighbour in the cell. The distance is NaN if there is none.

    Searches the site's own leaf first, then every leaf within the resulting distance.
    """
    box = BoundingBox.around(sites.coords)
    dist = np.empty(len(sites))
    for leaf in box.pieces():
        dist[leaf.rows] = find_best_match(
            leaf.coords, leaf.coords, tags=(leaf.rows, leaf.rows)
        )[1]
    nearest, dist = find_nearest_within_radius(
        sites, sites, box, _squared_search_radius(dist)
    )
    return sites, sites.ids[nearest], dist, _squared_search_radius(dist)


def _find_nearest_across_cells(points: Block, sites: Block) -> tuple:
    box = BoundingBox.around(sites.coords)
    nearest, dist = find_nearest_within_radius(
        points, sites, box, points.field("sq_reach")
    )
    return points.ids, sites.ids[nearest], dist


def _squared_search_radius(dist: np.ndarray) -> np.ndarray:
    return np.where(
        np.isnan(dist), np.inf, dist * dist * _SAFETY_FACTOR + np.finfo(float).tiny
    )
