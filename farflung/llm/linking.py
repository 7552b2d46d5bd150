"""Similarity clustering over candidate buckets, without generating all pairs in a bucket.

Buckets can be heavily skewed: one bucket of near duplicates may hold a third of all rows. Members
are therefore first compared with a single *pivot*, and linked nodes are merged into groups. After
that, a pair can only change the groups if one of its members is outside the bucket's largest group
(a ``stray`` in column names). Each subsequent round selects several times as many of these members
as pivots, compares them in tiles of bounded size, and merges groups again, until all have been tried.

Where links are dense, a few pivots connect a cluster before most of its pairs are compared, so the
number of links found scales with members rather than pairs. The resulting groups match those of an
all-pairs comparison within each bucket.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    isnotnull,
    least,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from farflung.functions.ids import hash_bucket_of, uniform_hash
from farflung.llm.frames import disable_two_level_agg
from farflung.plans.checkpoints import (
    Snapshot,
    compact_snapshot,
    short_lived_checkpoints,
)
from farflung.plans.components import connected_components, distinct_pairs
from farflung.plans.joins import lookup_join, salted_join
from farflung.plans.limits import Limits, get_parallelism

TILE_KEYS = ["bucket", "member_tile", "stray_tile"]


@dataclass(frozen=True)
class Similarity:
    """Criteria for linking two candidates. Both ``screen`` and ``verify`` must be symmetric.

    Attributes:
        screen: a cheap prefilter on the two sketches.
        contents: returns ``node, content`` for a table of nodes; only candidates that pass the
            prefilter are fetched.
        verify: the exact predicate on the two contents.
        tile_share: the fraction of a tile's capacity that one content value uses.
        search: finds the linked components ``a, b`` in two tiled DataFrames, which have the
            ``TILE_KEYS`` and a ``member`` or ``stray`` struct. Defaults to a join on both predicates.
        pivot_growth: the factor by which a bucket's pivot count grows each round. It can be higher
            if ``search`` returns no redundant links.
    """

    screen: Callable[[Column, Column], Column]
    contents: Callable[[Snapshot], DataFrame]
    verify: Callable[[Column, Column], Column]
    tile_share: Callable[[Column], Column]
    search: Callable[[DataFrame, DataFrame], DataFrame] | None = None
    pivot_growth: int = 16


def pivot_groups(nodes: DataFrame, buckets: Column, similarity: Similarity) -> Snapshot:
    """Run only the first round of :func:`similar_groups`. Takes linear time but may miss links."""
    with short_lived_checkpoints(nodes.sparkSession) as keep:
        links = _find_pivot_links(_join_bucket_pivots(nodes, buckets, None), similarity)
        return keep(connected_components(links))


def similar_groups(
    nodes: DataFrame,
    buckets: Column,
    similarity: Similarity,
    known: Snapshot | None = None,
) -> Snapshot:
    """Return ``node, component`` for each linked node. A component's id is its smallest node.

    ``nodes`` must have a unique ``node`` and a ``sketch``, and is read more than once. Two nodes are
    a candidate pair if their ``buckets`` arrays overlap. The ``known`` groups from an earlier search
    are extended, and members of the same group are not compared again.
    """
    with short_lived_checkpoints(nodes.sparkSession) as keep:
        members = _join_bucket_pivots(nodes, buckets, known)
        groups = _merge_components(known, _find_pivot_links(members, similarity))
        # Near duplicates share most of their buckets, so merge buckets that have the same pivot.
        members = members.select(
            col("pivot.node").alias("bucket"), "node", "sketch"
        ).distinct()
        members = compact_snapshot(members).df
        for iteration in count(1):
            unresolved = _find_unresolved_members(
                members, groups, similarity.pivot_growth**iteration
            )
            if not unresolved.is_empty:
                groups = _merge_components(
                    groups, _find_cross_group_links(unresolved.df, similarity)
                )
            if not unresolved.metrics["n_untried"]:
                return keep(groups)
            members = unresolved.df.where(~col("is_pivot"))


def _with_components(nodes: DataFrame, groups: Snapshot | None) -> DataFrame:
    if groups is None or groups.is_empty:
        return nodes.withColumn("component", col("node"))
    joined = lookup_join(nodes, groups, ["node"], "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _merge_components(groups: Snapshot | None, links: Snapshot) -> Snapshot:
    """Merge the groups whose components are connected by new links."""
    if groups is None or groups.is_empty:
        return connected_components(links)
    if links.is_empty:
        return groups
    merged = connected_components(links)
    reassigned = _with_components(groups.df.toDF("member", "node"), merged).select(
        "member", "component"
    )
    return compact_snapshot(merged.df.union(reassigned).distinct())


def _join_bucket_pivots(
    nodes: DataFrame, buckets: Column, groups: Snapshot | None
) -> DataFrame:
    """Join each member to its bucket's ``pivot``, for buckets that span multiple groups."""
    spark = nodes.sparkSession
    bucket = explode("buckets").alias("bucket")
    nodes = _with_components(
        nodes.select("node", "sketch", buckets.alias("buckets")), groups
    )
    has_multiple_groups = (
        F.count("*") > 1 if groups is None else F.min("component") != F.max("component")
    )
    # Repartition first: partitions sized for nodes would spill once the buckets are exploded.
    exploded = nodes.repartition(get_parallelism(spark), "node").select(
        "node", "component", bucket
    )
    with disable_two_level_agg(spark):
        bucket_sizes = exploded.groupBy("bucket").agg(
            when(has_multiple_groups, F.count("*")).alias("size")
        )
        bucket_sizes = compact_snapshot(bucket_sizes.where(isnotnull("size")))
    # In a near-duplicate cluster, the original has the most bucket neighbours and matches most of them.
    pivot_score = (F.sum("size") + uniform_hash("node")).alias("mates")
    candidates = lookup_join(exploded, bucket_sizes, ["bucket"]).groupBy("node")
    candidates = candidates.agg(collect_list("bucket").alias("buckets"), pivot_score)
    candidates = compact_snapshot(
        candidates.join(nodes.drop("buckets").hint("merge"), "node")
    ).df

    members = candidates.select("node", "component", "sketch", "mates", bucket)
    pivot_ids = members.groupBy("bucket").agg(max_by("node", "mates").alias("node"))
    node_structs = candidates.select(
        "node", struct("node", "component", "sketch").alias("pivot")
    )
    pivots = compact_snapshot(
        pivot_ids.join(node_structs.hint("merge"), "node").drop("node")
    )
    return lookup_join(members, pivots, ["bucket"]).where(
        col("node") != col("pivot.node")
    )


def _find_pivot_links(members: DataFrame, similarity: Similarity) -> Snapshot:
    is_cross_group = col("component") != col("pivot.component")
    candidates = members.where(
        is_cross_group & similarity.screen(col("sketch"), col("pivot.sketch"))
    )
    pairs = candidates.select("node", "pivot.node", "component", "pivot.component")
    return _verified(pairs.toDF("first", "second", "a", "b").distinct(), similarity)


def _verified(candidates: DataFrame, similarity: Similarity) -> Snapshot:
    """Return the components ``a, b`` of the node pairs ``first, second`` that pass verification."""
    pairs = compact_snapshot(candidates)
    sides = ("first", "second")
    if pairs.is_empty:
        return pairs.select("a", "b")
    endpoints = pairs.df.withColumn("node", explode(array(*sides)))
    contents = similarity.contents(
        compact_snapshot(endpoints.select("node").distinct())
    )
    x, y = (F.max(when(col("node") == col(side), col("content"))) for side in sides)
    return compact_snapshot(
        salted_join(endpoints, contents, ["node"])
        .groupBy(*pairs.df.columns)
        .agg(x.alias("x"), y.alias("y"))
        .where(similarity.verify(col("x"), col("y")))
        .select("a", "b")
    )


def _find_unresolved_members(
    members: DataFrame, groups: Snapshot, n_pivots: int
) -> Snapshot:
    """Return the members of buckets that still span multiple groups.

    In each bucket, about ``n_pivots`` members outside the largest group are sampled as pivots.
    """
    members = _with_components(members.select("bucket", "node", "sketch"), groups)
    tile_points = Limits.of(members.sparkSession).tile_points
    n_outside_largest = F.sum("count") - F.max("count")
    unresolved_buckets = compact_snapshot(
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            max_by("component", col("count") + uniform_hash("component")).alias(
                "largest"
            ),
            n_outside_largest.alias("n_strays"),
            ceil(F.sum("count") / tile_points).alias("member_tiles"),
            ceil(least(n_outside_largest, lit(n_pivots)) / tile_points).alias(
                "stray_tiles"
            ),
        )
        .where(col("n_strays") > 0)
    )
    is_outside_largest = col("component") != col("largest")
    is_pivot = is_outside_largest & (uniform_hash("node") * col("n_strays") < n_pivots)
    flagged = (
        lookup_join(members, unresolved_buckets, ["bucket"])
        .withColumn("is_pivot", is_pivot)
        .drop("n_strays")
    )
    return compact_snapshot(
        flagged, n_untried=count_if(is_outside_largest & ~col("is_pivot"))
    )


def _find_cross_group_links(members: DataFrame, similarity: Similarity) -> Snapshot:
    """Find links between pivots and members of other groups in the same bucket.

    Each content value is shuffled once per tile it is compared with, and only links produce rows.
    """
    candidates = _prefilter_members(members, similarity)
    if candidates.is_empty:
        return candidates.select(col("node").alias("a"), col("component").alias("b"))
    contents = similarity.contents(candidates.select("node"))
    with_content = compact_snapshot(
        candidates.df.join(contents.hint("merge"), "node")
    ).df
    tile_share = least(similarity.tile_share(col("content")), lit(1.0))
    tile_counts = with_content.groupBy("bucket").agg(
        ceil(F.sum(tile_share)).alias("member_tiles"),
        ceil(F.sum(when(col("is_pivot"), tile_share))).alias("stray_tiles"),
    )
    tiles = _tiles(lookup_join(with_content, compact_snapshot(tile_counts), ["bucket"]))
    links = (
        similarity.search(*tiles)
        if similarity.search
        else _joined_links(*tiles, similarity)
    )
    return compact_snapshot(distinct_pairs(links, "a", "b"))


def _prefilter_members(members: DataFrame, similarity: Similarity) -> Snapshot:
    """Return the pivots and members that are in at least one pair passing the prefilter."""
    members, pivots = _join_sides(*_tiles(members))
    join_conditions = _candidate_pair_conditions(similarity)
    matched_members = members.join(pivots, join_conditions, "left_semi").select(
        "bucket", "member.*"
    )
    matched_pivots = pivots.join(members, join_conditions, "left_semi").select(
        "bucket", "stray.*"
    )
    # A large group spans many buckets. Merge them so that its members are fetched only once.
    return compact_snapshot(
        matched_members.union(matched_pivots)
        .groupBy("largest", "node", "component", "sketch")
        .agg(
            F.max("is_pivot").alias("is_pivot"), collect_set("bucket").alias("buckets")
        )
        .withColumnRenamed("largest", "bucket")
    )


def _tiles(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Hash each bucket's members and pivots into tiles, replicated to cover every tile pair."""
    fields = members.drop("bucket", "member_tiles", "stray_tiles").columns

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        own_tile = hash_bucket_of("node", col(f"{side}_tiles"))
        other_tiles = explode(sequence(lit(0), col(f"{other_side}_tiles") - 1))
        return df.select(
            "bucket",
            own_tile.alias(f"{side}_tile"),
            other_tiles.alias(f"{other_side}_tile"),
            struct(*fields).alias(side),
        ).repartition(get_parallelism(members.sparkSession), *TILE_KEYS)

    return assign_tiles(members, "member", "stray"), assign_tiles(
        members.where("is_pivot"), "stray", "member"
    )


def _joined_links(
    members: DataFrame, pivots: DataFrame, similarity: Similarity
) -> DataFrame:
    members, pivots = _join_sides(members, pivots)
    shares_bucket = arrays_overlap("member.buckets", "stray.buckets")
    is_linked = similarity.verify(col("member.content"), col("stray.content"))
    links = members.join(
        pivots, [*_candidate_pair_conditions(similarity), shares_bucket, is_linked]
    )
    return links.select(
        col("member.component").alias("a"), col("stray.component").alias("b")
    )


def _join_sides(members: DataFrame, pivots: DataFrame) -> tuple[DataFrame, DataFrame]:
    return members.hint("merge").alias("members"), pivots.hint("merge").alias("strays")


def _candidate_pair_conditions(similarity: Similarity) -> list[Column]:
    """Build the member-pivot join conditions: same tile, different groups, and prefilter match."""
    member, pivot = col("member"), col("stray")
    return [
        *(col(f"members.{key}") == col(f"strays.{key}") for key in TILE_KEYS),
        member["component"] != pivot["component"],
        ~member["is_pivot"] | (member["node"] < pivot["node"]),
        similarity.screen(member["sketch"], pivot["sketch"]),
    ]
