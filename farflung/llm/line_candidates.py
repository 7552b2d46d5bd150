"""Find candidate near-duplicate lines and assign buckets so that any two similar lines share one.

Each line is split into overlapping word *n-grams*. An edit changes only the n-grams that cover it,
so with all n-grams ordered by ascending frequency, two similar lines share one of their first
n-grams (prefix filtering; Xiao et al., 2008). Most lines share none of those with any other line
of similar length and are pruned. Lines whose prefix includes a common passage would create large
buckets of dissimilar lines, so they are keyed by their rarest words instead. Everything here runs
in Spark SQL.
"""

import math
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_union,
    bool_or,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from farflung.llm.frames import PLAIN_PARQUET_OPTIONS, evaluate_once, scratch_table
from farflung.plans.checkpoints import Snapshot, compact_snapshot
from farflung.plans.joins import lookup_join, union_all
from farflung.plans.limits import get_parallelism
from farflung.plans.session import settings

# An n-gram occurrence is packed into one long: the high bits of its hash, then its line's tag in
# this many low bits. Collisions only assign lines to extra buckets.
_TAG_BITS = 38
_TAG_MASK = (1 << _TAG_BITS) - 1
# A tag packs the line's log-scaled length above this many bits of its node id.
_NODE_BITS = 31
_STEPS_PER_DOUBLING = 12
# A key is also one long: the n-gram's log-scaled frequency above this many bits of a hash.
_KEY_BITS = 54
# An n-gram with at least this many occurrences is a hot key and is not used as a bucket.
_CROWD = 256
_SHARD_GRAMS = 1 << 18
_SHARDS_PER_TASK = 2
# There are as many n-grams as words, so they are shuffled in several passes.
_PASSES = 2
# A systematic sample detects n-grams frequent enough to fill a whole shard. These bypass sharding.
_SAMPLE_STRIDE = 1 << 12
# Keep tasks small enough for their arrays to fit in memory. Whole-stage codegen reads an array
# without copying it.
_GRAM_LISTING_CONF = {
    "spark.sql.files.maxPartitionBytes": 8 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 4 << 20,
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": 1 << 17,
    "spark.sql.codegen.wholeStage": True,
}


def max_edit_distance(n_words: Column, min_similarity: float) -> Column:
    """Return the maximum edit distance between similar lines, given the longer one's word count."""
    return floor(n_words * (1 - min_similarity) + 1e-9).cast("int")


def with_word_hashes(lines: DataFrame) -> DataFrame:
    """Add ``codes``, the hash of each word in ``words``, so later steps need not split it again."""
    word_hashes = transform(split("words", " "), lambda word: F.hash(word))
    return lines.withColumn("codes", evaluate_once(word_hashes))


@contextmanager
def candidate_lines(lines: DataFrame, min_similarity: float) -> Iterator[DataFrame]:
    """Yield ``node, codes, buckets, family`` for every line that could be similar to another.

    ``lines`` is a Parquet table of distinct lines with small row groups. It has a random ``node``
    id, ``n_words``, and either the single-space-separated ``words`` or their hashes in ``codes``,
    which are much cheaper to search. Similar lines always share one of their ``buckets``, and
    usually share their ``family``, the key of their most frequent n-gram.
    """
    if "codes" not in lines.columns:
        lines = with_word_hashes(lines).drop("words")
    width = next(n for n in (4, 2, 1) if n * (1 - min_similarity) <= 1)
    # A line too short to allow one edit can only match exact duplicates.
    lines = lines.where(max_edit_distance(col("n_words") + 1, min_similarity) > 0)
    gram_prefixes = _build_prefixes(lines, width, min_similarity)
    matched = lookup_join(
        lines, compact_snapshot(gram_prefixes.df.select("node")), ["node"], "left_semi"
    )
    matched = matched.join(gram_prefixes.df.hint("merge"), "node")

    with scratch_table(matched, "shortlist", PLAIN_PARQUET_OPTIONS) as candidates:
        output_cols = "node", "codes", col("keys").alias("buckets"), "family"
        if not gram_prefixes.metrics["any_crowded"]:
            yield candidates.select(*output_cols)
            return
        has_hot_key = _is_hot_key(array_max("keys"))
        with scratch_table(
            candidates.where(has_hot_key), "crowded", PLAIN_PARQUET_OPTIONS
        ) as hot_key_lines:
            word_prefixes = _build_prefixes(
                hot_key_lines, 1, min_similarity
            ).df.selectExpr("node", "keys AS by_word")
            rare_keys = F.filter("keys", lambda key: ~_is_hot_key(key))
            keys = array_union(rare_keys, coalesce("by_word", array()))
            rekeyed = hot_key_lines.join(
                word_prefixes.hint("merge"), "node", "left"
            ).withColumn("keys", keys)
            yield candidates.where(~has_hot_key).select(*output_cols).union(
                rekeyed.select(*output_cols)
            )


def _build_prefixes(lines: DataFrame, width: int, min_similarity: float) -> Snapshot:
    """Return ``node, keys, family``, where ``keys`` are the repeated n-grams in a line's prefix.

    The prefix holds the line's rarest n-grams: one more than the allowed edits can change.
    """
    spark = lines.sparkSession
    n_shards = math.ceil((lines.agg(F.sum("n_words")).first()[0] or 1) / _SHARD_GRAMS)
    n_tasks = max(get_parallelism(spark), n_shards // (_PASSES * _SHARDS_PER_TASK))
    sample_counts = (
        _extract_grams(lines, width, min_similarity, _SAMPLE_STRIDE)
        .groupBy("gram")
        .count()
    )
    n_occurrences = col("count") * _SAMPLE_STRIDE
    hot_grams = sample_counts.where(n_occurrences >= _SHARD_GRAMS)
    hot_grams = compact_snapshot(
        hot_grams.select("gram", _gram_key(n_occurrences, col("gram")).alias("key"))
    )

    grams = _extract_grams(lines, width, min_similarity)
    key_dfs = []
    if not hot_grams.is_empty:
        key_dfs.append(lookup_join(grams, hot_grams, ["gram"]).select("tag", "key"))
        grams = lookup_join(grams, hot_grams, ["gram"], "left_anti")
    n_passes = min(_PASSES, n_shards)
    grams = grams.withColumn("shard", pmod("gram", lit(n_shards)))
    with ExitStack() as stack:
        stack.enter_context(
            settings(
                spark, _GRAM_LISTING_CONF | {"spark.sql.shuffle.partitions": n_tasks}
            )
        )
        for pass_index in range(n_passes):
            repeats = _find_repeated_grams(
                grams.where(col("shard") % n_passes == pass_index), min_similarity
            )
            repeats = stack.enter_context(
                scratch_table(repeats, "repeated-grams", PLAIN_PARQUET_OPTIONS)
            )
            key_dfs.append(repeats.select(explode("tags").alias("tag"), "key"))
        # A line's repeated n-grams are spread across shards, so aggregate only after the shuffle.
        by_line = union_all(key_dfs).repartition("tag").groupBy("tag")
        line_keys = by_line.agg(collect_list("key").alias("keys"))
        min_overlap = greatest(
            _gram_count(width) - _max_missing_grams(width, min_similarity), lit(1)
        )
        tagged = lines.select(
            "node", _line_tag().alias("tag"), min_overlap.alias("n_needed")
        )
        # With the word data pruned, a single input split is too small to justify a task.
        tagged = tagged.coalesce(
            max(spark.sparkContext.defaultParallelism, n_tasks // 8)
        )
        n_keys = size("keys") - col("n_needed") + 1
        return compact_snapshot(
            line_keys.join(tagged.hint("shuffle_hash"), "tag")
            .where(n_keys > 0)
            .select(
                "node",
                array_distinct(F.slice(sort_array("keys"), 1, n_keys)).alias("keys"),
                array_max("keys").alias("family"),
            ),
            any_crowded=bool_or(_is_hot_key(array_max("keys"))),
        )


def _max_missing_grams(width: int, min_similarity: float) -> Column:
    """Return the maximum number of a line's n-grams that can be missing from a similar line.

    An edit changes ``width`` n-grams. A longer matching line allows more edits, but requires
    insertions, which each change one n-gram fewer. These effects cancel out as long as ``width``
    words allow at most one edit.
    """
    return max_edit_distance(col("n_words") * width, min_similarity)


def _gram_count(width: int) -> Column:
    return col("n_words") + (2 * min(1, width - 1) - width + 1)


def _line_tag() -> Column:
    length_bin = floor(_STEPS_PER_DOUBLING * log2("n_words"))
    length_bits = shiftleft(least(length_bin, lit(_TAG_MASK >> _NODE_BITS)), _NODE_BITS)
    return length_bits + col("node").bitwiseAND((1 << _NODE_BITS) - 1)


def _gram_key(n_occurrences: Column, hashed: Column) -> Column:
    frequency_bin = floor(4 * log2(n_occurrences))
    return shiftleft(frequency_bin, _KEY_BITS) + hashed.bitwiseAND((1 << _KEY_BITS) - 1)


def _is_hot_key(key: Column) -> Column:
    return key >= _gram_key(lit(_CROWD), lit(0))


def _extract_grams(
    lines: DataFrame, width: int, min_similarity: float, stride: int = 1
) -> DataFrame:
    """Return ``tag, gram`` for every ``stride``-th n-gram.

    Lines are padded by one word at each end, or two if edits could otherwise change every n-gram.
    """
    has_enough_grams = _gram_count(width) > _max_missing_grams(width, min_similarity)
    padding = least(when(has_enough_grams, 1).otherwise(2), lit(width - 1))
    first_start = pmod("node", lit(stride)).cast("int") - padding
    last_start = col("n_words") - width + padding
    start = explode(sequence(first_start, last_start, lit(stride))).alias("start")
    # Pad with zeros: the hash skips nulls, so it could not distinguish a line's start from its end.
    word_hashes = (
        coalesce(get("codes", col("start") + offset), lit(0)) for offset in range(width)
    )
    gram = evaluate_once(xxhash64(*word_hashes)).alias("gram")
    tagged = lines.where(first_start <= last_start).withColumn(
        "tag", evaluate_once(_line_tag())
    )
    return tagged.select("tag", "codes", start).select("tag", gram)


def _find_repeated_grams(grams: DataFrame, min_similarity: float) -> DataFrame:
    """Return ``key, tags`` for each n-gram repeated in lines close enough in length to be similar.

    N-grams that occur in the same lines share a key. Nearly all n-grams are unique, so counting
    them would shuffle one row each. Instead they are shuffled as one array per shard. Sorting the
    array places each occurrence next to those from the lines closest in length.
    """
    occurrence = col("gram").bitwiseAND(~_TAG_MASK) + col("tag")
    shards = grams.select("shard", occurrence.alias("occurrence")).groupBy("shard")
    shards = shards.agg(sort_array(collect_list("occurrence")).alias("sorted"))
    max_bin_distance = math.ceil(
        -_STEPS_PER_DOUBLING * math.log2(min_similarity) + 1e-6
    )

    def matches_neighbour(offset: int) -> Column:
        neighbour = shiftright(get("sorted", col("place") + offset), _NODE_BITS)
        return (
            F.abs(neighbour - shiftright("occurrence", _NODE_BITS)) <= max_bin_distance
        )

    gram = shiftright("occurrence", _TAG_BITS).alias("gram")
    return (
        shards.select(
            "shard", "sorted", posexplode("sorted").alias("place", "occurrence")
        )
        .where(matches_neighbour(1) | matches_neighbour(-1))
        .select("shard", gram, col("occurrence").bitwiseAND(_TAG_MASK).alias("tag"))
        .groupBy("shard", "gram")
        .agg(collect_list("tag").alias("tags"))
        .select(_gram_key(size("tags"), xxhash64("tags")).alias("key"), "tags")
    )
