"""Near-duplicate document clustering using ProbMinHash signatures, LSH banding and exact verification."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    bool_or,
    coalesce,
    col,
    count,
    first,
    greatest,
    lit,
    min_by,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
)

from farflung.arguments import require_positive
from farflung.llm.arrays import (
    matrix_to_list_array,
    mix64,
    slice_by_budget,
    split_text_batches,
)
from farflung.llm.frames import (
    scratch_table,
    stage_to_parquet,
    select_doc_texts,
    with_row_struct,
)
from farflung.llm.linking import TILE_KEYS, Similarity, similar_groups
from farflung.llm.probminhash import (
    SimilarityBounds,
    Shingles,
    probability_jaccard,
    compute_signatures,
)
from farflung.plans.checkpoints import Snapshot, snapshot
from farflung.plans.joins import lookup_join

_SIGNATURES_SCHEMA = "doc_id long, digest binary, has_words boolean, buckets array<long>, sketch array<long>"
_SLICE_BYTES = 1 << 18
# Keeps the sketch prefilter's false negative rate below one in a million for a pair at the threshold.
_SCREEN_DEVIATIONS = 5.5
_ROUNDING_TOLERANCE = 1e-9
# Tile size limits: this many bytes of text, and at most 1,000 texts.
_TILE_BYTES = 2 << 20
_MIN_TILE_FRACTION = 0.001


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity and LSH settings for near-duplicate detection.

    Attributes:
        threshold: Minimum probability Jaccard similarity of two texts' count-weighted shingles.
        shingle_words: Number of words per shingle.
        bands: Number of LSH bands. Texts that match on an entire band become candidates. With the
            defaults, the false negative rate is 1 in 350,000 for a pair exactly at the threshold
            and 1 in 400 million at a similarity of 0.85.
        band_registers: Number of signature registers per band.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 42
    band_registers: int = 6

    def __post_init__(self):
        require_positive(
            shingle_words=self.shingle_words,
            bands=self.bands,
            band_registers=self.band_registers,
        )
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"threshold must be above 0 and at most 1, got {self.threshold}"
            )

    @property
    def registers(self) -> int:
        """Number of registers in a signature."""
        return self.bands * self.band_registers

    @property
    def max_differing_bits(self) -> int:
        """Maximum Hamming distance allowed between the sketches of a pair at the threshold."""
        mismatch_prob = (1 - self.threshold) / 2
        mean = self.registers * mismatch_prob
        return math.ceil(
            mean + _SCREEN_DEVIATIONS * math.sqrt(mean * (1 - mismatch_prob))
        )


def find_duplicate_classes(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return ``doc_id, class_id`` for each row.

    A class is a connected component of near duplicates, identified by its minimum ``doc_id``.
    Identical texts always share a class and are deduplicated before comparison. A text with no
    words, such as an empty string, matches only its exact copies. Duplicate input rows each
    produce an output row, and a null ``doc_id`` gets a null ``class_id``.
    """
    texts = select_doc_texts(docs)
    signatures = stage_to_parquet(_compute_sketches(texts, config), "signatures")
    deduplicated = (
        signatures.where(col("doc_id").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("node"),
            count("*").alias("n_copies"),
            *(first(name).alias(name) for name in ("has_words", "buckets", "sketch")),
        )
    )
    similarity = Similarity(
        lambda a, b: _sketches_agree(a, b, config),
        lambda nodes: _lookup_texts(texts, nodes),
        lambda a, b: _exact_similarity(a, b, config.shingle_words)
        >= config.threshold - _ROUNDING_TOLERANCE,
        lambda text: greatest(
            octet_length(text) / _TILE_BYTES, lit(_MIN_TILE_FRACTION)
        ),
        lambda members, unmatched: _links_by_tiles(members, unmatched, config),
        pivot_growth=round(1 / _MIN_TILE_FRACTION),
    )
    with scratch_table(deduplicated, "distinct-texts") as distinct_texts:
        components = similar_groups(
            distinct_texts.where("has_words"), col("buckets"), similarity
        )
        classes = snapshot(
            lookup_join(
                distinct_texts.select("digest", "node", "n_copies"),
                components,
                ["node"],
                "left",
            )
            .where((col("n_copies") > 1) | col("component").isNotNull())
            .select("digest", coalesce("component", "node").alias("class_id"))
        )
    class_id = when(col("doc_id").isNotNull(), coalesce("class_id", "doc_id"))
    joined = lookup_join(
        signatures.select("doc_id", "digest"), classes, ["digest"], "left"
    )
    return joined.select("doc_id", class_id.alias("class_id"))


def drop_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each duplicate class, preserving all columns.

    Ties on ``doc_id`` go to the text that sorts first. All rows with a null ``doc_id`` are kept.
    """
    is_first = bool_or(col("doc_id") == col("class_id")).alias("is_first")
    by_id = find_duplicate_classes(docs, config).dropna().groupBy("doc_id")
    duplicates = snapshot(
        by_id.agg(is_first, count("*").alias("n_rows")).where(
            "NOT is_first OR n_rows > 1"
        ),
        any_repeated=bool_or("is_first"),
    )
    flagged = lookup_join(
        with_row_struct(docs, "doc_id"), duplicates, ["doc_id"], "left"
    )
    result = flagged.where(col("is_first").isNull()).select("row")
    if duplicates.metrics["any_repeated"]:
        min_text_row = min_by("row", struct("row.text")).alias("row")
        result = result.union(
            flagged.where("is_first").groupBy("doc_id").agg(min_text_row).select("row")
        )
    return result.select("row.*")


def _compute_sketches(texts: DataFrame, config: NearDedupConfig) -> DataFrame:
    """Compute each text's LSH bucket per band and a sketch with one bit per register."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salts = mix64(np.arange(1, config.registers + 1, dtype=np.uint64))
        for batch in split_text_batches(batches, _SLICE_BYTES):
            shingles = Shingles.of(batch["text"], config.shingle_words)
            registers = mix64(compute_signatures(shingles, config.registers) ^ salts)
            buckets = registers.reshape(len(batch), config.bands, -1).sum(axis=2)
            bits = np.pad(
                (registers & 1).astype(bool), ((0, 0), (0, -config.registers % 64))
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "digest": batch["digest"],
                    "has_words": np.diff(shingles.offsets) > 0,
                    "buckets": matrix_to_list_array(buckets.view(np.int64)),
                    "sketch": matrix_to_list_array(
                        np.packbits(bits, axis=1).view(np.int64)
                    ),
                }
            )

    return texts.withColumn("digest", unhex(sha2("text", 256))).mapInArrow(
        sketch_batches, _SIGNATURES_SCHEMA
    )


def _lookup_texts(texts: DataFrame, nodes: Snapshot) -> DataFrame:
    return lookup_join(
        texts.toDF("node", "content"), nodes.select("node"), ["node"], "left_semi"
    )


def _sketches_agree(a: Column, b: Column, config: NearDedupConfig) -> Column:
    word_indices = range(math.ceil(config.registers / 64))
    hamming_distance = sum(bit_count(a[i].bitwiseXOR(b[i])) for i in word_indices)
    return hamming_distance <= config.max_differing_bits


def _exact_similarity(a: Column, b: Column, shingle_words: int) -> Column:
    def compute_similarity(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        scores = []
        pair_bytes = pc.add(
            pc.binary_length(left_texts), pc.binary_length(right_texts)
        ).to_numpy()
        for rows in slice_by_budget(pair_bytes, _SLICE_BYTES):
            left, right = (
                Shingles.of(texts[rows], shingle_words)
                for texts in (left_texts, right_texts)
            )
            scores += (probability_jaccard(left[i], right[i]) for i in range(len(left)))
        return pa.array(scores, pa.float64())

    return arrow_udf(compute_similarity, "double")(a, b)


def _links_by_tiles(
    members: DataFrame, unmatched: DataFrame, config: NearDedupConfig
) -> DataFrame:
    """Find edges between components, shingling each text once per tile rather than once per pair."""

    def find_edges(members: pa.Table, unmatched: pa.Table) -> pa.Table:
        edges = []
        if len(members) and len(unmatched):
            tiles = (
                members["member"].combine_chunks(),
                unmatched["stray"].combine_chunks(),
            )
            edges += _spanning_links(*tiles, config)
        return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])

    # Both sides derive from the same table, so re-alias the columns to avoid ambiguous grouping keys.
    sides = (side.toDF(*side.columns) for side in (members, unmatched))
    members, unmatched = (side.groupBy(*TILE_KEYS) for side in sides)
    return members.cogroup(unmatched).applyInArrow(find_edges, "a long, b long")


def _spanning_links(
    members: pa.StructArray, unmatched: pa.StructArray, config: NearDedupConfig
) -> Iterator[tuple[int, int]]:
    """Yield component pairs that form a spanning forest of the near-duplicate matches between two tiles."""
    nodes = pa.concat_arrays([members, unmatched])
    shingles = Shingles.of(nodes.field("content"), config.shingle_words)
    bounds = SimilarityBounds(shingles)
    threshold = config.threshold - _ROUNDING_TOLERANCE
    sketches = (
        nodes.field("sketch")
        .flatten()
        .to_numpy()
        .view(np.uint64)
        .reshape(len(nodes), -1)
    )
    components = nodes.field("component").to_numpy().copy()
    n_members = len(members)
    for node_idx in range(n_members, len(nodes)):
        hamming_distances = np.bitwise_count(
            sketches[:n_members] ^ sketches[node_idx]
        ).sum(axis=1)
        in_other_component = components[:n_members] != components[node_idx]
        candidates = np.flatnonzero(
            in_other_component & (hamming_distances <= config.max_differing_bits)
        )
        for member_idx in candidates[
            bounds.ceilings(node_idx, candidates) >= threshold
        ]:
            src = components[node_idx]
            dst = components[member_idx]
            if (
                src != dst
                and probability_jaccard(shingles[node_idx], shingles[member_idx])
                >= threshold
            ):
                components[components == src] = dst
                yield src, dst
