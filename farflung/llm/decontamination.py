"""Detect benchmark items in a training corpus using a persisted positional inverted index.

The index is partitioned by document into *segments* of a few megabytes of text. This bounds the
posting list of even the most frequent word, and co-locates all the lists a phrase needs in one
small group. Build the index once and reuse it for each new benchmark.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_sort,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    greatest,
    inline,
    lit,
    struct,
    transform,
)

from farflung.arguments import require_positive
from farflung.functions.ids import hash_bucket_of
from farflung.llm.arrays import (
    list_array,
    counts_to_offsets,
    single_row_batch,
    split_text_batches,
)
from farflung.llm.frames import (
    scratch_table,
    stage_to_parquet,
    sanitize_text,
    select_doc_texts,
    exclude_docs,
)
from farflung.llm.phrases import PHRASES_SCHEMA, Phrases, Postings, encode_terms
from farflung.plans.checkpoints import (
    Snapshot,
    checkpoint,
    short_lived_checkpoints,
    snapshot,
)
from farflung.plans.joins import fan_out, lookup_join
from farflung.plans.limits import Limits

_INDEX_SCHEMA = "segment long, term string, positions array<int>, doc_ids array<long>"
_POSTING_COLUMNS = ("term", "positions", "doc_ids")
_POSTING_LISTS_SCHEMA = "listed array<string>, positions array<array<int>>, doc_ids array<long>, segment long"
_MATCHES_SCHEMA = (
    "segment long, doc_no long, doc_id long, item_id string, start long, end long"
)
# Words are never empty, so the empty term can mark the row holding a segment's document offsets.
_DOCUMENTS_SENTINEL = ""
_SEGMENT_BYTES = 4 << 20
# Approximate memory needed to search for an item, as a multiple of its text size.
_SEARCH_BYTES_PER_BYTE = 4


def build_index(docs: DataFrame, segment_bytes: int = _SEGMENT_BYTES) -> DataFrame:
    """Build and persist the inverted index of ``docs``: ``segment, term, positions, doc_ids``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    Positions are word offsets within a segment. Each segment has a sentinel row with an empty term
    that lists its documents, their start offsets and the end offset of the last one. Every row of
    ``docs`` is indexed as a separate document, even if its id is null or duplicated.
    """
    return stage_to_parquet(_build_postings(docs, segment_bytes), "postings")


def find_matches(
    index: DataFrame, items: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Find where ``window`` consecutive words of an item (``item_id, text``) occur in a document.

    A shorter item is a single window, and an item with no words matches nothing. With ``slop`` 0,
    only exact phrases match; otherwise a window may contain up to ``slop`` extra words.

    Returns ``doc_id``, ``item_id`` as a string (empty for null), and the match's ``start`` and
    exclusive ``end`` as word offsets in the document. Overlapping matches of an item are merged.
    ``segment`` and ``doc_no`` locate the document in the index. Items are deduplicated.

    Items are split by size into blocks that each fit in a task, and each block's windows are built
    once. The postings of the items' words are shuffled once, by segment, and the blocks are
    broadcast. If the blocks exceed the broadcast limit, they are joined in shards of that size.
    """
    require_positive(window=window)
    if slop < 0:
        raise ValueError(f"slop must be at least 0, got {slop}")
    with short_lived_checkpoints(index.sparkSession):
        blocks = _build_phrase_blocks(items, window)
        segment_block_pairs = fan_out(
            checkpoint(_group_postings_by_segment(index, blocks)), blocks
        )
        return stage_to_parquet(_search(segment_block_pairs, window, slop), "matches")


def contamination(index: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``doc_id, n_words, n_hit`` and the sorted matching ``item_ids`` per indexed document.

    ``n_hit`` is the number of words covered by at least one match.
    """
    doc_keys = ["segment", "doc_no"]
    preceding_rows = (
        Window.partitionBy(*doc_keys)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_newly_covered = col("end") - greatest("start", F.max("end").over(preceding_rows))
    hits = (
        matches.withColumn("n_hit", greatest(n_newly_covered, lit(0)))
        .groupBy(*doc_keys)
        .agg(F.sum("n_hit").alias("n_hit"), collect_set("item_id").alias("item_ids"))
    )
    doc_structs = transform(
        "doc_ids",
        lambda doc_id, doc_no: struct(
            doc_id.alias("doc_id"),
            doc_no.cast("long").alias("doc_no"),
            (get("positions", doc_no + 1) - get("positions", doc_no)).alias("n_words"),
        ),
    )
    documents = index.where(col("term") == _DOCUMENTS_SENTINEL).select(
        "segment", inline(doc_structs)
    )
    return documents.join(hits, doc_keys, "left").select(
        "doc_id",
        col("n_words").cast("long").alias("n_words"),
        coalesce("n_hit", lit(0)).alias("n_hit"),
        array_sort(coalesce("item_ids", array())).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop rows of ``docs`` whose id has a match, keeping all columns; see :func:`find_matches`."""
    with scratch_table(_build_postings(docs, _SEGMENT_BYTES), "postings") as index:
        return exclude_docs(
            docs, find_matches(index, items, window, slop).select("doc_id").distinct()
        )


def _build_postings(docs: DataFrame, segment_bytes: int) -> DataFrame:
    require_positive(segment_bytes=segment_bytes)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_segment = TaskContext.get().partitionId() << 32
        for segment, batch in enumerate(
            split_text_batches(batches, segment_bytes), first_segment
        ):
            words, encoded = encode_terms(batch["text"])
            term_ids = encoded.indices.to_numpy().astype(np.int64)
            n_terms = len(encoded.dictionary)
            counts = np.append(
                np.bincount(term_ids, minlength=n_terms), len(words.offsets)
            )
            # Pack (term id, position) into one integer to sort, then keep the low 32 position bits.
            positions = np.sort(term_ids << 32 | np.arange(len(term_ids))).astype(
                np.int32
            )
            positions = np.append(positions, words.offsets.astype(np.int32))
            terms = pa.concat_arrays(
                [encoded.dictionary.cast(pa.string()), pa.array([_DOCUMENTS_SENTINEL])]
            )
            doc_id_offsets = np.append(np.zeros(n_terms + 1, np.int32), len(batch))
            yield pa.record_batch(
                {
                    "segment": np.full(n_terms + 1, segment),
                    "term": terms,
                    "positions": list_array(counts_to_offsets(counts), positions),
                    "doc_ids": list_array(doc_id_offsets, batch["doc_id"]),
                }
            )

    return select_doc_texts(docs).mapInArrow(index_partition, _INDEX_SCHEMA)


def _build_phrase_blocks(items: DataFrame, window: int) -> Snapshot:
    def build_block(table: pa.Table) -> pa.Table:
        item_ids, texts = (table[name].combine_chunks() for name in ("item_id", "text"))
        return pa.table(Phrases.of(item_ids, texts, window).as_row())

    distinct_items = snapshot(
        items.select(sanitize_text("item_id"), sanitize_text()).distinct()
    )
    block_bytes = Limits.of(items.sparkSession).block_bytes
    n_blocks = max(
        1, math.ceil(distinct_items.n_bytes * _SEARCH_BYTES_PER_BYTE / block_bytes)
    )
    by_block = distinct_items.df.withColumn(
        "block", hash_bucket_of("item_id", n_blocks)
    ).groupBy("block")
    return snapshot(by_block.applyInArrow(build_block, PHRASES_SCHEMA))


def _group_postings_by_segment(index: DataFrame, blocks: Snapshot) -> DataFrame:
    """Return one row per segment with the postings of the terms that appear in any block."""

    def collect_postings(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        terms, positions, doc_ids = (
            table[name].combine_chunks() for name in _POSTING_COLUMNS
        )
        posting_lists = single_row_batch(
            listed=terms, positions=positions, doc_ids=doc_ids.flatten()
        )
        return pa.table(posting_lists.append_column("segment", pa.array(key)))

    query_terms = blocks.df.select(
        explode(array_append("vocabulary", _DOCUMENTS_SENTINEL)).alias("term")
    )
    matching_postings = lookup_join(
        index, snapshot(query_terms.distinct()), ["term"], "left_semi"
    )
    return matching_postings.groupBy("segment").applyInArrow(
        collect_postings, _POSTING_LISTS_SCHEMA
    )


def _search(segment_block_pairs: DataFrame, window: int, slop: int) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            phrases = Phrases.from_row(row, window)
            terms = row["listed"].values
            positions = row["positions"].values
            doc_offsets = positions[
                terms.index(_DOCUMENTS_SENTINEL).as_py()
            ].values.to_numpy()
            postings = Postings.of(phrases.vocabulary, terms, positions)
            item_indices, starts, ends = phrases.find(postings, doc_offsets, slop)
            doc_nos = doc_offsets.searchsorted(starts, "right") - 1
            yield pa.record_batch(
                {
                    "segment": np.full(len(item_indices), row["segment"].as_py()),
                    "doc_no": doc_nos,
                    "doc_id": row["doc_ids"].values.take(doc_nos),
                    "item_id": phrases.item_ids.take(item_indices),
                    "start": starts - doc_offsets[doc_nos],
                    "end": ends - doc_offsets[doc_nos],
                }
            )

    return segment_block_pairs.mapInArrow(search_partition, _MATCHES_SCHEMA)
