"""Exact BM25 ranking of documents for text queries, using integer arithmetic.

A document is a sparse vector of weighted terms, and its score for a query is an inner product. The
index is partitioned by document into *segments* of a few megabytes of text, so no term or source
can overload a task. Queries are processed in blocks. For each block, a segment is loaded into a
ball tree over only that block's terms, which gives much tighter bounds than a tree over all terms.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    inline,
    ln,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import StructType

from farflung.arguments import require_positive
from farflung.functions.ids import hash_bucket_of
from farflung.llm.arrays import (
    counts_to_offsets,
    single_row_batch,
    split_text_batches,
    ragged_indices,
)
from farflung.llm.ball_tree import BallTree, TopKResults, SparseVectors
from farflung.llm.frames import (
    WIDE_PARQUET_OPTIONS,
    scratch_table,
    stage_to_parquet,
    sanitize_text,
    select_doc_texts,
)
from farflung.llm.phrases import terms_expr, encode_terms
from farflung.plans.checkpoints import (
    Snapshot,
    compact_snapshot,
    short_lived_checkpoints,
)
from farflung.plans.joins import fan_out, lookup_join
from farflung.plans.ordering import first_rows

_INDEX_SCHEMA = (
    "doc_ids array<long>, lengths array<long>, "
    "terms array<string>, n_docs array<int>, doc_nos array<int>, counts array<int>"
)
_SEGMENT_BYTES = 4 << 20
_BLOCK_TERMS = 1 << 14
# A task starts flushing top-k results once it has buffered this many across all queries.
_HELD_RESULTS = 1 << 20
# Number of salted groups in which per-task top-k results are merged before the final merge.
_N_SALTS = 64


@dataclass(frozen=True)
class Bm25:
    """BM25 term weighting parameters.

    Attributes:
        k1_tenths: term frequency saturation (k1), in tenths. Higher values saturate more slowly.
        b_percent: strength of document length normalization (b), from 0 to 100.
    """

    k1_tenths: int = 12
    b_percent: int = 75

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError("need k1_tenths >= 0 and 0 <= b_percent <= 100")

    def damping(self, lengths: np.ndarray, n_docs: int, total_terms: int) -> np.ndarray:
        """Return ``k1 * (1 - b + b * length / avg_length)`` for each length, in thousandths."""
        # The product can exceed 64 bits.
        relative_lengths = (
            lengths.astype(object) * (self.b_percent * n_docs) // total_terms
        )
        return self.k1_tenths * (
            100 - self.b_percent + relative_lengths.astype(np.int64)
        )


def build_index(docs: DataFrame, segment_bytes: int = _SEGMENT_BYTES) -> DataFrame:
    """Build and persist a reusable term frequency index, with one row per segment.

    A row holds its documents' ``doc_ids`` and ``lengths``. Each of its ``terms`` occurs in
    ``n_docs`` of those documents, whose ``doc_nos`` and ``counts`` are concatenated in term order.

    Segments hold no corpus-level statistics, so the union of two indexes is the index of both
    corpora, and a stored index can be updated incrementally by appending an index of new documents.
    """
    return stage_to_parquet(
        _build_segments(docs, segment_bytes), "term-counts", WIDE_PARQUET_OPTIONS
    )


def search(
    index: DataFrame, queries: DataFrame, k: int, bm25: Bm25 = Bm25()
) -> DataFrame:
    """Return the top ``k`` documents per query (``item_id, text``): ``item_id, rank, doc_id, score``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Given
    ``N`` documents with at least one term, a term with document frequency ``df`` has the IDF weight
    ``floor(1000 ln((2N + 2) / (2df + 1)))``. The score is the sum, over the query's distinct terms,
    of that weight times the saturated term frequency in millionths. ``rank`` starts at 1, and ties
    are broken by ascending id.

    Only positive scores are returned, so null or empty queries and documents produce no rows. Rows
    with the same ``item_id``, including null, are combined into one query. Duplicate documents are
    counted separately. A document with a null id counts in the statistics but is never returned.
    """
    require_positive(k=k)
    lengths = index.select(explode("lengths").alias("n"))
    n_docs, total_terms = lengths.agg(count_if(col("n") > 0), F.sum("n")).first()

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Keep top-k state across segments, so earlier scores can prune later searches.
        blocks: dict[int, _QueryBlock] = {}
        for row in (row for batch in batches for row in batch.to_struct_array()):
            if (block_id := row["block"].as_py()) not in blocks:
                if (
                    sum(block.leaders.ids.size for block in blocks.values())
                    > _HELD_RESULTS
                ):
                    yield blocks.popitem()[1].results()
                blocks[block_id] = _QueryBlock(row["queries"].values, k)
            length_norms = bm25.damping(
                row["lengths"].values.to_numpy(), n_docs, total_terms
            )
            blocks[block_id].search(row, length_norms)
        yield from (block.results() for block in blocks.values())

    schema = StructType().add("item_id", queries.schema["item_id"].dataType)
    schema = schema.add("doc_id", "long").add("score", "long")
    order = [desc("score"), "doc_id"]
    with short_lived_checkpoints(index.sparkSession):
        candidates = fan_out(
            index, _build_query_blocks(index, queries, n_docs)
        ).mapInArrow(search_partition, schema)
        salted = candidates.withColumn("lane", spark_partition_id() % _N_SALTS)
        top_k = first_rows(
            first_rows(salted, k, order, ["item_id", "lane"]), k, order, ["item_id"]
        )
        rank = (col("pos") + 1).cast("int").alias("rank")
        return stage_to_parquet(
            top_k.select("item_id", rank, "doc_id", "score"), "rankings"
        )


def rank_documents(
    docs: DataFrame, queries: DataFrame, k: int, bm25: Bm25 = Bm25()
) -> DataFrame:
    """Build a temporary index of ``docs`` and run :func:`search` against it."""
    with scratch_table(
        _build_segments(docs, _SEGMENT_BYTES), "term-counts", WIDE_PARQUET_OPTIONS
    ) as index:
        return search(index, queries, k, bm25)


def _build_segments(docs: DataFrame, segment_bytes: int) -> DataFrame:
    require_positive(segment_bytes=segment_bytes)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, segment_bytes):
            words, encoded = encode_terms(batch["text"])
            term_doc_keys = (
                encoded.indices.to_numpy().astype(np.int64) * len(batch) + words.owners
            )
            term_doc_keys, counts = np.unique(term_doc_keys, return_counts=True)
            term_ids, doc_nos = np.divmod(term_doc_keys, len(batch))
            yield single_row_batch(
                doc_ids=batch["doc_id"],
                lengths=words.counts,
                terms=encoded.dictionary.cast(pa.string()),
                n_docs=np.bincount(term_ids).astype(np.int32),
                doc_nos=doc_nos.astype(np.int32),
                counts=counts.astype(np.int32),
            )

    return select_doc_texts(docs).mapInArrow(index_partition, _INDEX_SCHEMA)


def _build_query_blocks(index: DataFrame, queries: DataFrame, n_docs: int) -> Snapshot:
    """Group queries into ``block, queries`` rows, keeping only terms with a positive IDF weight."""
    terms = queries.select(
        "item_id", explode(terms_expr(sanitize_text())).alias("term")
    ).distinct()
    terms = compact_snapshot(terms, n=count("*"))
    doc_freqs = index.select(inline(arrays_zip("terms", "n_docs"))).toDF(
        "term", "n_docs"
    )
    doc_freqs = lookup_join(
        doc_freqs,
        compact_snapshot(terms.df.select("term").distinct()),
        ["term"],
        "left_semi",
    )
    weights = doc_freqs.groupBy("term").agg(
        _idf_weight(F.sum("n_docs"), n_docs).alias("weight")
    )
    n_blocks = max(1, math.ceil(terms.metrics["n"] / _BLOCK_TERMS))
    return compact_snapshot(
        lookup_join(
            terms.df, compact_snapshot(weights.where(col("weight") > 0)), ["term"]
        )
        .groupBy("item_id")
        .agg(collect_list(struct("term", "weight")).alias("terms"))
        .groupBy(hash_bucket_of("item_id", n_blocks).alias("block"))
        .agg(collect_list(struct("item_id", "terms")).alias("queries"))
    )


def _idf_weight(doc_freq: Column, n_docs: int) -> Column:
    return floor(1000 * ln((2.0 * n_docs + 2) / (2 * doc_freq + 1)))


class _QueryBlock:
    """A block of queries and their running top-k documents over the segments a task has searched."""

    def __init__(self, queries: pa.StructArray, k: int):
        # Copy the queries so their source batch can be freed.
        self.item_ids, terms = queries.take(np.arange(len(queries))).flatten()
        self.offsets = counts_to_offsets(terms.value_lengths().to_numpy())
        term_strings, weights = terms.flatten().flatten()
        encoded = term_strings.dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.dims = encoded.indices.to_numpy()
        self.weights = np.zeros(len(self.vocabulary), np.int64)
        self.weights[self.dims] = weights.to_numpy()
        self.leaders = TopKResults(len(queries), k)

    def search(self, segment: pa.StructScalar, length_norms: np.ndarray) -> None:
        """Search one segment and update the top-k results."""
        doc_ids = segment["doc_ids"].values
        terms = segment["terms"].values
        doc_freqs, doc_nos, counts = (
            segment[name].values.to_numpy() for name in ("n_docs", "doc_nos", "counts")
        )
        dims = pc.index_in(terms, value_set=self.vocabulary).fill_null(-1).to_numpy()
        term_ids, local_indices = ragged_indices(np.where(dims >= 0, doc_freqs, 0))
        postings = counts_to_offsets(doc_freqs)[term_ids] + local_indices
        has_id = doc_ids.is_valid().to_numpy(zero_copy_only=False)[doc_nos[postings]]
        postings = postings[has_id]
        dims = dims[term_ids[has_id]]
        if not len(postings):
            return
        doc_nos = doc_nos[postings]
        counts = counts[postings].astype(np.int64)
        term_scores = self.weights[dims] * (
            10**9 * counts // (1000 * counts + length_norms[doc_nos])
        )
        is_matched = np.bincount(doc_nos, minlength=len(doc_ids)) > 0
        ids = doc_ids.filter(is_matched).to_numpy()
        rows = (is_matched.cumsum() - 1)[doc_nos]
        tree = BallTree(
            SparseVectors(ids, len(self.vocabulary), rows, dims, term_scores)
        )
        tree.search(self.offsets, self.dims, self.leaders)

    def results(self) -> pa.RecordBatch:
        """Return ``item_id, doc_id, score`` for every filled top-k slot."""
        filled_slots = np.nonzero(self.leaders.scores)
        top_k = {
            "doc_id": self.leaders.ids[filled_slots],
            "score": self.leaders.scores[filled_slots],
        }
        return pa.record_batch(
            {"item_id": self.item_ids.take(filled_slots[0]), **top_k}
        )
