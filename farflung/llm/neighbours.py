"""Approximate nearest neighbour search by inner product, using an inverted multi-index.

Input vectors are ``id, vec`` rows. Null vectors, zero vectors, vectors with a null or non-finite
component, and rows with a null id are ignored. Shorter vectors are zero-padded. Duplicate ids are
resolved by keeping the lexicographically smallest vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    floor,
    forall,
    lit,
    sequence,
    size,
)
from pyspark.sql.types import StructType

from farflung.arguments import require_positive
from farflung.functions.ids import hash_bucket_of
from farflung.functions.kernels import group_indices_by_value
from farflung.llm.arrays import list_array, counts_to_offsets, ragged_indices
from farflung.llm.frames import bounded_sample, scratch_table, stage_to_parquet
from farflung.llm.quantizer import Quantizer
from farflung.plans.checkpoints import checkpoint, snapshot
from farflung.plans.joins import lookup_join
from farflung.plans.limits import Limits, get_parallelism
from farflung.plans.literals import empty_frame
from farflung.plans.ordering import first_rows

_RANKED_SCHEMA = "query_id long, rank int, id long, score double"
_SCORED_SCHEMA = "query_id long, id long, cell long, score double"
_ENTRIES_PER_CELL = 16
_ROWS_PER_BATCH = 128
_PAIRS_PER_BATCH = 4096
_STRIP_ENTRIES = 128
_TRIALS_PER_TASK = 100
_GROUPS_PER_RESULT = 8


@dataclass(frozen=True)
class Calibration:
    """The number of candidates to rerank per query, and the recall measured on trial queries."""

    n_candidates: int
    recall: float


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index: the indexed ``entries`` (``id, vec, cell``) and their count per cell.

    At search time, cells are concatenated and partitioned into *pages* sized for one task. Small
    cells share a page, while a large cell is hash-distributed across several.
    """

    quantizer: Quantizer
    entries: DataFrame
    counts: np.ndarray
    dim: int

    @classmethod
    def build(
        cls, vectors: DataFrame, sample_size: int = 20_000, max_centroids: int = 512
    ) -> MultiIndex | None:
        """Index all valid vectors, training the codebooks on up to ``sample_size`` of them.

        Returns None if there are no valid vectors.
        """
        with scratch_table(prepare_vectors(vectors), "vectors") as valid_vectors:
            n_rows, dim = valid_vectors.agg(count("*"), F.max(size("vec"))).first()
            if not n_rows:
                return None
            sample = bounded_sample(valid_vectors, sample_size, "id").toArrow()["vec"]
            n_centroids = min(
                max_centroids, math.ceil(math.sqrt(n_rows / _ENTRIES_PER_CELL))
            )
            quantizer = Quantizer.fit(_to_matrix(sample, dim), n_centroids)

            def assign_cells(vecs: pa.Array) -> pa.Array:
                return pa.array(quantizer.cells_of(_to_matrix(vecs, dim)))

            cell = arrow_udf(assign_cells, "long")("vec")
            entries = stage_to_parquet(
                valid_vectors.withColumn("cell", cell), "multi-index"
            )
        cell_counts = entries.groupBy("cell").count().toArrow()
        counts = np.zeros(quantizer.n_cells, np.int64)
        counts[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        return cls(quantizer, entries, counts, dim)

    def calibrate(
        self, queries: DataFrame, k: int, recall: float, n_trials: int
    ) -> Calibration:
        """Find the minimum candidate count that reaches ``recall`` against brute force on sampled queries."""
        trials = bounded_sample(queries, n_trials, "id").toArrow()
        query_ids = trials["id"].to_numpy()
        query_matrix = _to_matrix(trials["vec"], self.dim)
        dim = self.dim
        quantizer, counts = self.quantizer, self.counts

        def brute_force_search(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                yield from _Page.of(pa.table(batch), dim).best(
                    query_ids, query_matrix, k
                )

        def compute_depths(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            queries_by_id = dict(zip(query_ids.tolist(), query_matrix))
            for trial in (trial for batch in batches for trial in batch.to_pylist()):
                traversal = quantizer.traverse(queries_by_id[trial["query_id"]])
                yield pa.record_batch(
                    {"depth": _count_entries_before(traversal, counts, trial["cells"])}
                )

        ground_truth = _top_k_per_query(
            self.entries.mapInArrow(brute_force_search, _SCORED_SCHEMA), k
        )
        repartitioned = ground_truth.repartition(
            1 + len(query_ids) // _TRIALS_PER_TASK, "query_id"
        )
        target_cells = repartitioned.groupBy("query_id").agg(
            collect_list("cell").alias("cells")
        )
        depths = (
            target_cells.mapInArrow(compute_depths, "depth long")
            .toArrow()["depth"]
            .to_numpy()
        )
        if not len(depths):
            return Calibration(k + 1, 1.0)
        n_candidates = max(k + 1, int(np.quantile(depths, recall, method="higher")) + 1)
        return Calibration(n_candidates, float(np.mean(depths < n_candidates)))

    def search(self, queries: DataFrame, k: int, n_candidates: int) -> DataFrame:
        """Probe each query's nearest cells until they cover ``n_candidates`` entries, then rerank."""
        spark, dim = queries.sparkSession, self.dim
        page_rows = Limits.of(spark).block_points(dim)
        probes = checkpoint(self._probes(queries, n_candidates, page_rows))
        # Salt hot pages to limit skew: replicate the page and route each query to one replica.
        n_replicas = ceil(count("*") / Limits.of(spark).tile_points).alias("lanes")
        replica_counts = snapshot(probes.groupBy("page").agg(n_replicas))
        query_salt = hash_bucket_of("id", col("lanes"))
        all_salts = explode(sequence(lit(0), col("lanes") - 1))
        salted_probes = lookup_join(probes, replica_counts, ["page"]).withColumn(
            "lane", query_salt
        )
        pages = lookup_join(
            self._pages(page_rows), replica_counts, ["page"]
        ).withColumn("lane", all_salts)

        def rerank(tile_probes: pa.Table, entries: pa.Table) -> pa.Table:
            query_ids = tile_probes["id"].to_numpy()
            query_matrix = _to_matrix(tile_probes["vec"], dim)
            top_k = _Page.of(entries, dim).best(
                query_ids, query_matrix, k, tile_probes["cells"].combine_chunks()
            )
            return pa.Table.from_batches(top_k)

        tiles = salted_probes.groupBy("page", "lane").cogroup(
            pages.groupBy("page", "lane")
        )
        rank = (col("pos") + 1).cast("int").alias("rank")
        return _top_k_per_query(tiles.applyInArrow(rerank, _SCORED_SCHEMA), k).select(
            "query_id", rank, "id", "score"
        )

    def _pages(self, page_rows: int) -> DataFrame:
        nonempty_cells = np.flatnonzero(self.counts)
        starts = counts_to_offsets(self.counts)
        layout = {
            "cell": nonempty_cells,
            "start": starts[nonempty_cells],
            "n": self.counts[nonempty_cells],
        }
        layout = snapshot(self.entries.sparkSession.createDataFrame(pa.table(layout)))
        page = floor((col("start") + hash_bucket_of("id", col("n"))) / page_rows)
        return (
            lookup_join(self.entries, layout, ["cell"])
            .withColumn("page", page)
            .drop("start", "n")
        )

    def _probes(
        self, queries: DataFrame, n_candidates: int, page_rows: int
    ) -> DataFrame:
        """Return one row per query and probed page, with the cells to rerank on that page."""
        quantizer = self.quantizer
        counts = self.counts
        dim = self.dim

        def generate_probes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            offsets = counts_to_offsets(counts)
            first_page = offsets[:-1] // page_rows
            last_page = (offsets[1:] - 1) // page_rows
            for batch in batches:
                for start in range(0, len(batch), _ROWS_PER_BATCH):
                    chunk = batch.slice(start, _ROWS_PER_BATCH)
                    probes = []
                    for row, query in enumerate(_to_matrix(chunk["vec"], dim)):
                        cells = _nearest_cells(
                            quantizer.traverse(query), counts, n_candidates
                        )
                        cell_idx, page_offsets = ragged_indices(
                            last_page[cells] - first_page[cells] + 1
                        )
                        for page, indices in group_indices_by_value(
                            first_page[cells[cell_idx]] + page_offsets
                        ):
                            probes.append((row, page, cells[cell_idx[indices]]))
                    rows, pages, cells = zip(*probes)
                    cell_lists = list_array(
                        counts_to_offsets(list(map(len, cells))), np.concatenate(cells)
                    )
                    probe_batch = chunk.take(list(rows)).append_column(
                        "page", pa.array(pages, pa.int64())
                    )
                    yield probe_batch.append_column("cells", cell_lists)

        repartitioned = queries.select("id", "vec").repartition(
            get_parallelism(queries.sparkSession), "id"
        )
        return repartitioned.mapInArrow(
            generate_probes, "id long, vec array<double>, page long, cells array<int>"
        )


def prepare_vectors(vectors: DataFrame) -> DataFrame:
    """Cast vectors to double precision, drop invalid rows and deduplicate by id."""
    rows = vectors.selectExpr(
        "CAST(id AS long) AS id", "CAST(vec AS array<double>) AS vec"
    )
    is_finite = forall("vec", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = col("id").isNotNull() & is_finite & exists("vec", lambda x: x != 0)
    return rows.where(is_valid).groupBy("id").agg(F.min("vec").alias("vec"))


def nearest_by_inner_product(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.97,
    n_trials: int = 256,
    **index_options: int,
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours per query as ``query_id, rank, id, score``.

    A query's own id is excluded from its results. Scores are exact inner products, summed from
    left to right in double precision. Ranks start at 1, and ties go to the smaller id.

    The search depth is calibrated to reach ``recall`` against brute force on ``n_trials`` sampled
    queries. This scans a small fraction of clustered data, but a large fraction of data with no
    cluster structure. ``index_options`` are passed to :meth:`MultiIndex.build`.
    """
    require_positive(k=k)
    index = MultiIndex.build(vectors, **index_options)
    if index is None:
        return empty_frame(vectors.sparkSession, StructType.fromDDL(_RANKED_SCHEMA))
    queries = stage_to_parquet(prepare_vectors(queries), "queries")
    return index.search(
        queries, k, index.calibrate(queries, k, recall, n_trials).n_candidates
    )


@dataclass(frozen=True)
class _Page:
    """An in-memory block of index entries, sorted by cell."""

    ids: np.ndarray
    cells: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, entries: pa.Table, dim: int) -> _Page:
        entries = entries.sort_by("cell")
        ids = entries["id"].to_numpy()
        cells = entries["cell"].to_numpy()
        return cls(ids, cells, _to_matrix(entries["vec"], dim))

    def best(
        self,
        ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        probed_cells: pa.ListArray | None = None,
    ) -> Iterator[pa.RecordBatch]:
        """Yield the top ``k`` entries per query, restricted to its ``probed_cells`` if given."""
        # Matrix multiplication rounding varies by position, so near ties are rescored exactly.
        tolerance = 1e-12 * np.abs(self.vectors).max(initial=0)
        buffer = np.empty((min(len(ids), _ROWS_PER_BATCH), len(self.ids)))
        for start in range(0, max(1, len(ids)), _ROWS_PER_BATCH):
            batch = slice(start, start + _ROWS_PER_BATCH)
            batch_ids = ids[batch]
            batch_queries = queries[batch]
            scores = buffer[: len(batch_queries)]
            if probed_cells is None:
                np.matmul(batch_queries, self.vectors.T, out=scores)
            else:
                self._score_cells(batch_queries, probed_cells[batch], scores)
            # Use k + 1 because the top results may include the query itself.
            cutoff = _top_n_lower_bound(scores, k + 1) - tolerance * np.abs(
                batch_queries
            ).sum(axis=1)
            candidates = np.flatnonzero(
                scores >= np.fmax(cutoff, np.finfo(float).min)[:, None]
            )
            query_idx, entry_idx = np.divmod(candidates, len(self.ids))
            is_not_self = batch_ids[query_idx] != self.ids[entry_idx]
            query_idx = query_idx[is_not_self]
            entry_idx = entry_idx[is_not_self]
            exact_scores = self._exact_scores(batch_queries, query_idx, entry_idx)
            order = np.lexsort((self.ids[entry_idx], -exact_scores, query_idx))
            order = order[
                np.arange(len(query_idx)) - query_idx.searchsorted(query_idx) < k
            ]
            query_idx = query_idx[order]
            entry_idx = entry_idx[order]
            columns = (
                batch_ids[query_idx],
                self.ids[entry_idx],
                self.cells[entry_idx],
                exact_scores[order],
            )
            yield pa.record_batch(list(columns), ["query_id", "id", "cell", "score"])

    def _score_cells(
        self, queries: np.ndarray, probed_cells: pa.ListArray, scores: np.ndarray
    ) -> None:
        """Fill ``scores`` in place with inner products for probed cells and -inf elsewhere.

        Cells are too small for a matrix multiplication each, so entries are scored in small blocks.
        """
        cells, entry_slots = np.unique(self.cells, return_inverse=True)
        query_idx, _ = ragged_indices(probed_cells.value_lengths().to_numpy())
        target_cells = probed_cells.flatten().to_numpy()
        # A cell distributed across several pages may have no entries on this page.
        cell_to_slot = np.full(
            max(cells.max(initial=0), target_cells.max(initial=0)) + 1, len(cells)
        )
        cell_to_slot[cells] = np.arange(len(cells))
        probe_mask = np.zeros((len(cells) + 1, len(queries)), bool)
        probe_mask[cell_to_slot[target_cells], query_idx] = True
        scores.fill(-np.inf)
        for start in range(0, len(self.ids), _STRIP_ENTRIES):
            block = slice(start, start + _STRIP_ENTRIES)
            is_probed = probe_mask[entry_slots[block]].T
            rows = np.flatnonzero(is_probed.any(axis=1))
            products = queries[rows] @ self.vectors[block].T
            scores[rows, block] = np.where(is_probed[rows], products, -np.inf)

    def _exact_scores(
        self, queries: np.ndarray, query_idx: np.ndarray, entry_idx: np.ndarray
    ) -> np.ndarray:
        scores = np.empty(len(query_idx))
        for start in range(0, len(query_idx), _PAIRS_PER_BATCH):
            batch = slice(start, start + _PAIRS_PER_BATCH)
            scores[batch] = (
                queries[query_idx[batch]] * self.vectors[entry_idx[batch]]
            ).cumsum(axis=1)[:, -1]
        return scores


def _top_n_lower_bound(scores: np.ndarray, n: int) -> np.ndarray:
    """Return a lower bound on each row's ``n``-th highest score, using the maxima of column groups."""
    n_rows, n_columns = scores.shape
    if n_columns <= n:
        return np.full(n_rows, -np.inf)
    n_groups = min(n_columns, _GROUPS_PER_RESULT * n)
    group_size = n_columns // n_groups
    group_maxima = (
        scores[:, : group_size * n_groups]
        .reshape(n_rows, group_size, n_groups)
        .max(axis=1)
    )
    return np.partition(group_maxima, -n)[:, -n]


def _with_depths(
    traversal: Iterator[np.ndarray], counts: np.ndarray
) -> Iterator[tuple]:
    """Yield each batch of cells with their depths: the number of entries scanned before each cell."""
    n_scanned = 0
    for cells in traversal:
        depths = n_scanned + counts_to_offsets(counts[cells])
        n_scanned = depths[-1]
        yield cells, depths[:-1]


def _nearest_cells(
    traversal: Iterator[np.ndarray], counts: np.ndarray, n_candidates: int
) -> np.ndarray:
    """Select non-empty cells in traversal order until they cover ``n_candidates`` entries."""
    selected = []
    for cells, depths in _with_depths(traversal, counts):
        selected.append(cells[(depths < n_candidates) & (counts[cells] > 0)])
        if (depths >= n_candidates).any():
            break
    return np.concatenate(selected).astype(np.int32)


def _count_entries_before(
    traversal: Iterator[np.ndarray], counts: np.ndarray, target_cells: list[int]
) -> np.ndarray:
    """Count the entries scanned before the traversal reaches each target cell."""
    depth_by_cell = np.full(len(counts), -1)
    for cells, depths in _with_depths(traversal, counts):
        depth_by_cell[cells] = depths
        if depth_by_cell[target_cells].min() >= 0:
            break
    return depth_by_cell[target_cells]


def _top_k_per_query(scored: DataFrame, k: int) -> DataFrame:
    return first_rows(scored, k, [desc("score"), "id"], ["query_id"])


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert vectors to a matrix with one row each, zero-padded or truncated to ``dim`` columns.

    Truncation is safe because the extra components would only be multiplied by zeros.
    """
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    if (lengths == dim).all():
        return values.reshape(len(vectors), dim)
    rows, columns = ragged_indices(lengths)
    matrix = np.zeros((len(vectors), dim))
    in_bounds = columns < dim
    matrix[rows[in_bounds], columns[in_bounds]] = values[in_bounds]
    return matrix
