"""Product quantization (Jégou et al., 2011): compress vectors to one byte per subvector (part).

Codebooks are trained on all vectors with Lloyd's algorithm, using integer arithmetic so that the
result is independent of row order. Each task splits its vectors into blocks and builds one metric
tree per block and part. The trees are checkpointed once and reused in every iteration, where tasks
emit only a count and a sum per codebook entry (centroid). Vectors are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    asc_nulls_last,
    col,
    desc,
    expr,
    size,
    struct,
)
from pyspark.sql.types import ArrayType, StructType

from farflung.arguments import require_positive
from farflung.functions.vectors import all_finite
from farflung.llm.anchors import AnchorTree
from farflung.llm.arrays import (
    binary_array,
    binary_buffers,
    matrix_to_list_array,
    single_row_batch,
    slice_by_budget,
    ragged_indices,
)
from farflung.llm.frames import stage_to_parquet
from farflung.plans.checkpoints import checkpoint, short_lived_checkpoints
from farflung.plans.limits import Limits

_TREE_SCHEMA = (
    "points: array<long>, rows: array<long>, starts: array<long>, counts: array<long>, "
    "sums: array<long>, radii: array<double>, second_halves: array<long>"
)
_BLOCK_SCHEMA = f"trees array<struct<{_TREE_SCHEMA}>>, uncoded array<long>"
_TOTALS_SCHEMA = "part long, entry long, n long, sums array<long>"
_MAX_COMPONENT = 1 << 32
_MAX_ERROR = (1 << 63) - 1


class CompressedVectors(NamedTuple):
    """Encoded ``rows`` and their integer ``codebooks`` of shape ``(n_parts, n_entries, width)``."""

    rows: DataFrame
    codebooks: np.ndarray
    scale: int

    def restored(self, code: Column | str = "code") -> Column:
        """Reconstruct a vector from its code; null unless the code has one valid entry per part."""
        codebooks = self.codebooks / self.scale
        n_parts, n_entries, _ = codebooks.shape

        def decode_batch(codes: pa.Array) -> pa.Array:
            data, offsets = binary_buffers(codes.fill_null(b""))
            complete_rows = np.flatnonzero(np.diff(offsets) == n_parts)
            entries = data[offsets[complete_rows, None] + np.arange(n_parts)]
            is_valid = (entries < n_entries).all(axis=1)
            indices = np.full(len(codes), -1)
            indices[complete_rows[is_valid]] = np.arange(is_valid.sum())
            vectors = matrix_to_list_array(
                _decode_vectors(codebooks, entries[is_valid])
            )
            return vectors.take(pa.array(indices, mask=indices < 0))

        return arrow_udf(decode_batch, "array<double>")(code)


@dataclass(frozen=True)
class _QuantizationGrid:
    """Parameters for quantizing vectors into ``n_parts`` subvectors of ``width`` integers."""

    n_parts: int
    width: int
    scale: int

    def split(self, vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Quantize vectors and split them into subvectors.

        Returns an integer array of shape ``(n_parts, n_vectors, width)`` and the squared norm of
        each vector's truncated components.
        """
        dim = self.n_parts * self.width
        rows, cols = ragged_indices(vectors.value_lengths().to_numpy())
        limit = _MAX_COMPONENT / self.scale
        values = np.floor(vectors.flatten().to_numpy().clip(-limit, limit) * self.scale)
        values = values.astype(np.int64)
        in_bounds = cols < dim
        matrix = np.zeros((len(vectors), dim), np.int64)
        uncoded = np.zeros(len(vectors), object)
        matrix[rows[in_bounds], cols[in_bounds]] = values[in_bounds]
        np.add.at(uncoded, rows[~in_bounds], values[~in_bounds].astype(object) ** 2)
        parts = matrix.reshape(-1, self.n_parts, self.width).transpose(1, 0, 2)
        return parts.copy(), np.minimum(uncoded, _MAX_ERROR).astype(np.int64)


def compress(
    vectors: DataFrame,
    n_parts: int,
    n_entries: int = 256,
    n_rounds: int = 10,
    scale: int = 1024,
) -> CompressedVectors:
    """Train codebooks and replace each ``vec`` with a binary ``code`` and its squared ``error``.

    Each component ``x`` is quantized to ``floor(scale * x)``. Codebooks are initialized from the
    ``n_entries`` vectors with the smallest ``id``, or all vectors if there are fewer. Each
    iteration assigns every subvector to its nearest centroid (lowest index on ties) and updates
    each non-empty centroid to the floored mean of its subvectors. Training stops early on
    convergence, and a final assignment produces the codes.

    Rows whose vector is null or has a null or non-finite component are dropped. All other rows,
    including duplicates, are preserved with their remaining columns; existing ``code`` and
    ``error`` columns are overwritten. Null ids sort last, and equal ids are ordered by vector.

    The dimension is the most common vector length, rounded up to a multiple of ``n_parts``. Shorter
    vectors are zero-padded. Longer ones are truncated, and the excess counts entirely as error.
    Quantized values are clipped to ``[-2**32, 2**32]``, and errors saturate at the maximum long.
    """
    require_positive(n_parts=n_parts, n_entries=n_entries, scale=scale)
    if n_entries > 256 or n_rounds < 0:
        raise ValueError("need n_entries <= 256 and n_rounds >= 0")
    valid_df = _filter_encodable_vectors(vectors)
    length_counts = valid_df.groupBy(size("vec").alias("dim")).count()
    mode = length_counts.orderBy(desc("count"), desc("dim")).first()
    grid = _QuantizationGrid(
        n_parts, max(1, math.ceil((mode.dim if mode else 0) / n_parts)), scale
    )

    seeds = (
        valid_df.orderBy(asc_nulls_last("row.id"), "vec")
        .limit(n_entries)
        .select("vec")
        .collect()
    )
    codebooks, _ = grid.split(
        pa.array([seed.vec for seed in seeds], pa.list_(pa.float64()))
    )
    with short_lived_checkpoints(vectors.sparkSession):
        blocks = checkpoint(_build_tree_blocks(valid_df, grid))
        for _ in range(n_rounds):
            previous, codebooks = codebooks, _recentered(blocks, codebooks)
            if np.array_equal(previous, codebooks):
                break
        encoded = stage_to_parquet(_encode_blocks(blocks, codebooks), "vector-codes")
    return CompressedVectors(encoded.select("row.*", "code", "error"), codebooks, scale)


def encode(vectors: DataFrame, codebooks: np.ndarray, scale: int) -> CompressedVectors:
    """Encode new vectors with the ``codebooks`` and ``scale`` from an earlier :func:`compress`.

    Results match the final assignment of :func:`compress`, including its handling of invalid and
    wrong-length vectors. Nothing is shuffled or persisted, so ``vectors`` may be a streaming
    DataFrame. Codebooks trained on empty input are rejected.
    """
    if codebooks.ndim != 3 or codebooks.dtype.kind != "i" or codebooks.shape[1] > 256:
        raise ValueError(
            "need integer codebooks by part, entry and place, of up to 256 entries"
        )
    n_parts, n_entries, width = codebooks.shape
    require_positive(n_parts=n_parts, n_entries=n_entries, width=width, scale=scale)
    blocks = _build_tree_blocks(
        _filter_encodable_vectors(vectors), _QuantizationGrid(n_parts, width, scale)
    )
    encoded = _encode_blocks(blocks, codebooks.astype(np.int64))
    return CompressedVectors(encoded.select("row.*", "code", "error"), codebooks, scale)


def _filter_encodable_vectors(vectors: DataFrame) -> DataFrame:
    """Return each encodable ``vec`` with its passthrough columns in a ``row`` struct."""
    passthrough = struct("*").dropFields("vec", "code", "error").alias("row")
    rows = vectors.select(passthrough, col("vec").cast("array<double>"))
    return rows.where(all_finite("vec") | (array_size("vec") == 0))


def _build_tree_blocks(valid_df: DataFrame, grid: _QuantizationGrid) -> DataFrame:
    """Build blocks of ``rows`` with one tree per part and the truncation errors in ``uncoded``."""
    values_per_block = Limits.of(valid_df.sparkSession).block_bytes // 8

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.maximum(
                batch["vec"].value_lengths().to_numpy(), grid.n_parts * grid.width
            )
            for block_slice in slice_by_budget(sizes, values_per_block):
                parts, uncoded = grid.split(batch["vec"][block_slice])
                trees = (vars(AnchorTree.of(points)) for points in parts)
                trees = [
                    single_row_batch(**{name: a.ravel() for name, a in tree.items()})
                    for tree in trees
                ]
                trees = pa.concat_batches(trees).to_struct_array()
                yield single_row_batch(
                    trees=trees, uncoded=uncoded, rows=batch["row"][block_slice]
                )

    schema = StructType.fromDDL(_BLOCK_SCHEMA).add(
        "rows", ArrayType(valid_df.schema["row"].dataType)
    )
    return valid_df.mapInArrow(build_blocks, schema)


def _deserialize_trees(serialized: pa.ListScalar, width: int) -> Iterator[AnchorTree]:
    for fields in serialized.values:
        flat = AnchorTree(
            **{name: values.values.to_numpy() for name, values in fields.items()}
        )
        points = flat.points.reshape(-1, width)
        sums = flat.sums.reshape(-1, width)
        yield replace(flat, points=points, sums=sums)


def _recentered(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Run one iteration of Lloyd's algorithm and return the updated codebooks.

    Each task emits, and the driver collects, at most one row per centroid.
    """
    width = codebooks.shape[2]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(codebooks.shape[:2], np.int64)
        sums = np.zeros_like(codebooks)
        for serialized in (
            serialized for batch in batches for serialized in batch["trees"]
        ):
            for part, tree in enumerate(_deserialize_trees(serialized, width)):
                tree_totals = tree.totals(codebooks[part])
                counts[part] += tree_totals[0]
                sums[part] += tree_totals[1]
        nonempty = np.nonzero(counts)
        columns = [*nonempty, counts[nonempty], matrix_to_list_array(sums[nonempty])]
        yield pa.record_batch(columns, ["part", "entry", "n", "sums"])

    partials = blocks.select("trees").mapInArrow(aggregate_partition, _TOTALS_SCHEMA)
    sums = expr(f"array({', '.join(f'sum(sums[{i}])' for i in range(width))})")
    updated = codebooks.copy()
    for part, entry, n, total in (
        partials.groupBy("part", "entry").agg(F.sum("n"), sums).collect()
    ):
        updated[part, entry] = np.array(total) // n
    return updated


def _encode_blocks(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_struct_array()):
            trees = list(_deserialize_trees(block["trees"], codebooks.shape[2]))
            codes = np.column_stack(
                [tree.nearest(codebook) for tree, codebook in zip(trees, codebooks)]
            )
            vectors = np.hstack([tree.points[tree.rows.argsort()] for tree in trees])
            errors = _compute_squared_errors(
                vectors - _decode_vectors(codebooks, codes), block["uncoded"].values
            )
            codes = binary_array(
                np.arange(len(codes) + 1) * len(trees), codes.astype(np.uint8)
            )
            yield pa.record_batch(
                [block["rows"].values, codes, errors], ["row", "code", "error"]
            )

    schema = StructType().add("row", blocks.schema["rows"].dataType.elementType)
    return blocks.mapInArrow(
        encode_partition, schema.add("code", "binary").add("error", "long")
    )


def _decode_vectors(codebooks: np.ndarray, codes: np.ndarray) -> np.ndarray:
    n_parts, _, width = codebooks.shape
    return codebooks[np.arange(n_parts), codes].reshape(len(codes), n_parts * width)


def _compute_squared_errors(residuals: np.ndarray, uncoded: pa.Array) -> np.ndarray:
    uncoded = uncoded.to_numpy()
    if (
        int(np.abs(residuals).max()) ** 2 * residuals.shape[1] + int(uncoded.max())
        > _MAX_ERROR
    ):
        residuals = residuals.astype(object)
        uncoded = uncoded.astype(object)
    return np.minimum((residuals * residuals).sum(axis=1) + uncoded, _MAX_ERROR).astype(
        np.int64
    )
