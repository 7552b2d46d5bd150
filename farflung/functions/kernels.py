"""Apply NumPy functions (*kernels*) to DataFrames of blocks through Arrow.

A *block* is one value of type ``ARRAY<STRUCT<id, vec, ...>>``: a bounded number of points in a
single row. Spark builds, joins and shuffles blocks; a kernel receives each as a matrix.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

_OUTPUT_BATCH_ROWS = 1 << 16


@dataclass(frozen=True)
class Block:
    """Points sorted by id, so that ``argmax`` and ``argmin`` break ties by the smallest id."""

    ids: np.ndarray
    coords: np.ndarray
    at: np.ndarray
    source: pa.StructArray

    @classmethod
    def from_arrow(cls, points: pa.StructArray) -> Block:
        """Build a block from an Arrow array; ``at`` stores each point's index in ``points``."""
        ids = points.field("id").to_numpy()
        order = np.argsort(ids, kind="stable")
        return cls(
            ids[order],
            np.asfortranarray(as_matrix(points.field("vec"))[order]),
            order,
            points,
        )

    @classmethod
    def collect(cls, points: DataFrame) -> Block:
        """Collect points to the driver. Their count must be set by a parameter, not data size."""
        table = points.toArrow()
        columns = [column.combine_chunks() for column in table.columns]
        return cls.from_arrow(pa.StructArray.from_arrays(columns, table.column_names))

    def __len__(self) -> int:
        return len(self.ids)

    def __getitem__(self, rows: np.ndarray | slice | list[int]) -> Block:
        return Block(self.ids[rows], self.coords[rows], self.at[rows], self.source)

    def has(self, name: str) -> bool:
        """Return whether the points have a field with this name."""
        return self.source.type.get_field_index(name) >= 0

    def field(self, name: str) -> np.ndarray:
        """Return the values of the given field as a new array."""
        return self.source.field(name).to_numpy(zero_copy_only=False)[self.at]

    def sorted_by(self, name: str) -> Block:
        """Return the points sorted by the given field."""
        return self[self.field(name).argsort(kind="stable")]


def as_matrix(vectors: pa.ListArray) -> np.ndarray:
    """View an Arrow array of vectors as a matrix with one row per vector."""
    lengths = np.diff(vectors.offsets.to_numpy())
    dim = lengths.max(initial=0)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float, copy=False)
    if (lengths != dim).any() or not np.isfinite(values).all():
        raise ValueError(
            "points must have finite coordinates and the same number of them"
        )
    return values.reshape(len(vectors), dim)


def group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct integer in ``values`` with its indices, both in ascending order."""
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return zip(distinct, np.split(order, starts[1:]))


class SelectionKernel:
    """A kernel that selects a subset of each block in the ``points`` column.

    The kernel receives the block and the row's values of ``args``, and returns the selected points
    in any order. If ``adding`` declares new fields, it returns a tuple of the points and one array
    per field.
    """

    def __init__(self, kernel: Callable, *args: Column | str, adding: str = ""):
        self.kernel = kernel
        self.args = args
        self.added = StructType.fromDDL(adding) if adding else StructType()

    def blocks(self, blocks: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Return each row's ``keys`` and its selected ``points`` as a block."""
        kernel = self.kernel
        added_schema = to_arrow_schema(self.added)
        n_keys = len(keys)
        names = [*keys, "points"]

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                results = _call_per_row(kernel, batch.columns[n_keys:])
                selected = _take_points(batch[n_keys], results, added_schema)
                yield pa.record_batch([*batch.columns[:n_keys], selected], names)

        schema = blocks.schema
        fields = {
            f.name: f for f in (*schema["points"].dataType.elementType, *self.added)
        }
        points_field = StructField(
            "points", ArrayType(StructType(list(fields.values())))
        )
        output_schema = StructType([*(schema[key] for key in keys), points_field])
        return _select_kernel_inputs(blocks, keys, self.args).mapInArrow(
            process_batches, output_schema
        )

    def rows(self, blocks: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Return one row per selected point, prefixed with the ``keys`` of its block."""
        return self.blocks(blocks, keys).select(*keys, inline("points"))


def flat_map_blocks(
    blocks: DataFrame,
    kernel: Callable,
    *args: Column | str,
    schema: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Apply ``kernel`` to each block and return its rows, prefixed with the block's ``keys``.

    The kernel receives the block in the ``points`` column and the row's values of ``args``. It
    returns one array per column of ``schema``, all of the same length.
    """
    kernel_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(kernel_schema)
    names = [*keys, *arrow_schema.names]
    n_keys = len(keys)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results, n_buffered = [], 0
            for n_processed, result in enumerate(
                _call_per_row(kernel, batch.columns[n_keys:]), 1
            ):
                results.append(result)
                n_buffered += len(result[0])
                if n_buffered >= _OUTPUT_BATCH_ROWS or n_processed == len(batch):
                    sizes = [len(columns[0]) for columns in results]
                    input_rows = np.repeat(
                        np.arange(n_processed - len(results), n_processed), sizes
                    )
                    key_columns = [
                        column.take(input_rows) for column in batch.columns[:n_keys]
                    ]
                    yield pa.record_batch(
                        key_columns + _to_arrow(results, arrow_schema), names
                    )
                    results, n_buffered = [], 0

    output_schema = StructType([*(blocks.schema[key] for key in keys), *kernel_schema])
    return _select_kernel_inputs(blocks, keys, args).mapInArrow(
        process_batches, output_schema
    )


def _select_kernel_inputs(
    blocks: DataFrame, keys: Sequence[str], args: Sequence[Column | str]
) -> DataFrame:
    """Select the key, block and argument columns.

    Columns are renamed by position because one may be both a key and an argument.
    """
    columns = [*keys, "points", *args]
    return blocks.select(*columns).toDF(
        *(f"_{position}" for position in range(len(columns)))
    )


def _take_points(
    blocks: pa.ListArray, results: Iterator, added_schema: pa.Schema
) -> pa.ListArray:
    indices, added_values = [], []
    for start, result in zip(blocks.offsets.to_numpy(), results):
        selected, *values = result if added_schema else (result,)
        indices.append(start + selected.at)
        added_values.append(values)
    points = blocks.values.take(np.concatenate(indices))
    fields = {
        field.name: values for field, values in zip(points.type, points.flatten())
    }
    fields.update(zip(added_schema.names, _to_arrow(added_values, added_schema)))
    offsets = np.cumsum([0, *map(len, indices)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, pa.record_batch(fields).to_struct_array())


def _call_per_row(kernel: Callable, columns: Sequence[pa.Array]) -> Iterator:
    for values in zip(*map(_decode, columns)):
        # Finite coordinates can still overflow when squared; the distance is then infinite.
        with np.errstate(over="ignore", invalid="ignore"):
            result = kernel(*values)
        yield result


def _decode(column: pa.Array) -> Iterator:
    if pa.types.is_list(column.type) and pa.types.is_struct(column.type.value_type):
        return (
            Block.from_arrow(row.values) if row.is_valid else None for row in column
        )
    return iter(column.to_pylist())


def _to_arrow(results: Sequence[tuple], arrow_schema: pa.Schema) -> list[pa.Array]:
    arrays = []
    for field, chunks in zip(arrow_schema, zip(*results)):
        values = np.concatenate(chunks)
        arrays.append(
            pa.array(values if values.ndim == 1 else list(values), field.type)
        )
    return arrays
