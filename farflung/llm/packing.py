"""Shortest-pack-first packing of document pieces into training sequences.

The packing plan is built from the length histogram alone (Krell et al., 2021), so its size depends
on the sequence length rather than the corpus size. Pieces are assigned to slots in the plan by rank.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterable, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    struct,
    when,
)

from farflung.arguments import require_positive
from farflung.llm.frames import stage_to_parquet, with_row_struct
from farflung.llm.tokens import ID_BYTES
from farflung.plans.ordering import with_rank

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "n_pieces",
    "first_sequence",
    "repeats",
    "first_offset",
)


class Pattern(NamedTuple):
    """A layout shared by ``n_packs`` sequences of ``used`` tokens, as ``(length, repeats)`` runs."""

    used: int
    runs: tuple[tuple[int, int], ...]
    n_packs: int

    def extended(self, length: int, n_packs: int) -> Pattern:
        """Return the pattern for ``n_packs`` of these sequences with a piece of ``length`` appended."""
        last_length, repeats = self.runs[-1]
        if last_length == length:
            return Pattern(
                self.used + length, (*self.runs[:-1], (length, repeats + 1)), n_packs
            )
        return Pattern(self.used + length, (*self.runs, (length, 1)), n_packs)


def shortest_pack_first(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Assign each piece, longest first, to the shortest pack, or to a new pack if it does not fit.

    Identical packs are extended together, and each length adds at most two patterns.
    """
    heap: list[Pattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and heap and heap[0].used + length <= capacity:
            shortest = heap[0]
            n_assigned = min(remaining, shortest.n_packs)
            heapq.heapreplace(heap, shortest.extended(length, n_assigned))
            if n_assigned < shortest.n_packs:
                heapq.heappush(
                    heap, shortest._replace(n_packs=shortest.n_packs - n_assigned)
                )
            remaining -= n_assigned
        # Only a new pack has room for this length, so fill each one before opening the next.
        while remaining:
            repeats = min(remaining, capacity // length)
            n_packs, remaining = divmod(remaining, repeats)
            heapq.heappush(
                heap, Pattern(length * repeats, ((length, repeats),), n_packs)
            )
    return sorted(heap, reverse=True)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both zero-based with no gaps.

    The input needs ``doc_id``, ``start`` and a ``length`` between 1 and ``capacity``. Existing
    ``sequence_id`` and ``offset`` columns are overwritten, and all other columns pass through.
    Pieces of equal length are assigned in ``doc_id``, ``start`` order, and duplicate rows each get
    their own slot.
    """
    require_positive(capacity=capacity)
    pieces = stage_to_parquet(pieces.drop("sequence_id", "offset"), "pieces")
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    # The plan has at most 2 * capacity patterns, each with at most sqrt(2 * capacity) distinct lengths.
    slots = pieces.sparkSession.createDataFrame(
        _slots(shortest_pack_first(histogram, capacity))
    )
    ranked = with_rank(
        with_row_struct(pieces, "length"),
        "rank",
        ["row.doc_id", "row.start"],
        ["length"],
    )
    relative_rank = col("rank") - col("first_rank")
    sequence_id = col("first_sequence") + call_function(
        "div", relative_rank, col("repeats")
    )
    offset = col("first_offset") + relative_rank % col("repeats") * col("length")
    return (
        ranked.join(broadcast(slots), "length")
        .where((relative_rank >= 0) & (relative_rank < col("n_pieces")))
        .select("row.*", sequence_id.alias("sequence_id"), offset.alias("offset"))
    )


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int = 0) -> DataFrame:
    """Concatenate the token ``ids`` of packed pieces into ``sequence_id, lengths, ids`` rows.

    ``ids`` is padded to ``capacity``, and ``lengths`` lets a trainer recover the piece boundaries.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "length", "ids")))
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(
        concatenated, ID_BYTES * capacity, lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id", col("pieces.length").alias("lengths"), padded.alias("ids")
        )
    )


def _slots(patterns: Iterable[Pattern]) -> pa.Table:
    """Build a lookup table from piece rank ranges to sequences and offsets, one row per pattern run."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            n_pieces = pattern.n_packs * repeats
            slot = (length, next_rank[length], n_pieces, sequence_id, repeats, offset)
            slots.append(dict(zip(_SLOT_COLUMNS, slot)))
            next_rank[length] += n_pieces
            offset += length * repeats
        sequence_id += pattern.n_packs
    return pa.Table.from_pylist(
        slots, pa.schema((name, pa.int64()) for name in _SLOT_COLUMNS)
    )
