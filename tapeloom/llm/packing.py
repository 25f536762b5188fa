"""Bin packing of documents into training sequences: large pieces are paired, and small ones use best-fit decreasing.

Pieces of equal length are interchangeable, so the whole corpus is planned at once from its length histogram, whose
size depends only on the capacity. Spark then ranks the pieces within each length and joins them to the plan.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeloom import settings
from tapeloom.llm.batches import (
    Batches,
    Columns,
    to_binary_array,
    map_batches,
    sizes_to_offsets,
    concat_ranges,
    split_batches_by_size,
)
from tapeloom.llm.tokens import TEXT_BATCH_BYTES, make_encoder_factory
from tapeloom.sources.scratch import materialize


class Placement(NamedTuple):
    """Assigns equal-length pieces, starting at ``first_rank``, to consecutive sequences, ``per_sequence`` to each."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _SequenceRange(NamedTuple):
    """A range of consecutive sequences with the same remaining capacity."""

    gap: int
    first: int
    number: int


def tokenize_and_split(
    docs: DataFrame,
    capacity: int = 2048,
    vocabulary: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split it into pieces only if it exceeds the capacity.

    Returns ``doc_id``, ``piece``, ``start`` (token offset in the document), ``length`` and ``ids`` (little-endian
    uint32). A null or empty text yields one piece containing only the end id. Every row is tokenized, including
    duplicates and rows with a null id. Other columns are ignored.
    """
    make_encoder = make_encoder_factory(docs.sparkSession, vocabulary, end_id)

    def tokenize_batches(batches: Batches) -> Iterator[Columns]:
        encoder = None
        for batch in split_batches_by_size(batches, "text", TEXT_BATCH_BYTES):
            encoder = encoder or make_encoder()
            ids, sizes = encoder.encode(batch["text"])
            counts = -(-sizes // capacity)
            doc_indices = np.repeat(np.arange(len(sizes)), counts)
            piece_indices = concat_ranges(np.zeros_like(counts), counts)
            lengths = np.minimum(
                sizes[doc_indices] - piece_indices * capacity, capacity
            )
            piece_tokens = to_binary_array(ids, sizes_to_offsets(lengths))
            yield batch["doc_id"].take(
                doc_indices
            ), piece_indices, piece_indices * capacity, lengths, piece_tokens

    texts = docs.select("doc_id", "text")
    return map_batches(
        texts,
        "doc_id long, piece int, start long, length long, ids binary",
        tokenize_batches,
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, keys: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Bin-pack rows by ``length``, assigning each a ``sequence_id`` and an ``offset``, contiguous from 0.

    ``keys`` determine the order of equal-length pieces. Duplicate rows and rows with null keys each get their own
    position. A row with a null or non-positive length uses no space and gets nulls; a length above the capacity raises
    an error. Other columns pass through, except that existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    salt = F.pmod(F.xxhash64(*keys), F.lit(settings.parallelism(pieces.sparkSession)))
    payload = pieces.drop("sequence_id", "offset")
    rows = materialize(
        payload.select("length", salt.alias("slice"), F.struct("*").alias("row"))
    )
    slice_counts = materialize(
        rows.filter("length > 0").groupBy("length", "slice").count()
    )
    histogram = slice_counts.groupBy(F.least("length", F.lit(capacity + 1))).sum(
        "count"
    )
    columns = (
        np.array(plan_packing(dict(histogram.collect()), capacity), np.int64)
        .reshape(-1, len(Placement._fields))
        .T
    )
    plan = pieces.sparkSession.createDataFrame(
        pa.table(list(columns), names=Placement._fields)
    )

    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("slice")
    ) - F.col("count")
    slice_window = Window.partitionBy("length", "slice").orderBy(
        *(F.col("row")[key] for key in keys)
    )
    ranked = rows.join(
        slice_counts.withColumn("earlier", rank_offset), ["length", "slice"], "left"
    ).select(
        "row", (F.col("earlier") + F.row_number().over(slice_window) - 1).alias("rank")
    )
    join_condition = F.expr(
        "row.length = length AND rank >= first_rank AND rank < first_rank + pieces"
    )
    return ranked.join(F.broadcast(plan), join_condition, "left").selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into sequences: ``sequence_id``, ``ids``, and per-piece ``doc_ids`` and ``offsets``."""
    parts = packed.groupBy("sequence_id").agg(
        F.expr("array_sort(collect_list(struct(offset, doc_id, ids))) AS parts")
    )
    return parts.selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Build a packing plan from a histogram of piece lengths.

    At most two pieces longer than a third of the capacity fit in a sequence. In descending length order, each is paired
    with the longest such piece that fits, which gives a maximum matching. Smaller pieces are then placed by best-fit
    decreasing. Each length splits off at most two sequence ranges, and each placement at least halves its range's
    remaining capacity, so the plan has ``O(capacity * log(capacity))`` rows regardless of the number of pieces.
    """
    if max(histogram, default=0) > capacity:
        raise ValueError(f"some pieces are longer than the capacity of {capacity}")
    planner = _PackingPlanner(histogram, capacity)
    lengths = sorted(histogram, reverse=True)
    planner.match_large([length for length in lengths if 3 * length > capacity])
    for length in lengths:
        planner.best_fit(length)
    return planner.placements


class _PackingPlanner:
    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self.placements: list[Placement] = []
        self._histogram = histogram
        self._left = dict(histogram)
        self._capacity = capacity
        self._open: list[_SequenceRange] = []
        self._sequences = 0

    def match_large(self, lengths_desc: list[int]) -> None:
        remaining = self._left
        for length in lengths_desc:
            for partner in (
                other
                for other in lengths_desc
                if other <= min(length, self._capacity - length)
            ):
                if num_pairs := (
                    remaining[length] // 2
                    if partner == length
                    else min(remaining[length], remaining[partner])
                ):
                    insort(
                        self._open,
                        self._place(partner, self._place(length, self._new(num_pairs))),
                    )
            if remaining[length]:
                insort(self._open, self._place(length, self._new(remaining[length])))

    def best_fit(self, length: int) -> None:
        while remaining := self._left[length]:
            best_index = bisect_left(self._open, (length,))
            fits = best_index < len(self._open)
            gap, first, count = (
                self._open.pop(best_index)
                if fits
                else self._new(-(-remaining // (self._capacity // length)))
            )
            # The best-fit gap remains the best fit until it is too small, so fill it with as many pieces as possible.
            per_sequence = min(gap // length, remaining)
            num_used = min(count, remaining // per_sequence)
            insort(
                self._open,
                self._place(length, _SequenceRange(gap, first, num_used), per_sequence),
            )
            if num_used < count:
                insort(
                    self._open, _SequenceRange(gap, first + num_used, count - num_used)
                )

    def _new(self, count: int) -> _SequenceRange:
        self._sequences += count
        return _SequenceRange(self._capacity, self._sequences - count, count)

    def _place(
        self, length: int, target: _SequenceRange, per_sequence: int = 1
    ) -> _SequenceRange:
        rank = self._histogram[length] - self._left[length]
        num_pieces = target.number * per_sequence
        self.placements.append(
            Placement(
                length,
                rank,
                num_pieces,
                target.first,
                per_sequence,
                self._capacity - target.gap,
            )
        )
        self._left[length] -= num_pieces
        return target._replace(gap=target.gap - per_sequence * length)
