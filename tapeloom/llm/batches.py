"""Feeding Arrow batches of bounded size to NumPy kernels."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

BATCH_BYTES = 2**21

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[Sequence]


def map_batches(
    rows: DataFrame, schema: str, kernel: Callable[[Batches], Iterable[Columns]]
) -> DataFrame:
    """``mapInArrow`` for a kernel that yields plain columns, as arrays or lists in the order of the schema."""
    fields = StructType.fromDDL(schema)
    layout = to_arrow_schema(fields)
    return rows.mapInArrow(
        lambda batches: (
            to_record_batch(columns, layout) for columns in kernel(batches)
        ),
        fields,
    )


def add_batch_columns(
    rows: DataFrame,
    column: str,
    added: str,
    start: Callable[[], Callable[[pa.RecordBatch], Columns]],
    drop: Sequence[str] = (),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns declared in ``added``, replacing any of the same name and leaving out those in ``drop``.

    ``start`` runs once per task and returns the kernel, which sees about ``batch_bytes`` of ``column`` at a time.
    """
    fields = StructType.fromDDL(added)
    layout = to_arrow_schema(fields)
    gone = {name.lower() for name in [*fields.names, *drop]}
    kept = [
        index for index, name in enumerate(rows.columns) if name.lower() not in gone
    ]
    result = StructType([*(rows.schema[index] for index in kept), *fields])
    names = result.names

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        kernel = None
        for batch in split_batches_by_size(batches, column, batch_bytes):
            kernel = kernel or start()
            yield pa.record_batch(
                [
                    *batch.select(kept).columns,
                    *to_record_batch(kernel(batch), layout).columns,
                ],
                names=names,
            )

    return rows.mapInArrow(run, result)


def to_record_batch(columns: Columns, layout: pa.Schema) -> pa.RecordBatch:
    """Arrow arrays, NumPy arrays or lists as one batch of the given types."""
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, layout, strict=True)
    ]
    return pa.record_batch(arrays, schema=layout)


def split_batches_by_size(
    batches: Batches, column: str, batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``batch_bytes`` of a text or binary column, plus one row."""
    for batch in batches:
        for first, stop in pairwise(
            run_bounds(
                sizes_to_offsets(_byte_lengths(batch[column]))[:-1] // batch_bytes
            )
        ):
            yield batch.slice(first, stop - first)


def split_batches_by_group(
    batches: Batches, key: str, column: str
) -> Iterator[pa.RecordBatch]:
    """Like ``sized_batches`` for rows sorted by ``key``, but the rows of one key always stay in one batch."""
    waiting: list[pa.RecordBatch] = []
    for batch in split_batches_by_size(batches, column):
        last_group = run_bounds(batch[key].to_numpy())[-2]
        if last_group or (waiting and waiting[0][key][0] != batch[key][0]):
            yield pa.concat_batches([*waiting, batch.slice(0, last_group)])
            waiting = []
        waiting.append(batch.slice(last_group))
    if waiting:
        yield pa.concat_batches(waiting)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, followed by the number of values."""
    changes = np.ones(len(values) + 1, bool)
    changes[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Where consecutive parts of these sizes start, followed by their total."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says, one range after the other."""
    offsets = sizes_to_offsets(sizes)
    numbers = np.repeat(starts - offsets[:-1], sizes)
    numbers += np.arange(offsets[-1])
    return numbers


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of consecutive parts of a numeric array, one binary value per part."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _byte_lengths(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).fill_null(0).to_numpy()
