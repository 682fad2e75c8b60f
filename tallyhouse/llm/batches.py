"""Helpers for running NumPy code over Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.session import distribute_package

# Target bytes per slice. Kept small because intermediate arrays are several times the text size.
SLICE_BYTES = 2 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Sequence[pa.Array | np.ndarray | Sequence]


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield columns matching ``schema``."""
    pa_schema = arrow_schema(schema)
    return _map_in_arrow(
        rows,
        lambda batches: (record_batch(columns, pa_schema) for columns in func(batches)),
        schema,
    )


def with_computed_columns(
    rows: DataFrame,
    source: str,
    compute: Callable[[pa.Array], Columns],
    schema: str,
    keep_source: bool = True,
) -> DataFrame:
    """Add the columns of ``schema``, computed row-wise from the ``source`` column.

    Other columns may have any name and pass through, unless a new column of that name replaces them.
    """
    new_schema = StructType.fromDDL(schema)
    pa_schema = to_arrow_schema(new_schema)
    names = [name.lower() for name in rows.columns]
    source_index = names.index(source.lower())
    passthrough_indices = [
        i
        for i, name in enumerate(names)
        if name not in new_schema.names and (keep_source or i != source_index)
    ]
    positional_df = rows.toDF(*(f"_{i}" for i in range(len(names))))
    output_schema = StructType(
        [*(positional_df.schema[i] for i in passthrough_indices), *new_schema]
    )

    def add_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, source_index):
            computed = record_batch(compute(batch.column(source_index)), pa_schema)
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, passthrough_indices), *computed.columns],
                output_schema.names,
            )

    result_df = _map_in_arrow(positional_df, add_columns, output_schema)
    return result_df.toDF(
        *(rows.columns[i] for i in passthrough_indices), *new_schema.names
    )


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from arrays or lists, casting them to the types in ``schema``."""
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str | int
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries so each holds about ``SLICE_BYTES`` of ``column``."""
    for batch in batches:
        values = batch.column(column)
        if pa.types.is_list(values.type):
            sizes = 4 * pc.list_value_length(values).fill_null(0).to_numpy()
        else:
            sizes = (
                pc.binary_length(values.cast(pa.large_binary())).fill_null(0).to_numpy()
            )
        starts = run_starts(sizes_to_offsets(sizes)[:-1] // SLICE_BYTES).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)], strict=False):
            # A copy, not a view: some Arrow kernels misread a view that was cast to a large type.
            yield batch.take(np.arange(start, end))


def to_python_strings(texts: pa.Array) -> list[str]:
    """Convert an Arrow array to Python strings, replacing nulls with empty strings."""
    return (
        texts.cast(pa.large_string())
        .fill_null("")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary array's concatenated bytes and offsets, treating nulls as empty."""
    filled = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = filled.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(filled) + 1, 8 * filled.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying the data. The inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def _map_in_arrow(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str | StructType,
) -> DataFrame:
    """Call ``mapInArrow`` while limiting memory use outside the JVM heap."""
    spark = rows.sparkSession
    distribute_package(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, SLICE_BYTES)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Use the system allocator so Arrow and NumPy share freed memory and idle workers release it.
        pa.set_memory_pool(pa.system_memory_pool())
        yield from func(batches)
        pa.system_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, schema)
