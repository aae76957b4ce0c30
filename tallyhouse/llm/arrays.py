"""Vectorized NumPy and Arrow helpers for processing batches of variable-length rows in tasks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Intermediate arrays take about 20 times as much memory as the input text.
CHUNK_BYTES = 1 << 19

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(8 * CHUNK_BYTES))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finalizer, which is a bijection."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets in a flat array, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def element_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's row index and position within that row, given the row lengths."""
    row_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        row_indices,
        np.arange(len(row_indices)) - counts_to_offsets(counts)[row_indices],
    )


def chunk_slices(*texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a batch into row slices that each hold about `size` bytes of text."""
    row_sizes = sum(
        pc.binary_length(column).fill_null(0).to_numpy() for column in texts
    )
    _, chunk_starts = np.unique(
        counts_to_offsets(row_sizes)[:-1] // size, return_index=True
    )
    return map(
        slice, chunk_starts.tolist(), [*chunk_starts[1:].tolist(), len(row_sizes)]
    )


def apply_in_chunks(
    func: Callable[..., pa.Array], return_type: str, *columns: Column | str
) -> Column:
    """Apply `func` as an Arrow UDF, splitting each batch into chunks by text size."""

    def process_batch(*batch: pa.Array) -> pa.Array:
        texts = [c for c in batch if c.type in (pa.string(), pa.large_string())]
        return pa.concat_arrays(
            [func(*(c[chunk] for c in batch)) for chunk in chunk_slices(*texts)]
        )

    limit_arrow_batch_size(SparkSession.active())
    # Mark the UDF nondeterministic so the optimizer doesn't rerun it for each filter on its result.
    return F.arrow_udf(process_batch, return_type).asNondeterministic()(*columns)


def to_struct_array(**fields) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def to_list_array(counts: np.ndarray, values) -> pa.ListArray:
    """Split the flat `values` into lists with the lengths given by `counts`."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )
