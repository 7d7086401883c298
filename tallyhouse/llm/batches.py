"""Helpers for processing Arrow batches with NumPy in chunks whose size is independent of the partition size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Small enough for the arrays derived from one slice to fit in a CPU core's cache.
SLICE_BYTES = 1 << 18
# Added to the length of each row, so that the number of rows per slice is also bounded.
ROW_OVERHEAD_BYTES = 64


def to_utf8_bytes(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("string"), F.lit("")).cast("binary")


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, list[bytes]]]:
    """Yield ``(start_index, texts)`` for consecutive slices of about ``slice_bytes`` bytes, never splitting a text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_OVERHEAD_BYTES
    )
    split_points = np.flatnonzero(np.diff(end_offsets // slice_bytes)) + 1
    for start, end in pairwise([0, *split_points.tolist(), len(texts)]):
        yield start, texts.slice(start, end - start).to_pylist()


def map_text_slices(
    func: Callable[[list[bytes]], pa.Array],
    result_type: str,
    text: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of a text column in an Arrow UDF. ``func`` must return one value per text."""

    @F.arrow_udf(result_type)
    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for _, text_slice in iter_text_slices(texts, slice_bytes)]
        )

    return apply_to_slices(to_utf8_bytes(text))


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` into tables of about ``target_rows`` rows, keeping each key in one table."""
    buffer = None
    for batch in batches:
        batch_table = pa.Table.from_batches([batch])
        buffer = (
            batch_table if buffer is None else pa.concat_tables([buffer, batch_table])
        )
        if len(buffer) <= target_rows:
            continue
        key_starts = find_run_starts(buffer[key].to_numpy())
        offset = 0
        while (next_run := np.searchsorted(key_starts, offset + target_rows)) < len(
            key_starts
        ):
            yield buffer.slice(offset, key_starts[next_run] - offset)
            offset = key_starts[next_run]
        buffer = buffer.slice(offset)
    if buffer:
        yield buffer


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Repeat each index ``i`` ``counts[i]`` times; return the indices and their zero-based offsets within each run."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]


def to_list_array(
    values: np.ndarray, row_indices: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Group ``values`` into one list per row. The input must be sorted by ``row_indices``."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32), values
    )
