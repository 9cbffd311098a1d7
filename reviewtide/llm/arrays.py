"""Arrow and NumPy helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working arrays are many times larger than the input, so tasks process text in slices of this size.
SLICE_BYTES = 2 * 1024 * 1024
# Fibonacci hashing multiplier (2**64 / golden ratio): an odd constant that mixes bits well.
SPREADER = np.uint64(0x9E3779B97F4A7C15)


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``size`` bytes of ``column``."""
    for batch in batches:
        for start, end in zip(
            *find_run_bounds(np.cumsum(_sizes(batch[column])) // (size or SLICE_BYTES))
        ):
            yield batch.slice(start, end - start)


def _sizes(values: pa.Array) -> np.ndarray:
    if pa.types.is_list(values.type):
        return np.diff(values.offsets) * values.type.value_type.byte_width
    return pc.binary_length(values).fill_null(0).to_numpy()


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``items`` between consecutive offsets."""
    offsets_buffer = pa.py_buffer(np.asarray(offsets, np.int64) * items.itemsize)
    data_buffer = pa.py_buffer(np.ascontiguousarray(items).view(np.uint8))
    values = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )
    return values.cast(pa.binary())


def find_run_bounds(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of rows that are equal in all ``columns``."""
    boundaries = np.ones(len(columns[0]) + 1, bool)
    boundaries[1:-1] = columns[0][1:] != columns[0][:-1]
    for column in columns[1:]:
        boundaries[1:-1] |= column[1:] != column[:-1]
    boundaries = np.flatnonzero(boundaries)
    return boundaries[:-1], boundaries[1:]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to cumulative offsets, from 0 to the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the half-open integer ranges ``[starts[i], ends[i])`` into one array."""
    sizes = ends - starts
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit hashes."""
    hashes = hashes * SPREADER
    hashes ^= hashes >> np.uint64(32)
    return hashes
