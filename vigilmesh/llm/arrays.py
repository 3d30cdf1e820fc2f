"""NumPy and Arrow helpers for vectorised text processing within a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Kernels use tens of bytes of memory per byte of text, so their input is chunked to this size.
CHUNK_BYTES = 1 << 19
# Character lookup tables stop here because no higher code point is a letter or digit.
CODE_POINT_TABLE_SIZE = 0x34000

_ROW_OVERHEAD_BYTES = 32
_MAX_PENDING_COUNTS = 1_000_000
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous item, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + size - 1``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal consecutive values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into slices whose total size exceeds ``limit`` by less than one item."""
    starts, _ = find_runs(sizes_to_offsets(sizes)[:-1] // limit)
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)])]


def slice_texts_by_size(texts: pa.Array, limit: int = CHUNK_BYTES) -> list[slice]:
    return slice_by_size(
        pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES, limit
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks with about ``limit`` bytes in the ``text`` column."""
    for batch in batches:
        for row_slice in slice_texts_by_size(batch["text"], limit):
            yield batch[row_slice]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of all texts as one flat array, along with each text's offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split an array's buffer into Arrow binary values with the given byte lengths."""
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(sizes)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def decoded(texts: pa.Array) -> list[str]:
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def to_code_points(
    texts: list[str], padding: str = ""
) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts, each followed by ``padding``, and the text offsets."""
    code_points = np.frombuffer(padding.join([*texts, ""]).encode("utf-32-le"), "<u4")
    return code_points, sizes_to_offsets([len(text) + len(padding) for text in texts])


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    mixed += _HASH_MULTIPLIER
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_words(symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash non-empty words stored as a flat array of bytes or code points."""
    indexed_symbols = concat_ranges(0, sizes) << 21 | symbols
    return mix64(np.add.reduceat(mix64(indexed_symbols), sizes_to_offsets(sizes)[:-1]))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine each sliding window of ``width`` hashes into a single hash."""
    count = max(len(hashes) - width + 1, 0)
    combined = np.full(count, width, np.uint64)
    for shift in range(width):
        combined *= _HASH_MULTIPLIER
        combined += hashes[shift : shift + count]
    return mix64(combined)


def pack_ngrams(symbols: np.ndarray, order: int) -> np.ndarray:
    """Pack each n-gram of ``order`` symbols into an integer, last symbol in the lowest bits."""
    count = len(symbols) - order + 1
    packed = np.zeros(count, np.int64)
    for shift in range(order):
        packed <<= 8 * symbols.itemsize
        packed |= symbols[shift : shift + count]
    return packed


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order, along with their counts."""
    sorted_values = np.sort(values)
    starts, counts = find_runs(sorted_values)
    return sorted_values[starts], counts


def preaggregate_counts(tables: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Partially sum the last column, grouped by the others, in bounded memory before a shuffle."""

    def sum_by_key(parts: list[pa.Table]) -> pa.Table:
        *keys, value_col = parts[0].column_names
        groups = pa.concat_tables(parts).group_by(keys, use_threads=False)
        return groups.aggregate([(value_col, "sum")]).rename_columns([*keys, value_col])

    pending, n_rows = [], 0
    for table in tables:
        pending.append(table)
        n_rows += len(table)
        if n_rows > _MAX_PENDING_COUNTS:
            pending = [sum_by_key(pending)]
            if len(pending[0]) > _MAX_PENDING_COUNTS // 2:
                yield from pending.pop().to_batches()
            n_rows = sum(map(len, pending))
    if pending:
        yield from sum_by_key(pending).to_batches()
