"""Splits texts into overlapping segments such that identical byte windows share an anchor.

A window's anchor is its minimizer: the smallest hash of the short substrings it contains. Adjacent
windows usually share an anchor, so they are shuffled as one segment instead of one row each.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

from vigilmesh.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    mix64,
    sizes_to_offsets,
    slice_by_size,
    concat_ranges,
)

ANCHOR_BYTES = 16
# Cap the segment length, since the anchor never changes in periodic text.
_MAX_WINDOWS_PER_SEGMENT = 128
_METADATA_COLUMNS = 3
_METADATA_BYTES = 8 * _METADATA_COLUMNS
_CHUNK_BYTES = 1 << 19


class Segments(NamedTuple):
    """Columnar batch of document segments, each with a start offset, window count and text.

    ``text`` is None for segments already known to duplicate an earlier document.
    """

    doc_id: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    text: pa.Array | None

    @staticmethod
    def concat(parts: Sequence["Segments"]) -> "Segments":
        *metadata, texts = zip(*parts)
        return Segments(*map(np.concatenate, metadata), pa.concat_arrays(texts))

    def take(self, indices: np.ndarray) -> "Segments":
        return Segments(
            *(values[indices] for values in self[:_METADATA_COLUMNS]),
            self.text.take(indices)
        )

    def pack(self, group_sizes: np.ndarray, compress: bool) -> dict[str, pa.Array]:
        """Serialize consecutive groups of segments into one shuffle row per group."""
        metadata = to_binary_array(
            np.stack(self[:_METADATA_COLUMNS], axis=1), group_sizes * _METADATA_BYTES
        )
        text = pa.nulls(len(group_sizes), pa.binary())
        if self.text is not None:
            data, offsets = flatten_bytes(self.text)
            text = to_binary_array(
                data, np.diff(offsets[sizes_to_offsets(group_sizes)])
            )
        if compress:
            zstd_compress = zstandard.ZstdCompressor(level=2).compress
            metadata = _map_binary(
                lambda raw: zstd_compress(_transpose_bytes(raw, -1, _METADATA_BYTES)),
                metadata,
            )
            text = _map_binary(zstd_compress, text)
        return {"places": metadata, "text": text}

    @staticmethod
    def unpack(table: pa.Table, window: int, compressed: bool) -> "Segments":
        """Deserialize rows written by ``pack``. ``text`` must be null in all rows or in none."""
        metadata = table["places"].combine_chunks()
        text = table["text"].combine_chunks()
        if compressed:
            zstd_decompress = zstandard.ZstdDecompressor().decompress
            metadata = _map_binary(
                lambda raw: _transpose_bytes(zstd_decompress(raw), _METADATA_BYTES, -1),
                metadata,
            )
            text = _map_binary(zstd_decompress, text)
        doc_id, start, n_windows = (
            flatten_bytes(metadata)[0].view(np.int64).reshape(-1, _METADATA_COLUMNS).T
        )
        if text.null_count:
            return Segments(doc_id, start, n_windows, None)
        text = to_binary_array(flatten_bytes(text)[0], n_windows + window - 1)
        return Segments(doc_id, start, n_windows, text)

    def anchors(self, window: int) -> np.ndarray:
        """Recompute the segments' anchors, which is cheaper than shuffling them."""
        data, offsets = flatten_bytes(self.text)
        anchor_chunks = []
        for rows in slice_by_size(np.diff(offsets), _CHUNK_BYTES):
            base_offset = offsets[rows.start]
            hashes = np.append(
                _hash_anchors(data[base_offset : offsets[rows.stop]]), np.uint64(0)
            )
            bounds = (offsets[rows] - base_offset)[:, None] + [
                0,
                window - ANCHOR_BYTES + 1,
            ]
            anchor_chunks.append(np.minimum.reduceat(hashes, bounds.ravel())[::2])
        return np.concatenate(anchor_chunks)


def split_into_segments(
    docs: pa.RecordBatch, window: int, hot_anchors: np.ndarray
) -> tuple[Segments, np.ndarray]:
    """Split texts of at least ``window`` bytes into segments, each with a partition key.

    The key is normally the anchor. To reduce skew, windows with a hot anchor are keyed by a hash
    of all their bytes instead, which distributes a frequent phrase by its surrounding context.
    """
    data, offsets = flatten_bytes(docs["text"])
    keys = _sliding_minimum(_hash_anchors(data), window - ANCHOR_BYTES + 1)
    if len(hot_anchors):
        nearest_hot_anchors = hot_anchors.take(
            np.searchsorted(hot_anchors, keys), mode="clip"
        )
        hot_indices = np.flatnonzero(nearest_hot_anchors == keys)
        for shift in (*range(0, window - 8, 8), window - 8):
            keys[hot_indices] = mix64(
                keys[hot_indices] ^ _uint64_view(data)[hot_indices + shift]
            )

    last_window_starts = offsets[1:] - window
    is_boundary = np.ones(len(keys) + 1, bool)
    np.not_equal(keys[1:], keys[:-1], out=is_boundary[1:-1])
    is_boundary[offsets[:-1]] = is_boundary[last_window_starts + 1] = True
    boundaries = np.flatnonzero(is_boundary)
    n_segments = -(-np.diff(boundaries) // _MAX_WINDOWS_PER_SEGMENT)
    starts = np.repeat(
        boundaries[:-1], n_segments
    ) + _MAX_WINDOWS_PER_SEGMENT * concat_ranges(0, n_segments)
    n_windows = np.diff(starts, append=len(keys))

    doc_indices = np.searchsorted(offsets, starts, side="right") - 1
    in_bounds = starts <= last_window_starts[doc_indices]
    starts = starts[in_bounds]
    n_windows = n_windows[in_bounds]
    doc_indices = doc_indices[in_bounds]
    segments = Segments(
        docs["doc_id"].to_numpy()[doc_indices],
        docs["origin"].to_numpy()[doc_indices] + starts - offsets[doc_indices],
        n_windows,
        to_binary_array(
            data[concat_ranges(starts, n_windows + window - 1)], n_windows + window - 1
        ),
    )
    return segments, keys[starts]


def _map_binary(func: Callable[[bytes], bytes], values: pa.Array) -> pa.Array:
    return pa.array(
        (func(value.as_py()) if value.is_valid else None for value in values),
        pa.binary(),
    )


def _transpose_bytes(raw: bytes, *shape: int) -> bytes:
    """Transpose a byte matrix. Grouping bytes by significance helps small integers compress."""
    return np.frombuffer(raw, np.uint8).reshape(shape).T.tobytes()


def _uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a zero-copy view of the uint64 starting at each byte offset."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def _hash_anchors(data: np.ndarray) -> np.ndarray:
    word_hashes = _uint64_view(data) * np.uint64(0x9E3779B97F4A7C15)
    word_hashes ^= word_hashes >> np.uint64(32)
    return word_hashes[:-8] * np.uint64(0xBF58476D1CE4E5B9) + word_hashes[8:]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
