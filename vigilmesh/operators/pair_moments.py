"""Mergeable moments for every pair of columns in a numeric block.

Each column is shifted by an origin taken from its own values. A constant column then has exactly
zero variance, and a column of large, nearly equal values keeps its precision.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Rows with missing values are expanded to one value per pair, in chunks of this many values.
_MAX_CELLS_PER_CHUNK = 2**18


class PairMoments(NamedTuple):
    """Per-pair row count, column origins and mean offsets, and sums of centred products."""

    n: np.ndarray
    origin_x: np.ndarray
    origin_y: np.ndarray
    offset_x: np.ndarray
    offset_y: np.ndarray
    xx: np.ndarray
    yy: np.ndarray
    xy: np.ndarray

    @classmethod
    def empty(cls, n_pairs: int) -> "PairMoments":
        return cls(*np.zeros((len(cls._fields), n_pairs)))

    def merge(self, other: "PairMoments") -> "PairMoments":
        n = self.n + other.n
        origin_x = np.where(self.n, self.origin_x, other.origin_x)
        origin_y = np.where(self.n, self.origin_y, other.origin_y)
        dx = (other.origin_x - origin_x) + (other.offset_x - self.offset_x)
        dy = (other.origin_y - origin_y) + (other.offset_y - self.offset_y)
        other_fraction = other.n / np.maximum(n, 1)
        weight = self.n * other_fraction
        return PairMoments(
            n,
            origin_x,
            origin_y,
            self.offset_x + dx * other_fraction,
            self.offset_y + dy * other_fraction,
            self.xx + other.xx + weight * dx * dx,
            self.yy + other.yy + weight * dy * dy,
            self.xy + other.xy + weight * dx * dy,
        )


def block_moments(block: np.ndarray) -> Iterator[PairMoments]:
    """Yield moments for complete rows (one matrix product), then for rows with missing values."""
    i, j = np.triu_indices(block.shape[1], k=1)
    is_finite = np.isfinite(block)
    is_complete = is_finite.all(axis=1)
    if is_complete.any():
        n, origin, offset, centred = _centre_columns(
            block[is_complete], is_finite[is_complete]
        )
        sums = centred.T @ centred
        yield PairMoments(
            n[i],
            origin[i],
            origin[j],
            offset[i],
            offset[j],
            sums[i, i],
            sums[j, j],
            sums[i, j],
        )
    incomplete_rows = np.where(is_finite, block, 0.0)[~is_complete]
    is_finite = is_finite[~is_complete]
    chunk_size = max(1, _MAX_CELLS_PER_CHUNK // len(i))
    for chunk in (
        slice(start, start + chunk_size)
        for start in range(0, len(incomplete_rows), chunk_size)
    ):
        both_finite = is_finite[chunk, i] & is_finite[chunk, j]
        n, origin_x, offset_x, x = _centre_columns(
            incomplete_rows[chunk, i], both_finite
        )
        _, origin_y, offset_y, y = _centre_columns(
            incomplete_rows[chunk, j], both_finite
        )
        products = (
            (left * right).sum(axis=0) for left, right in ((x, x), (y, y), (x, y))
        )
        yield PairMoments(n, origin_x, origin_y, offset_x, offset_y, *products)


def _centre_columns(
    values: np.ndarray, valid_mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the count, origin, mean offset and deviations of each column's valid cells."""
    n = valid_mask.sum(axis=0)
    origin = values[valid_mask.argmax(axis=0), np.arange(values.shape[1])]
    offsets = (values - origin) * valid_mask
    mean_offset = offsets.sum(axis=0) / np.maximum(n, 1)
    return n, origin, mean_offset, (offsets - mean_offset) * valid_mask
