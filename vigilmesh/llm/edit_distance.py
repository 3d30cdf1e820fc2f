"""Exact threshold checks and lower bounds for the Levenshtein distance between texts."""

from collections import defaultdict

import numpy as np

from vigilmesh.llm.arrays import to_code_points

# After a mismatch, the greedy alignment searches _LOOKAHEAD characters for a match of length _ANCHOR.
_LOOKAHEAD, _ANCHOR = 64, 8
# Number of distinct symbols used for lower bounds. The value itself is reserved for padding.
_ALPHABET_SIZE = 255


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two texts is at most ``max_edits``."""
    if abs(len(left) - len(right)) > max_edits:
        return False
    # Strip the common prefix and suffix. Neither this nor reversing both texts changes the distance.
    for _ in range(2):
        prefix_len = _common_prefix_length(left, 0, right, 0)
        left = left[prefix_len:][::-1]
        right = right[prefix_len:][::-1]
    shorter, longer = sorted((left, right), key=len)
    return _is_within_limit_greedy(
        longer, shorter, max_edits
    ) or _is_within_limit_myers(longer, shorter, max_edits)


def symbols_of(text: str) -> np.ndarray:
    """Encode a text as one byte per code point. Collisions can only lower an edit distance."""
    return (to_code_points([text])[0] % _ALPHABET_SIZE).astype(np.uint8)


def edit_distance_lower_bounds(
    query: np.ndarray, candidates: list[np.ndarray], depth: int
) -> np.ndarray:
    """Return a lower bound on the edit distance from ``query`` to each candidate.

    All texts must be encoded with ``symbols_of``. Values never decrease along the diagonal that
    ends in the last cell of the DP matrix, so its value in row ``depth`` is a lower bound. The
    matrices are computed together using 64-row bit vectors (Myers, 1999). Each word lags one
    column behind the word above it, because it depends on that word's carries.
    """
    depth = min(depth, len(query))
    length_diffs = np.array([len(candidate) for candidate in candidates]) - len(query)
    widths = np.maximum(depth + length_diffs, 0)
    if not depth:
        return abs(length_diffs)
    num_words = -(-depth // 64)
    rows = np.arange(depth)
    match_masks = np.zeros((num_words, _ALPHABET_SIZE + 1), np.uint64)
    np.bitwise_or.at(
        match_masks, (rows // 64, query[:depth]), 1 << (rows % 64).astype(np.uint64)
    )
    word_offsets = np.arange(num_words)[:, None] * (_ALPHABET_SIZE + 1)

    num_steps = widths.max() + num_words - 1
    columns = np.full(
        (num_steps + num_words, len(candidates)), _ALPHABET_SIZE, np.uint8
    )
    for index, (candidate, width) in enumerate(zip(candidates, widths.tolist())):
        columns[num_words - 1 : num_words - 1 + width, index] = candidate[:width]

    # vp/vn and hp/hn mark the +1/-1 vertical and horizontal deltas; d0 marks zero diagonal deltas.
    vn = np.zeros((num_words, len(candidates)), np.uint64)
    vp, hp_carry, hn_carry = ~vn, vn.copy(), vn.copy()
    hp_carry[0] = 1
    last_hp, last_hn = np.zeros((2, num_steps + 1, len(candidates)), np.uint64)
    one, top_bit = np.uint64(1), np.uint64(63)
    for step in range(num_steps):
        eq = (
            match_masks.take(columns[step : step + num_words][::-1] + word_offsets)
            | hn_carry
        )
        d0 = ((eq & vp) + vp) ^ vp | eq | vn
        hp, hn = vn | ~(d0 | vp), vp & d0
        last_hp[step + 1], last_hn[step + 1] = hp[-1], hn[-1]
        hp_shifted = hp << one | hp_carry
        vp = hn << one | hn_carry | ~(d0 | hp_shifted)
        vn = hp_shifted & d0
        np.right_shift(hp[:-1], top_bit, out=hp_carry[1:])
        np.right_shift(hn[:-1], top_bit, out=hn_carry[1:])

    row_mask = (np.arange(num_steps + 1)[:, None] < widths + num_words) * np.uint64(
        1 << (depth - 1) % 64
    )
    increments, decrements = (
        np.count_nonzero(deltas & row_mask, axis=0) for deltas in (last_hp, last_hn)
    )
    return np.maximum(depth + increments - decrements, abs(length_diffs))


def _common_prefix_length(left: str, i: int, right: str, j: int) -> int:
    """Return the length of the common prefix of ``left[i:]`` and ``right[j:]``."""
    n = 0
    for stride in (256, 16, 1):
        while i + n + stride <= len(left) and right.startswith(
            left[i + n : i + n + stride], j + n
        ):
            n += stride
    return n


def _is_within_limit_greedy(left: str, right: str, max_edits: int) -> bool:
    """Try a linear-time greedy alignment. It confirms most near-duplicates; False is inconclusive."""
    i = j = edits = 0
    while i < len(left):
        for skip in range(min(max_edits - edits, len(left) - i, _LOOKAHEAD) + 1):
            match_pos = right.find(
                left[i + skip : i + skip + _ANCHOR], j, j + _LOOKAHEAD
            )
            if match_pos >= 0:
                break
        else:
            return False
        match_len = _common_prefix_length(left, i + skip, right, match_pos)
        i, j, edits = (
            i + skip + match_len,
            match_pos + match_len,
            edits + max(skip, match_pos - j),
        )
    return edits + len(right) - j <= max_edits


def _is_within_limit_myers(longer: str, shorter: str, max_edits: int) -> bool:
    """Check the edit distance with a banded bit-parallel algorithm (Myers, 1999).

    Only the band of the DP matrix reachable within ``max_edits`` is computed. A column is stored
    as its value in the ``top`` row and two bit vectors: ``vp`` marks the rows below where the value
    increases, and ``vn`` those where it decreases. Values never decrease along the diagonal that
    ends in the last cell, so the check exits early once that diagonal exceeds ``max_edits``.
    """
    length_diff = len(longer) - len(shorter)
    margin = (max_edits - length_diff) // 2
    stride = max_edits // 2 + 32
    top = bottom = top_value = vp = vn = 0

    def value_at(row: int) -> int:
        mask = (1 << row - top) - 1
        return top_value + (vp & mask).bit_count() - (vn & mask).bit_count()

    for start in range(0, len(shorter), stride):
        end = min(start + stride, len(shorter))
        new_top = max(start - margin, 0)
        top_value, vp, vn = value_at(new_top), vp >> new_top - top, vn >> new_top - top
        vp |= -1 << bottom - new_top
        top, bottom = new_top, min(end + length_diff + margin, len(longer))
        band_mask = (1 << bottom - top) - 1
        match_masks = defaultdict(int)
        for row, character in enumerate(longer[top:bottom]):
            match_masks[character] |= 1 << row

        for character in shorter[start:end]:
            eq = match_masks[character]
            d0 = ((eq & vp) + vp) ^ vp | eq | vn
            hp = (vn | ~(d0 | vp)) << 1 | 1
            vp, vn = ((vp & d0) << 1 | ~(d0 | hp)) & band_mask, hp & d0 & band_mask
        top_value += end - start
        if value_at(end + length_diff) > max_edits:
            return False
    return True
