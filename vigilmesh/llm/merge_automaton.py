"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE produces.

The construction follows Berglund, Martens and van der Merwe (2024). It starts from a single state
that accepts any sequence of base symbols, then applies each merge ``u v -> uv`` in order:

- every path ``u, v`` gets a direct arc labelled ``uv``;
- arcs labelled ``u`` are redirected to a new copy of their target state that has no arc ``v``.

All arcs with the same label share a target state, and each state is missing only a few labels. A
state has an arc for a token if it had one for the token's left part when the token was created.
Columns are therefore assigned so that each token and all its later extensions form a contiguous
range. Each merge then removes one range, and the transition table stores each state as its removed
ranges (gaps).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

from vigilmesh.errors import InputError
from vigilmesh.llm.arrays import sizes_to_offsets, concat_ranges

# Sentinel that also indexes the last entry of the per-token tables, which is the start of a word.
_NO_TOKEN = -1

Merge = tuple[int, int, int]


class MergeAutomaton(NamedTuple):
    """The DFA transition table, plus a trie for finding the tokens that match at a position."""

    # Indexed by token: its target state, its column, its length in base symbols, and the longest
    # token that is a proper prefix of it.
    target: np.ndarray
    column: np.ndarray
    length: np.ndarray
    shorter: np.ndarray
    # Sorted ranges of the table cells ``state << 32 | column`` that have no arc.
    gap_starts: np.ndarray
    gap_ends: np.ndarray
    # Trie edge i has key ``node << 32 | symbol`` and leads to node i + 1, which may end a token.
    trie_edges: pd.Index
    trie_tokens: np.ndarray

    def has_arc(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        cells = states << 32 | self.column[tokens]
        return (
            cells
            >= self.gap_ends[np.searchsorted(self.gap_starts, cells, side="right") - 1]
        )

    def encode(
        self, symbols: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize concatenated non-empty words; return the tokens and the token count per word.

        Each word greedily takes the longest token that has an arc and backtracks if there is none.
        Each prefix has exactly one path, so no position is entered twice and runtime is linear.
        """
        offsets = sizes_to_offsets(sizes + 1)
        padded = np.full(offsets[-1], _NO_TOKEN)
        padded[concat_ranges(offsets[:-1], sizes)] = symbols
        candidates = self._longest_labels(padded)
        incoming, outgoing = np.full((2, len(padded)), _NO_TOKEN, np.int32)
        cursors = offsets[:-1].copy()
        while len(cursors):
            tokens = candidates[cursors]
            previous = incoming[cursors]
            outgoing[cursors], candidates[cursors] = tokens, self.shorter[tokens]
            must_backtrack = tokens == _NO_TOKEN
            can_advance = ~must_backtrack & self.has_arc(self.target[previous], tokens)
            cursors += (
                can_advance * self.length[tokens]
                - must_backtrack * self.length[previous]
            )
            incoming[cursors[can_advance]] = tokens[can_advance]
            cursors = cursors[padded[cursors] != _NO_TOKEN]
        token_starts = np.flatnonzero(outgoing != _NO_TOKEN)
        return outgoing[token_starts], np.diff(np.searchsorted(token_starts, offsets))

    def _longest_labels(self, symbols: np.ndarray) -> np.ndarray:
        longest = np.full(len(symbols), _NO_TOKEN, np.int32)
        starts = np.flatnonzero(symbols != _NO_TOKEN)
        nodes, depth = np.zeros(len(starts), np.int64), 0
        while len(starts):
            edges = self.trie_edges.get_indexer(nodes << 32 | symbols[starts + depth])
            matched = np.flatnonzero(edges >= 0)
            starts, edges = starts[matched], edges[matched]
            longest[starts] = self.trie_tokens[edges]
            nodes, depth = edges + 1, depth + 1
        return longest


def compile_merges(alphabet: Sequence[int], merges: Sequence[Merge]) -> MergeAutomaton:
    """Build the DFA from base token IDs and ``(left, right, merged)`` merges in rank order."""
    col_start, col_end = _assign_column_ranges(alphabet, merges)
    token_symbols = {token: (token,) for token in alphabet}
    # A state is represented by the tuple of column ranges for which it has no arcs.
    target: dict[int, tuple] = dict.fromkeys(alphabet, ())
    for left, right, merged in merges:
        gap = (col_start[right], col_end[right])
        col_end[left] = col_start[merged]
        if left not in target or right not in target:
            continue
        if any(low <= gap[0] < high for low, high in target[left]):
            continue
        token_symbols[merged] = token_symbols[left] + token_symbols[right]
        target[merged] = target[right]
        target[left] += (gap,)

    state_ids = {
        gaps: index for index, gaps in enumerate(dict.fromkeys([(), *target.values()]))
    }
    rows = [
        np.array(gaps, np.int64).reshape(-1, 2) + (n << 32)
        for gaps, n in state_ids.items()
    ]
    gaps = np.concatenate([[[-1, -1]], *rows])
    gaps = gaps[np.argsort(gaps[:, 0])]
    edges, trie_tokens, prefixes = _build_label_trie(token_symbols)

    def to_token_table(values: dict[int, int], default: int = 0) -> np.ndarray:
        table = np.full(max(col_start) + 2, default)
        table[list(values)] = list(values.values())
        return table

    return MergeAutomaton(
        target=to_token_table(
            {token: state_ids[state] for token, state in target.items()}
        ),
        column=to_token_table(col_start),
        length=to_token_table(
            {token: len(symbols) for token, symbols in token_symbols.items()}
        ),
        shorter=to_token_table(prefixes, _NO_TOKEN),
        gap_starts=gaps[:, 0].copy(),
        gap_ends=np.maximum.accumulate(gaps[:, 1]),
        trie_edges=pd.Index(edges),
        trie_tokens=np.array(trie_tokens, np.int32),
    )


def _assign_column_ranges(
    alphabet: Sequence[int], merges: Sequence[Merge]
) -> tuple[dict[int, int], dict[int, int]]:
    """Assign each token a column range, with the token first and its earliest extension last."""
    width = dict.fromkeys(alphabet, 1)
    for left, right, merged in merges:
        if left not in width or right not in width or merged in width:
            raise InputError("each merge must make a new token from two earlier ones")
        width[merged] = 1
    for left, _, merged in reversed(merges):
        width[left] += width[merged]

    starts = dict(
        zip(alphabet, sizes_to_offsets([width[token] for token in alphabet]).tolist())
    )
    remaining = dict(width)
    for left, _, merged in merges:
        remaining[left] -= width[merged]
        starts[merged] = starts[left] + remaining[left]
    return starts, {token: starts[token] + width[token] for token in starts}


def _build_label_trie(
    token_symbols: dict[int, tuple],
) -> tuple[list[int], list[int], dict[int, int]]:
    """Return the trie edges, each node's longest match, and each token's longest prefix token."""
    nodes: dict[int, int] = {}
    longest, prefixes = [_NO_TOKEN], {}
    for token in sorted(token_symbols, key=lambda token: len(token_symbols[token])):
        node = 0
        for symbol in token_symbols[token]:
            parent = node
            node = nodes.setdefault(node << 32 | symbol, len(nodes) + 1)
            if node == len(longest):
                longest.append(longest[parent])
        prefixes[token], longest[node] = longest[node], token
    return list(nodes), longest[1:], prefixes
