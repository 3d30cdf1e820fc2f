"""The CGK random-walk embedding of edit distance (Chakraborty, Goldenberg and Koucký, 2016).

A walk starts at the beginning of a text. At each step it emits the current character, and a shared
random bit, indexed by the step and that character, decides whether it advances. After an edit, the
walks over two texts diverge until they realign on corresponding characters, and then emit the same
output again. A small edit distance therefore gives a small Hamming distance between embeddings.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from vigilmesh.llm.arrays import to_code_points, mix64

SAMPLES_PER_BAND = 4

# A sample is a 16-bit hash of this many characters, starting at the walk's current position.
_CONTEXT_LENGTH = 8
_PADDING_CHAR = chr(0xFFFF)
# Period of the random bit sequence, chosen so that uint16 indices wrap around with it.
_PERIOD = 1 << 16
# Every band samples the last quarter of its walk, so a common prefix alone rarely matches a band.
_LAST_SAMPLE_RATIO = 4 / 3
_NUM_SAMPLE_LEVELS = 80
_TEXT_BATCH_SIZE = 128
_BLOCK_SIZE = 256


@dataclass(frozen=True)
class EditEmbedding:
    """Independent random walks, one per LSH band. Equal settings give comparable fingerprints."""

    walks: int = 16
    seed: int = 0

    def fingerprints(self, texts: list[str]) -> np.ndarray:
        """Return one row of 16-bit samples per text, ordered by band."""
        return self.sample(texts)[0].reshape(len(texts), self.walks * SAMPLES_PER_BAND)

    def sample(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the sample hashes and their text positions, both indexed by (text, walk, sample)."""
        code_points, offsets = to_code_points(texts, _PADDING_CHAR * _CONTEXT_LENGTH)
        starts = offsets[:-1]
        lengths = np.diff(offsets) - _CONTEXT_LENGTH
        positions = np.empty((len(texts), self.walks, SAMPLES_PER_BAND), np.int64)
        longest_first = np.argsort(-lengths)
        for batch_start in range(0, len(texts), _TEXT_BATCH_SIZE):
            rows = longest_first[batch_start : batch_start + _TEXT_BATCH_SIZE]
            positions[rows] = self._walk(code_points, starts[rows], lengths[rows])
        hashes = self._random(1, (self.walks, SAMPLES_PER_BAND))
        for shift in range(_CONTEXT_LENGTH):
            hashes = mix64(
                hashes ^ code_points[starts[:, None, None] + positions + shift]
            )
        return hashes.astype("<u2"), positions

    def moves_on(self, walk: int, step: int, character: str) -> bool:
        """Return the shared random bit that decides whether a walk advances past ``character``."""
        phase = self._phases(np.array([ord(character)]))[0] + self._walk_phases[walk]
        return bool(self._stays[(phase + step) % _PERIOD] == 1)

    def sampled_steps(self, lengths: np.ndarray) -> np.ndarray:
        """Return the steps to sample, indexed by (text, walk, sample).

        Each is the highest candidate step that the walk is expected to reach, at about two steps
        per character. Texts of similar length are mostly sampled at the same steps.
        """
        candidate_steps = self._ladders.reshape(-1, _NUM_SAMPLE_LEVELS)
        steps = [
            levels[np.searchsorted(levels[1:], 2 * lengths)]
            for levels in candidate_steps
        ]
        return (
            np.stack(steps, axis=1)
            .astype(np.int64)
            .reshape(-1, self.walks, SAMPLES_PER_BAND)
        )

    @cached_property
    def _ladders(self) -> np.ndarray:
        """The candidate steps for each sample, in ascending order.

        Candidates follow the jumps of a jump consistent hash, so the highest one reached is uniform
        over a walk of any length. A band's last sample uses geometric spacing to stay near the end.
        """
        draws = (
            self._random(2, (self.walks, SAMPLES_PER_BAND, _NUM_SAMPLE_LEVELS)) + 1.0
        ) / 2.0**64
        steps = np.zeros_like(draws)
        for level in range(1, _NUM_SAMPLE_LEVELS):
            steps[..., level] = (steps[..., level - 1] + 1) // draws[..., level]
        steps[:, -1, 1:] = (
            _LAST_SAMPLE_RATIO ** (np.arange(_NUM_SAMPLE_LEVELS - 1) + draws[:, -1, :1])
            // 1
        )
        return steps

    def _random(self, stream: int, shape: tuple[int, ...]) -> np.ndarray:
        stream_seed = mix64(mix64(np.array([self.seed])) + np.uint64(stream))
        return mix64(stream_seed + np.arange(np.prod(shape), dtype=np.uint64)).reshape(
            shape
        )

    @staticmethod
    def _phases(code_points: np.ndarray) -> np.ndarray:
        """Hash each code point to its offset in the shared random bit sequence."""
        return mix64(code_points).view(np.int64) & _PERIOD - 1

    @cached_property
    def _walk_phases(self) -> np.ndarray:
        return np.arange(self.walks) * (_PERIOD // self.walks)

    @cached_property
    def _stays(self) -> np.ndarray:
        """For each bit index, the number of steps up to and including the next advance."""
        advance_indices = np.flatnonzero(
            np.tile(self._random(0, (_PERIOD,)) >> np.uint64(63), 4)
        )
        indices = np.arange(3 * _PERIOD)
        return (
            advance_indices[np.searchsorted(advance_indices, indices)] - indices + 1
        ).astype(np.uint8)

    @cached_property
    def _after_move(self) -> np.ndarray:
        """For each bit index, the index that follows the walk's next advance."""
        return (np.arange(_PERIOD) + self._stays[:_PERIOD]).astype(np.uint16)

    def _walk(
        self, code_points: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each walk's position at its sampled steps. Texts must be sorted longest first."""
        target_steps = self.sampled_steps(lengths) + self._walk_phases[:, None]
        positions = np.broadcast_to(lengths[:, None, None], target_steps.shape).copy()
        steps = np.tile(self._walk_phases, (len(lengths), 1))
        for block_start in range(0, lengths[0], _BLOCK_SIZE):
            num_active = np.count_nonzero(lengths > block_start)
            steps = steps[:num_active]
            target_steps = target_steps[:num_active]
            block_indices = (
                starts[:num_active]
                + np.arange(block_start, block_start + _BLOCK_SIZE + 1)[:, None]
            )
            phases = self._phases(code_points.take(block_indices, mode="clip"))
            arrival_steps = self._arrivals(
                steps.T.astype(np.uint16), phases.astype(np.uint16)
            )
            end_steps = steps + arrival_steps[-1].T

            in_block = (target_steps >= steps[..., None]) & (
                target_steps < end_steps[..., None]
            )
            text, walk, sample = np.nonzero(in_block)
            relative_steps = target_steps[text, walk, sample] - steps[text, walk]
            offsets = np.zeros_like(text)
            for stride in _BLOCK_SIZE >> np.arange(1, _BLOCK_SIZE.bit_length()):
                offsets += stride * (
                    arrival_steps[offsets + stride, walk, text] <= relative_steps
                )
            positions[text, walk, sample] = np.minimum(
                block_start + offsets, lengths[text]
            )
            steps = end_steps
        return positions

    def _arrivals(self, steps: np.ndarray, phases: np.ndarray) -> np.ndarray:
        """Return the steps from a block's start to each position, indexed by (position, walk, text).

        A character's first bit index is the index after the previous advance, shifted by the phase
        difference between the two characters.
        """
        bit_indices = np.empty((len(phases), *steps.shape), np.uint16)
        bit_indices[0], bit_indices[1:] = (
            steps + phases[0],
            np.diff(phases, axis=0)[:, None],
        )
        advance = self._after_move.take
        for current, following in pairwise(bit_indices):
            following += advance(current)
        bit_indices -= phases[:, None]
        return bit_indices - bit_indices[0]
