"""Normalization and pre-tokenization of texts into words that byte-level BPE encodes separately."""

import json
import unicodedata
from collections.abc import Callable
from functools import partial

import numpy as np
import regex
from tokenizers import Tokenizer

from vigilmesh.llm.arrays import to_code_points

_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_OTHER_BYTES = sorted(set(range(256)) - set(_VISIBLE_BYTES))
# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 and up.
UNICODE_TO_BYTE = {byte: byte for byte in _VISIBLE_BYTES} | dict(
    enumerate(_OTHER_BYTES, 0x100)
)

# The pattern used by the ByteLevel pre-tokenizer when ``use_regex`` is enabled.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def token_bytes(token: str) -> bytes:
    return token.translate(UNICODE_TO_BYTE).encode("latin-1")


class WordSplitter:
    """Applies the added tokens, normalizer and pre-tokenizer of a ``tokenizer.json``.

    The tokenizers library is the reference implementation, but it is several times slower than
    Python's string functions. Those are used as a fast path where the output is identical: for
    common steps, on texts whose characters are old enough to be in every library's Unicode tables.
    """

    def __init__(self, description: dict):
        steps = {name: description[name] for name in ("normalizer", "pre_tokenizer")}
        model = {"type": "BPE", "vocab": {}, "merges": []}
        self.library = Tokenizer.from_str(json.dumps({**steps, "model": model}))
        self.normalizers = list(
            map(_build_normalizer, _flatten_steps(steps["normalizer"], "normalizers"))
        )
        pattern = _get_word_pattern(
            _flatten_steps(steps["pre_tokenizer"], "pretokenizers")
        )
        self.words = pattern and regex.compile(pattern)
        added_tokens = sorted(
            (token["content"] for token in description["added_tokens"]), key=len
        )
        self.added = regex.compile(
            f"({'|'.join(map(regex.escape, reversed(added_tokens))) or '(?!)'})"
        )
        category = unicodedata.ucd_3_2_0.category
        self.is_recent = np.array(
            [category(chr(code_point)) == "Cn" for code_point in range(0x10000)]
        )

    def split(self, text: str) -> list[str | bytes]:
        """Split a text into words, treating each added token as a single word."""
        words = []
        for index, segment in enumerate(self.added.split(text)):
            words += [segment] if index % 2 else self._split_plain(segment)
        return words

    def _split_plain(self, text: str) -> list[str] | list[bytes]:
        has_recent_chars = self.is_recent.take(
            to_code_points([text])[0], mode="clip"
        ).any()
        if self.words and all(self.normalizers) and not has_recent_chars:
            for normalize in self.normalizers:
                text = normalize(text)
            return self.words.findall(text, concurrent=False)
        if self.normalizers:
            text = self.library.normalizer.normalize_str(text)
        return [
            token_bytes(word)
            for word, _ in self.library.pre_tokenizer.pre_tokenize_str(text)
        ]


def is_byte_level(description: dict) -> bool:
    steps = _flatten_steps(description["pre_tokenizer"], "pretokenizers")
    return bool(steps) and steps[-1]["type"] == "ByteLevel"


def _flatten_steps(step: dict | None, sequence_key: str) -> list[dict]:
    return [] if step is None else step.get(sequence_key, [step])


def _lower_case(text: str) -> str:
    # The tokenizers library lowercases per character, so it never produces the final sigma form.
    return text.replace("Σ", "σ").lower()


def _build_normalizer(step: dict) -> Callable[[str], str] | None:
    match step:
        case {"type": "NFC"}:
            return partial(unicodedata.normalize, "NFC")
        case {"type": "Lowercase"}:
            return _lower_case
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            return partial(regex.compile(r"[^\S ]\s*| \s+").sub, " ")
    return None


def _get_word_pattern(steps: list[dict]) -> str | None:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if not regex.compile(pattern).groups:
            return pattern
    return None
