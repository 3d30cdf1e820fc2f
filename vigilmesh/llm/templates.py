"""Tokenize texts into hashed sequences, either verbatim or as templates with typed placeholders."""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pandas as pd

from vigilmesh.llm.arrays import (
    CODE_POINT_TABLE_SIZE,
    to_code_points,
    mix64,
    hash_words,
)

WORD, NUMBER, NAME, UNIT = range(4)

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
# Plurals ending in "s" are matched too.
UNIT_WORDS = """
    millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch inches foot
    feet yard mile acre hectare milligram gram kilogram ton tonne ounce pound milliliter liter
    millilitre litre cup pint quart gallon second minute hour day week month year degree percent
    cent dollar euro rupee yen yuan watt kilowatt volt joule calorie byte megabyte gigabyte
""".split()
# Treated as units only when they directly follow a number.
UNIT_ABBREVIATIONS = """
    mm cm m km ft yd mi mg g kg t oz lb lbs ml l gal ms s sec min h hr hrs mph kph w kw kwh v j
    kcal kb mb gb usd eur gbp
""".split()

_GAP, _LETTER, _DIGIT, _UNIT_SIGN, _IDEOGRAPH = range(5)
_UNIT_ABBREVIATION_KIND = 4


@dataclass(frozen=True)
class Tokens:
    """A batch of tokenized texts: the kind and hash of each token, and the offset of each text."""

    kinds: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def symbols(self) -> np.ndarray:
        """Return the hashes to match on: the value hash for words, the kind's for placeholders."""
        return np.where(
            self.kinds == WORD, self.values, mix64(np.arange(4)).take(self.kinds)
        )


class Canonicaliser:
    """Tokenize texts into words, numbers, unit signs and ideographs, ignoring case and punctuation.

    Any capitalised word is treated as a name, since even a sentence-initial word may be one.
    Adjacent names or numbers ("Mary Ann", "twenty-one") collapse into a single placeholder.
    """

    def __init__(self) -> None:
        self.classes, self.lower_case = _build_character_tables()
        kind_by_word = (
            dict.fromkeys(NUMBER_WORDS, NUMBER)
            | dict.fromkeys([*UNIT_WORDS, *(f"{unit}s" for unit in UNIT_WORDS)], UNIT)
            | dict.fromkeys(UNIT_ABBREVIATIONS, _UNIT_ABBREVIATION_KIND)
        )
        code_points, offsets = to_code_points(list(kind_by_word))
        self.listed_words = pd.Index(hash_words(code_points, np.diff(offsets)))
        self.listed_kinds = np.array([*kind_by_word.values(), WORD], np.int8)

    def views(self, texts: list[str]) -> tuple[Tokens, Tokens]:
        """Return the verbatim tokens and the template tokens of ``texts``."""
        code_points, offsets = to_code_points(texts, "\n\n")
        classes = self.classes.take(code_points, mode="clip")
        between_digits = (
            np.flatnonzero((classes[:-2] == _DIGIT) & (classes[2:] == _DIGIT)) + 1
        )
        classes[
            between_digits[np.isin(code_points[between_digits], [ord("."), ord(",")])]
        ] = _DIGIT

        in_token = classes != _GAP
        is_start = in_token & (
            (classes != np.roll(classes, 1)) | (classes >= _UNIT_SIGN)
        )
        starts = np.flatnonzero(is_start)
        lowered = self.lower_case.take(code_points[in_token])
        lowered_starts = np.flatnonzero(is_start[in_token])
        lengths = np.diff(lowered_starts, append=len(lowered))
        hashes = hash_words(lowered, lengths)

        is_adjacent = np.zeros(len(starts), bool)
        is_adjacent[1:] = starts[1:] - starts[:-1] - lengths[:-1] <= 1
        kinds = self._kinds(
            hashes,
            classes[starts],
            lowered[lowered_starts] != code_points[starts],
            is_adjacent,
        )
        # Keep only the last token in a run of names or numbers, so "Does Tom" resolves to "Tom".
        is_run_end = ~np.roll(
            is_adjacent & (kinds == np.roll(kinds, 1)) & (kinds != WORD), -1
        )
        return (
            Tokens(np.zeros_like(kinds), hashes, np.searchsorted(starts, offsets)),
            Tokens(
                kinds[is_run_end],
                hashes[is_run_end],
                np.searchsorted(starts[is_run_end], offsets),
            ),
        )

    def _kinds(
        self,
        hashes: np.ndarray,
        classes: np.ndarray,
        is_capitalised: np.ndarray,
        is_adjacent: np.ndarray,
    ) -> np.ndarray:
        kinds = self.listed_kinds[self.listed_words.get_indexer(hashes)]
        kinds[classes == _DIGIT] = NUMBER
        kinds[classes == _UNIT_SIGN] = UNIT
        abbrev_idx = np.flatnonzero(kinds == _UNIT_ABBREVIATION_KIND)
        kinds[abbrev_idx] = np.where(
            is_adjacent[abbrev_idx] & (kinds[abbrev_idx - 1] == NUMBER), UNIT, WORD
        )
        kinds[is_capitalised & (kinds == WORD)] = NAME
        return kinds


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Lo" and unicodedata.east_asian_width(character) == "W":
        return _IDEOGRAPH
    if category == "Sc" or character in "%°":
        return _UNIT_SIGN
    return {"L": _LETTER, "M": _LETTER, "N": _DIGIT}.get(category[0], _GAP)


def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    characters = [chr(code_point) for code_point in range(CODE_POINT_TABLE_SIZE)]
    classes = np.array(
        [_classify_character(character) for character in characters], np.uint8
    )
    return classes, np.array(
        [ord(character.lower()[0]) for character in characters], np.uint32
    )
