"""Vectorized word tokenization and character n-gram hashing for text in any Unicode script."""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np

from tenderloom.llm.batches import Texts, mix64, lengths_to_offsets, concat_ranges

_WORD_BOUNDARY = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# The first four Unicode planes contain all letters, marks and digits, except for one block of variation selectors.
_CODE_POINT_LIMIT = 0x40000


@dataclass(frozen=True)
class Alphabet:
    """Lookup tables from code point to character class (`kind`, 0 for non-word characters) and lowercase (`lower`)."""

    kind: np.ndarray
    lower: np.ndarray


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts. A word is a maximal run of code points of one character class, lowercased.

    Text `i` contains words `offsets[i]` to `offsets[i + 1]`. For each word, `start` is its position in the text and
    `entry` is its index in the deduplicated `vocabulary`, so each distinct word is processed only once.
    """

    vocabulary: Texts
    entry: np.ndarray
    start: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts, alphabet: Alphabet) -> "Words":
        """Tokenize `texts` into lowercase words."""
        code_points = texts.points.astype(np.intp)
        char_classes = alphabet.kind.take(code_points, mode="clip")
        lowercased = Texts(alphabet.lower.take(code_points, mode="clip"), texts.offsets)
        runs = lowercased.cut(char_classes[:-1] != char_classes[1:])
        word_run_indices = np.flatnonzero(char_classes[runs.offsets[:-1]])
        starts = runs.offsets[word_run_indices]
        offsets = np.searchsorted(starts, texts.offsets)
        return cls(
            *runs.distinct(word_run_indices),
            starts - np.repeat(texts.offsets[:-1], np.diff(offsets)),
            offsets
        )

    def only(self, vocab_mask: np.ndarray) -> "Words":
        """Filter the words using a boolean mask over the vocabulary."""
        mask = vocab_mask[self.entry]
        return Words(
            self.vocabulary,
            self.entry[mask],
            self.start[mask],
            lengths_to_offsets(mask)[self.offsets],
        )

    def text_numbers(self) -> np.ndarray:
        """Return the index of each word's source text."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def hash_character_ngrams(
    words: Texts, sizes: range, num_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, yield the word index and `num_bits`-bit hash of every character n-gram.

    Words are padded with a boundary character at each end to distinguish prefixes and suffixes from inner n-grams.
    """
    lengths = words.lengths + 2
    offsets = lengths_to_offsets(lengths)
    padded = np.full(offsets[-1], _WORD_BOUNDARY, np.uint64)
    padded[concat_ranges(offsets[:-1] + 1, words.lengths)] = words.points
    word_indices = np.repeat(np.arange(len(words)), lengths)
    remaining_chars = offsets[1:][word_indices] - np.arange(len(padded))
    hashes = np.ones(len(padded) + 1, np.uint64)
    for size in range(1, sizes.stop):
        hashes = hashes[:-1] * _HASH_MULTIPLIER + padded[size - 1 :]
        if size in sizes:
            valid_starts = np.flatnonzero(remaining_chars >= size)
            yield word_indices[valid_starts], (
                mix64(hashes[valid_starts]) >> np.uint64(64 - num_bits)
            ).view(np.int64)


def build_alphabet(char_classes: np.ndarray) -> Alphabet:
    """Build an `Alphabet` from an array of character classes aligned with `unicode_classes`."""
    return Alphabet(char_classes.astype(np.uint8), _build_lowercase_table())


@cache
def unicode_classes() -> np.ndarray:
    """Return the first letter of each code point's general category, such as L for letters and M for marks."""
    return np.array(
        [
            unicodedata.category(chr(code_point))[0]
            for code_point in range(_CODE_POINT_LIMIT)
        ]
    )


@cache
def _build_lowercase_table() -> np.ndarray:
    return np.array(
        [ord(chr(code_point).lower()[0]) for code_point in range(_CODE_POINT_LIMIT)],
        np.uint32,
    )
