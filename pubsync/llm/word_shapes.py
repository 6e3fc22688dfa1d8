"""Tokenization and word-shape feature extraction for a sequence tagger.

A token is a run of letters and digits, or any other single non-space character. Its *shape*
encodes its character classes, how it begins, its length, and whether it is adjacent to the previous
token: "a capitalized word after a space", "four digits", "a dash". A token's features are the
shapes, shape bigrams and trigrams, and frequent words at fixed offsets from it.
"""

from __future__ import annotations

import functools
import sys
import unicodedata
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd

from pubsync.llm.arrays import ranges

# For each token attribute, the relative offsets at which it is used as a feature.
FEATURE_TEMPLATES = {
    "shape": (-2, -1, 0, 1, 2),
    "pair": (0, 1),
    "triple": (-2, -1, 0, 1, 2, 3, 4),
    "word": (-4, -3, -2, -1, 0, 1, 2, 3),
}
# Context window size on each side of a token. A trigram is stored at its last token.
CONTEXT_RADIUS = 4

_SPACE = 0
_LOWER = 1
_UPPER = 2
_DIGIT = 4
_MARK = 8
# Character class for each Unicode category, keyed by the category's name or first letter.
_CATEGORIES = {"Zs": _SPACE, "Lu": _UPPER, "Nd": _DIGIT, "L": _LOWER, "M": _LOWER}
_SHAPE_BITS = 20
_MAX_WORD_CHARS = 8


@functools.cache
def _classes() -> np.ndarray:
    """Build the character class lookup table. Code points outside the BMP map to `_MARK`."""
    categories = map(unicodedata.category, map(chr, range(1 << 16)))
    table = np.full(sys.maxunicode + 1, _MARK, np.uint8)
    table[: 1 << 16] = [
        _CATEGORIES.get(name, _CATEGORIES.get(name[0], _MARK)) for name in categories
    ]
    table[list(b"\t\r\v\f")] = _SPACE
    return table


class Tokens:
    """A tokenized batch of texts. ``starts`` and ``ends`` are offsets into the concatenated texts.

    ``text_bounds`` holds each text's start offset, and ``bounds`` the index of its first token.
    """

    def __init__(self, texts: list[str]):
        self._chars = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        self._classes = _classes()[self._chars]
        self.text_bounds = np.cumsum([0, *map(len, texts)])
        is_non_space = self._classes != _SPACE
        in_word = is_non_space & (self._classes != _MARK)
        is_boundary = np.ones(len(self._chars) + 1, bool)
        is_boundary[1:-1] = ~(in_word[1:] & in_word[:-1])
        is_boundary[self.text_bounds] = True
        self.starts = np.flatnonzero(is_non_space & is_boundary[:-1])
        self.ends = np.flatnonzero(is_non_space & is_boundary[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self, token_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each token."""
        return np.searchsorted(self.bounds, token_indices, "right") - 1

    def _shapes(
        self, token_indices: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        starts = self.starts[token_indices]
        ends = self.ends[token_indices]
        first_class = self._classes[starts].astype(np.int64)
        class_mask = np.bitwise_or.reduceat(
            self._classes[starts[0] : ends[-1]], starts - starts[0]
        )
        length = np.minimum(ends - starts, np.where(class_mask & _DIGIT, 24, 3))
        detail = np.where(first_class == _MARK, self._chars[starts] % 1_021, length)
        is_adjacent = (starts == self.ends[token_indices - 1]) & (
            token_indices > self.bounds[text_indices]
        )
        return detail << 9 | first_class << 5 | class_mask << 1 | is_adjacent

    def _words(self, token_indices: np.ndarray) -> np.ndarray:
        """Return a case-insensitive hash of each word's prefix, or 1 for non-word tokens."""
        starts = self.starts[token_indices]
        last_offsets = self.ends[token_indices] - 1
        hashes = np.minimum(last_offsets - starts, _MAX_WORD_CHARS)
        for offset in range(_MAX_WORD_CHARS):
            hashes = hashes * 1_000_003 + (
                self._chars[np.minimum(starts + offset, last_offsets)] | 0x20
            )
        return np.where(self._classes[starts] <= _UPPER, hashes, 1)

    def attributes(
        self, wanted: np.ndarray
    ) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Return an array per `FEATURE_TEMPLATES` attribute and the positions of ``wanted`` in them.

        ``wanted`` must hold token indices in ascending order. The arrays also include the context
        window of each token, with zero padding between texts.
        """
        if not len(wanted):
            return dict.fromkeys(FEATURE_TEMPLATES, wanted), wanted
        stops = np.minimum(wanted + CONTEXT_RADIUS + 1, len(self))
        starts = np.maximum(wanted - CONTEXT_RADIUS, np.append(0, stops[:-1]))
        token_indices = ranges(starts, stops - starts)
        text_indices = self.owners(token_indices)
        positions = np.cumsum(
            1 + CONTEXT_RADIUS * (np.diff(text_indices, prepend=-1) > 0)
        )
        shape, word = np.zeros((2, positions[-1] + CONTEXT_RADIUS + 1), np.int64)
        shape[positions], word[positions] = self._shapes(
            token_indices, text_indices
        ), self._words(token_indices)
        bigram = np.roll(shape, 1) << _SHAPE_BITS | shape
        trigram = np.roll(bigram, 1) << _SHAPE_BITS | shape
        arrays = {"shape": shape, "pair": bigram, "triple": trigram, "word": word}
        return arrays, positions[np.searchsorted(token_indices, wanted)]


@dataclass(frozen=True)
class Vocabulary:
    """The known values of each attribute. Rarer values share one out-of-vocabulary feature."""

    known: Mapping[str, pd.Index]

    @classmethod
    def of(cls, tokens: Tokens, min_count: int) -> Vocabulary:
        """Build a vocabulary from the values that occur at least ``min_count`` times."""
        arrays, _ = tokens.attributes(np.arange(len(tokens)))
        value_counts = {
            name: np.unique(values, return_counts=True)
            for name, values in arrays.items()
        }
        return cls(
            {name: pd.Index(v[n >= min_count]) for name, (v, n) in value_counts.items()}
        )

    def __len__(self) -> int:
        return sum(
            len(FEATURE_TEMPLATES[name]) * (len(known) + 1)
            for name, known in self.known.items()
        )

    def features(self, tokens: Tokens, wanted: np.ndarray | None = None) -> np.ndarray:
        """Return one row of feature ids per template, for the ``wanted`` tokens (default: all)."""
        arrays, positions = tokens.attributes(
            np.arange(len(tokens)) if wanted is None else wanted
        )
        features, base_id = [], 0
        for name, offsets in FEATURE_TEMPLATES.items():
            value_ids = self.known[name].get_indexer(arrays[name]) + 1
            for offset in offsets:
                features.append(base_id + value_ids[positions + offset])
                base_id += len(self.known[name]) + 1
        return np.stack(features)
