"""Text normalization and comparison helpers. "Space" always means U+0020."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from pubsync.functions import ColumnOrName, column

# Placeholder strings that upstream systems use for missing values.
PLACEHOLDERS = ("", "None", "Null")

# Maps each accented lowercase Latin letter to its base letter.
_BASE_LETTERS = {
    letter: parts[0]
    for letter in map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)])
    if letter.islower() and (parts := unicodedata.normalize("NFD", letter)) != letter
}


def normalize_for_comparison(text: ColumnOrName) -> Column:
    """Lowercase source text and trim trailing spaces for comparison."""
    return F.lower(F.rtrim(text))


def normalize_for_grouping(text: ColumnOrName) -> Column:
    """Lowercase a name and trim leading and trailing spaces for grouping."""
    return F.lower(F.trim(text))


def is_one_of(text: ColumnOrName, values: Iterable[str]) -> Column:
    """Check whether the text is in ``values``, ignoring case and trailing spaces."""
    return normalize_for_comparison(text).isin(
        [value.lower().rstrip(" ") for value in values]
    )


def contains_ignore_case(text: ColumnOrName, substring: str) -> Column:
    """Check whether the text contains ``substring``, ignoring case. Null input returns null."""
    return F.lower(text).contains(substring.lower())


def translate(text: Column, mapping: Mapping[str, str]) -> Column:
    """Look up the text in a small static mapping, returning null if the key is missing."""
    lookup_map = F.create_map(
        *(F.lit(value) for entry in mapping.items() for value in entry)
    )
    return F.try_element_at(lookup_map, text)


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def match_key(identifier: ColumnOrName) -> Column:
    """Normalize an identifier into a join key. Placeholders become null so they never match."""
    key = normalize_for_comparison(identifier)
    return F.when(~key.isin([placeholder.lower() for placeholder in PLACEHOLDERS]), key)


def placeholder_to_null(text: ColumnOrName) -> Column:
    """Replace exact placeholder matches with null, as stored in the ledger."""
    text = column(text)
    return F.when(~text.isin(*PLACEHOLDERS), text)


def title_key(title: ColumnOrName) -> Column:
    """Lowercase a title, collapse consecutive whitespace to a single space and trim both ends."""
    return normalize_for_grouping(F.regexp_replace(title, r"[ \t\r\n]+", " "))


def normalize_name(name: ColumnOrName) -> Column:
    """Normalize a personal name to lowercase, space-separated words without accents.

    Handles both precomposed and decomposed Unicode characters.
    """
    mapped = F.translate(
        F.lower(name), "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    unaccented = F.regexp_replace(mapped, r"\p{M}", "")
    return F.trim(F.regexp_replace(unaccented, r"[^\p{L}\p{Nd}]+", " "))


def words(text: ColumnOrName) -> Column:
    """Split the text into distinct lowercase tokens of Unicode letters and digits."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+"), 0)
    )
