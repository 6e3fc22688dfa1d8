"""Document fingerprinting with closed syncmers, and position-aware fingerprint matching.

Based on Edgar, "Syncmers are more sensitive than minimizers for selecting conserved k-mers in
biological sequences" (2021). A k-mer (k consecutive bytes) is an *anchor* if its first or last
s-mer has the minimum hash of all its s-mers. Selection does not depend on the surrounding context,
so a passage has the same anchors in every document, and any 2k - s - 1 bytes contain at least one.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from pubsync.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    pack_byte_ngrams,
    hash_uint64,
)
from pubsync.llm.workers import with_computed_columns

_STRETCH_BYTES = 1 << 18
_MATCH_TYPE = (
    "struct<fingerprint: string, likeness: double, shared_anchors: bigint,"
    " start: bigint, stop: bigint, shift: bigint>"
)


class Anchors(NamedTuple):
    """A document fingerprint: anchor hashes and byte offsets in text order, and the anchor width."""

    hashes: np.ndarray
    positions: np.ndarray
    width: int

    def digest(self) -> str:
        """Return a 32-character hex digest of the fingerprint."""
        content = np.concatenate(
            [self.hashes, self.positions.astype(np.uint64)]
        ).astype("<u8")
        return xxhash.xxh3_128_hexdigest(content.tobytes())


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


@dataclass(frozen=True)
class Syncmers:
    """Selects ``k``-byte anchors by their ``s``-mers, at a density of about 2 / (k - s + 1)."""

    k: int = 24
    s: int = 6

    def __post_init__(self) -> None:
        if not 1 <= self.s <= min(8, self.k - 1):
            raise ValueError("s must be from 1 to 8, and below k")

    def _in_stretch(
        self, data: np.ndarray, start: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and positions of the anchors that begin in the chunk at ``start``."""
        smers = pack_byte_ngrams(
            data[start : start + _STRETCH_BYTES + self.k - 1], self.s
        )
        smer_hashes = hash_uint64(smers)
        window_size = self.k - self.s + 1
        minima = _sliding_minimum(smer_hashes, window_size)
        positions = np.flatnonzero(
            (minima == smer_hashes[: len(minima)])
            | (minima == smer_hashes[window_size - 1 :])
        )
        hashes = smer_hashes[positions + window_size - 1]
        for offset in range(0, window_size - 1, self.s):
            hashes = hashes * GOLDEN_GAMMA + smer_hashes[positions + offset]
        return hashes, positions + start

    def anchors(self, text: bytes) -> Anchors:
        """Return a text's closed syncmers, or the whole text as one anchor if too short to have any."""
        data = np.frombuffer(text, np.uint8)
        chunk_anchors = (
            self._in_stretch(data, start)
            for start in range(0, len(data) + 1, _STRETCH_BYTES)
        )
        hashes, positions = map(np.concatenate, zip(*chunk_anchors, strict=True))
        if not len(positions):
            text_hash = np.array([xxhash.xxh64_intdigest(text)], np.uint64)
            return Anchors(text_hash, np.zeros(1, np.int64), len(text))
        return Anchors(hashes, positions, self.k)


def _disambiguate_hashes(anchors: Anchors) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted hashes and their positions, offsetting duplicates by their occurrence index."""
    order = np.argsort(anchors.hashes, kind="stable")
    hashes = anchors.hashes[order]
    occurrence_indices = np.arange(len(hashes)) - np.searchsorted(hashes, hashes)
    return hashes + occurrence_indices.astype(np.uint64), anchors.positions[order]


def match(own: Anchors, other: Anchors) -> dict:
    """Return the Jaccard similarity of two fingerprints and the range with the most aligned anchors.

    The n-th occurrence of an anchor is paired with its n-th occurrence in the other text, so even
    a repetitive text produces no more pairs than it has anchors.
    """
    (keys, positions), (other_keys, other_positions) = _disambiguate_hashes(
        own
    ), _disambiguate_hashes(other)
    other_indices = np.minimum(np.searchsorted(other_keys, keys), len(other_keys) - 1)
    matched = other_keys[other_indices] == keys
    positions = positions[matched]
    num_shared = int(matched.sum())
    result = {
        "fingerprint": other.digest(),
        "likeness": num_shared / (len(keys) + len(other_keys) - num_shared),
        "shared_anchors": num_shared,
    }
    if not num_shared:
        return result | dict.fromkeys(("start", "stop", "shift"))
    shifts = other_positions[other_indices[matched]] - positions
    unique_shifts, shift_counts = np.unique(shifts, return_counts=True)
    shift = unique_shifts[shift_counts.argmax()]
    aligned = positions[shifts == shift]
    return result | {
        "start": aligned.min(),
        "stop": aligned.max() + own.width,
        "shift": shift,
    }


def with_anchors(docs: DataFrame, syncmers: Syncmers = Syncmers()) -> DataFrame:
    """Add the ``anchors`` (``hash``, ``position``) of ``text``, and their digest as ``fingerprint``.

    Identical texts have identical fingerprints. Null texts are treated as empty. Rows are processed
    independently, in chunks and without truncation. Empty input produces empty output.
    """

    def compute_fingerprints(texts: pa.Array) -> list:
        doc_anchors = [
            syncmers.anchors(text) for text in to_binary_array(texts).to_pylist()
        ]
        hashes, positions, _ = zip(*doc_anchors, strict=True)
        fields = [np.concatenate(hashes).view(np.int64), np.concatenate(positions)]
        entries = pa.StructArray.from_arrays(fields, ["hash", "position"])
        offsets = np.cumsum([0, *map(len, hashes)])
        return [
            pa.ListArray.from_arrays(offsets, entries),
            [anchors.digest() for anchors in doc_anchors],
        ]

    added_schema = (
        "anchors array<struct<hash: bigint, position: bigint>>, fingerprint string"
    )
    return with_computed_columns(docs, compute_fingerprints, ["text"], added_schema)


def with_matches(
    df: DataFrame, match_columns: Mapping[str, str], syncmers: Syncmers = Syncmers()
) -> DataFrame:
    """Add the ``fingerprint`` and ``n_anchors`` of ``text``, and match it against other text columns.

    ``match_columns`` maps each output struct name to the column to compare against. The struct
    holds the other text's ``fingerprint``, the ``shared_anchors`` count, and ``likeness``, the
    Jaccard similarity of the anchors, from 0 to 1. The byte range ``start`` to ``stop`` of ``text``
    spans the largest set of anchors displaced by the same ``shift`` in the other text. Ties go to
    the smallest shift, and all three fields are null if no anchors are shared.

    Null texts are treated as empty. Identical texts, including empty ones, have similarity 1. Rows
    are matched independently and without truncation, and anchors stay local to the task.
    """

    def compute_matches(*columns: pa.Array) -> list:
        own, *others = (
            [*map(syncmers.anchors, to_binary_array(c).to_pylist())] for c in columns
        )
        matches = [list(map(match, own, other)) for other in others]
        return [
            [anchors.digest() for anchors in own],
            [len(anchors.hashes) for anchors in own],
            *matches,
        ]

    added_fields = [
        "fingerprint string, n_anchors bigint",
        *(f"{name} {_MATCH_TYPE}" for name in match_columns),
    ]
    return with_computed_columns(
        df, compute_matches, ["text", *match_columns.values()], ", ".join(added_fields)
    )
