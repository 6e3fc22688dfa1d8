"""Fill-in-the-middle (FIM) transform for training left-to-right models, and its inverse.

Based on Bavarian et al., "Efficient Training of Language Models to Fill in the Middle" (2022). A
text is split into prefix, middle and suffix, and the middle is moved to the end.

Texts are never sliced individually. All bytes of a segment shift by the same offset, so the prefix
sum of a difference array with one entry per split point gives the output position of every byte in
a batch. Scattering to those positions builds all outputs at once, and gathering restores all texts.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubsync.llm.arrays import to_binary_array, unflatten_bytes, flatten_bytes
from pubsync.llm.workers import with_computed_columns

PLAIN, PSM, SPM = "plain", "psm", "spm"

_STRETCH_BYTES = 1 << 21


def _find_unit_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the start of each ASCII letter run and each other character, then the end offset."""
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_start = np.append(data & 0xC0 != 0x80, True)
    is_start[1:-1] &= ~(is_letter[1:] & is_letter[:-1])
    is_start[offsets] = True
    return np.flatnonzero(is_start)


def _lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(lengths))


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    return unflatten_bytes(data, offsets).view(pa.string())


class _OutputLayout:
    """Byte positions of a batch's segments and markers in the output buffer.

    ``segment_lengths`` has one row per text with the byte lengths of its prefix, middle and suffix.
    """

    def __init__(
        self, segment_lengths: np.ndarray, forms: np.ndarray, markers: list[bytes]
    ):
        marker_lengths = np.outer(forms != PLAIN, [len(marker) for marker in markers])
        prefix_len, middle_len, suffix_len = (segment_lengths + marker_lengths).T
        self.bounds = _lengths_to_offsets(prefix_len + middle_len + suffix_len)
        self.cuts = _lengths_to_offsets(segment_lengths)
        marker_offsets = [
            suffix_len * (forms == SPM),
            prefix_len + suffix_len,
            prefix_len * (forms != SPM),
        ]
        self.marker_places = self.bounds[:-1, None] + np.column_stack(marker_offsets)
        self._shifts = np.append(
            0, (self.marker_places + marker_lengths).ravel() - self.cuts[:-1]
        )

    def places(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each chunk of the text bytes as a slice, with the output position of every byte."""
        total_bytes = self.cuts[-1]
        shift_deltas = np.diff(self._shifts)
        for start in range(0, total_bytes, _STRETCH_BYTES):
            stop = min(start + _STRETCH_BYTES, total_bytes)
            first, last = np.searchsorted(self.cuts, [start, stop])
            differences = np.ones(stop - start, np.int64)
            differences[0] = start + self._shifts[first]
            np.add.at(
                differences, self.cuts[first:last] - start, shift_deltas[first:last]
            )
            yield slice(start, stop), np.cumsum(differences, out=differences)


@dataclass(frozen=True)
class InfillingConfig:
    """FIM settings: transform ``percent`` of the texts, and ``spm_percent`` of those suffix-first.

    Use a different ``seed`` for each epoch. Markers must not overlap each other or themselves,
    since a split could otherwise produce a spurious marker.
    """

    percent: int = 90
    spm_percent: int = 20
    seed: int = 1
    prefix_marker: str = "<P>"
    middle_marker: str = "<M>"
    suffix_marker: str = "<S>"

    def __post_init__(self) -> None:
        is_substring = (a in b for a, b in itertools.permutations(self._markers, 2))
        pairs = itertools.product(self._markers, repeat=2)
        has_overlap = (b.startswith(a[i:]) for a, b in pairs for i in range(1, len(a)))
        if any(is_substring) or any(has_overlap):
            raise ValueError("the markers must be filled and may not overlap")

    @property
    def _markers(self) -> list[bytes]:
        return [
            m.encode()
            for m in (self.prefix_marker, self.middle_marker, self.suffix_marker)
        ]

    def draws(self, key: str) -> list[Column]:
        """Return four pseudorandom columns: two for a row's split points and two for its form."""
        seeded_key = F.concat(
            F.lit(f"{self.seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))
        )
        hex_chunks = (
            F.substring(F.sha2(seeded_key, 256), 1 + 8 * i, 8) for i in range(4)
        )
        return [F.conv(digits, 16, 10).cast("bigint") for digits in hex_chunks]

    def rearrange(self, texts: pa.Array, *draws: pa.Array) -> list:
        """Compute the columns that `with_infilling` adds, for a batch of texts and their `draws`."""
        *split_draws, rate_draw, order_draw = (draw.to_numpy() for draw in draws)
        data, offsets = flatten_bytes(texts)
        apply_fim = (np.diff(offsets) > 0) & (rate_draw % 100 < self.percent)
        for marker in self._markers:
            apply_fim &= (
                pc.find_substring(to_binary_array(texts), marker).to_numpy() < 0
            )
        forms = np.select(
            [~apply_fim, order_draw % 100 < self.spm_percent], [PLAIN, SPM], PSM
        )

        unit_starts = _find_unit_starts(data, offsets)
        first_units = np.searchsorted(unit_starts, offsets)
        unit_counts = np.diff(first_units)
        split_units = np.where(
            apply_fim,
            np.sort(np.mod(split_draws, unit_counts + 1), axis=0),
            unit_counts,
        )
        segment_offsets = np.column_stack(
            [offsets[:-1], *unit_starts[first_units[:-1] + split_units], offsets[1:]]
        )

        layout = _OutputLayout(np.diff(segment_offsets), forms, self._markers)
        output = np.empty(layout.bounds[-1], np.uint8)
        for chunk, positions in layout.places():
            output[positions] = data[chunk]
        for marker, starts in zip(
            self._markers, layout.marker_places[apply_fim].T, strict=True
        ):
            output[starts[:, None] + np.arange(len(marker))] = list(marker)

        char_counts = pc.utf8_length(_to_string_array(data, layout.cuts)).to_numpy()
        length_columns = (
            pa.array(char_counts[segment::3], mask=~apply_fim) for segment in range(2)
        )
        return [
            unit_counts,
            forms,
            *length_columns,
            _to_string_array(output, layout.bounds),
        ]

    def restore(self, outputs: pa.Array, forms: pa.Array) -> list[pa.Array]:
        """Return the original text of each output, or null if its markers do not match its form."""
        content = to_binary_array(outputs)
        forms = forms.to_numpy(zero_copy_only=False)
        data, offsets = flatten_bytes(content)
        prefix_pos, middle_pos, suffix_pos = (
            pc.find_substring(content, m).to_numpy() for m in self._markers
        )
        first_pos, second_pos = np.where(
            forms == SPM, [suffix_pos, prefix_pos], [prefix_pos, suffix_pos]
        )
        is_fim = (
            ((forms == PSM) | (forms == SPM))
            & (first_pos == 0)
            & (0 < second_pos)
            & (second_pos < middle_pos)
        )

        sizes = np.diff(offsets)
        marker_lengths = [len(marker) for marker in self._markers]
        prefix_end, suffix_end = np.where(
            forms == SPM, [middle_pos, prefix_pos], [suffix_pos, middle_pos]
        )
        segment_lengths = (
            np.column_stack(
                [prefix_end - prefix_pos, sizes - middle_pos, suffix_end - suffix_pos]
            )
            - marker_lengths
        )
        segment_lengths[~is_fim] = np.outer(sizes[~is_fim], [1, 0, 0])

        layout = _OutputLayout(
            segment_lengths, np.where(is_fim, forms, PLAIN), self._markers
        )
        restored = np.empty(layout.cuts[-1], np.uint8)
        for chunk, positions in layout.places():
            restored[chunk] = data[positions]
        is_valid = pc.and_(outputs.is_valid(), pa.array(is_fim | (forms == PLAIN)))
        return [
            pc.if_else(is_valid, _to_string_array(restored, layout.cuts[::3]), None)
        ]


def with_infilling(
    docs: DataFrame, config: InfillingConfig = InfillingConfig(), key: str = "doc_id"
) -> DataFrame:
    """Add the FIM-transformed ``text`` as ``output``, along with its ``form`` and segment lengths.

    A text consists of ``n_units`` units: runs of ASCII letters, and single other characters. Both
    split points fall on unit boundaries and may coincide. The ``psm`` form is prefix, suffix and
    middle, each preceded by its marker; ``spm`` puts the suffix first. ``prefix_chars`` and
    ``middle_chars`` count code points. They are null for ``plain``, which is the unchanged text.

    Null text is treated as empty. Empty texts and texts containing a marker stay plain. Texts of
    any length are transformed whole. Sampling depends only on the seed and the row's ``key``, so
    duplicate rows get identical results; a null key is treated as an empty string. Empty input
    produces empty output.
    """
    output_schema = "n_units bigint, form string, prefix_chars bigint, middle_chars bigint, output string"
    return with_computed_columns(
        docs, config.rearrange, ["text", *config.draws(key)], output_schema
    )


def with_restored_text(
    rows: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Add the original text as ``restored``, using only ``output`` and ``form``.

    The result is null if either input is null, the form is unknown, or the markers are missing or
    out of order. Each row is restored independently, regardless of its length.
    """
    return with_computed_columns(
        rows, config.restore, ["output", "form"], "restored string"
    )
