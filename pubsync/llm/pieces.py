"""Encode text as sampled SentencePiece segmentations and decode it losslessly.

Implements subword regularization (Kudo, 2018): a segmentation is sampled in proportion to the
product of its piece probabilities, each raised to the power alpha. Unigram models store these
probabilities. BPE models only rank their pieces, so probabilities are derived from Zipf's law.

Text is not normalized, and out-of-vocabulary characters fall back to byte pieces. This includes a
literal U+2581, which SentencePiece uses as its space marker, so every text round-trips exactly.
"""

from __future__ import annotations

import itertools
import os
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from pubsync.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    unflatten_bytes,
    flatten_bytes,
    owners,
    ranges,
)
from pubsync.llm.lattice import Edges, Lattice, StreamingLattice, backtrack
from pubsync.llm.workers import with_computed_columns

ALPHA = 0.5

# Longer words are forward-filtered in chunks of _WORD_BYTES. Neither size affects the samples.
_WORD_BYTES = 8_192
_STRETCH_BYTES = 3 << 19
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_REPLACEMENT_CHAR_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80


class SentencePieceModel:
    """The vocabulary of a SentencePiece model with byte fallback, stored as arrays and a trie."""

    def __init__(self, path: str | os.PathLike):
        model = SentencePieceProcessor(model_file=os.fspath(path))
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not all(model.is_byte(int(piece_id)) for piece_id in self._byte_ids):
            raise ValueError(
                f"{path} has no byte pieces, so it cannot encode without loss"
            )
        self._adds_space = model.encode("a", out_type=str)[0].startswith(_SPACE_MARK)

        ids = range(model.get_piece_size())
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_pieces = {
            piece_id: model.id_to_piece(piece_id).replace(_SPACE_MARK, " ").encode()
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        }
        surfaces = {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self._byte_ids.tolist())
        }
        surfaces |= {**normal_pieces, model.unk_id(): _REPLACEMENT_CHAR_BYTES}
        self._surfaces = pa.array(
            [surfaces.get(piece_id, b"") for piece_id in ids], pa.binary()
        )
        self._unknown_id = model.unk_id()
        self._may_join = np.tile(_is_continuation_byte(np.arange(256)), (256, 1))
        for text in normal_pieces.values():
            self._may_join[list(text[:-1]), list(text[1:])] = True

        scores = np.array([model.get_score(piece_id) for piece_id in normal_pieces])
        if (scores == np.rint(scores)).all():
            zipf = 1 / np.arange(1, len(scores) + 1)
            scores = np.log(zipf / zipf.sum())
        self.log_probabilities = np.full(len(ids), scores.min())
        self.log_probabilities[list(normal_pieces)] = scores
        self._build_trie(normal_pieces)

    def _build_trie(self, pieces: dict[int, bytes]) -> None:
        """Build a trie rooted at state 0. Transition n, a packed (state, byte), leads to state n."""
        transitions, piece_by_state = {}, {}
        for piece_id, text in pieces.items():
            state = 0
            for byte in text:
                state = transitions.setdefault(state << 8 | byte, len(transitions) + 1)
            piece_by_state[state] = piece_id
        self._steps = pd.Index(list(transitions))
        self._piece_at = np.array(
            [piece_by_state.get(s, -1) for s in range(len(transitions) + 1)], np.int32
        )

    def _edges(self, data: np.ndarray, bounds: np.ndarray) -> Iterator[Edges]:
        """Yield all piece matches within words, then byte fallback edges for unknown characters."""
        is_char_start = ~_is_continuation_byte(data)
        is_char_start[bounds[:-1]] = True
        char_starts = np.flatnonzero(is_char_start)
        fallback_lengths = np.zeros(len(data), np.int64)
        fallback_lengths[char_starts] = np.diff(char_starts, append=len(data))

        starts = char_starts
        states = np.zeros(len(char_starts), np.int64)
        remaining = np.repeat(bounds[1:], np.diff(bounds))[starts] - starts
        for length in itertools.count(1):
            states = (
                self._steps.get_indexer(states << 8 | data[starts + length - 1]) + 1
            )
            pieces = self._piece_at[states]
            matched = starts[pieces >= 0]
            fallback_lengths[matched[fallback_lengths[matched] == length]] = 0
            yield Edges(length, matched, pieces[pieces >= 0])
            active = np.flatnonzero((states > 0) & (remaining > length))
            if not len(active):
                break
            starts = starts[active]
            states = states[active]
            remaining = remaining[active]
        fallback_positions = ranges(
            np.flatnonzero(fallback_lengths), fallback_lengths[fallback_lengths > 0]
        )
        yield Edges(1, fallback_positions, self._byte_ids[data[fallback_positions]])

    def _word_bounds(self, data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        """Return *word* boundaries: text boundaries and splits of byte pairs found in no piece."""
        is_bound = np.zeros(len(data) + 1, bool)
        is_bound[1:-1] = ~self._may_join.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_bound[text_bounds] = True
        return np.flatnonzero(is_bound)

    def _ending(
        self, word: np.ndarray, start: int, stop: int, max_piece_length: int
    ) -> np.ndarray:
        """Return the pieces that end at each byte of a chunk, longest first."""
        # Pad the window so that the characters at either end of these pieces are not truncated.
        window_start = max(start - max_piece_length - 3, 0)
        window = word[window_start : stop + 3]
        edges = list(self._edges(window, np.array([0, len(window)])))
        pieces_by_end = np.full(
            (len(window), max(group.length for group in edges)), -1, np.int32
        )
        for length, starts, pieces in edges:
            pieces_by_end[starts + length - 1, -length] = pieces
        return pieces_by_end[start - window_start : stop - window_start]

    def _draw_long_word(
        self, word: np.ndarray, seed: np.uint64, alpha: float
    ) -> np.ndarray:
        lengths = pc.binary_length(self._surfaces).to_numpy()
        max_piece_length = int(lengths.max())
        sampled = np.empty(len(word), np.int32)
        lattice = StreamingLattice(
            max_piece_length, alpha * self.log_probabilities, seed
        )
        for start in range(0, len(word), _WORD_BYTES):
            stop = start + _WORD_BYTES
            sampled[start:stop] = lattice.choose(
                self._ending(word, start, stop, max_piece_length)
            )
        return backtrack(sampled, lengths)

    def _draw(
        self, data: np.ndarray, word_bounds: np.ndarray, seeds: np.ndarray, alpha: float
    ):
        """Run `Lattice.sample` on consecutive words, one seed each. Duplicates share a lattice."""
        if word_bounds[1] > _WORD_BYTES:
            return self._draw_long_word(data, seeds[0], alpha)
        words = unflatten_bytes(data, word_bounds).dictionary_encode()
        distinct, bounds = flatten_bytes(words.dictionary)
        edges = list(self._edges(distinct, bounds))
        lattice = Lattice(len(distinct), edges, alpha * self.log_probabilities)

        codes = words.indices.to_numpy()
        first_segments = np.searchsorted(lattice.segment_ends, bounds, "right")
        counts = np.diff(first_segments)[codes]
        ends = lattice.segment_ends[ranges(first_segments[codes], counts)]
        shifts = np.repeat(word_bounds[:-1] - bounds[codes], counts)
        return lattice.sample(ends, shifts, np.repeat(seeds, counts), len(data))

    def encode(
        self, texts: pa.Array, seeds: np.ndarray, alpha: float = ALPHA
    ) -> pa.ListArray:
        """Sample one segmentation per text, using that text's 64-bit seed.

        A lattice is far larger than its text, so long texts are sampled in chunks of words.
        """
        content = to_binary_array(texts)
        if self._adds_space:
            prefixed = pc.binary_replace_slice(content, 0, 0, b" ")
            content = pc.if_else(pc.equal(content, b""), content, prefixed)
        data, text_bounds = flatten_bytes(content)
        word_bounds = self._word_bounds(data, text_bounds)
        word_rows = owners(np.searchsorted(word_bounds, text_bounds))

        sampled = np.empty(len(data), np.int32)
        chunk_bounds = np.flatnonzero(
            np.diff(word_bounds[:-1] // _STRETCH_BYTES, prepend=-1, append=-1)
        )
        long_words = np.flatnonzero(np.diff(word_bounds) > _WORD_BYTES)
        for first, last in itertools.pairwise(
            np.union1d(chunk_bounds, [long_words, long_words + 1])
        ):
            bounds = word_bounds[first : last + 1]
            chunk_rows = word_rows[first:last]
            # Use positions relative to each text so its samples do not depend on the rest of the batch.
            offsets = (bounds[0] - text_bounds[chunk_rows]).view(
                np.uint64
            ) * GOLDEN_GAMMA
            chunk = slice(bounds[0], bounds[-1])
            word_seeds = seeds.view(np.uint64)[chunk_rows] + offsets
            sampled[chunk] = self._draw(
                data[chunk], bounds - bounds[0], word_seeds, alpha
            )

        last_bytes = np.flatnonzero(sampled >= 0)
        starts = pa.array(np.searchsorted(last_bytes, text_bounds), pa.int32())
        return pa.ListArray.from_arrays(
            starts, sampled[last_bytes], mask=texts.is_null()
        )

    def decode(self, encoded: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of piece ids to bytes."""
        ids = encoded.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        data, bounds = flatten_bytes(self._surfaces.take(ids))
        lengths = encoded.value_lengths().fill_null(0).to_numpy()
        texts = unflatten_bytes(data, bounds[np.append(0, np.cumsum(lengths))])
        if self._adds_space:
            stripped = pc.binary_replace_slice(texts, 0, 1, b"")
            texts = pc.if_else(pc.starts_with(texts, " "), stripped, texts)
        return pc.if_else(encoded.is_valid(), texts, None)


def with_pieces(
    docs: DataFrame,
    model_file: str | os.PathLike,
    alpha: float = ALPHA,
    seed: int = 0,
    key: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add a sampled segmentation of ``text``: ``piece_ids``, ``n_pieces`` and ``round_trips``.

    ``round_trips`` is true if the ids decode back to the original text. An ``alpha`` of 0 samples
    segmentations uniformly, while a large value always picks the most probable one.

    Sampling depends only on the text, the row's ``key`` and ``seed``, so it is deterministic across
    retries and repartitioning; use a different seed for each epoch. Duplicate rows get the same
    pieces, and null keys are treated like any other key. Empty text produces an empty list. Null
    text produces a null list, which counts as 0 pieces and decodes to null.

    Texts of any length are sampled exactly, without truncation. A very long unbroken run, such as a
    gene sequence, takes a few seconds per megabyte. Empty input returns an empty DataFrame.
    """
    model = docs.sparkSession.sparkContext.broadcast(SentencePieceModel(model_file))

    def encode(texts: pa.Array, seeds: pa.Array) -> list[pa.Array]:
        encoded = model.value.encode(texts, seeds.to_numpy(), alpha)
        round_trips = pc.equal(model.value.decode(encoded), texts.cast(pa.binary()))
        return [
            encoded,
            encoded.value_lengths().fill_null(0),
            round_trips.fill_null(True),
        ]

    output_schema = "piece_ids array<int>, n_pieces bigint, round_trips boolean"
    return with_computed_columns(
        docs, encode, ["text", F.xxhash64(F.lit(seed), *key)], output_schema
    )


def with_decoded_text(rows: DataFrame, model_file: str | os.PathLike) -> DataFrame:
    """Add a ``text`` column decoded from ``piece_ids``. A null list decodes to null.

    Control pieces are skipped. The unknown piece, null ids, out-of-vocabulary ids and invalid UTF-8
    decode to U+FFFD. Rows are decoded independently.
    """
    model = rows.sparkSession.sparkContext.broadcast(SentencePieceModel(model_file))

    def decode(encoded: pa.ListArray) -> list[list[str | None]]:
        texts = model.value.decode(encoded).to_pylist()
        return [
            [None if text is None else text.decode(errors="replace") for text in texts]
        ]

    return with_computed_columns(rows, decode, ["piece_ids"], "text string")
