"""Exact BPE token counting, with a fast path that skips merges for most of the text.

A vocabulary entry does not necessarily encode to a single token, since the merge rules may never
produce it. Each entry is therefore encoded once in isolation, before any document is read.
Pre-tokens known to encode to a single token are counted directly; only the rest go through merging.
"""

from __future__ import annotations

import itertools
import os
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, models

from pubsync.llm.arrays import to_binary_array, split_words
from pubsync.llm.workers import with_computed_columns

_REMEMBERED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 64
_SLICE_BYTES = 16 << 20


def find_whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the pre-tokens that the tokenizer encodes as exactly one token."""
    model = tokenizer.model
    suffix = model.end_of_word_suffix or ""
    candidates = {
        entry.removesuffix(suffix)
        for entry in tokenizer.get_vocab(with_added_tokens=False)
    }
    return frozenset(text for text in candidates if len(model.tokenize(text)) == 1)


class _WordCountCache:
    """Per-worker LFU cache of token counts by word."""

    def __init__(self, count_fn: Callable[[bytes], tuple[int, int]]):
        self._count = count_fn
        self._words = pa.array([], pa.binary())
        self._counts = np.empty((0, 2), np.int32)
        self._uses = np.empty(0, np.int64)

    def counts_of(self, words: pa.BinaryArray, frequencies: np.ndarray) -> np.ndarray:
        """Return token counts for each distinct word, updating the cache with ``frequencies``."""
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        counts = np.full((len(words), 2), -1, np.int32)
        hits = np.flatnonzero(word_indices >= 0)
        counts[word_indices[hits]] = self._counts[hits]
        self._uses[hits] += frequencies[word_indices[hits]]

        misses = np.flatnonzero(counts[:, 0] < 0)
        miss_counts = map(
            self._count, words.take(misses).to_numpy(zero_copy_only=False)
        )
        counts[misses] = np.fromiter(
            itertools.chain.from_iterable(miss_counts), np.int32
        ).reshape(-1, 2)

        misses = misses[
            pc.binary_length(words).to_numpy()[misses] <= _MAX_CACHED_WORD_LENGTH
        ]
        all_frequencies = np.append(self._uses, frequencies[misses])
        top_indices = np.argsort(-all_frequencies)[:_REMEMBERED_WORDS]
        self._words = pa.concat_arrays([self._words, words.take(misses)]).take(
            top_indices
        )
        self._counts, self._uses = (
            np.vstack([self._counts, counts[misses]])[top_indices],
            all_frequencies[top_indices],
        )
        return counts


class TokenCounter:
    """Counts BPE tokens using a ``tokenizers`` JSON file and a precomputed whole-token set."""

    def __init__(self, path: str | os.PathLike):
        self._tokenizer = Tokenizer.from_file(os.fspath(path))
        if (
            not isinstance(self._tokenizer.model, models.BPE)
            or self._tokenizer.model.dropout
        ):
            raise ValueError(f"{path} does not hold a BPE model without dropout")
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added = [token.content for token in added_tokens]
        self._whole = find_whole_tokens(self._tokenizer)

    @cached_property
    def _steps(self):
        tokenizer = self._tokenizer
        normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        if tokenizer.pre_tokenizer is None:
            return normalize, lambda text: [(text, None)], tokenizer.model.tokenize
        return (
            normalize,
            tokenizer.pre_tokenizer.pre_tokenize_str,
            tokenizer.model.tokenize,
        )

    @cached_property
    def _drops_white_space(self) -> bool:
        """Whether whitespace only separates pre-tokens, so words can be counted independently."""
        normalize, pre_tokenize, _ = self._steps
        pre_tokens = [
            text for text, _ in pre_tokenize(normalize(" a\tb\nc\vd\fe\rf  g . , "))
        ]
        return pre_tokens == list("abcdefg.,") and all(
            [text] == text.split() for text in self._added
        )

    def _count(self, segment: bytes) -> tuple[int, int]:
        """Return the total and fast-path token counts for a text segment."""
        normalize, pre_tokenize, merge = self._steps
        text = segment.decode(errors="replace")
        normalized = normalize(text)
        for added_token in self._added:
            if added_token in text or added_token in normalized:
                return len(self._tokenizer.encode(text, add_special_tokens=False)), 0
        num_whole = num_merged = 0
        for pre_token, _ in pre_tokenize(normalized):
            if pre_token in self._whole:
                num_whole += 1
            else:
                num_merged += len(merge(pre_token))
        return num_whole + num_merged, num_whole

    @cached_property
    def _common_words(self) -> _WordCountCache:
        return _WordCountCache(self._count)

    def count(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's token count and the number of those tokens that needed no merging."""
        if self._drops_white_space:
            words = split_words(texts)
            segments, starts = words.flatten(), words.offsets.to_numpy()[:-1]
        else:
            segments, starts = texts, np.arange(len(texts))
        encoded = to_binary_array(segments).dictionary_encode()
        codes = encoded.indices.to_numpy()
        counts = self._common_words.counts_of(encoded.dictionary, np.bincount(codes))
        return [
            np.add.reduceat(column[codes], starts, dtype=np.int32)
            for column in counts.T
        ]


def with_token_counts(docs: DataFrame, tokenizer_file: str | os.PathLike) -> DataFrame:
    """Add ``n_tokens`` for ``text``, and ``n_whole_tokens``, the number counted without merging.

    Counts match the tokenizer's output without truncation, padding or added special tokens; a
    special token that appears literally in a text counts as that token. Null texts have zero tokens.
    Rows are counted independently. The file is read on the driver and need not exist on executors.
    """
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(
        TokenCounter(tokenizer_file)
    )
    return with_computed_columns(
        docs,
        lambda texts: broadcast_counter.value.count(texts),
        ["text"],
        "n_tokens bigint, n_whole_tokens bigint",
        _SLICE_BYTES,
    )
