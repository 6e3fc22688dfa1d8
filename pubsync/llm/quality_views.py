"""Feature extraction for the two document views used to train the quality classifiers.

The *content* view is derived from the text itself: byte bigrams, words, repetition, and character
classes, both overall and at word boundaries. The *metadata* view uses only crawl-level attributes:
source, language, size, layout and compressed size. Each document's feature vector is a few hundred
bytes, regardless of document length.
"""

from __future__ import annotations

import string
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pubsync.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    owners,
    hash_uint64,
    split_words,
)

CONTENT, METADATA = VIEWS = ("content", "metadata")
INPUT_COLUMNS = ("text", "source", "lang")

_STRETCH_BYTES = 1 << 18
_PAIR_BINS, _WORD_BINS = 256, 64
_BYTE_PAIR_TO_BIN = (
    hash_uint64(np.arange(1 << 16, dtype=np.uint64)) % _PAIR_BINS
).astype(np.uint8)
# Each byte maps to the first matching class. Unmatched bytes, mostly letters, go in a final class.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,;:'\"-",
    string.punctuation,
)
_BYTE_TO_CHAR_CLASS = np.argmax(
    [[*(chr(b) in chars for chars in _CHAR_CLASSES), True] for b in range(256)], 1
)
_NUM_CHAR_CLASSES = len(_CHAR_CLASSES) + 1
_NUM_SUMMARY_FEATURES = 3 * _NUM_CHAR_CLASSES + 2
# Larger-scale features are regularized less, so with few labels the summary features outweigh the
# hashed bins.
_CONTENT_SCALE = np.repeat(
    [1 / 64, 1 / 8], [_PAIR_BINS + _WORD_BINS, _NUM_SUMMARY_FEATURES]
)

# Number of levels per metadata field: categorical fields first, then numeric fields.
_NAME_LEVELS = (64, 32)
_MEASURE_LEVELS = (24, 16, 24, 32, 24)
FEATURE_BYTES = len(_CONTENT_SCALE) + len(_NAME_LEVELS) + len(_MEASURE_LEVELS)


def _counts(
    row_ids: np.ndarray, bins: np.ndarray, row_count: int, bin_count: int
) -> np.ndarray:
    counts = np.bincount(row_ids * bin_count + bins, minlength=row_count * bin_count)
    return counts.reshape(row_count, bin_count)


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _crc32_hashes(texts: pa.Array) -> np.ndarray:
    values = to_binary_array(texts).to_numpy(zero_copy_only=False)
    return np.fromiter(map(zlib.crc32, values), np.int64, len(texts))


def _byte_frequencies(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Compute relative frequencies of hashed byte bigrams and character classes, in chunks."""
    data, offsets = flatten_bytes(texts)
    pair_counts, class_counts = (
        np.zeros((len(texts), bins), np.int64)
        for bins in (_PAIR_BINS, _NUM_CHAR_CLASSES)
    )
    for start in range(0, len(data), _STRETCH_BYTES):
        # Overlap the next chunk by one byte to complete the last bigram.
        chunk = data[start : start + _STRETCH_BYTES + 1]
        non_overlap = slice(_STRETCH_BYTES)
        row_ids = owners(np.clip(offsets - start, 0, len(chunk)))
        same_row = row_ids[1:] == row_ids[:-1]
        bins = _BYTE_PAIR_TO_BIN[chunk[:-1].astype(np.uint16) << 8 | chunk[1:]]
        pair_counts += _counts(
            row_ids[1:][same_row], bins[same_row], *pair_counts.shape
        )
        class_counts += _counts(
            row_ids[non_overlap],
            _BYTE_TO_CHAR_CLASS[chunk[non_overlap]],
            *class_counts.shape,
        )
    return _normalize_counts(pair_counts), _normalize_counts(class_counts)


def _word_frequencies(words: pa.ListArray) -> list[np.ndarray]:
    """Compute word frequencies by hash bin and first/last character class, and repetition rates."""
    encoded = words.flatten().dictionary_encode()
    word_counts = words.value_lengths().to_numpy()
    codes = encoded.indices.to_numpy()
    row_ids = owners(words.offsets.to_numpy())
    data, offsets = flatten_bytes(encoded.dictionary)
    char_classes = np.append(_BYTE_TO_CHAR_CLASS[data], 0)
    non_empty = np.diff(offsets) > 0
    boundary_classes = (
        char_classes[offsets[:-1]] * non_empty,
        char_classes[offsets[1:] - 1] * non_empty,
    )
    # Equal adjacent keys are consecutive repeats in text order, or repeats at any distance once sorted.
    row_word_keys = row_ids << 32 | codes
    repeats = (
        row_ids[1:][keys[1:] == keys[:-1]]
        for keys in (row_word_keys, np.sort(row_word_keys))
    )
    bins = _crc32_hashes(encoded.dictionary) % _WORD_BINS
    return [
        _normalize_counts(_counts(row_ids, bins[codes], len(words), _WORD_BINS)),
        *(
            _normalize_counts(
                _counts(row_ids, cls[codes], len(words), _NUM_CHAR_CLASSES)
            )
            for cls in boundary_classes
        ),
        *(
            np.bincount(repeat_rows, minlength=len(words)) / word_counts
            for repeat_rows in repeats
        ),
    ]


def _extract_content_features(texts: pa.Array, words: pa.ListArray) -> np.ndarray:
    """Quantize square-rooted frequencies, so common letters do not dominate rare symbols."""
    pair_freqs, class_freqs = _byte_frequencies(texts)
    return np.rint(
        255
        * np.sqrt(np.column_stack([pair_freqs, *_word_frequencies(words), class_freqs]))
    )


def _metadata(texts: pa.Array, words: pa.ListArray, sources: pa.Array, langs: pa.Array):
    """Bin source, language, size, line count, bytes per line and per word, and compression ratio."""
    size = pc.binary_length(texts).to_numpy() + 1.0
    line_count = pc.count_substring(texts, "\n").to_numpy() + 1.0
    codec = pa.Codec("zstd", compression_level=1)
    compressed_size = np.array(
        [codec.compress(text).size for text in to_binary_array(texts).to_pylist()]
    )
    fields = [
        _crc32_hashes(sources) % _NAME_LEVELS[0],
        _crc32_hashes(langs) % _NAME_LEVELS[1],
        np.log2(size),
        np.log2(line_count),
        2 * np.log2(size / line_count),
        2 * size / np.diff(words.offsets.to_numpy()),
        20 * compressed_size / size,
    ]
    return np.minimum(
        np.column_stack(fields), np.array(_NAME_LEVELS + _MEASURE_LEVELS) - 1
    )


def extract_features(texts: pa.Array, sources: pa.Array, langs: pa.Array) -> np.ndarray:
    """Extract `FEATURE_BYTES` bytes per document from its full text, treating null as empty."""
    texts = texts.fill_null("")
    words = split_words(texts)
    views = [
        _extract_content_features(texts, words),
        _metadata(texts, words, sources, langs),
    ]
    return np.column_stack(views).astype(np.uint8)


def get_view_features(features: np.ndarray, view: str) -> np.ndarray:
    """Return the classifier inputs for one view.

    Categorical metadata is one-hot encoded. Numeric metadata is thermometer encoded, with one flag
    set for each level the value exceeds.
    """
    content, metadata = np.hsplit(features, [len(_CONTENT_SCALE)])
    if view == CONTENT:
        return content * _CONTENT_SCALE
    fields = iter(metadata.T[:, :, None])
    categorical = [next(fields) == np.arange(levels) for levels in _NAME_LEVELS]
    numeric = [next(fields) > np.arange(levels) for levels in _MEASURE_LEVELS]
    return np.hstack(categorical + numeric).astype(float)
