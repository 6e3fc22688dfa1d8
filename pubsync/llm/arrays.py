"""Executor-side helpers for converting between Arrow string arrays and flat NumPy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def to_binary_array(texts: pa.Array) -> pa.BinaryArray:
    """Cast strings to UTF-8 bytes, replacing nulls with empty values."""
    return texts.cast(pa.binary()).fill_null(b"")


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, from 0 to the total length."""
    texts = to_binary_array(texts)
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets.astype(np.int64) - offsets[0]


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from bytes and offsets. Inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def pack_byte_ngrams(data: np.ndarray, width: int) -> np.ndarray:
    """Pack each sliding window of ``width`` bytes (at most 8) into a big-endian unsigned integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(max(len(data) - width + 1, 0), ">u8", padded, strides=(1,))
    return windows >> np.uint64(64 - 8 * width)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    output_offsets = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - output_offsets, lengths)


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the offsets of consecutive segments."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split texts on ASCII whitespace. A null or blank text yields a single empty word."""
    return pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts.fill_null("")))
