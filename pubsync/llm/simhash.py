"""Near-duplicate detection and deduplication using SimHash fingerprints.

Two fingerprints within Hamming distance r share a variant that is within ceiling(r / 2) bits of one
and floor(r / 2) bits of the other. Each distinct fingerprint therefore emits its Hamming ball of
half the radius, the variants are shuffled, and colliding fingerprints are verified and linked.

A ball of radius 2 has 2,081 variants. Variants with the same low bits belong to the same *cell*, so
they are shuffled as one row and expanded by the receiving task. Rows in a skewed cell, caused by a
large cluster of near-duplicates, are instead expanded first and shuffled on the full variant; the
number of fingerprints sharing a variant is bounded by the ball size.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubsync.llm.arrays import to_binary_array
from pubsync.llm.frames import pack_rows, unpack_rows
from pubsync.llm.workers import map_partitions, with_computed_columns
from pubsync.operators.components import find_component_roots
from pubsync.operators.joins import skew_join
from pubsync.operators.ranking import first_per_key
from pubsync.sources.storage import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42
_HASH_BATCH_SIZE = 1 << 16
_VARIANT_BATCH_SIZE = 1 << 19
_SLICE_BYTES = 1 << 18
_ROWS_EMITTED_PER_TASK = 2_000_000
_MIN_CELL_BITS = 8
_TARGET_CELL_ROWS = 4_096
_SKEWED_CELL_ROWS = 8 * _TARGET_CELL_ROWS


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    starts = range(min(shingle_words, len(words)))
    shingles = map(
        b" ".join, zip(*(itertools.islice(words, start, None) for start in starts))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint``, the SimHash of ``text`` as a signed 64-bit integer.

    The text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in more
    than half of the shingle xxHashes, counting duplicates. A text shorter than one shingle is
    treated as a single shingle; null or blank texts have fingerprint zero.
    """

    def compute_fingerprints(texts: pa.Array) -> list[np.ndarray]:
        packed = b"".join(
            _compute_simhash(text, shingle_words)
            for text in to_binary_array(texts).to_pylist()
        )
        return [np.frombuffer(packed, ">i8").astype(np.int64)]

    return with_computed_columns(
        docs, compute_fingerprints, ["text"], "fingerprint bigint"
    )


def _hamming_ball_size(bits: int, radius: int) -> int:
    return sum(math.comb(bits, flips) for flips in range(radius + 1))


@cache
def _flip_masks(bits: range, radius: int) -> np.ndarray:
    """Return all masks with at most ``radius`` of ``bits`` set, in ascending popcount order."""
    combos = (
        c for count in range(radius + 1) for c in itertools.combinations(bits, count)
    )
    return np.array([sum(1 << bit for bit in c) for c in combos], np.uint64).view(
        np.int64
    )


def _low_bits_mask(num_bits: int) -> int:
    return (1 << num_bits) - 1 if num_bits < 64 else -1


def _cell_id(cell_bits: int) -> Column:
    return (
        F.col("fingerprint")
        .bitwiseXOR(F.col("flips"))
        .bitwiseAND(_low_bits_mask(cell_bits))
    )


def _explode_variants(rows: DataFrame, bits: range, radius: int) -> DataFrame:
    """Explode each row over all flips of ``bits`` that keep the total within ``radius``."""
    masks = ", ".join(f"{mask}L" for mask in _flip_masks(bits, radius))
    ball_sizes = ", ".join(
        str(_hamming_ball_size(len(bits), radius - flipped))
        for flipped in range(radius + 1)
    )
    extra_flips = F.expr(
        f"explode(slice(array({masks}), 1, array({ball_sizes})[bit_count(flips)]))"
    )
    return rows.withColumn("more", extra_flips).selectExpr(
        "fingerprint", "flips | more AS flips"
    )


def _popcount(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values.view(np.uint64))


def _iter_variant_batches(
    fingerprints: np.ndarray, flips: np.ndarray, free_bits: range, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (fingerprints, variants) batches, with a row of variants within ``radius`` for each."""
    flip_counts = _popcount(flips)
    for count in range(radius + 1):
        indices = np.flatnonzero(flip_counts == count)
        masks = _flip_masks(free_bits, radius - count)
        for batch in np.array_split(
            indices, len(indices) * len(masks) // _VARIANT_BATCH_SIZE + 1
        ):
            yield fingerprints[batch], (fingerprints[batch] ^ flips[batch])[
                :, None
            ] ^ masks


def _to_star_edges(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Reduce edges to one per non-root node, linking it to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return np.stack([nodes, nodes[roots]])[:, roots != np.arange(len(nodes))]


def _find_collision_edges(
    fingerprints: np.ndarray, flips: np.ndarray, free_bits: range, max_distance: int
) -> np.ndarray:
    """Return edges connecting fingerprints that share a variant. The input must be complete cells.

    A fingerprint whose inner ball contains a variant is within ``max_distance`` of every
    fingerprint that emits it. One such hub per variant connects them all, which avoids an all-pairs
    comparison.
    """
    inner_batches = list(
        _iter_variant_batches(fingerprints, flips, free_bits, max_distance // 2)
    )
    hubs = pd.Series(
        np.concatenate(
            [np.repeat(centers, ball.shape[1]) for centers, ball in inner_batches]
        ),
        index=np.concatenate([ball.ravel() for _, ball in inner_batches]),
    )
    hubs, edges = hubs[~hubs.index.duplicated()], []
    for centers, ball in _iter_variant_batches(
        fingerprints, flips, free_bits, math.ceil(max_distance / 2)
    ):
        hub_indices = hubs.index.get_indexer(ball.ravel())
        hits = np.flatnonzero(hub_indices >= 0)
        left = centers[hits // ball.shape[1]]
        right = hubs.to_numpy()[hub_indices[hits]]
        verified = (left != right) & (_popcount(left ^ right) <= max_distance)
        edges.append(_to_star_edges(left[verified], right[verified]))
    return _to_star_edges(*np.concatenate(edges, axis=1))


def _iter_cell_edges(
    cell_bits: int, max_distance: int, parts: Iterator[list[pa.Array]]
):
    """Yield edges from batches sorted by cell, buffering each batch's last cell until complete."""
    free_bits = range(cell_bits, 64)
    buffered = np.empty((2, 0), np.int64)
    for part in parts:
        rows = np.concatenate(
            [buffered, np.stack([values.to_numpy() for values in part])], axis=1
        )
        cells = (rows[0] ^ rows[1]) & _low_bits_mask(cell_bits)
        complete, buffered = np.split(rows, [np.searchsorted(cells, cells[-1])], axis=1)
        yield _find_collision_edges(*complete, free_bits, max_distance)
    yield _find_collision_edges(*buffered, free_bits, max_distance)


def _build_edges_within_cells(
    variants: DataFrame, cell_bits: int, max_distance: int
) -> DataFrame:
    rows = variants.select("fingerprint", "flips")
    partitioned = rows.repartition(_cell_id(cell_bits)).sortWithinPartitions(
        _cell_id(cell_bits)
    )
    find_edges = partial(_iter_cell_edges, cell_bits, max_distance)
    return map_partitions(
        partitioned, find_edges, "high bigint, low bigint", _SLICE_BYTES
    )


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    skew_threshold: int = _SKEWED_CELL_ROWS,
) -> DataFrame:
    """Build edges (``high``, ``low``) that span the components of the near-duplicate graph.

    Two fingerprints are adjacent in that graph if they differ in at most ``max_distance`` bits.
    ``fingerprints`` must be a materialized table of distinct ``fingerprint`` values. Cells with
    more than ``skew_threshold`` rows are shuffled on full variants, which affects the cost but not
    the result.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError("balls are only practical for distances from 0 to 6")
    radius = math.ceil(max_distance / 2)
    num_fingerprints = fingerprints.count()
    cell_bits = _MIN_CELL_BITS
    while (
        num_fingerprints * _hamming_ball_size(cell_bits, radius)
        > _TARGET_CELL_ROWS << cell_bits
    ):
        cell_bits += 1
    # Fingerprints are so small that, without repartitioning, one scan task would emit billions of rows.
    num_partitions = (
        num_fingerprints
        * _hamming_ball_size(cell_bits, radius)
        // _ROWS_EMITTED_PER_TASK
        + 2
    )
    repartitioned = fingerprints.select("fingerprint").repartition(
        num_partitions, "fingerprint"
    )
    unflipped = repartitioned.withColumn("flips", F.expr("0L"))
    variants = _explode_variants(unflipped, range(cell_bits), radius).withColumn(
        "cell", _cell_id(cell_bits)
    )
    skewed_cells = (
        variants.groupBy("cell")
        .count()
        .where(F.col("count") > skew_threshold)
        .select("cell")
    )
    if skewed_cells.isEmpty():
        return _build_edges_within_cells(variants, cell_bits, max_distance).distinct()

    skewed_cells = materialize(skewed_cells)
    expanded = _explode_variants(
        skew_join(variants, skewed_cells, "cell", "left_semi"),
        range(cell_bits, 64),
        radius,
    )
    non_skewed = skew_join(variants, skewed_cells, "cell", "left_anti")
    edges = _build_edges_within_cells(non_skewed, cell_bits, max_distance)
    return edges.union(_build_edges_within_cells(expanded, 64, max_distance)).distinct()


def _min_per_component(fingerprints: DataFrame, value: Column, max_distance: int):
    """Return each distinct ``fingerprint``'s ``root`` and each root's minimum value (``least``)."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(value).alias("least"))
    )
    root_edges = find_component_roots(build_fingerprint_edges(distinct, max_distance))
    components = distinct.join(
        root_edges.withColumnRenamed("high", "fingerprint"), "fingerprint", "left"
    )
    components = components.withColumn("root", F.coalesce("low", "fingerprint"))
    component_mins = components.groupBy("root").agg(F.min("least").alias("least"))
    return components.select("fingerprint", "root"), component_mins


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicates.

    ``component_id`` is the smallest ``doc_id`` in the connected component, where edges join
    fingerprints that differ in at most ``max_distance`` bits. It is null only if all ids in the
    component are null. Null and blank texts share fingerprint zero and are linked like any others.
    Fingerprints are deduplicated before the search, so a group of exact duplicates costs the same
    as one document. Texts are never truncated, and empty input produces empty output.
    """
    fingerprints = materialize(
        with_fingerprint(docs, shingle_words).select("doc_id", "fingerprint")
    )
    components, component_mins = _min_per_component(
        fingerprints, F.col("doc_id"), max_distance
    )
    labelled = skew_join(
        fingerprints, skew_join(components, component_mins, "root"), "fingerprint"
    )
    return labelled.select(
        "doc_id", "fingerprint", F.col("least").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row per component found by `find_near_duplicates`.

    The row with the smallest ``doc_id`` is kept, with null ids sorting last. Ties are broken by a
    hash of the text; if both the id and the hash match, an arbitrary row is kept.
    """
    dedup_key = F.to_json(F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
    sort_key = F.struct(F.col("doc_id").isNull(), "doc_id", dedup_key.alias("identity"))
    fingerprints = with_fingerprint(docs, shingle_words).select(
        sort_key.alias("claim"), "fingerprint"
    )
    _, component_mins = _min_per_component(
        materialize(fingerprints), F.col("claim"), max_distance
    )
    # The deduplication and the semi join use the same scalar key, so texts are shuffled only once.
    deduplicated = first_per_key(
        pack_rows(docs, identity=dedup_key), ["identity"], [F.lit(0)]
    )
    return unpack_rows(
        deduplicated.join(
            component_mins.select("least.identity"), "identity", "left_semi"
        )
    )
