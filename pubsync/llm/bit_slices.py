"""Exact top-k inner product search over integer vectors, using a bit-sliced index.

Based on Rinfret, O'Neil and O'Neil, "Bit-Sliced Index Arithmetic" (2001). Each block of rows stores
every attribute as one bitmap per bit position. Scores are summed with AND, OR and XOR on those
bitmaps, 64 rows per machine word, and the top rows are selected by scanning the sum from the most
significant bit down.

Each query group is cogrouped with each *band* of index blocks to form a *tile* of bounded size. A
tile returns only its top k rows per query, so neither side is broadcast and the full cross join is
never materialized.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from pubsync.operators.ranking import first_per_key, top_n_per_key
from pubsync.shipping import ship_package
from pubsync.sources.storage import materialize

SCALE = 64

# Components of this magnitude or larger are stored as arbitrary-precision Python integers.
_LARGE_COMPONENT = 2**40
_INDEX_SCHEMA = (
    "block int, ids array<bigint>, digits int, longest double, slices binary"
)
# Scores are clamped to the int64 range, and ``overflow`` records the sign of any overflow.
_HIT_COLUMNS = ("query_id", "vec_id", "score", "overflow")
_QUERY_BATCH_SIZE = 1_024
_MAX_TASKS = 100_000


def quantize(embeddings: DataFrame, scale: float = SCALE) -> DataFrame:
    """Quantize each valid ``embedding`` to floor(scale * x), returning ``vec_id`` and ``vector``.

    Components remain doubles, which represent the floored values exactly at any magnitude. Rows
    with a null ID, a null vector, or a null or non-finite component are dropped. Rows are
    deduplicated by ID, keeping the vector that sorts first.
    """

    def scale_and_floor(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.rint(scaled) - (F.rint(scaled) > scaled).cast("int")

    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    valid_df = embeddings.where(F.col("vec_id").isNotNull() & is_finite)
    vector = F.transform("embedding", scale_and_floor).alias("vector")
    vectors = valid_df.select(F.col("vec_id").cast("bigint"), vector)
    return first_per_key(vectors, ["vec_id"], ["vector"])


def _parts(count: int, size: int) -> int:
    return max(math.ceil(count / size), 1)


def _hash_bucket(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets)).cast("int")


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Build a matrix with one row per vector, zero-padding shorter vectors."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), 1)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    if -_LARGE_COMPONENT < matrix.min() and matrix.max() < _LARGE_COMPONENT:
        return matrix.astype(np.int64)
    return np.frompyfunc(int, 1, 1)(matrix)


def _max_norm(matrix: np.ndarray) -> float:
    return float(np.hypot.reduce(np.abs(matrix).astype(float), axis=1).max())


def _pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words."""
    packed = np.zeros(
        (*flags.shape[:-1], 8 * math.ceil(flags.shape[-1] / 64)), np.uint8
    )
    packed[..., : math.ceil(flags.shape[-1] / 8)] = np.packbits(
        flags, -1, bitorder="little"
    )
    return packed.view("<u8")


def _to_bit_slices(values: np.ndarray, num_bits: int) -> np.ndarray:
    """Build one bitmap over the last axis per two's complement bit, least significant first."""
    return np.stack(
        [_pack_bitmaps(values >> bit & 1 == 1) for bit in range(num_bits)], axis=-2
    )


def _to_word_masks(flags: np.ndarray) -> np.ndarray:
    """Expand each flag to an all-ones or all-zeros mask that broadcasts over a row of words."""
    return (-flags.astype(np.uint64))[..., None]


def _build_index_block(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("vec_id")
    matrix = _to_padded_matrix(rows["vector"])
    num_bits = int(np.abs(matrix).max()).bit_length() + 1
    return pa.table(
        {
            "block": rows["block"][:1],
            "ids": [rows["vec_id"].to_numpy()],
            "digits": pa.array([num_bits], pa.int32()),
            "longest": [_max_norm(matrix)],
            "slices": [_to_bit_slices(matrix.T, num_bits).tobytes()],
        }
    )


def build_index(vectors: DataFrame, block_rows: int = 4_096) -> DataFrame:
    """Materialize an index of `quantize` output, one row per block of about ``block_rows`` vectors."""
    ship_package(vectors.sparkSession)
    block = _hash_bucket(_parts(vectors.count(), block_rows))
    blocks = vectors.select("vec_id", "vector", block.alias("block")).groupBy("block")
    return materialize(blocks.applyInArrow(_build_index_block, _INDEX_SCHEMA))


def _add_in_place(total: np.ndarray, addend: Iterable[np.ndarray]) -> None:
    """Add bit-sliced numbers in place with a ripple-carry adder. Overwrites the addend's slices."""
    carry = np.zeros_like(total[0])
    both_set = np.empty_like(total[0])
    for total_slice, addend_slice in zip(total, addend, strict=False):
        np.bitwise_and(total_slice, addend_slice, out=both_set)
        addend_slice ^= total_slice
        np.bitwise_xor(addend_slice, carry, out=total_slice)
        carry &= addend_slice
        carry |= both_set


def _multiply_slices(attribute: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Multiply a bit-sliced attribute by each factor using shift-and-add.

    Negative factors use the attribute's one's complement, so their products are too low by |factor|.
    """
    operand = attribute[:, None] ^ _to_word_masks(factors < 0)
    magnitudes = np.abs(factors)
    product = np.zeros_like(operand)
    for shift in range(min(int(magnitudes.max()).bit_length(), len(product))):
        _add_in_place(
            product[shift:], operand & _to_word_masks(magnitudes >> shift & 1)
        )
    return product


def _sum_scores(
    attributes: np.ndarray, queries: np.ndarray, num_bits: int
) -> np.ndarray:
    """Compute each query's bit-sliced scores, biased by half their range to be non-negative."""
    queries = queries[:, : len(attributes)]
    bias = np.maximum(-queries, 0).sum(axis=1).astype(object) + (1 << num_bits - 1)
    bias_slices = _to_word_masks(bias >> np.arange(num_bits, dtype=object)[:, None] & 1)
    scores = np.repeat(bias_slices, attributes.shape[-1], axis=-1)
    sign_extended = np.minimum(np.arange(num_bits), attributes.shape[1] - 1)
    for attribute, weights in zip(attributes, queries.T, strict=False):
        factors, factor_indices = np.unique(weights, return_inverse=True)
        products = _multiply_slices(attribute[sign_extended], factors)
        _add_in_place(
            scores, (bit_slice.take(factor_indices, axis=0) for bit_slice in products)
        )
    return scores


def _top_k_bitmaps(
    slices: Iterable[np.ndarray], candidates: np.ndarray, k: int
) -> np.ndarray:
    """Return a bitmap of the top k candidates per query. Keys must be distinct and positive."""
    selected = np.zeros_like(candidates)
    undecided = candidates
    for bit_slice in slices:
        higher = undecided & bit_slice
        within_limit = (
            np.bitwise_count(selected | higher).sum(axis=1, keepdims=True) <= k
        )
        selected = np.where(within_limit, selected | higher, selected)
        undecided = np.where(within_limit, undecided ^ higher, higher)
    return selected


def _search_block(
    block: pa.StructScalar, query_ids: np.ndarray, weights: np.ndarray, k: int
) -> np.ndarray:
    """Return each query's top k hits in a block, as one array per column in `_HIT_COLUMNS`."""
    ids = block["ids"].values.to_numpy()
    shape = (-1, block["digits"].as_py(), math.ceil(len(ids) / 64))
    attributes = np.frombuffer(block["slices"].as_buffer(), "<u8").reshape(shape)
    # Cauchy-Schwarz upper bound on the scores. Partial sums can safely wrap around.
    score_bound = (
        math.ceil(block["longest"].as_py() * 1.001) * math.ceil(_max_norm(weights)) + 1
    )
    scores = _sum_scores(attributes, weights, score_bound.bit_length() + 1)

    # Rows are sorted by ID, so inverted row indices break ties at the cutoff toward smaller IDs.
    tie_breakers = ~_to_bit_slices(np.arange(len(ids)), len(ids).bit_length())
    top_k = _top_k_bitmaps(
        [*scores[::-1], *tie_breakers[::-1]],
        _pack_bitmaps(ids != query_ids[:, None]),
        k,
    )
    query_idx, row_idx = np.nonzero(
        np.unpackbits(top_k.view(np.uint8), 1, bitorder="little").view(bool)
    )
    bits = scores[:, query_idx, row_idx // 64] >> (row_idx % 64).astype(np.uint64) & 1
    dtype = np.int64 if len(scores) < 64 else object
    biased = (bits.astype(dtype) << np.arange(len(scores), dtype=dtype)[:, None]).sum(
        axis=0
    )
    score = biased - (1 << len(scores) - 1)
    clamped = np.clip(score, -(2**63), 2**63 - 1)
    return np.stack(
        [query_ids[query_idx], ids[row_idx], clamped, np.sign(score - clamped)]
    ).astype(np.int64)


def _top_k_hits(hits: np.ndarray, k: int) -> np.ndarray:
    query_ids, ids, scores, overflows = hits
    hits = hits[:, np.lexsort((ids, -overflows, ~scores, query_ids))]
    ranks = np.arange(hits.shape[1]) - np.searchsorted(hits[0], hits[0])
    return hits[:, ranks < k]


def _search_band(blocks: pa.Table, queries: pa.Table, k: int) -> Iterator[np.ndarray]:
    for rows in np.array_split(
        np.arange(len(queries)), _parts(len(queries), _QUERY_BATCH_SIZE)
    ):
        batch = queries.take(rows)
        query_ids, weights = batch["vec_id"].to_numpy(), _to_padded_matrix(
            batch["vector"]
        )
        hits = [
            _search_block(block, query_ids, weights, k)
            for block in blocks.to_struct_array()
        ]
        yield _top_k_hits(np.hstack(hits), k)


def _search_tile(blocks: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    if not len(blocks) or not len(queries):
        return pa.table(dict.fromkeys(_HIT_COLUMNS, np.empty(0, np.int64)))
    return pa.table(
        list(np.hstack(list(_search_band(blocks, queries, k)))), names=_HIT_COLUMNS
    )


def plan_tiling(
    num_blocks: int,
    num_queries: int,
    num_cores: int,
    band_blocks: int,
    group_queries: int,
) -> tuple[int, int]:
    """Return the fewest bands and groups that meet the size limits, aiming for a tile per core.

    Each group replicates the compact index, whereas each band replicates the queries and returns
    k more hits per query. Spare cores are therefore allocated to groups first.
    """
    num_bands = _parts(num_blocks, band_blocks)
    groups_for_cores = min(
        _parts(num_cores, num_bands), _parts(num_queries, _QUERY_BATCH_SIZE)
    )
    num_groups = max(_parts(num_queries, group_queries), groups_for_cores)
    return max(num_bands, min(_parts(num_cores, num_groups), num_blocks)), num_groups


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    group_queries: int = 8_192,
    band_blocks: int = 32,
) -> DataFrame:
    """Return the top ``k`` inner products per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``queries`` is the output of `quantize`. Self-matches are excluded by ID, ties are broken by the
    smaller ID, and a query with fewer than ``k`` candidates returns all of them. Vectors of
    different lengths are zero-padded. A tile holds at most ``band_blocks`` blocks and about
    ``group_queries`` queries; these settings affect performance but not the result.

    Sums use as many bit slices as the data requires. The search fails only if a returned score
    would overflow 64 bits. The result is empty if there are no queries or no candidates.
    """
    spark = index.sparkSession
    ship_package(spark)
    num_cores = spark.sparkContext.defaultParallelism
    num_bands, num_groups = plan_tiling(
        index.count(), queries.count(), num_cores, band_blocks, group_queries
    )
    num_tasks = min(num_bands * num_groups, _MAX_TASKS)

    def group_by_tile(rows: DataFrame, band: Column, group: Column) -> GroupedData:
        # Tiles are compute-heavy for their size, so partition them explicitly to avoid coalescing.
        tiled_df = rows.withColumn("band", band).withColumn("group", group)
        tiled_df = tiled_df.withColumn(
            "task", F.expr(f"int((band * {num_groups}L + `group`) % {num_tasks})")
        )
        return tiled_df.repartitionById(num_tasks, "task").groupBy(
            "task", "band", "group"
        )

    index_tiles = group_by_tile(
        index, F.col("block") % num_bands, _explode_range(num_groups)
    )
    query_tiles = group_by_tile(
        queries.select("vec_id", "vector"),
        _explode_range(num_bands),
        _hash_bucket(num_groups),
    )
    hits = index_tiles.cogroup(query_tiles).applyInArrow(
        lambda band, query_group: _search_tile(band, query_group, k),
        ", ".join(f"{name} bigint" for name in _HIT_COLUMNS),
    )
    order_by = [F.desc("score"), F.desc("overflow"), "vec_id"]
    error_message = F.format_string(
        "the score of %d and %d needs over 64 bits", "query_id", "vec_id"
    )
    score = F.when(F.col("overflow") == 0, F.col("score")).otherwise(
        F.raise_error(error_message)
    )
    top_hits = top_n_per_key(hits, ["query_id"], order_by, k, "rank")
    return top_hits.select("query_id", "rank", "vec_id", score.alias("score"))
