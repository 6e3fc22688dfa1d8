"""A blocked Bloom filter stored as a DataFrame, so that it can scale beyond a single machine.

A key sets eight bits in one block of 256 bits. Building is a bitwise OR grouped by block, and
probing is an equi-join on the block number (Putze et al., "Cache-, Hash- and Space-Efficient
Bloom Filters", WEA 2007).

`id_screen` is a lightweight variant: a size-bounded filter that tasks probe at scan time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubsync.functions import is_true
from pubsync.operators.joins import skew_join
from pubsync.sources.storage import materialize

# 16 bits per key, which gives a false positive rate of about 1 in 800.
KEYS_PER_BLOCK = 16
_WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")
# `id_screen` also uses 16 bits per id, capped at 8 MiB in total.
IDS_PER_SCREEN_WORD = 4
MOST_SCREEN_WORDS = 2**20


def _with_hashes(rows: DataFrame, key: Column, num_blocks: int) -> DataFrame:
    block = F.when(key.isNotNull(), F.pmod(F.xxhash64(key), F.lit(num_blocks)))
    return rows.withColumns({"block": block, "_bits": F.xxhash64(key, F.lit("bits"))})


def _word_mask_sql(index: int) -> str:
    """Return SQL for a word's two-bit mask, with each bit chosen by six bits of the key's hash."""
    bit_positions = (
        f"CAST(shiftright(_bits, {6 * (2 * index + i)}) & 63 AS int)" for i in range(2)
    )
    return " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)


def build_bloom_filter(rows: DataFrame, key: Column, max_keys: int) -> DataFrame:
    """Build a filter of the non-null keys: one row per non-empty block, with the total ``blocks``."""
    num_blocks = max_keys // KEYS_PER_BLOCK + 1
    word_aggs = (
        F.expr(f"bit_or({_word_mask_sql(index)})").alias(word)
        for index, word in enumerate(_WORD_COLUMNS)
    )
    hashed_df = _with_hashes(rows, key, num_blocks).where("block IS NOT NULL")
    return (
        hashed_df.groupBy("block")
        .agg(*word_aggs)
        .withColumn("blocks", F.lit(num_blocks).cast("bigint"))
    )


def probe_bloom_filter(
    rows: DataFrame, bloom_df: DataFrame, **keys: Column
) -> DataFrame:
    """Add a flag for each named key that is false only if the key is null or definitely absent."""
    first_row = bloom_df.select("blocks").first()
    num_blocks = first_row["blocks"] if first_row else 1
    all_bits_set = " AND ".join(
        f"({word} | {_word_mask_sql(i)}) = {word}"
        for i, word in enumerate(_WORD_COLUMNS)
    )
    for flag_col, key in keys.items():
        probed_df = skew_join(
            _with_hashes(rows, key, num_blocks), bloom_df, "block", "left"
        )
        rows = probed_df.withColumn(flag_col, is_true(F.expr(all_bits_set))).drop(
            "_bits", *bloom_df.columns
        )
    return rows


def id_screen(wanted: DataFrame, key: str, most_ids: int) -> Column:
    """Return a Bloom filter predicate on the integer column ``key`` that all ``wanted`` ids pass.

    It drops rows at scan time that a join would otherwise shuffle and then discard. The join is
    still required: a few false positives pass, and more once the size reaches `MOST_SCREEN_WORDS`.
    """
    num_words = min(most_ids // IDS_PER_SCREEN_WORD + 1, MOST_SCREEN_WORDS)
    hash_sql = f"xxhash64(CAST({key} AS bigint))"
    word_index = F.expr(
        f"CAST(shiftrightunsigned({hash_sql}, 24) % {num_words:d} AS int)"
    )
    bit_positions = (
        f"CAST(shiftright({hash_sql}, {6 * i}) & 63 AS int)" for i in range(4)
    )
    mask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    zeros_df = wanted.sparkSession.range(num_words).selectExpr(
        "CAST(id AS int) AS place", "0L AS word"
    )
    grouped_masks = zeros_df.union(wanted.select(word_index, mask)).groupBy("place")
    words_df = grouped_masks.agg(F.bit_or("word").alias("word"))
    sorted_words = F.sort_array(F.collect_list(F.struct("place", "word")))
    bitmap_df = materialize(words_df.agg(sorted_words["word"].alias("words")))
    return F.get(bitmap_df.scalar(), word_index).bitwiseAND(mask) == mask
