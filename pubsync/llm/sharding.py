"""Partition a corpus into size-bounded shards using extendible hashing.

Based on Fagin et al., "Extendible Hashing" (1979). A bucket holds the rows whose hash starts with
its prefix. It is split on the next bit only while it exceeds the size limit, so as the corpus
grows, every shard that still fits keeps its id and its rows. Uses only built-in Spark functions.

A bucket id is a leading 1 bit followed by the prefix: the root is 1, and bucket b splits into 2b
and 2b + 1. A row's *address* is the id of its bucket at the maximum depth.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubsync.functions import is_true, coalesce_zero
from pubsync.llm.frames import pack_rows, unpack_rows
from pubsync.operators.joins import semi_join
from pubsync.sources.storage import Folder, WorkingTable, materialize

SHARD_BYTES = 16 << 20
SHARD_KEY = ("doc_id", "text")

_ADDRESS_BITS = 62
_BITS_PER_PASS = 11
_MOST_SHARDS_TO_BROADCAST = 1_000_000


def _hash_address(key: Sequence[str]) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*key), 64 - _ADDRESS_BITS) + (
        1 << _ADDRESS_BITS
    )


def _bucket(address: str, depth: str | int) -> Column:
    return F.expr(f"shiftright({address}, {_ADDRESS_BITS} - {depth})")


def _text_bytes() -> Column:
    return coalesce_zero(F.octet_length("text")).cast("bigint")


def _compute_bucket_sizes(rows: DataFrame, depths: range, max_bytes: int) -> DataFrame:
    """Compute the size of each non-empty bucket at ``depths``, rolling up from the deepest."""
    deepest_buckets = rows.groupBy(_bucket("address", depths[-1])).agg(
        F.sum("n_bytes").alias("shard_bytes"),
        F.count("*").alias("shard_rows"),
        F.min("address").alias("lowest"),
        F.max("address").alias("highest"),
    )
    return (
        deepest_buckets.withColumn(
            "depth", F.explode(F.sequence(F.lit(depths[0]), F.lit(depths[-1])))
        )
        .groupBy("depth", _bucket("lowest", "depth").alias("shard_id"))
        .agg(
            F.sum("shard_bytes").alias("shard_bytes"),
            F.sum("shard_rows").alias("shard_rows"),
            (F.min("lowest") < F.max("highest")).alias("divisible"),
        )
        .withColumn("splits", F.col("divisible") & (F.col("shard_bytes") > max_bytes))
    )


def build_shard_directory(
    docs: DataFrame, max_bytes: int = SHARD_BYTES, key: Sequence[str] = SHARD_KEY
) -> DataFrame:
    """Build a directory of shards hashed on ``key``, capped at ``max_bytes`` of UTF-8 ``text`` each.

    The columns are ``shard_id``, ``depth``, ``prefix`` (a binary string), ``shard_bytes``,
    ``shard_rows`` and ``oversized``. The shards cover the whole hash space, so some may be empty,
    and empty input produces one empty shard. Null texts count as zero bytes, and null key values
    are hashed like any other. Rows with identical keys cannot be split: if they exceed the limit,
    as a single long text can, they get a dedicated shard. Only such shards are marked ``oversized``.
    """
    pending = WorkingTable(
        docs.select(_hash_address(key).alias("address"), _text_bytes().alias("n_bytes"))
    )
    pass_results = []
    for start_depth in range(0, _ADDRESS_BITS + 1, _BITS_PER_PASS):
        depths = range(
            start_depth, min(start_depth + _BITS_PER_PASS, _ADDRESS_BITS + 1)
        )
        pass_results.append(
            materialize(_compute_bucket_sizes(pending.rows, depths, max_bytes))
        )
        buckets_to_split = pass_results[-1].where(f"splits AND depth = {depths[-1]}")
        if buckets_to_split.isEmpty():
            break
        assigned = pending.rows.withColumn("shard_id", _bucket("address", depths[-1]))
        pending.replace(
            semi_join(assigned, buckets_to_split, "shard_id").drop("shard_id")
        )
    pending.release()

    buckets = reduce(DataFrame.unionByName, pass_results)
    root = docs.sparkSession.range(1, 2, 1, 1).toDF("shard_id")
    children = buckets.where("splits").selectExpr(
        "explode(array(2 * shard_id, 2 * shard_id + 1))"
    )
    prefix = F.substr(F.bin("shard_id"), F.lit(2))
    return (
        root.union(children)
        .join(buckets, "shard_id", "left")
        .where(~is_true("splits"))
        .select(
            "shard_id",
            F.length(prefix).alias("depth"),
            prefix.alias("prefix"),
            coalesce_zero("shard_bytes").alias("shard_bytes"),
            coalesce_zero("shard_rows").alias("shard_rows"),
            is_true(F.col("shard_bytes") > max_bytes).alias("oversized"),
        )
    )


def assign_shards(
    docs: DataFrame, directory: DataFrame, key: Sequence[str] = SHARD_KEY
) -> DataFrame:
    """Add ``n_bytes`` and ``shard_id`` to each row, using a materialized shard directory.

    The join key is the hash prefix at the minimum shard depth. Hashes are uniformly distributed, so
    each index entry lists only a few shards, and the remaining address bits select one of them.
    """
    num_shards, min_depth = directory.agg(F.count("*"), F.min("depth")).first()
    shard_index = directory.groupBy(
        F.expr(f"shiftright(shard_id, depth - {min_depth})").alias("entry")
    ).agg(F.collect_list(F.struct("shard_id", "depth")).alias("shards"))
    if num_shards <= _MOST_SHARDS_TO_BROADCAST:
        shard_index = F.broadcast(shard_index)
    match_expr = f"filter(shards, s -> s.shard_id = shiftright(address, {_ADDRESS_BITS} - s.depth))"
    assigned = (
        pack_rows(docs, address=_hash_address(key), n_bytes=_text_bytes())
        .withColumn("entry", _bucket("address", min_depth))
        .join(shard_index, "entry")
        .withColumn("shard_id", F.expr(f"{match_expr}[0].shard_id"))
    )
    return unpack_rows(assigned, "n_bytes", "shard_id")


def write_shards(
    docs: DataFrame,
    folder: Folder,
    max_bytes: int = SHARD_BYTES,
    key: Sequence[str] = SHARD_KEY,
) -> tuple[DataFrame, DataFrame]:
    """Write one Parquet file per non-empty shard, and return the stored rows and shard directory.

    The outputs go to ``shards/shard_id=N`` and ``directory``. All rows are written, including
    duplicates. A rerun in the same folder reuses any output that was already completed.
    """
    folder.claim("settings", repr((max_bytes, tuple(key))))
    directory = (folder / "directory").write_once(
        lambda: build_shard_directory(docs, max_bytes, key)
    )
    assigned = assign_shards(docs, directory, key)
    shards_folder = folder / "shards"
    if not shards_folder.exists():
        # Shard ids at the same depth are consecutive, so each task gets about one shard.
        num_shards = directory.count()
        repartitioned = assigned.repartitionById(
            num_shards, (F.col("shard_id") % num_shards).cast("int")
        )
        shards_folder.write(repartitioned, partition_by="shard_id")
    return shards_folder.read(assigned.schema), directory
