import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pubsync.errors import InvalidInput
from pubsync.llm import sharding
from pubsync.llm.sharding import assign_shards, build_shard_directory, write_shards
from pubsync.sources.storage import Folder, materialize
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    get_physical_plan,
    prose,
    collect_sorted_rows,
    add_conflicting_columns,
)


def split_recursively(rows, max_bytes, prefix=""):
    size = sum(n_bytes for _, n_bytes in rows)
    if size <= max_bytes or len({bits for bits, _ in rows}) == 1:
        return [(prefix, size, len(rows), size > max_bytes)]
    children = {
        prefix + bit: [row for row in rows if row[0][len(prefix)] == bit]
        for bit in "01"
    }
    return [
        shard
        for child, child_rows in children.items()
        for shard in split_recursively(child_rows, max_bytes, child)
    ]


def collect_with_hash_bits(docs):
    bits = F.lpad(F.bin(F.xxhash64("doc_id", "text")), 64, "0")
    return docs.withColumn("bits", bits).collect()


@pytest.mark.parametrize(("limit", "broadcast"), [(8_000, 1_000), (350, 0)])
def test_shards_match_recursive_bucket_splitting(spark, monkeypatch, limit, broadcast):
    monkeypatch.setattr(sharding, "_MOST_SHARDS_TO_BROADCAST", broadcast)
    docs = documents(
        spark, [*make_edge_case_rows(), *((n, prose(n)) for n in range(200, 500))]
    )
    rows = [
        (row.bits, len((row.text or "").encode()))
        for row in collect_with_hash_bits(docs)
    ]
    expected = split_recursively(rows, limit)
    directory_df = materialize(build_shard_directory(docs, limit))
    actual_df = directory_df.select("prefix", "shard_bytes", "shard_rows", "oversized")
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected)

    assigned_df = assign_shards(docs, directory_df)
    sizes = Counter()
    for row in collect_with_hash_bits(assigned_df):
        assert row.bits.startswith(prefix := f"{row.shard_id:b}"[1:])
        sizes[prefix] += row.n_bytes
    assert sizes == Counter({prefix: size for prefix, size, *_ in expected})
    assert not re.search(
        "Python|Pandas|InArrow|NestedLoop", get_physical_plan(assigned_df)
    )


def test_adding_documents_only_splits_existing_shards(spark):
    def get_shard_prefixes(n_docs):
        docs = documents(spark, [(n, prose(n)) for n in range(n_docs)])
        return {row.prefix for row in build_shard_directory(docs, 4_500).collect()}

    before = get_shard_prefixes(200)
    after = get_shard_prefixes(230)
    assert before & after and before != after
    assert all(
        any(prefix.startswith(old_prefix) for old_prefix in before) for prefix in after
    )


def test_write_preserves_rows_uses_one_file_per_shard_and_is_idempotent(
    spark, tmp_path
):
    docs = add_conflicting_columns(
        documents(spark, make_edge_case_rows()), "shard_id", "address"
    )
    written_df, directory_df = write_shards(
        docs, Folder(spark, tmp_path), max_bytes=4_000
    )
    assert collect_sorted_rows(
        written_df.drop("n_bytes", "shard_id")
    ) == collect_sorted_rows(docs.drop("shard_id"))
    files = sorted(tmp_path.glob("shards/*/*.parquet"))
    assert len(files) == directory_df.where("shard_rows > 0").count() > 1

    write_shards(docs, Folder(spark, tmp_path), max_bytes=4_000)
    assert sorted(tmp_path.glob("shards/*/*.parquet")) == files
    with pytest.raises(InvalidInput):
        write_shards(docs, Folder(spark, tmp_path), max_bytes=5_000)


def test_empty_input_produces_one_empty_shard(spark, tmp_path):
    written_df, directory_df = write_shards(
        documents(spark, []), Folder(spark, tmp_path)
    )
    assert written_df.isEmpty() and collect_sorted_rows(directory_df) == [
        (1, 0, "", 0, 0, False)
    ]
