"""Tests for the range-partitioned ledger and for merging writes into a since-modified ledger."""

import random

import pytest
from pyspark.sql import functions as F

from pubsync.cli import main
from pubsync.errors import InvalidInput
from pubsync.plans import runs
from pubsync.sources import partitioned_ledger
from pubsync.sources.partitioned_ledger import PartitionedLedger, read_ledger
from pubsync.sources.storage import Folder
from pubsync.statements import load_statement
from tests.builders import (
    make_df,
    reply,
    make_stored_file_response,
    make_submission,
    work,
)
from tests.compare import assert_same_table, open_database, query
from tests.metrics import Measured

LEDGER_SCHEMA = "registry_id bigint, registry_doi string, media_id_deleted boolean"


def make_writes_df(spark, *rows):
    return make_df(spark, f"action string, {LEDGER_SCHEMA}", *rows)


def generate_random_writes(rng, ids, new_doi, expected):
    """Return random writes of each action for most IDs, and apply them to ``expected`` in place."""
    writes = [
        (action, key, rng.choice([None, new_doi]), action == "tombstone")
        for action in ("insert", "set_doi", "tombstone")
        for key in ids
        if rng.random() < 0.7
    ]
    for action, key, doi, is_deleted in writes:
        if action == "insert":
            expected.setdefault(key, [doi, is_deleted])
        elif key in expected:
            expected[key][is_deleted] = is_deleted or doi
    return writes


def read_file_contents(path):
    return {file: file.read_bytes() for file in path.rglob("*") if file.is_file()}


def get_parquet_size(path):
    return sum(file.stat().st_size for file in path.rglob("*.parquet"))


def test_apply_touches_only_affected_partitions(spark, tmp_path):
    digest = F.sha2(F.col("id").cast("string"), 256).alias("registry_doi")
    df = spark.range(40_000).select(F.expr("id * id AS registry_id"), digest)
    initial = PartitionedLedger.create(
        df, Folder(spark, tmp_path / "a b"), rows_per_range=1_000
    )
    assert (
        len(initial.ranges) == 40
        and max(id_range.rows for id_range in initial.ranges) < 1_200
    )
    original_files = read_file_contents(tmp_path / "a b")

    writes_df = make_writes_df(
        spark, ("set_doi", 49, "new", None), ("insert", 2**62, "added", None)
    )
    with Measured(spark) as metrics:
        updated = initial.apply(
            writes_df.drop("media_id_deleted"), Folder(spark, tmp_path / "next")
        )
    assert metrics.rows_read < 10_000
    assert get_parquet_size(tmp_path / "next") < 0.07 * get_parquet_size(
        tmp_path / "a b"
    )
    assert sorted(updated.rows.subtract(df).collect()) == [
        (49, "new"),
        (2**62, "added"),
    ]
    assert (
        updated.rows.count() == 40_001
        and read_file_contents(tmp_path / "a b") == original_files
    )


def test_updates_across_all_partitions_write_only_changed_rows(
    spark, large_tables, tmp_path
):
    digest = F.sha2(F.col("id").cast("string"), 256).alias("registry_doi")
    df = spark.range(40_000).select(F.col("id").alias("registry_id"), digest)
    initial = PartitionedLedger.create(
        df, Folder(spark, tmp_path / "first"), rows_per_range=2_000
    )
    changed_rows = [(key, "new") for key in range(0, 40_000, 200)]
    writes_df = make_writes_df(
        spark, *(("set_doi", *row, None) for row in changed_rows)
    )

    updated = initial.apply(
        writes_df.drop("media_id_deleted"), Folder(spark, tmp_path / "next")
    )
    assert updated.ranges == initial.ranges
    assert get_parquet_size(tmp_path / "next") < 0.005 * get_parquet_size(
        tmp_path / "first"
    )
    assert sorted(updated.rows.subtract(df).collect()) == changed_rows
    with Measured(spark) as metrics:
        assert (
            updated.pin(Folder(spark, tmp_path / "pinned")).rows.toArrow().num_rows
            == 40_000
        )
    assert metrics.rows_shuffled == 0


def test_patch_size_stays_bounded_without_losing_writes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(partitioned_ledger, "MOST_PATCHED_ROWS", 30)
    rng = random.Random(5)
    expected = {key: ["old", False] for key in range(0, 2_000, 2)}
    df = make_df(
        spark, LEDGER_SCHEMA, *((key, *values) for key, values in expected.items())
    )
    ledger = PartitionedLedger.create(
        df, Folder(spark, tmp_path / "0"), rows_per_range=200
    )
    sparse_ids = [-7, *range(0, 2_000, 135), 5_000]
    id_batches = [sparse_ids, sparse_ids, range(400, 440), range(3, 2_000, 71), []]
    for version, ids in enumerate(id_batches, 1):
        writes_df = make_writes_df(
            spark, *generate_random_writes(rng, ids, str(version), expected)
        )
        ledger = ledger.apply(writes_df, Folder(spark, tmp_path / str(version)))
        assert sorted(ledger.rows.collect()) == [
            (key, *expected[key]) for key in sorted(expected)
        ]
        assert 0 < spark.read.parquet(ledger.patch_path).count() <= 30
        rows_by_id = {
            key: values for key, *values in ledger.rows_near(writes_df).collect()
        }
        assert all(rows_by_id.get(key) == expected.get(key) for key in ids)


def test_versions_match_reference_dict_and_split_oversized_partitions(spark, tmp_path):
    rng, expected = random.Random(3), {}
    ledger = PartitionedLedger.create(
        make_df(spark, LEDGER_SCHEMA), Folder(spark, tmp_path / "0"), 10
    )
    id_batches = [
        range(0),
        range(100, 160),
        range(150, 250),
        range(-80, 110, 2),
        range(120, 125),
    ]
    for version, ids in enumerate([*id_batches, range(0)], 1):
        writes = generate_random_writes(rng, ids, str(version), expected)
        ledger = ledger.apply(
            make_writes_df(spark, *writes), Folder(spark, tmp_path / str(version))
        )
        assert sorted(ledger.rows.collect()) == [
            (key, *expected[key]) for key in sorted(expected)
        ]
        assert all(id_range.rows <= 20 for id_range in ledger.ranges)


def test_ledger_with_duplicate_ids_is_not_published(spark, tmp_path):
    df = make_df(spark, LEDGER_SCHEMA, *[(1, None, None)] * 2)
    folder = Folder(spark, tmp_path / "ledger")
    with pytest.raises(InvalidInput, match="unique"):
        PartitionedLedger.create(df, folder)
    assert not folder.exists()


def test_partitioned_run_matches_unpartitioned_run(spark, odd_dir, tmp_path):
    runs.partitioned_reporting_run(spark, odd_dir, output=tmp_path, rows_per_range=4)
    expected = query(open_database(odd_dir), load_statement("reporting_run"))
    assert_same_table(read_ledger(Folder(spark, tmp_path / "ledger")), expected)


def test_cli_preserves_ledger_partitioning(spark, tables_of, tmp_path):
    source = tables_of(
        work(1, file={"file_size": 9}),
        submission_ledger=[make_submission(3_000_000 + n, n) for n in range(1, 13)],
        registry_reply=[
            reply(1, "media_replace", 3_000_001, 200, make_stored_file_response(30))
        ],
    )
    unpartitioned_df = Folder(spark, source / "submission_ledger.parquet").read()
    initial = PartitionedLedger.create(
        unpartitioned_df, Folder(spark, tmp_path / "start"), rows_per_range=3
    )
    input_args = [
        "--source",
        str(source),
        "--table",
        f"submission_ledger={initial.folder.path}",
    ]
    run_dir = tmp_path / "run"
    write_back_dir = tmp_path / "again"
    main(
        [
            "run",
            *input_args,
            "--output",
            str(run_dir),
            "--flows",
            "media",
            "--as-of",
            "2025-09-15",
        ],
        spark,
    )
    main(
        ["write-back", str(run_dir), *input_args, "--output", str(write_back_dir)],
        spark,
    )

    assert get_parquet_size(run_dir / "ledger_before") == 0
    for output_dir in (run_dir, write_back_dir):
        updated = PartitionedLedger.open(Folder(spark, output_dir / "ledger"))
        assert updated.ranges[1:] == initial.ranges[1:]
        assert updated.rows.where("media_id != 7").select(
            "pub_id", "media_id"
        ).collect() == [(1, 30)]
