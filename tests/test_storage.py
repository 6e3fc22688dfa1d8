"""Tests for folder publishing, text exports, snapshots and auxiliary job outputs."""

import json
import os
from datetime import datetime
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from pubsync.errors import InvalidInput
from pubsync.plans import quality, reconciliation, registry, staging
from pubsync.policy import DEFAULT_POLICY
from pubsync.sources.registry_export import ingest_search_results
from pubsync.sources.schemas import SOURCE_TABLES
from pubsync.sources.storage import (
    Folder,
    resolve_job_folder,
    materialize,
    get_shared_root,
)
from pubsync.sources.tables import open_tables
from pubsync.sources.text_files import write_csv
from tests.builders import PDF, file_url, make_df, main_file, reply, work
from tests.compare import assert_same_rows


def stored(spark, path, *columns):
    return sorted(map(tuple, spark.read.parquet(str(path)).select(*columns).collect()))


def test_folder_publish_is_atomic_and_never_overwrites(spark, tmp_path):
    folder = Folder(spark, tmp_path / "table")

    def write_then_fail(path):
        spark.range(1).write.parquet(path)
        raise ConnectionError

    with pytest.raises(ConnectionError):
        folder.publish(write_then_fail)
    assert not folder.exists()
    assert folder.write(spark.range(3)).count() == 3
    with pytest.raises(FileExistsError):
        folder.write(spark.range(5))
    assert folder.write_once(lambda: spark.range(5)).count() == 3


def test_materialize_writes_under_shared_root(spark):
    assert all(
        get_shared_root(spark).path.removeprefix("file:") in path
        for path in materialize(spark.range(2)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_root_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert get_shared_root(session).path == "hdfs:///shared"


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.none() | st.text(' ",\\\r\n\t#N\x00é😀', max_size=6),
        min_size=150,
        max_size=200,
    )
)
@example([None, "", " ", "\\N", "None", "\uffff", '""', "x" * 100_000])
def test_csv_round_trip_preserves_values(spark, texts):
    timestamp = datetime(2025, 3, 9, 2, 30, 0, 1)
    schema = (
        "first string, at timestamp_ntz, list array<struct<text: string>>, last string"
    )
    df = make_df(
        spark, schema, *((text, timestamp, [{"text": text}], text) for text in texts)
    )
    assert_same_rows(write_csv(df, resolve_job_folder(spark, "round_trip")), df)


def test_snapshot_and_column_profile_match_source(spark, odd_dir, tmp_path):
    expected = []
    for table_name in SOURCE_TABLES:
        arrow_table = pq.read_table(odd_dir / f"{table_name}.parquet")
        for column_name, values in arrow_table.to_pydict().items():
            is_string = arrow_table[column_name].type == pa.string()
            lengths = [
                len(value) for value in values if is_string and value is not None
            ]
            expected.append(
                {
                    "table_name": table_name,
                    "column_name": column_name,
                    "row_count": len(values),
                    "null_count": values.count(None),
                    "empty_count": lengths.count(0) if is_string else None,
                    "max_length": max(lengths, default=None),
                }
            )
    for _ in range(2):
        assert_same_rows(
            staging.source_snapshot_load(spark, odd_dir, tmp_path / "copy"), expected
        )
    snapshot = open_tables(spark, tmp_path / "copy")
    original = open_tables(spark, odd_dir)
    assert_same_rows(snapshot.record_person, original.record_person)


@pytest.mark.parametrize(
    ("users", "message"),
    [
        ({"user_id": [1]}, "primary_group is missing"),
        (
            {"user_id": ["1"], "primary_group": ["a"]},
            "user_id is string, expected bigint",
        ),
        ({"user_id": [1, 1], "primary_group": ["a", "b"]}, "2 row.* have 1"),
        ({"user_id": [1, None], "primary_group": ["a", "b"]}, "have null"),
    ],
)
def test_snapshot_is_not_written_when_validation_fails(
    spark, tables_of, tmp_path, users, message
):
    source = tables_of(work(1))
    pq.write_table(pa.table(users), source / "staff_user.parquet")
    with pytest.raises(InvalidInput, match=message):
        staging.source_snapshot_load(spark, source, tmp_path / "copy")
    assert not (tmp_path / "copy").exists()


def test_ingest_preserves_array_positions_and_quarantines_malformed_files(
    spark, tmp_path
):
    nested_record = {
        "registry_id": 1,
        "title": "new",
        "identifiers": [None, {"type": "RN", "value": "7"}],
        "media": [{"files": None}, {"files": [{"url": "a"}, None]}],
    }
    # The last two files are intentionally malformed.
    files = {
        "older.json": json.dumps(
            [{"registry_id": 1, "title": "old"}, {"registry_id": 2}]
        ),
        "newer.json": json.dumps([nested_record], indent=2),
        "empty.json": "[]",
        "cut.json": '[{"registry_id": 3}, {"registry_id"',
        "page.json": "<html>Please try later.</html>",
    }
    (landing_dir := tmp_path / "landing").mkdir()
    for mtime, (filename, content) in enumerate(files.items(), 1_700_000_000):
        (landing_dir / filename).write_text(content)
        os.utime(landing_dir / filename, (mtime, mtime))

    output_dir = tmp_path / "out"
    records_df = ingest_search_results(
        landing_dir, Folder(spark, output_dir), DEFAULT_POLICY
    )
    counts_df = records_df.select(
        "registry_id", "title", "identifier_count", "file_count", "audit_count"
    )
    assert sorted(map(tuple, counts_df.collect())) == [
        (1, "new", 2, 2, 0),
        (2, None, 0, 0, 0),
    ]
    assert stored(spark, output_dir / "identifiers", "position", "value") == [
        (0, None),
        (1, "7"),
    ]
    media_files = stored(
        spark, output_dir / "media_files", "media_position", "position", "url"
    )
    assert media_files == [(1, 0, "a"), (1, 1, None)]
    quarantined = stored(spark, output_dir / "unreadable_files", "file_path")
    assert [path.rsplit("/", 1)[1] for (path,) in quarantined] == [
        "cut.json",
        "page.json",
    ]


def test_media_fetch_stages_only_valid_files(spark, tables_of, tmp_path):
    truncated = {
        "file_url": file_url("qt2"),
        "http_status": 200,
        "file_bytes": PDF[:-1],
    }
    source = tables_of(
        work(1),
        work(2) | {"file_download": [truncated]},
        work(3) | {"file_download": []},
    )
    staging.media_fetch(spark, source, output=tmp_path)
    assert stored(spark, tmp_path / "staged", "file_url", "file_bytes") == [
        (file_url("qt1"), PDF)
    ]
    rejected = stored(spark, tmp_path / "refused", "upload_name", "verdict")
    assert rejected == [("qt2.pdf", "truncated"), ("qt3.pdf", "missing")]


def test_integrity_report_stores_orphan_rows_with_all_columns(
    spark, tables_of, tmp_path
):
    source = tables_of(work(1), record_file=[main_file(9)])
    assert quality.source_integrity_report(spark, source, tmp_path).count() == 7
    ((table_name, row_json),) = stored(
        spark, tmp_path / "dangling_rows", "child_table", "row"
    )
    assert (table_name, json.loads(row_json)) == ("record_file", main_file(9))


def test_lookup_refresh_quarantines_invalid_lookups_and_is_idempotent(
    spark, tables_of, tmp_path
):
    source = tables_of(
        registry_record=[
            {
                "registry_id": 1,
                "title": "kept",
                "doi": "10.5/a",
                "workflow_status": "SV",
            }
        ],
        registry_reply=[
            reply(1, "record_lookup", 1, 200, {"doi": None, "workflow_status": 7}),
            # Intentionally malformed JSON body.
            reply(2, "record_lookup", 1, 200, "{cut off"),
            reply(3, "record_lookup", 1, None, None),
        ],
    )
    registry.registry_lookup_refresh(spark, source, tmp_path)
    columns = ("title", "doi", "workflow_status", "effect")
    assert stored(spark, tmp_path / "records", *columns) == [
        ("kept", None, "SV", "updated")
    ]
    assert stored(spark, tmp_path / "unusable_lookups", "reply_id") == [(2,), (3,)]

    refreshed_df = spark.read.parquet(str(tmp_path / "records"))
    rerun_df = registry.registry_lookup_refresh(
        spark, open_tables(spark, source).replace(registry_record=refreshed_df)
    )
    assert [row.effect for row in rerun_df.collect()] == ["unchanged"]


def test_issue_report_lists_unreleased_records_first(spark, odd_dir, tmp_path):
    registry.issue_report(spark, odd_dir, output=tmp_path)
    parts = sorted((tmp_path / "report").glob("*.parquet"))
    problems = [
        problem
        for part in parts
        for problem in pq.read_table(part)["problem"].to_pylist()
    ]
    counts = dict(stored(spark, tmp_path / "counts", "problem", "records"))
    assert (
        problems == ["SV Status"] * counts["SV Status"] + ["Hidden"] * counts["Hidden"]
    )
    assert counts["Total"] == len(problems) > 0


@pytest.mark.parametrize(
    "job", [reconciliation.doi_backfill, reconciliation.ledger_recovery]
)
def test_ledger_repair_is_idempotent(spark, odd_dir, tmp_path, job):
    tables = open_tables(spark, odd_dir)
    job(spark, tables, output=tmp_path / "first")
    repaired_df = spark.read.parquet(str(tmp_path / "first" / "ledger"))
    assert repaired_df.dtypes == tables.submission_ledger.dtypes
    assert not repaired_df.exceptAll(tables.submission_ledger).isEmpty()
    job(
        spark, tables.replace(submission_ledger=repaired_df), output=tmp_path / "second"
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "second" / "ledger")), repaired_df
    )
