"""Tests for streaming jobs, including out-of-order input and recovery from a pre-commit crash."""

import os
import time
from dataclasses import replace
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pubsync.sources.schemas import SCHEMAS
from pubsync.sources.storage import Folder
from pubsync.sources.tables import open_tables
from pubsync.statements import load_statement
from pubsync.streaming import ledger, monitors, queues
from pubsync.streaming.job import read_landing_stream
from pubsync.streaming.table import StreamTable
from tests.builders import make_arrow_table, make_df, reply, make_submission
from tests.compare import assert_same_rows, open_database, query
from tests.metrics import Measured


def adapt_ledger_tracker(tracker):
    return lambda stream_df, tables, folder: tracker(
        stream_df, tables.submission_ledger, folder
    )


def adapt_standalone_tracker(tracker):
    return lambda stream_df, tables, folder: tracker(stream_df, folder)


STREAMS = {
    "stream_new_publications": ("publication_record", queues.track_new_publications),
    "stream_media_changes": ("record_file", queues.track_media_changes),
    "stream_ledger_inserts": (
        "registry_reply",
        adapt_ledger_tracker(ledger.track_accepted_submissions),
    ),
    "stream_ledger_media_merge": (
        "registry_reply",
        adapt_ledger_tracker(ledger.track_media_states),
    ),
    "stream_reply_health": (
        "registry_reply",
        adapt_standalone_tracker(monitors.track_reply_health),
    ),
    "stream_upload_followup": (
        "registry_reply",
        adapt_standalone_tracker(monitors.track_upload_followups),
    ),
    "stream_delivery_sessions": (
        "registry_reply",
        adapt_standalone_tracker(monitors.track_delivery_sessions),
    ),
    "stream_stuck_requests": (
        "registry_reply",
        adapt_standalone_tracker(monitors.track_stuck_requests),
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_reference_sql_after_crash_and_late_data(
    spark, odd_dir, tmp_path, name
):
    table_name, tracker = STREAMS[name]
    rows = pq.read_table(odd_dir / f"{table_name}.parquet")
    newest_first = rows.sort_by([(rows.column_names[0], "descending")])
    (landing_dir := tmp_path / "landing").mkdir()

    def build_job():
        stream_df = read_landing_stream(
            spark, landing_dir, table_name, files_per_batch=1
        )
        return tracker(
            stream_df, open_tables(spark, odd_dir), Folder(spark, tmp_path / "job")
        )

    pq.write_table(newest_first[: len(rows) // 2], landing_dir / "early.parquet")
    initial_job = build_job()

    def apply_and_crash(batch_df, batch_id):
        initial_job.apply(batch_df, batch_id)
        raise ConnectionError("stopped between the write and the commit")

    with pytest.raises(
        StreamingQueryException, match="between the write and the commit"
    ):
        replace(initial_job, apply=apply_and_crash).catch_up()
    pq.write_table(newest_first[len(rows) // 3 :], landing_dir / "late.parquet")
    assert_same_rows(
        build_job().catch_up(), query(open_database(odd_dir), load_statement(name))
    )


def test_multi_file_table_is_replayed_in_batches_without_copying(
    spark, odd_dir, tmp_path
):
    replies_df = open_tables(spark, odd_dir).registry_reply
    replies_df.repartition(6).write.parquet(
        str(tmp_path / "tables" / "registry_reply.parquet")
    )
    hourly_df = monitors.stream_reply_health(
        spark, tmp_path / "tables", tmp_path / "job"
    )
    assert_same_rows(
        hourly_df, query(open_database(odd_dir), load_statement("stream_reply_health"))
    )
    assert len(list((tmp_path / "job" / "hours" / "kind=changes").glob("batch=*"))) == 3
    assert not (tmp_path / "job" / "replayed").exists()


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path):
    table = StreamTable(
        Folder(spark, tmp_path), "id int, text string", ["id"], compact_every=2
    )
    assert table.read().isEmpty()
    batches = [
        [(1, "a", False), (2, "b", False)],
        [(1, None, True), (3, "c", None)],
        [(2, "B", False)],
    ]
    for batch_id, rows in enumerate(batches):
        table.apply(
            make_df(spark, "id int, text string, removed boolean", *rows), batch_id
        )
    assert sorted(map(tuple, table.read().collect())) == [(2, "B"), (3, "c")]
    assert not any("batch=0" in path for path in table.read().inputFiles())


def test_compaction_skips_initial_rows_and_limits_write_amplification(spark, tmp_path):
    table = StreamTable(Folder(spark, tmp_path), "id bigint", compact_every=3)
    table.start_from(spark.range(100, 200))
    for batch_id in range(13):
        table.apply(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert sorted(row.id for row in table.read().collect()) == [
        *range(13),
        *range(100, 200),
    ]
    counts_df = (
        spark.read.parquet(str(tmp_path / "kind=merged")).groupBy("batch").count()
    )
    assert dict(counts_df.collect()) == {2: 3, 5: 3, 8: 9, 11: 3}


def make_hourly_replies(hour):
    """Build one hour of registry replies.

    Twenty works have their metadata accepted and their uploads fail three times each. Uploads
    then succeed for half of the previous hour's works.
    """
    events, first_work_id = [], 20 * hour
    for n in range(first_work_id, first_work_id + 20):
        events += [("metadata_create", n, 201, {"registry_id": n})]
        events += [("media_create", n, 500, {})] * 3
    events += [
        ("media_create", n, 201, {}) for n in range(first_work_id - 10, first_work_id)
    ]
    start = datetime(2025, 9, 16) + timedelta(hours=hour)
    return [
        reply(1_000 * hour + n, *event, received_at=start + timedelta(seconds=n))
        for n, event in enumerate(events)
    ]


@pytest.mark.parametrize("name", ["stream_stuck_requests", "stream_upload_followup"])
def test_rows_read_per_batch_do_not_grow_with_history(
    spark, settings, tables_of, tmp_path, name
):
    settings({"spark.sql.shuffle.partitions": "1"})
    (landing_dir := tmp_path / "landing").mkdir()
    stream_df = read_landing_stream(
        spark, landing_dir, "registry_reply", files_per_batch=1
    )
    job = STREAMS[name][1](stream_df, None, Folder(spark, tmp_path / "job"))
    rows_read = []

    def apply_and_measure(batch_df, batch_id):
        with Measured(spark) as metrics:
            job.apply(batch_df, batch_id)
        rows_read.append(metrics.rows_read)

    def ingest_hours(hours):
        for hour in hours:
            path = landing_dir / f"{hour}.parquet"
            pq.write_table(
                make_arrow_table(make_hourly_replies(hour), SCHEMAS["registry_reply"]),
                path,
            )
            os.utime(path, (path.stat().st_atime, time.time() + hour))
        return replace(job, apply=apply_and_measure).catch_up()

    ingest_hours(hour for hour in range(41) if hour != 5)
    assert len(rows_read) == 40 and max(rows_read[-5:]) <= max(rows_read[:5])
    source = tables_of(
        registry_reply=[row for hour in range(41) for row in make_hourly_replies(hour)]
    )
    assert_same_rows(
        ingest_hours([5]), query(open_database(source), load_statement(name))
    )


def test_quarantines_success_without_id_and_preserves_initial_rows(
    spark, tables_of, tmp_path
):
    source = tables_of(
        submission_ledger=[make_submission(5, 1)],
        registry_reply=[
            reply(1, "metadata_create", 2, 201, {"registry_id": 5}),
            *[reply(2, "metadata_create", 3, 202, {})] * 2,
            reply(3, "metadata_create", 4, 400, {}),
        ],
    )
    assert ledger.stream_ledger_inserts(spark, source, output=tmp_path).isEmpty()
    folder = Folder(spark, tmp_path)
    quarantined = ledger.get_quarantine_table(folder).read().collect()
    assert [(row.reply_id, row.body) for row in quarantined] == [(2, "{}")]
    ledger_df = ledger.get_ledger_table(folder).read().drop("applied_reply_id")
    assert_same_rows(ledger_df, open_tables(spark, source).submission_ledger)


def test_drops_only_rows_older_than_watermark(spark, tmp_path):
    (landing_dir := tmp_path / "landing").mkdir()

    def ingest_and_count(filename, *days):
        start = datetime(2025, 9, 1)
        rows = [
            reply(day, "probe", 1, 200, "", received_at=start + timedelta(day))
            for day in days
        ]
        pq.write_table(
            make_arrow_table(rows, SCHEMAS["registry_reply"]), landing_dir / filename
        )
        stream_df = read_landing_stream(
            spark, landing_dir, "registry_reply", files_per_batch=1
        )
        job = monitors.track_reply_health(
            stream_df, Folder(spark, tmp_path / "job"), "3 days"
        )
        return sorted(
            (row.hour_start.day - 1, row.replies) for row in job.catch_up().collect()
        )

    assert ingest_and_count("first.parquet", 10) == [(10, 1)]
    assert ingest_and_count("second.parquet", 10, 8, 1) == [(8, 1), (10, 1)]
