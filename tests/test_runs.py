"""End-to-end tests for run options, restarts, and jobs that reuse an updated ledger as input."""

import json
from dataclasses import dataclass, field
from datetime import date, timedelta

import pytest

from pubsync.delivery.batches import read_ledger_after_batch
from pubsync.delivery.registry import RecordedRegistry, Registry
from pubsync.delivery.retries import replay_retries, retry_uploads
from pubsync.delivery.run import RunOptions
from pubsync.errors import InvalidInput
from pubsync.operators.ledger import MEDIA_COLUMNS
from pubsync.plans import runs
from pubsync.policy import DEFAULT_POLICY, Policy
from pubsync.sources.schemas import SCHEMAS
from pubsync.sources.storage import Folder, get_shared_root
from pubsync.sources.tables import open_tables
from pubsync.statements import load_statement
from tests.builders import (
    SENT_AT,
    make_arrow_table,
    reply,
    make_stored_file_response,
    make_submission,
    work,
)
from tests.compare import assert_same_rows, open_database, query

STALE_FIELDS = {"sent_modified_when": SENT_AT - timedelta(days=1), "sent_size": 1}


@dataclass
class SpyRegistry(Registry):
    """Registry spy that records requests and raises ConnectionError after ``fails_after`` calls."""

    inner: Registry
    fails_after: int | None = None
    asked: list = field(default_factory=list)

    def answer(self, requests, stages, receipts):
        if len(self.asked) == self.fails_after:
            raise ConnectionError("the cluster went away")
        self.asked.append(
            sorted(map(tuple, requests.select("stage", "request_key").collect()))
        )
        return self.inner.answer(requests, stages, receipts)


@pytest.fixture
def tables(spark, tables_of):
    """Works 1 and 2 are new, 3 and 4 are stale and 5 is up to date; the registry rejects 2."""
    source = tables_of(
        *map(work, range(1, 6)),
        submission_ledger=[
            make_submission(3_000_003, 3, **STALE_FIELDS),
            make_submission(3_000_004, 4, **STALE_FIELDS),
            make_submission(3_000_005, 5),
        ],
        registry_reply=[
            reply(1, "metadata_create", 1, 201, {"registry_id": 3_000_001}),
            reply(2, "media_create", 3_000_001, 201, make_stored_file_response(10)),
            reply(3, "metadata_create", 2, 400, {"errors": []}),
            reply(4, "metadata_replace", 3_000_003, 200, {}),
            reply(5, "media_replace", 3_000_003, 200, make_stored_file_response(30)),
            reply(6, "media_replace", 3_000_004, 500, {}),
            reply(7, "media_create", 3_000_004, 201, make_stored_file_response(40)),
        ],
    )
    return open_tables(spark, source)


def test_restarted_run_does_not_resend_checkpointed_requests(spark, tables, tmp_path):
    tables_with_note = tables.replace(
        submission_ledger=tables.submission_ledger.selectExpr("*", "'kept' note")
    )
    recorded_registry = RecordedRegistry(tables)
    with pytest.raises(ConnectionError):
        runs.run(
            spark,
            tables_with_note,
            output=tmp_path,
            registry=SpyRegistry(recorded_registry, fails_after=1),
        )
    assert not (tmp_path / "ledger").exists()

    spy_registry = SpyRegistry(recorded_registry)
    result = runs.run(spark, tables_with_note, output=tmp_path, registry=spy_registry)
    assert spy_registry.asked == [[("media_create", 3_000_001)]]
    columns = (
        "registry_id",
        "sent_modified_when",
        "media_response_code",
        "media_id",
        "note",
    )
    assert sorted(map(tuple, result.ledger.select(*columns).collect())) == [
        (3_000_001, SENT_AT, 201, 10, None),
        (3_000_003, SENT_AT, 200, 30, "kept"),
        (3_000_004, STALE_FIELDS["sent_modified_when"], 500, None, "kept"),
        (3_000_005, SENT_AT, 201, 7, "kept"),
    ]

    rerun_result = runs.run(
        spark,
        tables_with_note,
        output=tmp_path,
        registry=SpyRegistry(recorded_registry, fails_after=0),
    )
    assert_same_rows(rerun_result.ledger, result.ledger)
    with pytest.raises(InvalidInput, match="other settings"):
        runs.run(spark, tables, Policy(as_of=date(2026, 1, 1)), output=tmp_path)

    log_lines = [
        line
        for path in (tmp_path / "log").glob("*.json")
        for line in path.read_text().splitlines()
    ]
    log_entries = {
        (entry["run_stage"], entry["pub_id"]): entry
        for entry in map(json.loads, log_lines)
    }
    assert log_entries["new_media", 2]["outcome"] == "not_attempted"
    assert log_entries["new_metadata", 1]["failure_body"] is None
    assert log_entries["new_metadata", 1]["received_at"] == "2025-09-16T00:00:00.000000"
    assert json.loads(log_entries["new_metadata", 1]["payload"])["title"] == "Work 1"


def test_capped_dry_run_writes_first_payloads_without_sending(spark, tables, tmp_path):
    failing_registry = SpyRegistry(RecordedRegistry(tables), fails_after=0)
    options = RunOptions(batch_cap=1, dry_run=True)
    result = runs.run(
        spark, tables, output=tmp_path, registry=failing_registry, options=options
    )
    assert sorted((row.flow, row.pub_id) for row in result.requests.collect()) == [
        ("media", 3),
        ("media", 4),
        ("metadata", 3),
        ("new", 1),
    ]
    assert spark.read.json(str(tmp_path / "payloads")).count() == 2
    assert not (tmp_path / "ledger").exists()
    assert_same_rows(result.ledger, tables.submission_ledger)


def test_only_works_filters_updates_without_forcing_them(spark, tables):
    def get_updated_pub_ids(works):
        options = RunOptions(["metadata", "media"], only_works=works, dry_run=True)
        return sorted(
            row.pub_id
            for row in runs.run(spark, tables, options=options).requests.collect()
        )

    assert get_updated_pub_ids([4, 5, 99]) == [4, 4]
    assert get_updated_pub_ids(tables.publications.limit(0)) == [3, 3, 4, 4]


def test_duplicate_ledger_id_fails_run_before_sending(spark, tables):
    tables_with_duplicates = tables.replace(
        submission_ledger=tables.submission_ledger.union(tables.submission_ledger)
    )
    failing_registry = SpyRegistry(RecordedRegistry(tables), fails_after=0)
    with pytest.raises(InvalidInput, match="registry_id must be filled and unique"):
        runs.submit_media_updates(
            spark, tables_with_duplicates, registry=failing_registry
        )


def test_rerun_accepts_corrected_ledger_but_rejects_changed_work_filter(
    spark, tables, tmp_path
):
    def dry_run(ledger_df, pub_id):
        works_df = tables.publications.where(f"pub_id = {pub_id}")
        options = RunOptions(["media"], only_works=works_df, dry_run=True)
        source = tables.replace(submission_ledger=ledger_df)
        return runs.run(spark, source, output=tmp_path, options=options)

    valid_ledger_df = tables.submission_ledger
    with pytest.raises(InvalidInput, match="filled and unique"):
        dry_run(valid_ledger_df.union(valid_ledger_df), 3)
    for _ in range(2):
        assert [
            row.pub_id for row in dry_run(valid_ledger_df, 3).requests.collect()
        ] == [3]
    with pytest.raises(InvalidInput, match="another list of works"):
        dry_run(valid_ledger_df, 4)


class FakeLedgerStore:
    """In-memory fake of the ledger database."""

    def __init__(self, rows):
        self.rows = {row.registry_id: row.asDict() for row in rows}

    def read(self, spark, table):
        arrow_table = make_arrow_table([*self.rows.values()], SCHEMAS[table])
        return spark.createDataFrame(arrow_table, SCHEMAS[table])

    def insert(self, rows, table, key):
        for row in rows.collect():
            self.rows.setdefault(row[key], row.asDict())

    def update(self, rows, table, key):
        for row in rows.collect():
            self.rows.get(row[key], {}).update(row.asDict())


def test_run_preserves_concurrent_and_later_ledger_writes(spark, tables, tmp_path):
    store = FakeLedgerStore(tables.submission_ledger.collect())
    updated_row = store.rows[3_000_003]

    class ConcurrentWriteRegistry(RecordedRegistry):
        def answer(self, *args):
            updated_row.update(registry_doi="10.5555/during", doi="10.5555/edited")
            store.rows.pop(3_000_004, None)
            return super().answer(*args)

    def run_pipeline():
        options = RunOptions(["new", "media"])
        registry = ConcurrentWriteRegistry(tables)
        runs.run_with_databases(
            spark, tables, store, registry, output=tmp_path, options=options
        )

    run_pipeline()
    assert (updated_row["registry_doi"], updated_row["doi"]) == (
        "10.5555/during",
        "10.5555/edited",
    )
    assert (updated_row["media_id"], store.rows[3_000_001]["media_id"]) == (30, 10)
    assert 3_000_004 not in store.rows

    store.rows[3_000_001]["registry_doi"], updated_row["media_id"] = "10.5555/after", 31
    run_pipeline()
    assert (store.rows[3_000_001]["registry_doi"], updated_row["media_id"]) == (
        "10.5555/after",
        31,
    )


def test_each_batch_records_remaining_count_and_ledger_snapshot(
    spark, tables_of, tmp_path
):
    source = tables_of(
        *map(work, range(1, 6)),
        submission_ledger=[
            make_submission(3_000_000 + n, n, **STALE_FIELDS) for n in (4, 5)
        ],
        registry_reply=[
            *(
                reply(n, "metadata_create", n, 201, {"registry_id": 3_000_000 + n})
                for n in (2, 3)
            ),
            reply(4, "metadata_replace", 3_000_005, 200, {}),
            reply(5, "media_replace", 3_000_005, 200, make_stored_file_response(50)),
        ],
    )
    result_df = runs.capped_reporting_run(spark, source, output=tmp_path, batch_size=1)
    assert sorted(
        result_df.select("pub_id", "submission_type", "batch_no", "left_over").collect()
    ) == [
        (2, "NEW", 2, 1),
        (3, "NEW", 3, 0),
        (4, "UPDATE-METADATA", 1, 1),
        (5, "UPDATE-METADATA", 2, 0),
    ]
    assert sorted(spark.read.parquet(str(tmp_path / "batch_counts")).collect()) == [
        ("NEW", 1, 2, 1, 0),
        ("NEW", 2, 1, 1, 1),
        ("NEW", 3, 0, 1, 1),
        ("UPDATE-METADATA", 1, 1, 1, 0),
        ("UPDATE-METADATA", 2, 0, 1, 1),
    ]

    def get_ledger_state(batch_no):
        rows = read_ledger_after_batch(Folder(spark, tmp_path), batch_no).collect()
        return {
            row.pub_id: (row.sent_modified_when == SENT_AT, row.media_id)
            for row in rows
        }

    assert get_ledger_state(0) == {4: (False, 7), 5: (False, 7)}
    assert get_ledger_state(1) == {4: (False, 7), 5: (False, 50)}
    assert get_ledger_state(2) == {2: (True, None), 4: (False, 7), 5: (True, 50)}
    uncapped_ledger = query(open_database(source), load_statement("reporting_run"))
    assert_same_rows(
        read_ledger_after_batch(Folder(spark, tmp_path), 3), uncapped_ledger
    )


def test_repeated_capped_runs_converge_to_uncapped_ledger_and_clean_up_scratch_tables(
    spark, tables_of
):
    source = tables_of(
        *map(work, (1, 2, 3)),
        registry_reply=[
            reply(n, "metadata_create", n, 201, {"registry_id": n}) for n in (1, 2, 3)
        ],
    )

    def list_scratch_tables():
        return [
            name
            for name in (get_shared_root(spark) / "pubsync").names()
            if "scratch" in name
        ]

    tables = open_tables(spark, source)
    coverage = []
    initial_scratch_tables = list_scratch_tables()
    for _ in range(2):
        result = runs.run(
            spark, tables, options=RunOptions(["new", "metadata"], batch_cap=2)
        )
        coverage += result.coverage().collect()
        tables = tables.replace(submission_ledger=result.ledger)
    assert coverage == [("new", 2, 1), ("new", 1, 0)]
    assert_same_rows(
        result.ledger, query(open_database(source), load_statement("reporting_run"))
    )
    assert list_scratch_tables() == initial_scratch_tables


def test_run_options_reject_unknown_flows():
    with pytest.raises(ValueError, match="flows"):
        RunOptions(flows=["pdf"])


def test_submit_new_publications_is_idempotent(spark, tables):
    ledger_df = runs.submit_new_publications(spark, tables)
    assert ledger_df.count() == 4
    assert_same_rows(
        runs.submit_new_publications(
            spark, tables.replace(submission_ledger=ledger_df)
        ),
        ledger_df,
    )


def test_resumed_run_records_stored_successes_without_resending(
    spark, tables, tmp_path
):
    spy_registry = SpyRegistry(RecordedRegistry(tables))
    for _ in range(2):
        runs.resume_stopped_run(spark, tables, output=tmp_path, registry=spy_registry)
    assert spy_registry.asked == [[("metadata_create", 2)], []]
    inserted_rows = (
        spark.read.parquet(str(tmp_path / "ledger")).where("pub_id < 3").collect()
    )
    assert [(row.registry_id, row.media_id) for row in inserted_rows] == [
        (3_000_001, 10)
    ]


def replace_table(database, table: str, sql: str) -> None:
    """Replace ``table`` with the materialized result of ``sql``."""
    result = query(database, sql)
    database.execute(f"DROP VIEW {table}")
    database.register(table, result)


def test_targeted_run_matches_run_filtered_to_flagged_works(spark, data_dir):
    database = open_database(data_dir)
    flagged_ids_sql = (
        f"SELECT site_unique_id FROM ({load_statement('flagged_records')})"
    )
    replace_table(
        database,
        "publications",
        f"FROM publications WHERE pub_id IN ({flagged_ids_sql})",
    )
    updated_ledger_sql = f"FROM ({load_statement('reporting_run')}) SEMI JOIN submission_ledger USING (registry_id)"
    expected = query(database, f"{updated_ledger_sql} EXCEPT FROM submission_ledger")
    assert expected.num_rows > 0
    assert_same_rows(runs.targeted_update_run(spark, data_dir), expected)


def test_next_run_backlog_matches_diff_of_pending_items(spark, data_dir):
    database = open_database(data_dir)
    selections = {
        "new": ("pub_id", "new_publications"),
        "metadata": ("registry_id", "metadata_updates"),
        "media": ("registry_id", "media_updates"),
    }

    def get_pending_items():
        return {
            (flow, request_key)
            for flow, (key_column, statement_name) in selections.items()
            for request_key in query(database, load_statement(statement_name))[
                key_column
            ].to_pylist()
        }

    before = get_pending_items()
    replace_table(database, "submission_ledger", load_statement("reporting_run"))
    after = get_pending_items()
    groups = {
        "cleared": before - after,
        "carried_over": before & after,
        "appeared": after - before,
    }
    expected = [
        {"flow": flow, "request_key": key, "progress": progress}
        for progress, items in groups.items()
        for flow, key in items
    ]
    assert_same_rows(runs.next_run_backlog(spark, data_dir), expected)


def apply_file_updates_sequentially(input_dir):
    """Run the media update SQL repeatedly, consuming each request's oldest unused reply."""
    database = open_database(input_dir)
    database.execute("CREATE TABLE unused AS SELECT DISTINCT * FROM registry_reply")
    reply_counts = dict.fromkeys(
        query(database, load_statement("media_updates"))["registry_id"].to_pylist(), 0
    )
    next_replies_sql = f"""
        SELECT DISTINCT ON (registry_id) unused.* FROM unused
        JOIN ({load_statement("chosen_media_updates")}) USING (stage, registry_id)
        WHERE file_url IN (SELECT file_url FROM file_download WHERE http_status = 200)
        ORDER BY registry_id, reply_id"""
    while True:
        replace_table(database, "registry_reply", next_replies_sql)
        replied_ids = query(database, "FROM registry_reply")["registry_id"].to_pylist()
        if not replied_ids:
            break
        reply_counts |= {
            registry_id: reply_counts[registry_id] + 1 for registry_id in replied_ids
        }
        replace_table(
            database, "submission_ledger", load_statement("submit_media_updates")
        )
        database.execute(
            "DELETE FROM unused WHERE reply_id IN (SELECT reply_id FROM registry_reply)"
        )

    pending_ids = set(
        query(database, load_statement("media_updates"))["registry_id"].to_pylist()
    )
    ledger = query(database, "FROM submission_ledger")
    final_rows = [
        row
        | {
            "replies_used": reply_counts[row["registry_id"]],
            "settled": row["registry_id"] not in pending_ids,
        }
        for row in ledger.select(["registry_id", *MEDIA_COLUMNS]).to_pylist()
        if row["registry_id"] in reply_counts
    ]
    return final_rows, ledger


def test_replayed_retries_match_sequential_updates(spark, data_dir, tmp_path):
    expected_rows, expected_ledger = apply_file_updates_sequentially(data_dir)
    assert_same_rows(
        runs.media_retry_rounds(spark, data_dir, output=tmp_path), expected_rows
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "ledger")), expected_ledger)


def test_replayed_retries_span_multiple_pages(spark, odd_dir):
    expected_rows, _ = apply_file_updates_sequentially(odd_dir)
    page_size = max(row["replies_used"] for row in expected_rows) // 2
    assert_same_rows(
        replay_retries(open_tables(spark, odd_dir), DEFAULT_POLICY, page_size),
        expected_rows,
    )


def test_failed_media_replace_is_retried_as_create(spark, tables, tmp_path):
    spy_registry = SpyRegistry(RecordedRegistry(tables))
    ledger_df = retry_uploads(
        tables, spy_registry, Folder(spark, tmp_path), DEFAULT_POLICY, most_runs=9
    )
    assert spy_registry.asked[1:] == [[("media_create", 3_000_004)], []]
    assert sorted(row.media_id for row in ledger_df.collect()) == [7, 30, 40]
