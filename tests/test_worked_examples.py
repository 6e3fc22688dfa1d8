"""Tests for run reports and registry record reports against hand-computed expected results."""

from datetime import date, datetime

import pytest

from pubsync.plans import payloads, reconciliation, registry, runs
from tests.builders import record, reply, make_submission, work, write_tables


@pytest.fixture(scope="module")
def view_of_run(spark, tmp_path_factory):
    """Return a function that runs a job on sample run data and returns its sorted rows.

    Work 1 is accepted but its PDF upload fails, work 2 is rejected, and work 3 has its metadata
    resubmitted.
    """
    replies = [
        reply(1, "metadata_create", 1, 201, {"registry_id": 11}),
        reply(2, "media_create", 11, 500, "<html>"),
        reply(3, "metadata_create", 2, 400, {}),
        reply(4, "metadata_replace", 3_000_003, 200, {}),
    ]
    stale = make_submission(
        3_000_003, 3, sent_modified_when=datetime(2025, 1, 2), report_number="old"
    )
    source = write_tables(
        tmp_path_factory.mktemp("tables"),
        work(1, current={"doi": "None"}),
        work(2),
        work(3),
        {"registry_reply": replies, "submission_ledger": [stale]},
    )
    output_dir = tmp_path_factory.mktemp("run")
    return lambda job: sorted(job(spark, source, output=output_dir).collect())


def test_run_summary_does_not_count_rejected_work_as_failed_upload(view_of_run):
    assert view_of_run(runs.run_summary) == [
        ("media_update", 0, 0, 0, 0, None),
        ("metadata_update", 1, 1, 0, 0, 1.0),
        ("new_media", 2, 0, 1, 1, 0.0),
        ("new_metadata", 2, 1, 1, 0, 0.5),
    ]


def test_change_log_omits_null_inserts_and_unchanged_values(view_of_run):
    previous_sent_at = "2025-01-02 00:00:00.000000"
    sent_at = "2025-03-01 12:00:00.000000"
    assert view_of_run(runs.ledger_change_log) == [
        (11, "ark", "insert", None, "ark:/13030/qt1"),
        (11, "date_stamp", "insert", None, "2025-09-15"),
        (11, "pub_id", "insert", None, "1"),
        (11, "repo_id", "insert", None, "qt1"),
        (11, "sent_filename", "insert", None, "paper.pdf"),
        (11, "sent_modified_when", "insert", None, sent_at),
        (11, "sent_size", "insert", None, "1234"),
        (3_000_003, "repo_id", "update", None, "qt3"),
        (3_000_003, "report_number", "update", "old", None),
        (3_000_003, "sent_modified_when", "update", previous_sent_at, sent_at),
    ]


def test_repository_url_filter_applies_only_to_identifiers(spark, tables_of):
    item_link = "see https://repo.example.org/item/1"
    linked_record = {
        "registry_id": 1,
        "site_url": "",
        "identifiers": [
            {"value": item_link},
            {"value": item_link.upper()},
            {"value": None},
            None,
        ],
        "media": [
            None,
            {"files": None},
            {"files": [*({"url": u} for u in ("b", "B", "b")), None]},
        ],
    }
    source = tables_of(
        registry_record=[linked_record, {"registry_id": 2, "media": [{"files": [{}]}]}]
    )
    urls = dict(registry.registry_record_urls(spark, source).collect())
    assert urls == {1: ["", "B", "b", item_link], 2: []}


def test_drift_ignores_title_case_and_whitespace_and_missing_source_values(
    spark, tables_of
):
    source = tables_of(
        work(1),
        work(2, current={"doi": "None"}),
        submission_ledger=[
            make_submission(11, 1),
            make_submission(12, 2),
            make_submission(13, 2),
        ],
        registry_record=[
            {
                "registry_id": 11,
                "title": " WORK\t\n1 ",
                "doi": "",
                "product_type": "ja",
            },
            {
                "registry_id": 12,
                "title": "Work two",
                "doi": "10.5555/x",
                "product_type": "JA",
            },
        ],
    )
    assert sorted(reconciliation.registry_metadata_drift(spark, source).collect()) == [
        (11, "doi", 1, "10.5555/1", ""),
        (11, "product_type", 1, "JA", "ja"),
        (12, "title", 2, "Work 2", "Work two"),
    ]


def test_audit_steps_are_ordered_by_utc_timestamp(spark, tables_of):
    def make_record(registry_id, *entries):
        logs = [
            {"type": step, "audit_date": f"2025-01-01T{time}"} for step, time in entries
        ]
        return {"registry_id": registry_id, "audit_logs": logs}

    records = [
        make_record(
            1,
            ("RELEASE", "10:00:01.0019Z"),
            ("SUBMIT", "12:00:00+02:00"),
            ("HIDE", "junk"),
        ),
        make_record(
            2,
            *[("SUBMIT", "10:00:00Z")] * 2,
            (None, "10:00:01Z"),
            ("RELEASE", "10:00:05Z"),
        ),
    ]
    transitions_df = registry.audit_step_durations(
        spark, tables_of(registry_record=records)
    )
    assert sorted(transitions_df.collect()) == [
        ("SUBMIT", "RELEASE", 2, 2, 1_001, 5_000, 5_000),
        ("SUBMIT", "SUBMIT", 1, 1, 0, 0, 0),
    ]


def test_citation_fields_fall_back_only_when_null(spark, tables_of):
    poster = {"pub_type": "poster ", "volume": "", "pub_number": "lbnl-7"}
    article = {
        "canonical_journal_title": "",
        "pub_number": "7",
        "conference_name": "Unused",
    }
    source = tables_of(
        work(
            1,
            poster,
            {"volume": "3", "issue": "4", "publication_date": date(2024, 12, 1)},
        ),
        work(2, article),
        publication_record=[
            record(record_id, 1, data_source="other", conference_name=name)
            for record_id, name in [(5, "Older"), (6, "Newer"), (7, None)]
        ],
    )
    assert sorted(payloads.citation_fields(spark, source).collect()) == [
        (1, "J", "", "4", "lbnl-7", "Newer", "03/05/2025", "12/01/2024", None),
        (2, "", None, None, None, None, "03/05/2025", None, None),
    ]
