"""Tests for registry record and reply reports, using synthetic data and hand-computed results."""

from datetime import date, datetime

import pytest

from pubsync.plans import reconciliation, registry, replies
from tests.builders import reply, make_submission


@pytest.fixture
def rows_of(spark, tables_of):
    return lambda job, **tables: job(spark, tables_of(**tables)).collect()


def held(registry_id, **overrides):
    defaults = {
        "site_ownership_code": "LBNLSCH",
        "date_first_submitted": date(2025, 1, 10),
    }
    return {"registry_id": registry_id} | defaults | overrides


def make_audit_entry(audit_date, entry_type="RELEASE", **overrides):
    return {"audit_date": audit_date, "type": entry_type} | overrides


def make_comment_lookup_reply(reply_id, registry_id, *comments, status=200):
    return reply(reply_id, "comment_lookup", registry_id, status, list(comments))


def comment(state, date_added, *texts):
    return {
        "state": state,
        "date_added": date_added,
        "comments": [{"text": t} for t in texts],
    }


def test_rejection_reasons_group_messages_differing_only_in_numbers(rows_of):
    def make_error_reply(reply_id, status, *errors):
        received_at = datetime(2025, 9, 15 + reply_id)
        body = {"errors": list(errors)}
        return reply(
            reply_id, "metadata_create", 1, status, body, received_at=received_at
        )

    def make_length_error(length):
        return {"field": "title", "detail": f"{length} is over 500"}

    duplicate = make_error_reply(
        1, 400, make_length_error(501), make_length_error(7_000)
    )
    reply_log = [
        duplicate,
        duplicate,
        make_error_reply(2, 499, make_length_error(600), {}),
        make_error_reply(3, 500, make_length_error(900)),
    ]
    first_seen = datetime(2025, 9, 16)
    last_seen = datetime(2025, 9, 17)
    assert sorted(rows_of(replies.rejection_reasons, registry_reply=reply_log)) == [
        ("metadata_create", "", "", 1, 1, last_seen, last_seen),
        ("metadata_create", "title", "# is over #", 3, 2, first_seen, last_seen),
    ]


def test_audit_lines_truncate_timestamps_without_timezone_conversion(rows_of):
    audit_logs = [
        make_audit_entry(
            "2025-01-02T03:04:05.678-08:00",
            "SUBMIT",
            status="OK",
            messages=["a", None, "b"],
        ),
        make_audit_entry("2025-01-02T03:04:05+02:00", messages=[]),
        make_audit_entry("2025-01-02T03:04:05-08:00", None),
        None,
    ]
    records = [held(1, audit_logs=audit_logs), held(2, audit_logs=[]), held(3)]
    assert sorted(rows_of(registry.registry_audit_lines, registry_record=records)) == [
        (1, 0, "[2025-01-02 03:04:05] [SUBMIT] [OK] :: a;b"),
        (1, 1, "[2025-01-02 03:04:05] [RELEASE] [None] :: "),
        (1, 2, "[2025-01-02 03:04:05-08:00] [None] [None] :: "),
        (1, 3, "[None] [None] [None] :: "),
    ]


def test_comment_lines_use_only_latest_reply(rows_of):
    open_comment = comment("O", "2025-01-02T03:04:05Z", "first", "second")
    reply_log = [
        make_comment_lookup_reply(1, 1, comment("C", None, "superseded")),
        make_comment_lookup_reply(2, 1, open_comment, comment("o", 7), status=500),
        make_comment_lookup_reply(3, 2, open_comment),
        reply(4, "comment_lookup", 2, 200, '[{"state": "O"'),
    ]
    assert sorted(
        rows_of(registry.registry_comment_lines, registry_reply=reply_log)
    ) == [
        (1, 0, "OPEN ISSUE", "[2025-01-02 03:04:05Z] [OPEN ISSUE] :: first"),
        (1, 1, "???", "[None] [???] :: "),
    ]


def test_issue_closure_uses_comment_timestamp_not_array_position(rows_of):
    reply_log = [
        make_comment_lookup_reply(
            1,
            1,
            comment("O", "2025-09-12T00:00:00Z"),
            comment("O", "2025-09-09T23:30:00.25-02:00"),
            comment("C", "2025-09-10T01:00:00Z"),
            comment("O", "2025-09-01T00:00:00Z"),
            comment("C", "2025-09-14T00:00:00"),
        ),
        make_comment_lookup_reply(
            2,
            2,
            comment("O", "2025-09-01T00:00:00Z"),
            comment("C", "2025-09-01T00:00:00Z"),
        ),
    ]
    assert rows_of(registry.open_comment_issues, registry_reply=reply_log) == [
        (1, 2, datetime(2025, 9, 10, 1, 30, 0, 250_000), 5)
    ]


def test_record_is_unreleased_until_earliest_valid_release_date(rows_of):
    records = [
        held(
            1,
            audit_logs=[
                make_audit_entry("2025-02-01T00:00:00Z"),
                make_audit_entry("2025-01-11T20:00:00-08:00"),
            ],
        ),
        held(2, audit_logs=[make_audit_entry("2024-12-24T00:00:00Z")]),
        held(
            3,
            workflow_status="R",
            audit_logs=[
                make_audit_entry("soon"),
                make_audit_entry("2025-01-11T00:00Z", "HIDE"),
            ],
        ),
        held(4, site_ownership_code="lbnlsch"),
        held(5, date_first_submitted=date(2024, 9, 30)),
    ]
    report = rows_of(registry.unreleased_by_day, registry_record=records)
    counts_by_day = {day: counts for day, *counts in report}
    assert (min(counts_by_day), max(counts_by_day), len(counts_by_day)) == (
        date(2024, 10, 1),
        date(2025, 9, 14),
        349,
    )
    assert [counts_by_day[date(2025, 1, day)] for day in range(9, 14)] == [
        [0, 0, 0],
        [3, 1, 2],
        [0, 0, 2],
        [0, 1, 1],
        [0, 0, 1],
    ]


def test_null_status_group_is_distinct_from_grand_total(rows_of):
    records = [
        held(1, workflow_status="R", date_first_submitted=date(2024, 6, 1)),
        held(2, workflow_status="R", hidden_flag=True),
        held(3),
        held(4, workflow_status="R", date_first_submitted=date(2024, 5, 31)),
        held(5, workflow_status="SV", site_ownership_code=None),
    ]
    status_counts = rows_of(registry.registry_search_count, registry_record=records)
    assert sorted(status_counts, key=lambda row: row.records) == [
        (False, None, 1),
        (False, "R", 2),
        (True, None, 3),
    ]
    assert rows_of(registry.registry_search_count) == [(True, None, 0)]


def test_reconciliation_reports_first_matching_finding_per_record(rows_of):
    media_with_file = [None, {"files": []}, {"files": [{"url": None}]}]
    ledger = [
        *(make_submission(n, 10 + n) for n in (1, 3, 4)),
        make_submission(5, 15, media_id_deleted=True),
        make_submission(6, 16, pub_id=None),
    ]
    records = [
        held(2, site_unique_id=22),
        held(3, site_ownership_code=None),
        held(4, media=[{"files": []}], site_unique_id=24),
        held(5, media=media_with_file),
        held(6, media=media_with_file, site_unique_id=26),
        held(7, site_ownership_code="OTHER"),
    ]
    job = reconciliation.ledger_registry_reconciliation
    assert sorted(rows_of(job, submission_ledger=ledger, registry_record=records)) == [
        (1, 11, "missing_in_registry"),
        (2, 22, "missing_in_ledger"),
        (3, 13, "other_site"),
        (4, 14, "file_missing"),
        (5, 15, "file_unrecorded"),
        (6, 26, "ok"),
    ]
