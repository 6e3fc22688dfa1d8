"""Tests for report jobs, using small datasets with hand-computed expected results."""

from datetime import date, datetime, timedelta

from pubsync.plans import (
    attention,
    compliance,
    reconciliation,
    registry,
    runs,
    staging,
    tracing,
)
from pubsync.plans.selection import media_updates
from pubsync.sources.tables import open_tables
from tests.builders import (
    SENT_AT,
    main_file,
    record,
    reply,
    make_stored_file_response,
    make_submission,
    work,
)

STALE_FIELDS = {"sent_modified_when": SENT_AT - timedelta(days=1)}
FULL_TEXT = [{"files": [{"url": None}]}]


def values(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()))


def entry(registry_id, **overrides):
    """Build a registry record that defaults to released and owned by this site."""
    return {
        "registry_id": registry_id,
        "site_ownership_code": "LBNLSCH",
        "date_first_submitted": date(2024, 10, 1),
        "workflow_status": "R",
    } | overrides


def test_eligibility_verdict_uses_first_matching_rule(spark, tables_of):
    source = tables_of(
        work(1, publication={"pub_type": "Dataset", "reporting_date": None}),
        work(2, publication={"reporting_date": date(2023, 9, 30)}),
        work(3) | {"grant_publication": [], "publication_user": []},
        work(4) | {"publication_user": []},
        work(5, current={"data_source": "data-repository"}),
        work(6, file={"file_id": "qt6/SUPP/1"}),
        work(7, file={"embargo_release_date": date(2025, 9, 15)}),
        work(8),
        work(9, publication={"reporting_date": date(2024, 10, 1)}),
        submission_ledger=[
            make_submission(1, 7),
            make_submission(2, 8),
            make_submission(3, 99, pub_id=9),
        ],
    )
    verdicts_df = compliance.eligibility_verdicts(spark, source)
    assert values(verdicts_df, *verdicts_df.columns) == [
        (1, "type", False, None, 1),
        (2, "date", False, 2023, 2),
        (3, "funder", False, 2025, 3),
        (4, "affiliation", False, 2025, 4),
        (5, "no_record", True, 2025, None),
        (6, "no_file", True, 2025, 6),
        (7, "embargo", True, 2025, 7),
        (8, "sent", True, 2025, 8),
        (9, "new", True, 2025, 9),
    ]


def test_ledger_relink_requires_exactly_one_candidate(spark, tables_of):
    source = tables_of(
        work(1),
        work(2),
        submission_ledger=[
            make_submission(1, 1, doi="10.5555/2"),
            make_submission(2, 2, pub_id=None, ark="ark:/13030/QT2 "),
            make_submission(3, 1, pub_id=99, doi="10.5555/2"),
            make_submission(4, 99, pub_id=1),
            make_submission(5, 99, doi="None"),
        ],
    )
    relinked_df = reconciliation.ledger_relink(spark, source)
    assert values(
        relinked_df, "registry_id", "candidates", "finding", "suggested_pub_id"
    ) == [
        (1, 2, "confirmed", None),
        (2, 1, "relink", 2),
        (3, 2, "ambiguous", None),
        (4, 0, "unverified", None),
        (5, 0, "orphan", None),
    ]


def test_modified_works_are_either_exported_or_frozen(spark, tables_of):
    ledger = [
        make_submission(2_568_335, 1, **STALE_FIELDS),
        make_submission(2_568_336, 2, **STALE_FIELDS),
    ]
    source = tables_of(
        work(1), work(2), work(3), submission_ledger=[*ledger, make_submission(5, 3)]
    )
    frozen_df = attention.frozen_submission_changes(spark, source)
    assert values(frozen_df, *frozen_df.columns) == [
        (2_568_335, 1, "Work 1", 1, SENT_AT)
    ]
    (exported_row,) = staging.update_candidate_export(spark, source).collect()
    assert (
        exported_row[:3] == (2_568_336, "qt2", 2)
        and exported_row.reporting_date == "03/05/2025"
    )
    assert exported_row.sponsors == [("SPONSOR", "USDOE Sample Office")]


def test_contested_submissions_remain_stale_after_successful_upload(spark, tables_of):
    null_file_fields = {"sent_filename": None, "sent_size": None}
    source = tables_of(
        *map(work, range(1, 7)),
        work(7, current={"doi": "10.5555/2"}, file={"file_size": 1}),
        record_file=[main_file(n, filename="second.pdf") for n in (1, 3, 4)]
        + [main_file(6, filename="PAPER.pdf ")],
        submission_ledger=[
            make_submission(3_000_001, 1),
            make_submission(3_000_002, 2),
            make_submission(3_000_003, 3, **null_file_fields),
            make_submission(3_000_004, 4, media_id_deleted=True),
            make_submission(3_000_005, 5, sent_size=1),
            make_submission(3_000_006, 6, media_response_code=500),
        ],
        registry_reply=[
            reply(n, "media_replace", 3_000_000 + n, 200, make_stored_file_response(n))
            for n in range(1, 7)
        ],
    )
    contested_df = attention.contested_submissions(spark, source)
    assert values(contested_df, *contested_df.columns) == [
        (3_000_001, "several_files", 1, 1),
        (3_000_002, "several_works", 2, 7),
    ]

    def get_stale_ids(tables):
        return {
            row.registry_id - 3_000_000
            for row in media_updates(spark, tables).collect()
        }

    tables = open_tables(spark, source)
    assert get_stale_ids(tables) == {1, 2, 5, 6}
    updated_ledger_df = runs.submit_media_updates(spark, tables)
    assert get_stale_ids(tables.replace(submission_ledger=updated_ledger_df)) == {1, 2}


def test_withdrawal_candidates_flag_missing_file_funding_or_deposit(spark, tables_of):
    source = tables_of(
        work(1, current={"created_when": datetime(2001, 1, 1)}),
        work(2) | {"record_file": []},
        work(3) | {"grant_publication": []},
        submission_ledger=[
            *(make_submission(n, n) for n in range(1, 5)),
            make_submission(5, 5, ark=None),
        ],
    )
    assert values(
        attention.withdrawal_candidates(spark, source), "registry_id", "reason"
    ) == [
        (2, "file_gone"),
        (3, "funding_gone"),
        (4, "deposit_gone"),
    ]


def test_registry_deduplication_prefers_ledger_record_then_visible_record(
    spark, tables_of
):
    pub_id_by_registry_id = {1: 7, 2: 7, 3: 8, 4: 8, 5: 8, 6: 9, 7: None, 8: None}
    records = [
        entry(n, site_unique_id=pub_id, hidden_flag=n == 3)
        for n, pub_id in pub_id_by_registry_id.items()
    ]
    source = tables_of(
        registry_record=[
            *records,
            entry(9, site_unique_id=9, site_ownership_code="OTHER"),
        ],
        submission_ledger=[make_submission(2, 7)],
    )
    duplicates_df = attention.registry_duplicates(spark, source)
    assert values(duplicates_df, "registry_id", "keep_id", "copies") == [
        (1, 2, 2),
        (3, 4, 3),
        (5, 4, 3),
    ]


def test_record_with_both_issues_is_counted_twice(spark, tables_of):
    source = tables_of(
        registry_record=[
            entry(1, workflow_status="SV", hidden_flag=True),
            entry(2, workflow_status="SV"),
            entry(3, workflow_status="sv", hidden_flag=False),
            entry(4, hidden_flag=True, date_first_submitted=date(2024, 9, 30)),
            entry(5, hidden_flag=True, site_ownership_code=None),
        ]
    )
    counts = dict(registry.registry_counts(spark, source).collect())
    assert counts == {"SV Status": 2, "Hidden": 1, "Total": 3}


def test_access_status_uses_most_accessible_submission_and_counts_distinct_submissions(
    spark, tables_of
):
    source = tables_of(
        *map(work, range(1, 6)),
        work(6) | {"publication_record": []},
        work(7, publication={"pub_type": "Dataset"}),
        submission_ledger=[
            make_submission(10, 1),
            make_submission(11, 1, pub_id=None),
            make_submission(12, 99, doi="10.5555/1"),
            make_submission(20, 2),
            make_submission(30, 3, doi="10.5555/4"),
            make_submission(40, 4),
            make_submission(60, 6),
        ],
        registry_record=[
            entry(10, media=FULL_TEXT, hidden_flag=True),
            entry(11, media=FULL_TEXT, site_ownership_code="OTHER"),
            entry(12, media=FULL_TEXT),
            entry(30, workflow_status=None),
            entry(40, media=[None, {"files": []}]),
            entry(60, workflow_status="SV", hidden_flag=True),
        ],
    )
    status_df = tracing.public_access_status(spark, source)
    assert values(
        status_df, "pub_id", "verdict", "submissions", "registry_id", "access"
    ) == [
        (1, "sent", 3, 11, "public"),
        (2, "sent", 1, 20, "missing"),
        (3, "sent", 1, 30, "unreleased"),
        (4, "sent", 2, 40, "no_full_text"),
        (5, "new", 0, None, "unreported"),
        (6, "no_record", 1, 60, "hidden"),
    ]


def test_timeline_sorts_by_time_then_event_type_and_keeps_null_timestamps(
    spark, tables_of
):
    def make_audit_log(audit_date):
        return {"audit_date": audit_date, "type": "SUBMIT", "status": "OK"}

    audit_logs = [
        make_audit_log("junk"),
        *[make_audit_log("2025-03-01T13:00:00+01:00")] * 2,
    ]
    comment = {
        "state": "I",
        "date_added": "2025-03-01T00:00:00.5Z",
        "comments": [{"text": "Hi"}],
    }
    source = tables_of(
        work(1),
        work(2) | {"publication_record": []},
        publication_record=[record(5, 1, created_when=None), record(6, 99)],
        submission_ledger=[make_submission(9, 1)],
        registry_record=[entry(9, audit_logs=audit_logs)],
        registry_reply=[reply(1, "comment_lookup", 9, 200, [comment])],
    )
    audit_event = ("audit", 9, SENT_AT, "[2025-03-01 13:00:00] [SUBMIT] [OK] :: ")
    expected_events = [
        ("deposited", 1, datetime(2025, 1, 1), None),
        ("submitted", 9, datetime(2025, 3, 1), None),
        (
            "comment",
            9,
            datetime(2025, 3, 1, 0, 0, 0, 500000),
            "[2025-03-01 00:00:00] [INFO] :: Hi",
        ),
        ("modified", 1, SENT_AT, None),
        audit_event,
        audit_event,
        ("deposited", 5, None, None),
        ("audit", 9, None, "[junk] [SUBMIT] [OK] :: "),
    ]
    timeline_df = tracing.work_timeline(spark, source)
    expected_rows = [
        (1, event_no, *event) for event_no, event in enumerate(expected_events, start=1)
    ]
    assert values(timeline_df, *timeline_df.columns) == expected_rows
