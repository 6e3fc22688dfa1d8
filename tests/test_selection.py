"""Boundary tests for the submission selection rules, with hand-computed expected results."""

from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest

from pubsync.operators import candidates, joins, matching
from pubsync.plans import selection
from pubsync.policy import DEFAULT_POLICY, Policy
from pubsync.sources.tables import open_tables
from tests.builders import SENT_AT, main_file, record, make_submission, work
from tests.compare import assert_same_rows

FIRST_UPDATABLE_ID = DEFAULT_POLICY.first_updatable_id
BEFORE_SENT_AT = SENT_AT - timedelta(days=1)


def values(df, *columns):
    return sorted(
        row[0] if len(columns) == 1 else tuple(row)
        for row in df.select(*columns).collect()
    )


@pytest.mark.parametrize(
    ("as_of", "cutoff", "fiscal_year_start"),
    [
        (date(2025, 9, 30), date(2023, 10, 1), date(2024, 10, 1)),
        (date(2025, 10, 1), date(2022, 10, 1), date(2025, 10, 1)),
        (date(2026, 1, 1), date(2024, 10, 1), date(2025, 10, 1)),
    ],
)
def test_policy_dates_are_derived_from_as_of_date(as_of, cutoff, fiscal_year_start):
    policy = Policy(as_of=as_of)
    assert (policy.cutoff, policy.fiscal_year_start) == (cutoff, fiscal_year_start)
    assert replace(policy, fixed_cutoff=date(2020, 1, 1)).cutoff == date(2020, 1, 1)


def test_new_publications_boundary_conditions(spark, tables_of):
    source = tables_of(
        work(
            1, publication={"reporting_date": date(2023, 10, 1), "pub_type": "POSTER "}
        ),
        work(2, file={"embargo_release_date": date(2025, 9, 14)}),
        work(3, current={"doi": "None"}),
        work(4),
        work(11, publication={"reporting_date": date(2023, 9, 30)}),
        work(12, publication={"pub_type": "Dataset"}),
        work(13, file={"embargo_release_date": date(2025, 9, 15)}),
        work(14, file={"file_id": None}),
        work(15, file={"file_id": "qt15/SUPP/1"}),
        work(16) | {"staff_user": [{"user_id": 16, "primary_group": "lbnl"}]},
        work(17) | {"funding_grant": [{"grant_id": 17, "funder_name": "US DOE"}]},
        work(18),
        work(19),
        work(20),
        publication_record=[
            record(104, 4, created_when=datetime(2023, 9, 30)),
            record(120, 20),
        ],
        submission_ledger=[
            make_submission(1, 3, doi="None", ark=None),
            make_submission(2, 18, doi=None, ark="ark:/13030/QT18 "),
            make_submission(3, 19, ark=None),
        ],
    )
    result_df = selection.new_publications(spark, source)
    assert values(result_df, "pub_id", "record_id") == [(1, 1), (2, 2), (3, 3), (4, 4)]


def test_metadata_updates_require_later_millisecond_and_updatable_id(spark, tables_of):
    source = tables_of(
        work(1, current={"modified_when": SENT_AT + timedelta(microseconds=999)}),
        work(2, current={"modified_when": SENT_AT + timedelta(milliseconds=1)}),
        submission_ledger=[
            make_submission(FIRST_UPDATABLE_ID - 1, 2),
            make_submission(FIRST_UPDATABLE_ID, 2),
            make_submission(FIRST_UPDATABLE_ID + 1, 2, doi=None, ark=None),
            make_submission(FIRST_UPDATABLE_ID + 2, 2, sent_modified_when=None),
            make_submission(FIRST_UPDATABLE_ID + 3, 1),
        ],
    )
    assert values(selection.metadata_updates(spark, source), "registry_id") == [
        FIRST_UPDATABLE_ID,
        FIRST_UPDATABLE_ID + 1,
    ]
    text_key_updates_df = selection.metadata_updates(
        spark, source, Policy(update_keys=("doi", "repo_id"))
    )
    assert values(text_key_updates_df, "registry_id") == [FIRST_UPDATABLE_ID]


def test_media_updates_depend_on_response_code_filename_size_and_tombstone(
    spark, tables_of
):
    selected_cases = [
        {"media_response_code": None},
        {"media_response_code": 301},
        {"sent_filename": "old.pdf", "media_id_deleted": False},
        {"sent_size": 1},
    ]
    skipped_cases = [
        {"media_response_code": 300},
        {"sent_filename": "PAPER.PDF "},
        {"sent_filename": None, "sent_size": None},
        {"sent_size": 1, "media_id_deleted": True},
    ]
    source = tables_of(
        work(
            1,
            publication={"pub_type": "Dataset"},
            file={"embargo_release_date": date(2199, 1, 1)},
        ),
        submission_ledger=[
            make_submission(FIRST_UPDATABLE_ID + n, 1, **row)
            for n, row in enumerate(selected_cases + skipped_cases)
        ],
    )
    result_df = selection.media_updates(spark, source)
    assert values(result_df, "registry_id") == [
        *range(FIRST_UPDATABLE_ID, FIRST_UPDATABLE_ID + 4)
    ]

    embargo_policy = Policy(embargo_blocks_media_updates=True)
    assert selection.media_updates(spark, source, embargo_policy).isEmpty()
    assert candidates.pending_items(
        open_tables(spark, source), embargo_policy, ["media"]
    ).isEmpty()


def test_batches_select_lowest_ids_and_deduplicate_works(spark, tables_of):
    source = tables_of(
        *(work(pub_id) for pub_id in range(1, 202)),
        record_file=[main_file(1, filename="a first.pdf", file_size=None)],
    )
    batch = selection.next_submission_batch(spark, source).orderBy("place").collect()
    assert [row.pub_id for row in batch] == [*range(1, 201)]
    assert (batch[0].filename, batch[0].left_over) == ("a first.pdf", 1)

    first_per_batch_df = selection.backlog_batches(spark, source).where("place = 1")
    assert values(first_per_batch_df, "pub_id", "batch_no", "batch_bytes") == [
        (1, 1, 199 * 1234),
        (201, 2, 1234),
    ]


def test_skewed_key_fallback_matches_pairwise_join(spark, odd_dir, monkeypatch):
    tables = open_tables(spark, odd_dir)
    pairwise_df = candidates.pending_items(tables, DEFAULT_POLICY)
    monkeypatch.setattr(joins, "MOST_PARTNERS_PER_KEY", 0)
    assert_same_rows(candidates.pending_items(tables, DEFAULT_POLICY), pairwise_df)


def test_skewed_doi_matches_each_submission_to_lowest_pub_id(spark, tables_of):
    pub_ids = range(1, joins.MOST_PARTNERS_PER_KEY + 2)
    stale_fields = {
        "doi": "10.5555/book",
        "sent_modified_when": BEFORE_SENT_AT,
        "sent_size": 1,
    }
    source = tables_of(
        *(work(pub_id, current={"doi": "10.5555/book"}) for pub_id in pub_ids),
        submission_ledger=[
            make_submission(FIRST_UPDATABLE_ID + pub_id, pub_id, **stale_fields)
            for pub_id in pub_ids
        ],
    )
    tables = open_tables(spark, source)
    assert matching.has_crowded_key(
        candidates.updatable_submissions(tables, DEFAULT_POLICY),
        DEFAULT_POLICY.update_keys,
    )
    counts_df = (
        candidates.pending_items(tables, DEFAULT_POLICY)
        .groupBy("flow", "pub_id")
        .count()
    )
    assert values(counts_df, *counts_df.columns) == [
        ("media", 1, len(pub_ids)),
        ("metadata", 1, len(pub_ids)),
    ]
