"""Tests for duplicate and missing-data reports, using synthetic works and hand-computed results."""

from datetime import datetime

import pytest

from pubsync.plans import duplicates, payloads, quality
from tests.builders import main_file, record, make_submission, work


@pytest.fixture
def rows_of(spark, tables_of):
    return lambda job, *works, **table_rows: sorted(
        job(spark, tables_of(*works, **table_rows)).collect()
    )


def test_duplicate_risks_are_flagged_independently(rows_of):
    assert rows_of(
        duplicates.duplicate_risk_candidates,
        work(1, current={"doi": "10.5555/A"}),
        work(2, current={"doi": "10.5555/a "}),
        work(3, current={"doi": "None", "repo_id": "QT2"}),
        work(4, current={"doi": "None"}),
        work(5),
        work(6),
        record_file=[main_file(6, file_id="qt6/second", filename="second.pdf")],
        submission_ledger=[make_submission(7, 99, pub_id=4)],
        registry_record=[
            {"registry_id": 8, "site_unique_id": 5, "site_ownership_code": "LBNLSCH"},
            {"registry_id": 9, "site_unique_id": 6, "site_ownership_code": "OTHER"},
        ],
    ) == [
        (1, True, False, False, False),
        (2, True, True, False, False),
        (3, False, True, False, False),
        (4, False, False, True, False),
        (5, False, False, False, True),
    ]


def test_submissions_cluster_transitively_on_keys_of_same_type(rows_of):
    ledger = [
        make_submission(4, 1),
        make_submission(3, 2, pub_id=1),
        make_submission(2, 3, doi="10.5555/2 "),
        make_submission(1, 4, ark="ark:/99999/QT3"),
        make_submission(5, 5, pub_id=None, doi="None"),
        make_submission(6, 6, pub_id=None, doi="none"),
        make_submission(7, 7, doi="qt1"),
    ]
    assert rows_of(duplicates.submission_clusters, submission_ledger=ledger) == [
        (1, 1, 4, False),
        (2, 1, 4, True),
        (3, 1, 4, True),
        (4, 1, 4, True),
        (5, 5, 1, False),
        (6, 6, 1, False),
        (7, 7, 1, False),
    ]


def test_orphan_record_does_not_merge_clusters(rows_of):
    assert rows_of(
        duplicates.duplicate_work_clusters,
        *map(work, range(1, 5)),
        publication_record=[
            record(10, 2, data_source="index", doi="10.5555/1", repo_id="QT3 "),
            record(11, 99, doi="10.5555/3", repo_id="qt4"),
        ],
        submission_ledger=[make_submission(7, 3), make_submission(8, 3)],
    ) == [(1, 1, 3, True), (2, 1, 3, True), (3, 1, 3, True), (4, 4, 1, False)]


def test_title_match_requires_80_percent_token_similarity(rows_of):
    titles = ["Été 2 red fox", "été, 2: RED-fox fox runs", "été 2 red dog", "?!", None]
    registry_titles = {7: "fox red 2 ÉTÉ", 8: titles[0], 9: "...", 10: None}
    assert rows_of(
        duplicates.unledgered_title_matches,
        publications=[{"pub_id": n, "title": title} for n, title in enumerate(titles)],
        registry_record=[
            {"registry_id": n, "title": title} for n, title in registry_titles.items()
        ],
        submission_ledger=[make_submission(8, 0)],
    ) == [(7, 0, 1.0), (7, 1, 0.8)]


def test_suggests_most_frequent_doi_and_breaks_ties_by_latest_record(rows_of):
    index_records = {
        11: (1, " https://doi.example.org/10.1/A"),
        12: (1, "10.1/a"),
        13: (1, "10.1/b"),
        21: (2, "10.2/z"),
        22: (2, "10.2/m"),
        23: (2, "doi:10.2/z"),
        31: (3, "10.3/other"),
    }
    assert rows_of(
        quality.doi_suggestions,
        work(1, current={"doi": "None"}),
        work(2, current={"doi": None}),
        work(3),
        work(4, current={"doi": ""}),
        publication_record=[
            record(n, pub_id, data_source="index", doi=doi)
            for n, (pub_id, doi) in index_records.items()
        ],
    ) == [(1, "10.1/a", 2, 1), (2, "10.2/m", 1, 1)]


def test_author_gaps_count_people_truncated_or_listed_only_on_other_records(rows_of):
    people = [
        *[(1, 499, "Quill")] * 2,
        (1, 500, "Reed"),
        (1, None, None),
        (2, 0, "Quill"),
        *((10, 0, name) for name in (" QUILL", "reed", "Vale", "vale ", " ")),
    ]
    columns = ("record_id", "person_index", "last_name")
    assert rows_of(
        quality.author_list_gaps,
        work(1),
        work(2),
        publication_record=[record(10, 1, created_when=datetime(2023, 9, 30))],
        record_person=[dict(zip(columns, person, strict=True)) for person in people],
    ) == [(1, 1, 2, 2, 1)]


def test_sponsors_are_ordered_by_grant_id_and_keep_duplicates(rows_of):
    funders = {1: "usdoe Zeta ", 2: "USDOE Alpha", 3: "US DOE", 4: None}
    assert rows_of(
        payloads.work_sponsors,
        publications=[{"pub_id": 1}, {"pub_id": 2}],
        funding_grant=[
            {"grant_id": n, "funder_name": name} for n, name in funders.items()
        ],
        grant_publication=[{"grant_id": n, "pub_id": 1} for n in (2, 1, 2, 3, 4, 5)],
    ) == [(1, [("SPONSOR", "usdoe Zeta "), *[("SPONSOR", "USDOE Alpha")] * 2]), (2, [])]
