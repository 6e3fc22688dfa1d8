"""Test the compliance reports against hand-computed results for a small lab dataset.

work  verdict    fiscal year  grants    users
1     sent       2024         1, 2      1, 2
2     sent       2025         1, 3      1, 3
3     new        2025         1, 1, 2   1
4     embargo    2025         3         3
5     embargo    2025         3         4
6     no_record  2025         2         1, 1, 3
7     no_file    2025         2, 4      1, 5
8     type       2025         1         1
"""

from datetime import date, datetime

import pytest

from pubsync.plans import compliance
from tests.builders import main_file, record, make_submission, work, write_tables

GRANTS_BY_WORK = {
    1: [1, 2],
    2: [1, 3],
    3: [1, 1, 2],
    4: [3],
    5: [3],
    6: [2],
    7: [2, 4],
    8: [1],
}
USERS_BY_WORK = {
    1: [1, 2],
    2: [1, 3],
    3: [1],
    4: [3],
    5: [4],
    6: [1, 1, 3],
    7: [1, 5],
    8: [1],
}
FUNDER_BY_GRANT = {1: "USDOE A", 2: " usdoe a ", 3: "USDOE B", 4: "US DOE"}
GROUP_BY_USER = {1: "LBL-x", 2: "lbl-x ", 3: "lbl-y", 4: "lbl-y", 5: "lbnl-z"}


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    overrides = {
        1: {"reporting_date": date(2024, 9, 30)},
        2: {"pub_type": "JOURNAL ARTICLE "},
        7: {"reporting_date": date(2024, 10, 1)},
        8: {"pub_type": None},
    }
    created_timestamps = {1: datetime(2024, 11, 30, 23), 2: datetime(2025, 2, 1)}
    tables = {
        "publications": [
            work(n, overrides.get(n))["publications"][0] for n in GRANTS_BY_WORK
        ],
        "publication_record": [
            record(n, n, created_when=created_timestamps.get(n, datetime(2025, 2, 28)))
            for n in GRANTS_BY_WORK.keys() - {6}
        ],
        "record_file": [
            *map(main_file, (1, 2, 3, 8)),
            main_file(4, embargo_release_date=date(2025, 9, 15), file_size=10),
            main_file(4, embargo_release_date=date(2026, 1, 1), filename="a.pdf"),
            main_file(5, embargo_release_date=date(2199, 12, 31), file_size=None),
        ],
        "funding_grant": [
            {"grant_id": n, "funder_name": FUNDER_BY_GRANT[n]} for n in FUNDER_BY_GRANT
        ],
        "grant_publication": [
            {"pub_id": n, "grant_id": g}
            for n in GRANTS_BY_WORK
            for g in GRANTS_BY_WORK[n]
        ],
        "staff_user": [
            {"user_id": n, "primary_group": GROUP_BY_USER[n]} for n in GROUP_BY_USER
        ],
        "publication_user": [
            {"pub_id": n, "user_id": u} for n in USERS_BY_WORK for u in USERS_BY_WORK[n]
        ],
        "submission_ledger": [
            make_submission(11, 1, date_stamp=date(2025, 1, 8)),
            make_submission(12, 1, date_stamp=date(2025, 6, 1)),
            make_submission(21, 2, date_stamp=date(2025, 1, 24)),
            make_submission(81, 8, date_stamp=date(2025, 10, 1)),
        ],
    }
    source = write_tables(tmp_path_factory.mktemp("lab"), tables)
    return lambda job: sorted(job(spark, source).collect())


def test_funder_compliance_counts_work_once_per_funder_and_once_in_total(report):
    assert report(compliance.funder_compliance) == [
        ("ALL", 0, 7, 2, 1, 2, 2, 2 / 7),
        ("ALL", 2024, 1, 1, 0, 0, 0, 1.0),
        ("ALL", 2025, 6, 1, 1, 2, 2, 1 / 6),
        ("usdoe a", 0, 5, 2, 1, 0, 2, 2 / 5),
        ("usdoe a", 2024, 1, 1, 0, 0, 0, 1.0),
        ("usdoe a", 2025, 4, 1, 1, 0, 2, 1 / 4),
        ("usdoe b", 0, 3, 1, 0, 2, 0, 1 / 3),
        ("usdoe b", 2025, 3, 1, 0, 2, 0, 1 / 3),
    ]


def test_groups_with_equal_compliance_rates_have_same_rank(report):
    assert report(compliance.group_compliance) == [
        ("lbl-x", 2024, 1, 1, 1.0, 1, None),
        ("lbl-x", 2025, 4, 1, 0.25, 1, 1.0),
        ("lbl-y", 2025, 4, 1, 0.25, 1, None),
    ]


def test_deposit_outreach_includes_only_lab_staff(report):
    assert report(compliance.missing_deposit_outreach) == [
        (1, 2, 1, date(2024, 10, 1), [7, 6]),
        (3, 1, 0, date(2025, 3, 5), [6]),
    ]


def test_grants_are_ranked_within_each_funder(report):
    assert report(compliance.grant_backlog_ranking) == [
        ("usdoe a", 1, 2, 4, 3),
        ("usdoe a", 2, 1, 3, 1),
        ("usdoe b", 1, 3, 3, 2),
    ]


def test_embargo_calendar_uses_earliest_file_release_date(report):
    assert report(compliance.embargo_release_calendar) == [
        (date(2025, 9, 1), 1, 10, 1),
        (date(2199, 12, 1), 1, 0, 2),
    ]


def test_backlog_fills_empty_months_and_never_clears_work_before_arrival(report):
    assert report(compliance.backlog_by_month) == [
        (date(2024, 11, 1), 1, 0, 1),
        (date(2024, 12, 1), 0, 0, 1),
        (date(2025, 1, 1), 0, 1, 0),
        (date(2025, 2, 1), 2, 1, 1),
    ]


def test_reporting_lag_uses_first_submission_and_can_be_negative(report):
    assert report(compliance.reporting_lag) == [
        (2025, "journal article", 2, 30.0, -40, 100),
        (2026, "unknown", 1, 210.0, 210, 210),
    ]
