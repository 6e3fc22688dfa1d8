"""Tests for date-range searches when the registry changes or fails mid-search (synthetic data)."""

from collections import Counter
from datetime import date, timedelta

import pytest

from pubsync.delivery.searches import RangeSearch, build_initial_ranges
from pubsync.errors import InvalidInput
from pubsync.operators.issues import site_search_params
from pubsync.plans.registry import registry_search_plan, search_registry
from pubsync.policy import Policy
from pubsync.sources.storage import Folder
from tests.fake_service import FakeDateRangeSearch


def day(offset):
    return date(2025, 1, 1) + timedelta(offset)


POLICY = Policy(search_since=day(0), as_of=day(7))
ONE_RECORD_PER_DAY = {n: day(n) for n in range(8)}


@pytest.fixture
def search(spark, service, tmp_path):
    def fetch_ids(**options):
        ranges = build_initial_ranges(
            spark, {"site": site_search_params(POLICY.search_since, POLICY)}
        )
        range_search = RangeSearch(service.registry(), POLICY, page_rows=3, **options)
        responses = range_search.fetch(ranges, Folder(spark, tmp_path))
        return sorted(
            row.registry_id for row in responses.records(["site"], POLICY).collect()
        )

    return fetch_ids


def test_record_removed_mid_search_does_not_skip_other_records(service, search):
    updated_records = {n: ONE_RECORD_PER_DAY[n] for n in range(1, 8)} | {99: day(400)}
    service.search = FakeDateRangeSearch(
        ONE_RECORD_PER_DAY, updated_records, changes_after=1
    )
    assert search() == sorted(updated_records)
    assert {call["query"]["page"] for call in service.calls()} == {"0"}


def test_multi_page_day_is_refetched_until_two_passes_match(service, search):
    """After the first page, ID 0 is removed and 6 added: same total, but pagination skips 3."""
    before, after = (dict.fromkeys(ids, day(7)) for ids in (range(6), range(1, 7)))
    service.search = FakeDateRangeSearch(before, after, changes_after=7)
    assert search() == sorted(after)
    assert sum(call["query"]["page"] == "1" for call in service.calls()) == 3


def test_only_failed_range_is_retried_including_after_restart(service, search):
    service.search = FakeDateRangeSearch(ONE_RECORD_PER_DAY, outages={day(4): 3})
    with pytest.raises(
        InvalidInput, match="did not answer search site from 2025-01-05"
    ):
        search(attempts=2)
    assert search(attempts=2) == sorted(ONE_RECORD_PER_DAY)
    assert sorted(Counter(call["url"] for call in service.calls()).values()) == [
        *[1] * 6,
        4,
    ]


def test_plan_from_earlier_snapshot_avoids_redundant_requests(
    spark, tables_of, service
):
    dates_by_id = dict(enumerate(map(day, [-1, 1, 2, 2, 9, 9, 9, 40])))
    snapshot = [
        {
            "registry_id": n,
            "date_first_submitted": dates_by_id[n],
            "site_ownership_code": "LBNLSCH",
        }
        for n in dates_by_id
    ]
    plan_df = registry_search_plan(
        spark, tables_of(registry_record=snapshot), POLICY, page_rows=2
    )
    assert sorted(plan_df.collect()) == [
        (day(0), day(1), 1, 1),
        (day(2), day(8), 2, 1),
        (day(9), day(31), 3, 2),
        (day(32), None, 1, 1),
    ]
    service.search = FakeDateRangeSearch(dates_by_id | {8: day(20), 9: day(900)})
    results_df = search_registry(spark, service.registry(), POLICY, plan=plan_df)
    assert sorted(row.registry_id for row in results_df.collect()) == [*range(1, 10)]
    assert len(service.calls()) == 4
