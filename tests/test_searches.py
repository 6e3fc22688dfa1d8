"""Tests for building the issue report from synthetic paginated search results."""

import json

import pytest

from pubsync.delivery.registry import RecordedRegistry
from pubsync.errors import InvalidInput
from pubsync.plans.registry import report_searched_issues
from pubsync.sources.registry_export import SearchResponses
from pubsync.sources.tables import open_tables
from tests.builders import make_df, reply


def page(*registry_ids):
    return json.dumps(
        [
            {"registry_id": n, "site_url": f"https://example.org/{n}"}
            for n in registry_ids
        ]
    )


@pytest.fixture
def report(spark, tables_of, tmp_path):
    comment_thread = [{"state": "O", "comments": [{"text": "No PDF"}]}]
    replies = [reply(n, "comment_lookup", n, 200, comment_thread) for n in (2, 9)]
    registry = RecordedRegistry(open_tables(spark, tables_of(registry_reply=replies)))

    def build_report(pages, totals):
        responses = SearchResponses(
            make_df(spark, "search string, body string", *pages),
            make_df(spark, "search string, total bigint", *totals.items()),
        )
        return report_searched_issues(responses, registry, output=tmp_path)

    return build_report


def test_report_handles_duplicate_and_out_of_order_pages(spark, report, tmp_path):
    pages = [("SV Status", page(3)), ("Hidden", page(2)), *[("SV Status", page(2))] * 2]
    report_df = report(pages, {"SV Status": 2, "Hidden": 1}).select(
        "problem", "registry_id", "found"
    )
    assert sorted(report_df.collect()) == [
        ("Hidden", 2, 1),
        ("SV Status", 2, 2),
        ("SV Status", 3, 2),
    ]

    text = "".join(
        path.read_text() for path in sorted((tmp_path / "text").glob("part-*"))
    )
    counts, *entries = text.strip().split("\n\n")
    assert counts == "SV Status: 2\nHidden: 1\nTotal: 3"
    headings = ["SV Status: record 2", "SV Status: record 3", "Hidden: record 2"]
    assert [entry.splitlines()[0] for entry in entries] == headings
    assert entries[2].endswith(
        "example.org/2\nComments:\n  [None] [OPEN ISSUE] :: No PDF"
    )
    lookups_df = spark.read.parquet(str(tmp_path / "comment_lookups" / "outcomes"))
    assert sorted(row.request_key for row in lookups_df.collect()) == [2, 3]


def test_empty_search_results_return_empty_report(report):
    assert report([("Hidden", "[]")], {"SV Status": 0, "Hidden": 0}).isEmpty()


@pytest.mark.parametrize(
    ("bodies", "total", "message"),
    [
        ([page(1), page(1)], 2, "incomplete: 1 of 2"),
        ([page(1)], None, "incomplete"),
        ([page(1), page(2)[:-1]], 1, "readably"),
        ([page(1), '{"registry_id": 2}'], 1, "readably"),
        ([page(1), "[{}]"], 1, "readably"),
        ([page(1), None], 1, "readably"),
    ],
)
def test_incomplete_or_malformed_results_raise_without_writing_report(
    report, tmp_path, bodies, total, message
):
    with pytest.raises(InvalidInput, match=message):
        report([("Hidden", body) for body in bodies], {"SV Status": 0, "Hidden": total})
    assert list(tmp_path.iterdir()) == []
