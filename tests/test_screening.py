"""Tests that a run shuffles detail rows only for the works it sends and scans the source once."""

import pytest

from pubsync.operators import bloom, candidates, matching
from pubsync.operators.citations import enrich_with_details
from pubsync.plans import runs
from pubsync.policy import DEFAULT_POLICY
from pubsync.sources.tables import open_tables
from tests.builders import make_df, reply, make_stored_file_response, work
from tests.compare import assert_same_table
from tests.metrics import Measured


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    ids_df = spark.range(-50_000, 50_000)
    target_ids_df = ids_df.where("id % 20 = 0").selectExpr("CAST(id AS int) AS id")
    filtered_df = ids_df.where(bloom.id_screen(target_ids_df, "id", 5000))
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id % 20 = 0)", "count_if(id % 20 != 0)"
    ).first()
    assert true_positives == 5000 and false_positives < 950


def test_empty_bloom_filter_matches_nothing(spark):
    assert spark.range(100).where(bloom.id_screen(spark.range(0), "id", 0)).isEmpty()


@pytest.mark.parametrize("overfull", [False, True])
def test_person_rows_of_unselected_records_are_not_shuffled(
    spark, tables_of, large_tables, monkeypatch, overfull
):
    if overfull:
        monkeypatch.setattr(bloom, "MOST_SCREEN_WORDS", 1)
    # Synthetic data: 2,000 records with ten people each.
    people = [
        {"record_id": n // 10, "person_index": n % 10, "last_name": f"Roe {n}"}
        for n in range(20_000)
    ]
    tables = open_tables(spark, tables_of(*map(work, range(40)), record_person=people))
    selected_df = make_df(
        spark, "pub_id bigint, record_id bigint", *((n, n) for n in range(30))
    )
    with Measured(spark) as metrics:
        rows = enrich_with_details(selected_df, tables, DEFAULT_POLICY).collect()
    last_names = sorted(
        (row.pub_id, [person.last_name for person in row.persons]) for row in rows
    )
    assert last_names == [
        (n, [f"Roe {10 * n + index}" for index in range(10)]) for n in range(30)
    ]
    assert (metrics.rows_shuffled > len(people) / 10) == overfull


def test_next_run_backlog_computes_current_records_once(spark, tables_of, large_tables):
    replies = [
        reply(1, "metadata_create", 1, 200, {"registry_id": 3_000_001}),
        reply(2, "media_create", 3_000_001, 201, make_stored_file_response(10)),
    ]
    source = tables_of(work(1), work(2), registry_reply=replies)
    with Measured(spark) as metrics:
        rows = runs.next_run_backlog(spark, source).collect()
    assert sorted(map(tuple, rows)) == [
        ("new", 1, "cleared"),
        ("new", 2, "carried_over"),
    ]
    assert sum("publication_user.parquet" in plan for plan in metrics.plans) == 1


@pytest.mark.parametrize("kinds", [matching.ALL_KEYS, matching.TEXT_KEYS, ("pub_id",)])
def test_joining_on_identifiers_first_returns_same_pairs(spark, odd_dir, kinds):
    tables = open_tables(spark, odd_dir)
    files_df = candidates.current_files(tables, DEFAULT_POLICY)
    submissions_df = matching.submissions(tables.submission_ledger, DEFAULT_POLICY)
    pairs = matching.with_submissions(files_df, submissions_df, kinds).toArrow()
    expected_df = matching.match_submissions(files_df, submissions_df, kinds).select(
        pairs.column_names
    )
    assert pairs.num_rows > 0
    assert_same_table(pairs, expected_df.toArrow())
