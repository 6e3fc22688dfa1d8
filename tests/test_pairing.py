"""Hot-key joins return all matching pairs, avoid extra intermediate pairs and span many tasks."""

import itertools
import random
from functools import partial

import pytest
from pyspark.sql import functions as F

from pubsync.operators import joins, pairing
from pubsync.plans import quality, selection, staging
from pubsync.sources.tables import open_tables
from pubsync.statements import load_statement
from pubsync.streaming import queues
from tests.builders import make_df, make_submission, work
from tests.compare import assert_same_table, open_database, query
from tests.metrics import Measured

HOT_KEY_ROWS = 20_000


def is_greater(a, b):
    return None not in (a, b) and a > b


def differs(a, b):
    return None not in (a, b) and a != b


@pytest.mark.parametrize("wanted", [lambda a, b: True, is_greater, differs])
def test_hot_key_joins_match_nested_loop_join(spark, monkeypatch, wanted):
    monkeypatch.setattr(pairing, "ROWS_PER_PART", 7)
    rng = random.Random(1)
    values = [None, -(2**40), -1, 0, 1, 2, 3, 4, 7, 8, 2**40 + 1]
    left_rows, right_rows = (
        [
            (n, rng.choice(["a", "a", "b", None, str(n)]), rng.choice(values))
            for n in range(70)
        ]
        for _ in range(2)
    )
    join_fn = {
        is_greater: partial(pairing.greater_join, higher=F.col("a"), lower=F.col("b")),
        differs: partial(
            pairing.classwise_join, traits=["b"], wanted=F.col("a") != F.col("b")
        ),
    }.get(wanted, pairing.spread_join)
    joined_df = join_fn(
        make_df(spark, "l int, key string, a bigint", *left_rows),
        make_df(spark, "r int, key string, b bigint", *right_rows),
        ["key"],
    )
    assert sorted(joined_df.columns) == ["a", "b", "key", "l", "r"]
    assert sorted(map(tuple, joined_df.select("l", "r").collect())) == [
        (left_id, right_id)
        for (left_id, left_key, a), (right_id, right_key, b) in itertools.product(
            left_rows, right_rows
        )
        if left_key is not None and left_key == right_key and wanted(a, b)
    ]


@pytest.mark.parametrize(
    "job",
    [
        selection.metadata_updates,
        selection.media_updates,
        selection.ledger_matches,
        staging.update_candidate_export,
        quality.embargo_breaches,
        queues.stream_media_changes,
    ],
)
def test_jobs_match_reference_sql_when_most_keys_are_hot(
    spark, odd_dir, monkeypatch, job
):
    monkeypatch.setattr(joins, "MOST_PARTNERS_PER_KEY", 1)
    monkeypatch.setattr(pairing, "ROWS_PER_PART", 2)
    assert_same_table(
        job(spark, odd_dir), query(open_database(odd_dir), load_statement(job.__name__))
    )


@pytest.fixture
def chapters(spark, tables_of):
    """Return tables whose works and up-to-date submissions all share one book DOI (a hot key)."""
    pub_ids = range(1, HOT_KEY_ROWS + 1)
    source = tables_of(
        *(work(n, current={"doi": "10.5555/book"}) for n in pub_ids),
        submission_ledger=[
            make_submission(3_000_000 + n, n, doi="10.5555/book") for n in pub_ids
        ],
    )
    return open_tables(spark, source)


@pytest.mark.parametrize("job", [selection.metadata_updates, selection.media_updates])
def test_shuffle_stays_linear_with_one_change_on_each_side_of_hot_key(
    spark, chapters, job
):
    assert job(spark, chapters).isEmpty()

    def adjust_columns(table, condition, **deltas):
        return chapters[table].withColumns(
            {
                name: F.expr(f"IF({condition}, {name} {delta}, {name})")
                for name, delta in deltas.items()
            }
        )

    one_day = "INTERVAL 1 DAY"
    tables = chapters.replace(
        publication_record=adjust_columns(
            "publication_record", "pub_id = 1", modified_when=f"+ {one_day}"
        ),
        record_file=adjust_columns("record_file", "record_id = 1", file_size="+ 1"),
        submission_ledger=adjust_columns(
            "submission_ledger",
            "pub_id = 2",
            sent_modified_when=f"- {one_day}",
            sent_size="- 1",
        ),
    )
    with Measured(spark) as metrics:
        assert job(spark, tables).count() == 2 * HOT_KEY_ROWS - 1
    assert metrics.rows_shuffled < 200 * HOT_KEY_ROWS


def test_null_sizes_on_hot_key_are_not_compared_with_every_sent_size(
    spark, chapters, monkeypatch
):
    original_join = pairing.spread_join
    pair_counts = []

    def counting_join(*args):
        joined_df = original_join(*args)
        pair_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(pairing, "spread_join", counting_join)
    mostly_null_size = F.expr("IF(record_id = 1, 1L, NULL)")
    tables = chapters.replace(
        record_file=chapters.record_file.withColumn("file_size", mostly_null_size),
        submission_ledger=chapters.submission_ledger.withColumn(
            "sent_size", F.col("pub_id")
        ),
    )
    assert selection.media_updates(spark, tables).count() == HOT_KEY_ROWS - 1
    # Each file joins to the single distinct file name. The only non-null size joins to each
    # distinct sent size, and then back to the corresponding ledger row.
    assert sum(pair_counts) < 3 * HOT_KEY_ROWS


def test_hot_key_pairs_are_distributed_across_partitions(spark, chapters):
    tables = chapters.replace(publications=chapters.publications.where("pub_id <= 200"))
    matches_df = selection.ledger_matches(spark, tables)
    partition_sizes = [
        row["count"]
        for row in matches_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 200 * HOT_KEY_ROWS and max(
        partition_sizes
    ) < 0.6 * sum(partition_sizes)
