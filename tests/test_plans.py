"""Tests for the physical plan properties that determine whether a job scales."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from pubsync.operators import bulky
from pubsync.operators.joins import skew_join
from pubsync.plans import compliance, payloads, quality, replies, selection, staging
from pubsync.sources.tables import open_tables
from pubsync.statements import load_statement
from tests.compare import assert_same_table, open_database, query
from tests.metrics import Measured


def get_query_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


@pytest.mark.parametrize(
    "job",
    [
        selection.new_publications,
        selection.metadata_updates,
        selection.media_updates,
        selection.ledger_matches,
        payloads.submission_payloads,
        compliance.eligibility_verdicts,
        quality.embargo_breaches,
    ],
)
def test_plan_uses_only_partitioned_equi_joins_and_no_python_udfs(
    spark, odd_dir, large_tables, job
):
    forbidden_pattern = r"NestedLoop|Cartesian|Broadcast|EvalPython|SinglePartition"
    assert re.findall(forbidden_pattern, get_query_plan(job(spark, odd_dir))) == []


def test_selection_prunes_abstract_column_and_pushes_down_filters(
    spark, odd_dir, large_tables
):
    plan = get_query_plan(selection.new_publications(spark, odd_dir))
    assert "abstract" not in plan
    assert "GreaterThanOrEqual(reporting_date,2023-10-01)" in plan
    assert "LeftOuter" not in plan
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_abstracts_are_shuffled_once(spark, odd_dir, large_tables):
    with Measured(spark) as metrics:
        payloads.submission_payloads(spark, odd_dir).collect()
    assert metrics.shuffles_of("abstract") == 1


@pytest.mark.parametrize("stored", [True, False])
def test_pdf_bytes_are_not_shuffled_when_keys_exceed_broadcast_limit(
    spark, odd_dir, large_tables, tmp_path, monkeypatch, stored
):
    tables = open_tables(spark, odd_dir)
    tables.file_download.repartition(2).write.parquet(str(tmp_path / "downloads"))
    downloads_df = spark.read.parquet(str(tmp_path / "downloads"))
    monkeypatch.setattr(bulky, "KEYS_PER_BROADCAST", downloads_df.count() // 5)
    if not stored:
        downloads_df = spark.createDataFrame(downloads_df.toArrow())
    with Measured(spark) as metrics:
        actual = staging.media_fetch(
            spark, tables.replace(file_download=downloads_df)
        ).toArrow()
    assert_same_table(
        actual, query(open_database(odd_dir), load_statement("media_fetch"))
    )
    assert metrics.shuffles_of("file_bytes") == 0 < metrics.shuffles_of("file_url")


def test_reply_body_is_parsed_once(spark, odd_dir):
    failures_df = replies.media_outcomes(spark, odd_dir).where(
        "NOT success AND update_action = 'record'"
    )
    assert get_query_plan(failures_df).count("parseJson") == 1


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_aqe_splits_skewed_join_between_two_aggregations(
    spark, settings, large_tables, how
):
    settings(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS load"
    )
    counts_df = spark.range(1000).groupBy(F.expr("id % 500 AS key")).count()
    aggregated_df = skew_join(skewed_df, counts_df, "key", how).groupBy("key").max()
    aggregated_df.collect()
    assert "skew=true" in get_query_plan(aggregated_df)
