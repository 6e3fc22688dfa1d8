"""Duplicate detection for works that were, or are about to be, reported more than once."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pubsync.functions.text import words
from pubsync.operators import candidates, matching
from pubsync.operators.components import with_cluster_id
from pubsync.operators.issues import is_own_record
from pubsync.operators.joins import flag_key_match, skew_join
from pubsync.operators.similarity import find_similar_pairs
from pubsync.policy import DEFAULT_POLICY, Policy
from pubsync.sources.storage import materialize
from pubsync.sources.tables import TableSource, open_tables


def duplicate_risk_candidates(
    spark: SparkSession, source: TableSource, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return new works likely to become duplicates at the registry, with a flag for each reason."""
    tables = open_tables(spark, source)
    join_keys = matching.work_join_keys()
    keyed = candidates.new_works(tables, policy).withColumns(join_keys)
    new_works = materialize(keyed.select("pub_id", *join_keys))

    flagged = new_works
    for key_name in join_keys:
        duplicate_keys = new_works.groupBy(key_name).count().where("count > 1")
        flagged = flag_key_match(
            flagged, duplicate_keys, key_name, f"shares_{key_name}"
        )
    registered = tables.registry_record.where(is_own_record(policy))
    flagged = flag_key_match(flagged, tables.submission_ledger, "pub_id", "in_ledger")
    flagged = flag_key_match(
        flagged,
        registered.selectExpr("site_unique_id AS pub_id"),
        "pub_id",
        "in_registry",
    )
    flag_cols = [
        *(f"shares_{key_name}" for key_name in join_keys),
        "in_ledger",
        "in_registry",
    ]
    return flagged.select("pub_id", *flag_cols).where(" OR ".join(flag_cols))


def _with_cluster_stats(members: DataFrame, *extra_aggs: Column) -> DataFrame:
    cluster_stats = members.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size"), *extra_aggs
    )
    return skew_join(members, cluster_stats, "cluster_id")


def submission_clusters(
    spark: SparkSession, source: TableSource, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Cluster ledger rows for the same work, using connected components over shared identifiers."""
    submissions = matching.submissions(
        open_tables(spark, source).submission_ledger, policy
    )
    join_keys = matching.submission_join_keys(matching.ALL_KEYS)
    members = with_cluster_id(
        submissions.select("registry_id"), "registry_id", submissions, join_keys
    )
    return _with_cluster_stats(members).selectExpr(
        "registry_id",
        "cluster_id",
        "cluster_size",
        "registry_id != cluster_id AS is_repeat",
    )


def duplicate_work_clusters(spark: SparkSession, source: TableSource) -> DataFrame:
    """Cluster duplicates and versions of one publication, and flag whether any was reported."""
    tables = open_tables(spark, source)
    works = tables.publications.select("pub_id")
    records = skew_join(tables.publication_record, works, "pub_id", "left_semi")
    members = with_cluster_id(works, "pub_id", records, matching.work_join_keys())
    members = flag_key_match(members, tables.submission_ledger, "pub_id", "reported")
    clustered = _with_cluster_stats(
        members, F.bool_or("reported").alias("cluster_reported")
    )
    return clustered.select("pub_id", "cluster_id", "cluster_size", "cluster_reported")


def unledgered_title_matches(
    spark: SparkSession, source: TableSource, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Fuzzy-match registry records missing from the ledger to all works with a similar title.

    These works were reported some other way. ``similarity`` is the fraction of words in common.
    """
    tables = open_tables(spark, source)
    missing_from_ledger = tables.registry_record.join(
        tables.submission_ledger, "registry_id", "left_anti"
    )
    title_words = words("title").alias("words")
    pairs = find_similar_pairs(
        missing_from_ledger.select("registry_id", title_words),
        tables.publications.select("pub_id", title_words),
        threshold,
    )
    return pairs.select("registry_id", "pub_id", "similarity")
