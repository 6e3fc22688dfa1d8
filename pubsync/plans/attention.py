"""Reports of submissions that no run can fix and that need manual follow-up with the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubsync.functions import first_matching_label
from pubsync.functions.text import (
    normalize_for_comparison,
    is_one_of,
    match_key,
    placeholder_to_null,
)
from pubsync.operators import candidates, changes, matching, selection
from pubsync.operators.issues import is_own_record
from pubsync.operators.joins import (
    EXPLODED_KEY_COLUMNS,
    flag_key_match,
    explode_keys,
    skew_join,
)
from pubsync.policy import DEFAULT_POLICY, Policy
from pubsync.sources.storage import materialize
from pubsync.sources.tables import TableSource, open_tables


def frozen_submission_changes(
    spark: SparkSession, source: TableSource, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return modified works that the update flow skips because their registry id is too old.

    The result has one row per submission, with the work that an update would have sent.
    """
    tables = open_tables(spark, source)
    submissions = matching.submissions(tables.submission_ledger, policy)
    frozen = submissions.where(~matching.is_updatable(policy))
    works = candidates.eligible_works(tables, policy)
    files = selection.with_files(
        works, selection.sendable_files(tables, policy), policy
    )
    has_hot_key = matching.has_crowded_key(frozen, policy.update_keys)
    modified = changes.first_modified_file(files, frozen, policy, has_hot_key)
    return modified.select(
        "registry_id", "pub_id", "title", "record_id", "modified_when"
    )


def _file_bounds_per_submission(
    files: DataFrame, submissions: DataFrame, policy: Policy
) -> DataFrame:
    """Return the min and max work id, file name and size across each submission's join keys."""
    attributes = {
        "pub_id": F.col("pub_id"),
        "name": normalize_for_comparison("filename"),
        "size": F.col("file_size"),
    }
    agg_funcs = {"lowest": F.min, "highest": F.max}
    file_keys = explode_keys(
        files,
        matching.work_join_keys(policy.update_keys),
        *(
            value.alias(f"{bound}_{name}")
            for name, value in attributes.items()
            for bound in agg_funcs
        ),
    )
    bound_aggs = [
        agg_func(f"{bound}_{name}").alias(f"{bound}_{name}")
        for name in attributes
        for bound, agg_func in agg_funcs.items()
    ]
    submission_keys = explode_keys(
        submissions, matching.submission_join_keys(policy.update_keys), "registry_id"
    )
    bounds_per_key = skew_join(
        submission_keys,
        file_keys.groupBy(*EXPLODED_KEY_COLUMNS).agg(*bound_aggs),
        EXPLODED_KEY_COLUMNS,
    )
    return bounds_per_key.groupBy("registry_id").agg(*bound_aggs)


def contested_submissions(
    spark: SparkSession, source: TableSource, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return submissions that need an upload and would be stale again as soon as it succeeded.

    The ledger stores one file per submission, but these match several with different names or
    sizes. ``cause`` is ``several_works`` if the submission's keys match multiple works, or
    ``several_files`` if the files all belong to one work.
    """
    tables = open_tables(spark, source)
    files = materialize(candidates.deposit_files(tables, policy).drop("title"))
    submissions = candidates.updatable_submissions(tables, policy)
    has_hot_key = matching.has_crowded_key(submissions, policy.update_keys)
    pending_uploads = changes.first_stale_file(
        files, submissions, policy, has_hot_key
    ).select(
        "registry_id",
        normalize_for_comparison(placeholder_to_null("filename")).alias("name"),
        "file_size",
    )
    return (
        pending_uploads.join(
            _file_bounds_per_submission(files, submissions, policy), "registry_id"
        )
        .where("""name != lowest_name OR name != highest_name
            OR file_size != lowest_size OR file_size != highest_size""")
        .selectExpr(
            "registry_id",
            "IF(lowest_pub_id = highest_pub_id, 'several_files', 'several_works') AS cause",
            "lowest_pub_id",
            "highest_pub_id",
        )
    )


def withdrawal_candidates(
    spark: SparkSession, source: TableSource, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return submissions whose deposit, main file or agency grant is no longer in the source.

    Runs never delete, so these stay public at the registry until they are withdrawn manually.
    Repository records of any age are considered. Submissions without a usable ARK are skipped.
    """
    tables = open_tables(spark, source)
    records = tables.publication_record.where(
        is_one_of("data_source", [policy.repository_source])
    )
    records = flag_key_match(
        records, selection.main_files(tables, policy), "record_id", "has_file"
    )
    records = flag_key_match(
        records, selection.agency_links(tables, policy), "pub_id", "funded"
    )
    deposits = records.groupBy(match_key("repo_id").alias("repo_id")).agg(
        F.bool_or("has_file").alias("has_file"), F.bool_or("funded").alias("funded")
    )
    submissions = matching.submissions(tables.submission_ledger, policy).select(
        "registry_id",
        F.col("sent_pub_id").alias("pub_id"),
        match_key("sent_repo_id").alias("repo_id"),
    )
    reason = first_matching_label(
        {
            "deposit_gone": F.isnull("has_file"),
            "file_gone": ~F.col("has_file"),
            "funding_gone": ~F.col("funded"),
        }
    )
    joined = skew_join(
        submissions.where("repo_id IS NOT NULL"), deposits, "repo_id", "left"
    )
    return joined.select(*submissions.columns, reason.alias("reason")).where(
        "reason IS NOT NULL"
    )


def registry_duplicates(
    spark: SparkSession, source: TableSource, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return duplicate registry records of a work, each with the id of the record to keep.

    Duplicates arise when the response to a create request is lost and the next run retries it. The
    record to keep is chosen by preferring one in the ledger, then one not hidden, then the oldest.
    """
    tables = open_tables(spark, source)
    records = tables.registry_record.where(is_own_record(policy)).selectExpr(
        "registry_id", "site_unique_id AS pub_id", "hidden_flag IS TRUE AS hidden"
    )
    records = flag_key_match(
        records.dropna(), tables.submission_ledger, "registry_id", "in_ledger"
    )
    work_stats = records.groupBy("pub_id").agg(
        F.count("*").alias("copies"),
        F.expr(
            "min(struct(NOT in_ledger, hidden, registry_id)).registry_id AS keep_id"
        ),
    )
    duplicates = skew_join(records, work_stats.where("copies > 1"), "pub_id")
    return duplicates.where("registry_id != keep_id").select(
        "registry_id", "pub_id", "in_ledger", "keep_id", "copies"
    )
