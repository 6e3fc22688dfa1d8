"""Queues of works and files to send, updated incrementally as the source changes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubsync.operators import candidates, changes, matching, selection
from pubsync.operators.joins import (
    EXPLODED_KEY_COLUMNS,
    semi_join,
    explode_keys,
    skew_join,
)
from pubsync.operators.replies import upload_stage
from pubsync.policy import DEFAULT_POLICY, Policy
from pubsync.session import run_concurrently
from pubsync.sources.storage import (
    Folder,
    OutputPath,
    resolve_job_folder,
    materialize,
    scratch_scope,
    scratch_table,
)
from pubsync.sources.tables import TableSource, Tables, open_tables
from pubsync.streaming.job import StreamJob, replay_table
from pubsync.streaming.table import StreamTable


def track_new_publications(
    records: DataFrame, tables: Tables, folder: Folder, policy: Policy = DEFAULT_POLICY
) -> StreamJob:
    """Maintain the queue of unreported works from streaming ``records`` and static ``tables``.

    The state is each work's repository record with the highest ``record_id``. When a batch affects
    a work, that record is re-evaluated and the work's queue entry is upserted or deleted. All joins
    to the static tables are inner joins, so a small batch never makes Spark shuffle those tables.
    """
    queue_columns = ("repo_id", "doi", "filename", "file_size", "file_url")
    queue_table = StreamTable(
        folder / "queue",
        """pub_id bigint, record_id bigint, repo_id string, doi string, filename string,
        file_size bigint, file_url string""",
        keys=["pub_id"],
    )
    submissions_df = matching.submissions(tables.submission_ledger, policy)
    submission_keys_df = explode_keys(
        submissions_df, matching.submission_join_keys(policy.sent_keys)
    )
    due_works_df, sent_keys_df = run_concurrently(
        folder.spark,
        lambda: materialize(selection.due_works(tables, policy).select("pub_id")),
        lambda: materialize(submission_keys_df.distinct()),
    )
    files_df = selection.sendable_files(tables, policy)
    latest_records_df = (
        records.where(selection.is_repository_record(policy))
        .groupBy("pub_id")
        .agg(F.max(F.struct("record_id", "repo_id", "doi")).alias("record"))
        .select("pub_id", "record.*")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_table(folder.spark, batch_df) as changes_df:
            works_df = changes_df.join(due_works_df, "pub_id")
            work_keys_df = explode_keys(
                changes_df, matching.work_join_keys(policy.sent_keys), "pub_id"
            )
            unsent_df = works_df.join(
                skew_join(work_keys_df, sent_keys_df, EXPLODED_KEY_COLUMNS),
                "pub_id",
                "left_anti",
            )
            queued_df = selection.with_first_file(unsent_df, files_df, policy).select(
                "pub_id", *queue_columns
            )
            queue_changes_df = works_df.select("pub_id", "record_id").join(
                queued_df, "pub_id", "left"
            )
            queue_table.apply(
                queue_changes_df.withColumn("removed", F.isnull("file_url")), batch_id
            )

    return StreamJob(latest_records_df, process_batch, queue_table.read, folder)


def _find_matching_submissions(
    works_df: DataFrame, submissions_df: DataFrame, policy: Policy
) -> DataFrame:
    """Materialize and return the submissions that share a join key with a small set of works."""
    work_keys_df = explode_keys(works_df, matching.work_join_keys(policy.update_keys))
    submission_keys_df = explode_keys(
        submissions_df, matching.submission_join_keys(policy.update_keys), "*"
    )
    matched_df = semi_join(submission_keys_df, work_keys_df, *EXPLODED_KEY_COLUMNS)
    return materialize(matched_df.select(*submissions_df.columns).distinct())


def track_media_changes(
    files: DataFrame, tables: Tables, folder: Folder, policy: Policy = DEFAULT_POLICY
) -> StreamJob:
    """Queue an upload for each incoming file that a submission lacks, ignoring duplicate files.

    Works and submissions are materialized separately when the job is built. Each batch looks up
    the ones related to its files and joins only those.
    """
    queue_table = StreamTable(
        folder / "queue",
        """registry_id bigint, pub_id bigint, filename string, file_size bigint, stage string,
        reason string""",
    )
    works_df = selection.with_current_record(tables.publications, tables, policy)
    submissions_df = candidates.updatable_submissions(tables, policy)
    works_df, submissions_df, has_hot_key = run_concurrently(
        folder.spark,
        partial(materialize, works_df.select("record_id", *matching.ALL_KEYS)),
        partial(materialize, submissions_df),
        partial(matching.has_crowded_key, submissions_df, policy.update_keys),
    )
    distinct_files_df = (
        candidates.replacement_files(tables.replace(record_file=files), policy)
        .select("record_id", "filename", "file_size")
        .dropDuplicates()
    )
    queue_columns = [
        "registry_id",
        "pub_id",
        "filename",
        "file_size",
        upload_stage("media_id").alias("stage"),
        "reason",
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_table(folder.spark, batch_df) as new_files_df, scratch_scope():
            deposits_df = materialize(skew_join(new_files_df, works_df, "record_id"))
            matched_df = _find_matching_submissions(deposits_df, submissions_df, policy)
            uploads_df = changes.stale_file_pairs(
                deposits_df, matched_df, policy, may_be_crowded=has_hot_key
            )
            queue_table.apply(uploads_df.select(*queue_columns), batch_id)

    return StreamJob(distinct_files_df, process_batch, queue_table.read, folder)


def stream_new_publications(
    spark: SparkSession,
    source: TableSource,
    policy: Policy = DEFAULT_POLICY,
    output: OutputPath = None,
) -> DataFrame:
    """Replay the source's records through `track_new_publications` and return the final queue."""
    tables = open_tables(spark, source)
    folder = resolve_job_folder(spark, "new_publications", output)
    records = replay_table(source, "publication_record", folder)
    return track_new_publications(records, tables, folder, policy).catch_up()


def stream_media_changes(
    spark: SparkSession,
    source: TableSource,
    policy: Policy = DEFAULT_POLICY,
    output: OutputPath = None,
) -> DataFrame:
    """Replay the source's files through `track_media_changes` and return the final queue."""
    tables = open_tables(spark, source)
    folder = resolve_job_folder(spark, "media_changes", output)
    files = replay_table(source, "record_file", folder)
    return track_media_changes(files, tables, folder, policy).catch_up()
