"""Streaming ledger updates that persist each reply on arrival, so an interruption loses none."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubsync.operators import replies
from pubsync.operators.joins import skew_join
from pubsync.operators.ledger import PRIMARY_KEY, MEDIA_OUTCOME_COLUMNS
from pubsync.policy import DEFAULT_POLICY, Policy
from pubsync.session import run_concurrently
from pubsync.sources.schemas import SCHEMAS
from pubsync.sources.storage import (
    Folder,
    OutputPath,
    resolve_job_folder,
    scratch_table,
)
from pubsync.sources.tables import TableSource, open_tables
from pubsync.streaming.job import StreamJob, replay_table
from pubsync.streaming.table import StreamTable


def get_ledger_table(folder: Folder) -> StreamTable:
    """Return the job's ledger table, where each row records the last reply that set its values."""
    schema = f"{SCHEMAS['submission_ledger']}, applied_reply_id bigint"
    return StreamTable(folder / "ledger", schema, keys=[PRIMARY_KEY])


def get_quarantine_table(folder: Folder) -> StreamTable:
    """Return the quarantine table for successful replies that contain no id.

    The registry record may still exist, so these replies need manual review.
    """
    schema = "reply_id bigint, pub_id bigint, received_at timestamp_ntz, body string"
    return StreamTable(folder / "quarantine", schema, keys=["reply_id"])


def track_accepted_submissions(
    log: DataFrame, ledger: DataFrame, folder: Folder, policy: Policy = DEFAULT_POLICY
) -> StreamJob:
    """Insert a ledger row for each id assigned by a create reply, using the lowest ``reply_id``.

    The result contains the inserted rows, with ``is_repeat`` set for previously submitted works.
    """
    ledger_table = get_ledger_table(folder)
    quarantine_table = get_quarantine_table(folder)
    initial_ledger_df = ledger_table.start_from(ledger)
    create_replies_df = replies.filter_by_stage(log, [replies.METADATA_CREATE]).where(
        replies.is_success_status()
    )
    quarantine_body = F.expr("IF(accepted_id IS NULL, body, NULL) AS body")
    reply_struct = F.struct("reply_id", "pub_id", "received_at", quarantine_body)
    earliest_replies_df = (
        replies.decode_metadata(create_replies_df, policy)
        .where("accepted_id IS NULL OR pub_id IS NOT NULL")
        .groupBy("accepted_id", F.expr("IF(accepted_id IS NULL, reply_id, NULL)"))
        .agg(F.min(reply_struct).alias("reply"))
        .select("accepted_id", "reply.*")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_table(folder.spark, batch_df) as changes_df:
            accepted_df = changes_df.where("accepted_id IS NOT NULL").selectExpr(
                f"accepted_id AS {PRIMARY_KEY}",
                "pub_id",
                "date(received_at) AS date_stamp",
                "reply_id AS applied_reply_id",
            )
            # Semi-join on the batch's ids first so Spark scans the ledger instead of shuffling it.
            existing_df = initial_ledger_df.join(accepted_df, PRIMARY_KEY, "left_semi")
            missing_id_df = changes_df.where("accepted_id IS NULL").drop("accepted_id")
            run_concurrently(
                folder.spark,
                lambda: ledger_table.apply(
                    accepted_df.join(existing_df, PRIMARY_KEY, "left_anti"), batch_id
                ),
                lambda: quarantine_table.apply(missing_id_df, batch_id),
            )

    def read_inserted_rows() -> DataFrame:
        ledger_df = ledger_table.read().withColumn("turn", F.struct("applied_reply_id"))
        # Initial rows have a null reply id, and a null inside a struct sorts first.
        first_submissions_df = ledger_df.groupBy("pub_id").agg(
            F.min("turn").alias("first_turn")
        )
        inserted_df = skew_join(
            ledger_df.where("applied_reply_id IS NOT NULL"),
            first_submissions_df,
            "pub_id",
        )
        return inserted_df.selectExpr(
            PRIMARY_KEY, "pub_id", "date_stamp", "turn != first_turn AS is_repeat"
        )

    return StreamJob(earliest_replies_df, process_batch, read_inserted_rows, folder)


def track_media_states(log: DataFrame, ledger: DataFrame, folder: Folder) -> StreamJob:
    """Merge upload replies into the ledger, keeping the latest recorded outcome and any tombstone.

    The state per id is a max by ``reply_id`` and a boolean OR, so out-of-order and duplicate
    replies do not affect it.
    """
    ledger_table = get_ledger_table(folder)
    initial_ledger_df = ledger_table.start_from(ledger)
    action = F.col("update_action")
    outcome = F.when(
        action == replies.RECORD, F.struct("reply_id", *MEDIA_OUTCOME_COLUMNS)
    )
    media_states_df = (
        replies.decode_media(replies.filter_by_stage(log, replies.MEDIA_STAGES))
        .where(F.col(PRIMARY_KEY).isNotNull() & (action != replies.SKIP))
        .groupBy(PRIMARY_KEY)
        .agg(
            F.max(outcome).alias("last"),
            F.bool_or(action == replies.TOMBSTONE).alias("dropped"),
        )
    )
    merge_exprs = {
        **{
            c: F.expr(f"IF(last IS NULL, {c}, last.{c})") for c in MEDIA_OUTCOME_COLUMNS
        },
        "media_id_deleted": F.expr("IF(dropped, true, media_id_deleted)"),
        "applied_reply_id": F.col("last.reply_id"),
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_table(folder.spark, batch_df) as changes_df:
            updates_df = (
                initial_ledger_df.join(changes_df, PRIMARY_KEY)
                .withColumns(merge_exprs)
                .drop("last", "dropped")
            )
            ledger_table.apply(updates_df, batch_id)

    return StreamJob(
        media_states_df,
        process_batch,
        lambda: ledger_table.read().select(PRIMARY_KEY, *merge_exprs),
        folder,
    )


def stream_ledger_inserts(
    spark: SparkSession,
    source: TableSource,
    policy: Policy = DEFAULT_POLICY,
    output: OutputPath = None,
) -> DataFrame:
    """Replay the reply log through `track_accepted_submissions` and return the inserted rows."""
    tables = open_tables(spark, source)
    folder = resolve_job_folder(spark, "ledger_inserts", output)
    log = replay_table(source, "registry_reply", folder)
    return track_accepted_submissions(
        log, tables.submission_ledger, folder, policy
    ).catch_up()


def stream_ledger_media_merge(
    spark: SparkSession, source: TableSource, output: OutputPath = None
) -> DataFrame:
    """Replay the reply log through `track_media_states` and return each row's final media state."""
    tables = open_tables(spark, source)
    folder = resolve_job_folder(spark, "ledger_media_merge", output)
    log = replay_table(source, "registry_reply", folder)
    return track_media_states(log, tables.submission_ledger, folder).catch_up()
