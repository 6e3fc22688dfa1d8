"""Retry uploads by rerunning the media update on its output ledger until none are left to retry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubsync.delivery.registry import Registry
from pubsync.delivery.run import RunOptions, run_reporting
from pubsync.functions import coalesce_empty_array
from pubsync.functions.text import placeholder_to_null
from pubsync.operators import candidates, changes, matching, replies
from pubsync.operators.joins import skew_join
from pubsync.operators.ledger import PRIMARY_KEY, MEDIA_COLUMNS, MEDIA_OUTCOME_COLUMNS
from pubsync.operators.ranking import top_n_per_key
from pubsync.policy import Policy
from pubsync.sources.storage import Folder, WorkingTable, materialize
from pubsync.sources.tables import Tables

REPLIES_PER_PASS = 256


def retry_uploads(
    tables: Tables, registry: Registry, folder: Folder, policy: Policy, most_runs: int
) -> DataFrame:
    """Run the media update up to ``most_runs`` times and return the final ledger.

    Stops early when a run receives no replies. A live registry always replies, hence the limit.
    """
    ledger = tables.submission_ledger
    options = RunOptions(flows=[candidates.MEDIA])
    for run_number in range(1, most_runs + 1):
        current_tables = tables.replace(submission_ledger=ledger)
        result = run_reporting(
            current_tables, registry, folder / f"run-{run_number}", policy, options
        )
        ledger = result.ledger
        if result.log.where("reply_id IS NOT NULL").isEmpty():
            break
    return ledger


def _select_next_file(state: Column) -> Column:
    """Return the next file to upload for a ledger row in this state, or null if there is none."""

    def is_stale(file: Column) -> Column:
        return changes.upload_reason(
            file["filename"], file["file_size"], state
        ).isNotNull()

    return F.get(F.filter("files", is_stale), 0)


def _apply_reply(state: Column, file: Column, reply: Column) -> Column:
    """Return the new state after applying ``reply`` to the upload of ``file``."""
    upload_values = {
        "sent_filename": placeholder_to_null(file["filename"]),
        "sent_size": file["file_size"],
        **{name: reply[name] for name in MEDIA_OUTCOME_COLUMNS},
    }
    should_record = reply["update_action"] == replies.RECORD
    updates = {
        name: F.when(should_record, value) for name, value in upload_values.items()
    }
    updates["media_id_deleted"] = F.when(
        reply["update_action"] == replies.TOMBSTONE, True
    )
    for stage in replies.MEDIA_STAGES:
        updates[stage] = F.when(reply["stage"] == stage, reply["reply_id"])
    fields = (
        value.otherwise(state[name]).alias(name) for name, value in updates.items()
    )
    return F.struct(*fields, (state["replies_used"] + 1).alias("replies_used"))


def _is_unused(reply: Column, state: Column) -> Column:
    """Check whether the reply is newer than the last used reply ID, which ``state`` tracks per stage."""
    create_stage, replace_stage = replies.MEDIA_STAGES
    last_used_id = F.when(
        reply["stage"] == create_stage, state[create_stage]
    ).otherwise(state[replace_stage])
    return F.coalesce(reply["reply_id"] > last_used_id, F.lit(True))


def _apply_next_update(state: Column, _: Column) -> Column:
    stage = replies.upload_stage(state["media_id"])
    unused_replies = F.filter(
        "page", lambda reply: (reply["stage"] == stage) & _is_unused(reply, state)
    )

    def simulate_upload(file: Column, reply: Column) -> Column:
        has_reply = file["served"] & reply.isNotNull()
        return F.when(has_reply, _apply_reply(state, file, reply)).otherwise(state)

    return F.zip_with(
        F.array(_select_next_file(state)),
        F.slice(unused_replies, 1, 1),
        simulate_upload,
    )[0]


def _build_initial_states(tables: Tables, policy: Policy) -> DataFrame:
    """Return each ledger row that needs an upload, with its state and a small array of candidate files."""
    submissions = candidates.updatable_submissions(tables, policy)
    columns = ("repo_id", "doi", "file_url", *changes.SEND_ORDER)
    deposits = materialize(candidates.deposit_files(tables, policy).select(*columns))
    has_hot_key = matching.has_crowded_key(submissions, policy.update_keys)
    stale = changes.first_stale_file(deposits, submissions, policy, has_hot_key)
    files = changes.upload_candidate_files(
        deposits, materialize(stale.select(*submissions.columns)), policy
    )
    downloads = tables.file_download.selectExpr(
        "file_url", "http_status = 200 AS served"
    )
    last_used_exprs = (
        f"CAST(NULL AS bigint) AS {stage}" for stage in replies.MEDIA_STAGES
    )
    state = F.struct(
        *MEDIA_COLUMNS, *map(F.expr, last_used_exprs), F.expr("0L AS replies_used")
    )
    file = F.struct(*changes.SEND_ORDER, "served")
    return (
        skew_join(files, downloads, "file_url", "left")
        .groupBy(PRIMARY_KEY, state.alias("state"))
        .agg(F.sort_array(F.collect_set(file)).alias("files"))
    )


def _fetch_next_pages(
    active_rows: DataFrame, reply_log: DataFrame, page_size: int
) -> DataFrame:
    """Decode each active row's oldest unused replies per stage and collect them into a ``page``."""
    unused_replies = skew_join(
        reply_log, active_rows.select(PRIMARY_KEY, "state"), PRIMARY_KEY
    ).where(_is_unused(F.struct("reply_id", "stage"), F.col("state")))
    reply_columns = ("reply_id", "stage", "update_action", *MEDIA_OUTCOME_COLUMNS)
    decoded = (
        replies.decode_media(unused_replies)
        .select(PRIMARY_KEY, *reply_columns)
        .distinct()
    )
    oldest = top_n_per_key(
        decoded, [PRIMARY_KEY, "stage"], ["reply_id"], page_size, "place"
    )
    return oldest.groupBy(PRIMARY_KEY).agg(
        F.sort_array(F.collect_list(F.struct(*reply_columns))).alias("page")
    )


def replay_retries(
    tables: Tables, policy: Policy, page_size: int = REPLIES_PER_PASS
) -> DataFrame:
    """Return the final state of repeated media updates, replaying recorded replies oldest first.

    Ledger rows are independent, so each row folds over a page of its own unused replies instead of
    running one job per retry. Only rows that consume a full page enter another pass, which bounds
    memory per row regardless of how many replies it has.
    """
    reply_log = replies.filter_by_stage(tables.registry_reply, replies.MEDIA_STAGES)
    next_state = F.aggregate(
        F.slice(coalesce_empty_array("page"), 1, page_size), "state", _apply_next_update
    )

    state_table = WorkingTable(
        _build_initial_states(tables, policy).withColumn("active", F.lit(True))
    )
    while not (active_rows := state_table.rows.where("active")).isEmpty():
        updated_rows = (
            active_rows.join(
                _fetch_next_pages(active_rows, reply_log, page_size),
                PRIMARY_KEY,
                "left",
            )
            .withColumns(
                {"used_before": F.col("state.replies_used"), "state": next_state}
            )
            .withColumn(
                "active", F.expr(f"state.replies_used - used_before = {page_size:d}")
            )
        )
        state_table.replace(
            state_table.rows.where("NOT active").union(
                updated_rows.select(*active_rows.columns)
            )
        )

    state_columns = (f"state.{name}" for name in (*MEDIA_COLUMNS, "replies_used"))
    return state_table.rows.select(
        PRIMARY_KEY,
        *state_columns,
        _select_next_file(F.col("state")).isNull().alias("settled"),
    )
