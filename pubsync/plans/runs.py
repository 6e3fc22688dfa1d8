"""Reporting run jobs and their outputs.

Each job takes a ``registry``. If it is omitted, the replies recorded in the source are replayed.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubsync.delivery.batches import record_batches
from pubsync.delivery.lanes import run_in_lanes
from pubsync.delivery.registry import RecordedRegistry, Registry, ResumingRegistry
from pubsync.delivery.retries import replay_retries
from pubsync.delivery.run import (
    FULL_RUN,
    RunOptions,
    RunResult,
    add_new_works,
    prepare_run,
    run_reporting,
    upload_first_files,
)
from pubsync.delivery.write_back import WriteBack, write_back, write_to_database
from pubsync.functions import first_matching_label
from pubsync.functions.dates import timestamp_literal
from pubsync.operators import ledger, merge, replies
from pubsync.operators.candidates import (
    BATCH_SIZE,
    MEDIA,
    METADATA,
    NEW,
    current_files,
    pending_items,
)
from pubsync.operators.issues import flagged_records
from pubsync.policy import DEFAULT_POLICY, Policy
from pubsync.sources.database import Database
from pubsync.sources.partitioned_ledger import ROWS_PER_RANGE, PartitionedLedger
from pubsync.sources.schemas import LEDGER_TABLE, SOURCE_TABLES
from pubsync.sources.snapshot import take_snapshot
from pubsync.sources.storage import OutputPath, resolve_job_folder, materialize
from pubsync.sources.tables import TableSource, Tables, open_tables


def run(
    spark: SparkSession,
    source: TableSource,
    policy: Policy = DEFAULT_POLICY,
    output: OutputPath = None,
    registry: Registry | None = None,
    options: RunOptions = FULL_RUN,
) -> RunResult:
    """Execute a run and return all of its output tables; see `pubsync.delivery.run`."""
    tables = open_tables(spark, source)
    folder = resolve_job_folder(spark, "run", output)
    runner = (
        run_in_lanes if options.journalled and not options.dry_run else run_reporting
    )
    return runner(tables, registry or RecordedRegistry(tables), folder, policy, options)


def reporting_run(
    spark: SparkSession,
    source: TableSource,
    policy: Policy = DEFAULT_POLICY,
    output: OutputPath = None,
    registry: Registry | None = None,
    options: RunOptions = FULL_RUN,
) -> DataFrame:
    """Submit new works, resend changed metadata and files, and return the updated ledger."""
    return run(spark, source, policy, output, registry, options).ledger


def journalled_run(
    spark: SparkSession,
    source: TableSource,
    policy: Policy = DEFAULT_POLICY,
    output: OutputPath = None,
    registry: Registry | None = None,
) -> DataFrame:
    """Execute a full run item by item and return the journal of API calls and ledger writes.

    ``step_no`` gives the execution order within an item, and ``seq`` within its worker ``lane``.
    """
    result = run(spark, source, policy, output, registry, RunOptions(journalled=True))
    columns = (
        "flow",
        "request_key",
        "step_no",
        "action",
        ledger.PRIMARY_KEY,
        "reply_id",
        "lane",
        "seq",
    )
    return (result.folder / "steps").read().select(*columns)


def partitioned_reporting_run(
    spark: SparkSession,
    source: TableSource,
    policy: Policy = DEFAULT_POLICY,
    output: OutputPath = None,
    registry: Registry | None = None,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Execute a full run that writes the ledger incrementally, and return the changed rows.

    An unpartitioned ledger is partitioned first. Later jobs given the new ledger keep its layout.
    """
    tables = open_tables(spark, source)
    folder = resolve_job_folder(spark, "run", output)
    initial_ledger = tables.partitioned_ledger or PartitionedLedger.create(
        tables.submission_ledger, folder / "ledger_before", rows_per_range
    )
    writes = run(
        spark, tables.with_ledger(initial_ledger), policy, folder, registry
    ).writes
    versions = (
        PartitionedLedger.open(folder / name) for name in ("ledger_before", "ledger")
    )
    return merge.changed_rows(
        *(version.rows_near(writes) for version in versions), ledger.PRIMARY_KEY
    )


def run_and_write_back(
    spark: SparkSession,
    source: TableSource,
    live_ledger: DataFrame | PartitionedLedger,
    policy: Policy = DEFAULT_POLICY,
    output: OutputPath = None,
    registry: Registry | None = None,
) -> WriteBack:
    """Execute a full run against the source's ledger and merge its changes into ``live_ledger``.

    ``live_ledger`` is read only after all API calls finish; see `pubsync.delivery.write_back`.
    """
    result = run(spark, source, policy, output, registry)
    return write_back(result.writes, live_ledger, result.folder / "write_back")


def capped_reporting_run(
    spark: SparkSession,
    source: TableSource,
    policy: Policy = DEFAULT_POLICY,
    output: OutputPath = None,
    registry: Registry | None = None,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Process the entire backlog in consecutive batches and return the final ledger.

    Rows that a batch inserted, or whose metadata it tried to update, also have ``submission_type``,
    ``batch_no`` and ``left_over``, the number of items of that type remaining after the batch.
    """
    options = RunOptions(batch_size=batch_size)
    return record_batches(run(spark, source, policy, output, registry, options))


def submit_new_publications(
    spark: SparkSession,
    source: TableSource,
    policy: Policy = DEFAULT_POLICY,
    output: OutputPath = None,
    registry: Registry | None = None,
) -> DataFrame:
    """Submit unreported works, upload the PDFs of accepted ones, and return the updated ledger."""
    return run(spark, source, policy, output, registry, RunOptions(flows=[NEW])).ledger


def submit_metadata_updates(
    spark: SparkSession,
    source: TableSource,
    policy: Policy = DEFAULT_POLICY,
    output: OutputPath = None,
    registry: Registry | None = None,
) -> DataFrame:
    """Resend the full payload of modified works; the returned ledger records only successes."""
    return run(
        spark, source, policy, output, registry, RunOptions(flows=[METADATA])
    ).ledger


def submit_media_updates(
    spark: SparkSession,
    source: TableSource,
    policy: Policy = DEFAULT_POLICY,
    output: OutputPath = None,
    registry: Registry | None = None,
) -> DataFrame:
    """Upload missing, failed and replaced PDFs of reported works and return the updated ledger."""
    return run(
        spark, source, policy, output, registry, RunOptions(flows=[MEDIA])
    ).ledger


def targeted_update_run(
    spark: SparkSession,
    source: TableSource,
    policy: Policy = DEFAULT_POLICY,
    output: OutputPath = None,
    registry: Registry | None = None,
) -> DataFrame:
    """Update only the works whose registry records are unreleased or hidden.

    Writes the full updated ledger and returns the changed rows.
    """
    tables = open_tables(spark, source)
    flagged_works = flagged_records(tables.registry_record, policy).selectExpr(
        "site_unique_id AS pub_id"
    )
    options = RunOptions(flows=[METADATA, MEDIA], only_works=flagged_works)
    result = run(spark, tables, policy, output, registry, options)
    return merge.changed_rows(result.ledger_before, result.ledger, ledger.PRIMARY_KEY)


def resume_stopped_run(
    spark: SparkSession,
    source: TableSource,
    policy: Policy = DEFAULT_POLICY,
    output: OutputPath = None,
    registry: Registry | None = None,
    stopped_at: datetime = datetime(2025, 9, 22, 2),
) -> DataFrame:
    """Resume an interrupted submission of new works using only the reply log up to ``stopped_at``.

    Requests with a logged success are not resent. Writes the updated ledger and returns, for each
    work, whether its metadata and its PDF were ``reused`` or ``sent``.
    """
    tables = open_tables(spark, source)
    folder = resolve_job_folder(spark, "resumed_run", output)
    reply_log = tables.registry_reply
    is_before_stop = F.col("received_at") < timestamp_literal(stopped_at)
    registry = registry or RecordedRegistry(
        tables.replace(registry_reply=reply_log.where(~is_before_stop))
    )

    prepared = prepare_run(tables, folder, policy, RunOptions(flows=[NEW]))
    ledger_before = prepared.ledger_before
    requests = prepared.requests
    resuming_registry = ResumingRegistry(
        reply_log.where(is_before_stop), registry.for_ledger(ledger_before), policy
    )
    metadata = resuming_registry.deliver(
        requests, [replies.METADATA_CREATE], folder / "first_calls"
    )
    uploads = upload_first_files(
        replies.accepted_works(metadata, policy), resuming_registry, folder
    )
    uploads = uploads.withColumnRenamed("request_key", ledger.PRIMARY_KEY)
    inserts = ledger.get_rows_to_insert(uploads, ledger_before)
    (folder / "ledger").write_once(
        lambda: add_new_works(ledger_before, inserts, policy)
    )

    action = first_matching_label(
        {"reused": F.col("reused"), "sent": F.col("attempted")}, "no_file"
    )
    media_actions = replies.decode_media(uploads).select(
        "pub_id", ledger.PRIMARY_KEY, action.alias("media_action"), "media_id"
    )
    return metadata.select("pub_id", action.alias("metadata_action")).join(
        media_actions, "pub_id", "left"
    )


def run_with_databases(
    spark: SparkSession,
    live_tables: Tables,
    ledger_db: Database,
    registry: Registry,
    policy: Policy = DEFAULT_POLICY,
    output: OutputPath = None,
    options: RunOptions = FULL_RUN,
    buckets: int = 0,
) -> RunResult:
    """Execute a run on ``live_tables``, such as `Database.tables`, and a database-backed ledger.

    Each table is read once, in parallel, into a snapshot with the given number of ``buckets``. The
    run's changes are then written back to the database, preserving concurrent updates and deletes.
    """
    folder = resolve_job_folder(spark, "run", output)
    live_tables = live_tables.replace(
        submission_ledger=ledger_db.read(spark, LEDGER_TABLE)
    )
    tables = take_snapshot(
        live_tables, folder / "snapshot", [*SOURCE_TABLES, LEDGER_TABLE], buckets
    )
    result = run(spark, tables, policy, folder, registry, options)
    if not options.dry_run:
        write_to_database(result.writes, ledger_db, folder / "written_back")
    return result


def run_outcome_log(
    spark: SparkSession,
    source: TableSource,
    policy: Policy = DEFAULT_POLICY,
    output: OutputPath = None,
    registry: Registry | None = None,
) -> DataFrame:
    """Execute a full run and return each item's outcome, with the response body for failures."""
    return run(spark, source, policy, output, registry).log.select(
        "run_stage",
        "request_key",
        "pub_id",
        "outcome",
        "reply_id",
        "http_status",
        "failure_body",
    )


def run_summary(
    spark: SparkSession,
    source: TableSource,
    policy: Policy = DEFAULT_POLICY,
    output: OutputPath = None,
    registry: Registry | None = None,
) -> DataFrame:
    """Execute a full run and return success and failure counts for each of its four stages."""
    return run(spark, source, policy, output, registry).summary


def ledger_change_log(
    spark: SparkSession,
    source: TableSource,
    policy: Policy = DEFAULT_POLICY,
    output: OutputPath = None,
    registry: Registry | None = None,
) -> DataFrame:
    """Execute a full run and return each changed ledger value, so that it can be rolled back."""
    result = run(spark, source, policy, output, registry)
    return merge.changed_values(result.ledger_before, result.ledger, ledger.PRIMARY_KEY)


def next_run_backlog(
    spark: SparkSession,
    source: TableSource,
    policy: Policy = DEFAULT_POLICY,
    output: OutputPath = None,
    registry: Registry | None = None,
) -> DataFrame:
    """Execute a full run and classify each backlog item as cleared, carried over or newly pending.

    Only the ledger differs between the two selections, so they share a single scan of the source.
    """
    tables = open_tables(spark, source)
    files = materialize(current_files(tables, policy))
    result = run(
        spark, tables, policy, output, registry, RunOptions(stored_files=files)
    )
    updated_tables = tables.replace(submission_ledger=result.ledger)
    remaining = pending_items(updated_tables, policy, stored_files=files)
    join_keys = ["flow", "request_key"]
    before = result.requests.selectExpr(*join_keys, "true AS was_pending")
    after = remaining.selectExpr(*join_keys, "true AS is_pending")
    progress = first_matching_label(
        {"cleared": F.isnull("is_pending"), "appeared": F.isnull("was_pending")},
        "carried_over",
    )
    return before.join(after, join_keys, "full").select(
        *join_keys, progress.alias("progress")
    )


def media_retry_rounds(
    spark: SparkSession,
    source: TableSource,
    policy: Policy = DEFAULT_POLICY,
    output: OutputPath = None,
) -> DataFrame:
    """Retry media updates against the recorded replies, oldest first, until no more are consumed.

    Writes the final ledger. Returns each row that needed an upload with its final values, the
    number of replies it consumed, and whether it is now ``settled``.
    """
    tables = open_tables(spark, source)
    retry_results = replay_retries(tables, policy)
    updates = retry_results.select(ledger.PRIMARY_KEY, *ledger.MEDIA_COLUMNS)
    folder = resolve_job_folder(spark, "media_retries", output)
    (folder / "ledger").write(
        merge.overwrite(tables.submission_ledger, updates, ledger.PRIMARY_KEY)
    )
    return retry_results
