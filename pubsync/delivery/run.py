"""Orchestrate a reporting run: select items, send requests and publish the updated ledger.

Each step checkpoints a table in the run folder, and later steps read only those tables::

    settings.txt     the policy and options the run was started with
    only_works/      the optional work filter for the update flows
    ledger_before/   the ledger snapshot shared by all flows
    pending/         all pending items, including those excluded by the batch cap
    requests/        the outbox, with payloads
    first_calls/     the outcomes of the outbox requests
    first_uploads/   the requests and outcomes for the PDFs of newly accepted works
    writes/          the changes to apply to the ledger
    ledger/          the updated ledger
    log/  summary/   each item with its payload and reply as JSON, and the counts per stage

Restarting an interrupted run in the same folder skips completed steps, so requests with a stored
outcome are not resent and the resulting ledger is the same. The input ledger is never modified.

A run that starts from a `PartitionedLedger` does not copy it. The updated ledger is a new version
containing only the changed rows, plus entire ID ranges in which many rows changed.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubsync.delivery import outbox, run_log
from pubsync.delivery.registry import Registry
from pubsync.errors import InvalidInput
from pubsync.functions.text import translate
from pubsync.operators import candidates, ledger_writes, replies
from pubsync.operators import ledger as ledgers
from pubsync.operators.candidates import FLOWS, MEDIA, METADATA, NEW, SUBMISSION_TYPES
from pubsync.policy import DEFAULT_POLICY, Policy
from pubsync.session import run_concurrently
from pubsync.sources import text_files
from pubsync.sources.partitioned_ledger import PartitionedLedger, read_ledger
from pubsync.sources.schemas import LEDGER_TABLE
from pubsync.sources.storage import Folder, materialize, scratch_scope
from pubsync.sources.tables import Tables


@dataclass(frozen=True)
class RunOptions:
    """Options for a single reporting run.

    ``only_works`` filters the update flows to these publication IDs, given as a list or a DataFrame
    with a ``pub_id`` column. It never forces an update, and an empty value disables the filter.
    ``batch_cap`` limits new works and metadata updates to the first N of each, ordered by ID.
    ``batch_size`` instead sends all of them in batches of that size; see `pubsync.delivery.batches`.
    ``journalled`` runs item by item instead of step by step; see `pubsync.delivery.lanes`.
    ``dry_run`` writes the payloads as JSON without sending requests or publishing a ledger.
    ``stored_files`` optionally supplies the source's precomputed `candidates.current_files`.
    """

    flows: Collection[str] = FLOWS
    only_works: DataFrame | Sequence[int] = ()
    batch_cap: int | None = None
    dry_run: bool = False
    batch_size: int | None = None
    journalled: bool = False
    stored_files: DataFrame | None = None

    def __post_init__(self):
        if not self.flows or not set(self.flows) <= set(FLOWS):
            raise ValueError(f"flows must be one or more of {', '.join(FLOWS)}")
        if any(
            size is not None and size < 1 for size in (self.batch_cap, self.batch_size)
        ):
            raise InvalidInput("a batch must hold at least one item")


FULL_RUN = RunOptions()


@dataclass(frozen=True)
class RunResult:
    """Output tables of a finished run. After a dry run the ledger is unchanged and there is no log."""

    folder: Folder
    ledger_before: DataFrame
    pending: DataFrame
    requests: DataFrame
    ledger: DataFrame
    log: DataFrame | None = None
    summary: DataFrame | None = None
    writes: DataFrame | None = None

    def coverage(self) -> DataFrame:
        """Count ``requests`` and items excluded by the cap (``left_over``) for each non-empty flow."""
        pending_counts = self.pending.selectExpr(
            "flow", "0 AS requests", "1 AS left_over"
        )
        by_flow = pending_counts.union(
            self.requests.selectExpr("flow", "1", "-1")
        ).groupBy("flow")
        return by_flow.agg(
            *(F.sum(name).alias(name) for name in ("requests", "left_over"))
        )


def _format_settings(policy: Policy, options: RunOptions, has_work_filter: bool) -> str:
    batch_settings = f"cap={options.batch_cap} batch_size={options.batch_size}"
    mode_settings = f"narrowed={has_work_filter} journalled={options.journalled}"
    return f"{policy}\nflows={sorted(options.flows)} {batch_settings} {mode_settings}\n"


def _build_work_filter(
    spark: SparkSession, works: DataFrame | Sequence[int]
) -> DataFrame | None:
    if isinstance(works, DataFrame):
        pub_ids = works.where("pub_id IS NOT NULL").select("pub_id")
        return None if pub_ids.isEmpty() else pub_ids
    rows = [(pub_id,) for pub_id in works]
    return spark.createDataFrame(rows, "pub_id bigint") if rows else None


def _claim_run_folder(
    folder: Folder, policy: Policy, options: RunOptions
) -> DataFrame | None:
    """Store the run settings, raising if the folder has different ones; return any work filter."""
    work_filter = _build_work_filter(folder.spark, options.only_works)
    folder.claim(
        "settings.txt", _format_settings(policy, options, work_filter is not None)
    )
    if work_filter is None:
        return None
    stored_filter = (folder / "only_works").write_once(work_filter.distinct)
    if (
        not work_filter.subtract(stored_filter)
        .union(stored_filter.subtract(work_filter))
        .isEmpty()
    ):
        raise InvalidInput(f"{folder.path} was started with another list of works")
    return stored_filter


def _with_ledger_snapshot(tables: Tables, snapshot: Folder) -> Tables:
    """Wrap ``tables`` so that the ledger is validated and snapshotted on first access."""

    def load_table(name: str) -> DataFrame:
        if name != LEDGER_TABLE:
            return tables[name]
        if snapshot.exists():
            return read_ledger(snapshot)
        if tables.partitioned_ledger:
            return tables.partitioned_ledger.pin(snapshot).rows
        return snapshot.write_checked(tables[name], ledgers.check_key)

    return Tables(load_table)


def prepare_run(
    tables: Tables, folder: Folder, policy: Policy, options: RunOptions
) -> RunResult:
    """Snapshot the ledger, select pending items and write the outbox without sending anything."""
    work_filter = _claim_run_folder(folder, policy, options)
    tables = _with_ledger_snapshot(tables, folder / "ledger_before")

    def select_pending() -> DataFrame:
        items = candidates.pending_items(
            tables, policy, options.flows, work_filter, options.stored_files
        )
        batch_size = options.batch_size
        return (
            candidates.assign_batches(materialize(items), batch_size)
            if batch_size
            else items
        )

    def build_requests() -> DataFrame:
        batch_cap = options.batch_cap
        items = (
            materialize(candidates.take_first_batch(pending, batch_cap))
            if batch_cap
            else pending
        )
        return outbox.build_outbox(items, tables, policy, options.flows)

    with scratch_scope():
        pending = (folder / "pending").write_once(select_pending)
        requests = (folder / "requests").write_once(build_requests)
    return RunResult(
        folder, tables.submission_ledger, pending, requests, tables.submission_ledger
    )


def upload_first_files(
    accepted_works: DataFrame, registry: Registry, folder: Folder
) -> DataFrame:
    """Persist and send the initial upload request for each accepted work; return the outcomes."""
    step_folder = folder / "first_uploads"
    requests = (step_folder / "requests").write_once(
        lambda: outbox.first_uploads(accepted_works)
    )
    return registry.deliver(requests, [replies.MEDIA_CREATE], step_folder)


def _key_by_registry_id(outcomes: DataFrame, flow: str) -> DataFrame:
    return outcomes.where(F.col("flow") == flow).withColumnRenamed(
        "request_key", "registry_id"
    )


def add_new_works(ledger: DataFrame, uploads: DataFrame, policy: Policy) -> DataFrame:
    """Insert a ledger row for each initial upload, recording any reply regardless of HTTP status."""
    upload_replies = replies.decode_media(uploads.where("http_status IS NOT NULL"))
    return ledgers.record_uploads(
        ledgers.insert_submissions(ledger, uploads, policy), upload_replies
    )


def _build_ledger_writes(
    outcomes: DataFrame,
    uploads: DataFrame | None,
    flows: Collection[str],
    policy: Policy,
) -> DataFrame:
    """Convert outcomes into ledger writes. New rows are inserted with their final values."""
    write_dfs = []
    if uploads is not None:
        new_works = replies.decode_media(_key_by_registry_id(uploads, NEW))
        write_dfs.append(
            ledger_writes.build_inserts(new_works, policy, F.isnotnull("http_status"))
        )
    if METADATA in flows:
        accepted_updates = replies.with_success(
            _key_by_registry_id(outcomes, METADATA)
        ).where("success")
        write_dfs.append(ledger_writes.metadata_updates(accepted_updates, policy))
    if MEDIA in flows:
        media_outcomes = replies.decode_media(_key_by_registry_id(outcomes, MEDIA))
        action = F.col("update_action")
        write_dfs.append(
            ledger_writes.media_updates(media_outcomes.where(action == replies.RECORD))
        )
        write_dfs.append(
            ledger_writes.build_tombstones(
                media_outcomes.where(action == replies.TOMBSTONE)
            )
        )
    return ledger_writes.union_writes(write_dfs)


def _write_log(
    items: DataFrame, requests: DataFrame, folder: Folder
) -> list[DataFrame]:
    return run_concurrently(
        folder.spark,
        lambda: text_files.write_json_if_absent(
            run_log.with_payloads(items, requests), folder / "log"
        ),
        lambda: (folder / "summary").write_once(lambda: run_log.summarize(items)),
    )


def finish_run(
    prepared_run: RunResult,
    outcomes: DataFrame,
    uploads: DataFrame | None,
    build_writes: Callable[[], DataFrame],
) -> RunResult:
    """Publish the ledger writes, updated ledger, log and summary after all requests are sent."""
    folder = prepared_run.folder

    def update_ledger() -> tuple[DataFrame, DataFrame]:
        writes = (folder / "writes").write_once(build_writes)
        if PartitionedLedger.is_at(snapshot := folder / "ledger_before"):
            return (
                writes,
                PartitionedLedger.open(snapshot).apply(writes, folder / "ledger").rows,
            )
        merge = partial(ledger_writes.apply_writes, prepared_run.ledger_before, writes)
        return writes, (folder / "ledger").write_once(merge)

    (writes, ledger), (log, summary) = run_concurrently(
        folder.spark,
        update_ledger,
        lambda: _write_log(
            run_log.items(outcomes, uploads), prepared_run.requests, folder
        ),
    )
    return replace(prepared_run, ledger=ledger, log=log, summary=summary, writes=writes)


def run_reporting(
    tables: Tables,
    registry: Registry,
    folder: Folder,
    policy: Policy = DEFAULT_POLICY,
    options: RunOptions = FULL_RUN,
) -> RunResult:
    """Execute a reporting run in ``folder``, or resume an interrupted one."""
    prepared_run = prepare_run(tables, folder, policy, options)
    ledger_before = prepared_run.ledger_before
    requests = prepared_run.requests
    if options.dry_run:
        payload_folder = folder / "payloads"
        if "payload" in requests.columns and not payload_folder.exists():
            submission_type = translate(F.col("flow"), SUBMISSION_TYPES)
            typed_requests = requests.withColumn("submission_type", submission_type)
            text_files.write_payload_documents(
                typed_requests.where("payload IS NOT NULL"), payload_folder
            )
        return prepared_run

    stages = outbox.get_initial_stages(options.flows)
    outcomes = registry.for_ledger(ledger_before).deliver(
        requests, stages, folder / "first_calls"
    )
    uploads = None
    if NEW in options.flows:
        new_works = ledgers.get_rows_to_insert(
            replies.accepted_works(outcomes, policy), ledger_before
        )
        uploads = upload_first_files(new_works, registry, folder)
    build_writes = partial(
        _build_ledger_writes, outcomes, uploads, options.flows, policy
    )
    return finish_run(prepared_run, outcomes, uploads, build_writes)
