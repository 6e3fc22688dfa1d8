"""Select the submission candidates for a run: new works, changed metadata and stale files."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubsync.operators import changes, matching, selection
from pubsync.operators.joins import semi_join
from pubsync.operators.ranking import first_per_key
from pubsync.operators.sequences import with_preceding_aggregates, row_count
from pubsync.policy import Policy
from pubsync.session import run_concurrently
from pubsync.sources.storage import materialize
from pubsync.sources.tables import Tables

NEW, METADATA, MEDIA = FLOWS = ("new", "metadata", "media")
# Export labels for the two flows that send a payload.
SUBMISSION_TYPES = {NEW: "NEW", METADATA: "UPDATE-METADATA"}
# Default batch size, applied separately to new works and metadata updates.
BATCH_SIZE = 200
_BATCH_ORDER = ("pub_id", "request_key")

# Columns of a work and its current record that are carried through ledger matching.
WORK_COLUMNS = (
    "pub_id",
    "title",
    "pub_type",
    "record_id",
    "repo_id",
    "doi",
    "modified_when",
)
_ITEM_COLUMNS = ("pub_id", "record_id", "filename", "file_size", "file_url")


def eligible_works(tables: Tables, policy: Policy) -> DataFrame:
    """Return due works joined to their current record."""
    return selection.with_current_record(
        selection.due_works(tables, policy), tables, policy
    )


def unreported_works(tables: Tables, policy: Policy) -> DataFrame:
    """Return eligible works that are not in the ledger, whether or not they have a file."""
    return matching.unsent(
        eligible_works(tables, policy), tables.submission_ledger, policy
    )


def new_files(tables: Tables, policy: Policy) -> DataFrame:
    """Return unreported works joined to each of their sendable files."""
    files = selection.sendable_files(tables, policy)
    return selection.with_distinct_files(
        unreported_works(tables, policy), files, policy
    )


def new_works(tables: Tables, policy: Policy) -> DataFrame:
    """Return one row per unreported work, with the file that would be sent."""
    files = selection.sendable_files(tables, policy)
    return selection.with_first_file(unreported_works(tables, policy), files, policy)


def updatable_submissions(tables: Tables, policy: Policy) -> DataFrame:
    """Return the ledger rows that the registry accepts updates for, prepared for matching."""
    sent = matching.submissions(tables.submission_ledger, policy)
    return sent.where(matching.is_updatable(policy))


def _prepare_join_inputs(
    load_source: Callable[[], DataFrame], tables: Tables, policy: Policy
) -> tuple[DataFrame, DataFrame, bool]:
    """Return the source rows, `updatable_submissions`, and whether the latter have a hot key."""

    def load_ledger() -> tuple[DataFrame, bool]:
        sent = updatable_submissions(tables, policy)
        return sent, matching.has_crowded_key(sent, policy.update_keys)

    source_rows, ledger_result = run_concurrently(
        tables.publications.sparkSession, load_source, load_ledger
    )
    return source_rows, *ledger_result


def modified_files(tables: Tables, policy: Policy) -> DataFrame:
    """Return submissions older than an eligible work's record, joined to each sendable file."""
    works, sent, has_hot_key = _prepare_join_inputs(
        lambda: eligible_works(tables, policy), tables, policy
    )
    modified = changes.modified_pairs(
        works.selectExpr(*WORK_COLUMNS), sent, policy, has_hot_key
    )
    return selection.with_distinct_files(
        modified, selection.sendable_files(tables, policy), policy
    )


def replacement_files(tables: Tables, policy: Policy) -> DataFrame:
    """Return the files an update may upload, applying embargoes only if the policy requires it."""
    if policy.embargo_blocks_media_updates:
        return selection.sendable_files(tables, policy)
    return selection.main_files(tables, policy)


def deposit_files(tables: Tables, policy: Policy) -> DataFrame:
    """Join all works to their `replacement_files`, since a reported work need not still be due."""
    works = selection.with_current_record(tables.publications, tables, policy)
    files = replacement_files(tables, policy)
    return selection.with_distinct_files(works.selectExpr(*WORK_COLUMNS), files, policy)


def stale_files(tables: Tables, policy: Policy) -> DataFrame:
    """Return submissions joined to each of the `deposit_files` they are missing."""
    files, sent, has_hot_key = _prepare_join_inputs(
        lambda: deposit_files(tables, policy), tables, policy
    )
    return changes.stale_file_pairs(files, sent, policy, has_hot_key)


def current_files(tables: Tables, policy: Policy) -> DataFrame:
    """Return every main file of a current record, in a single source scan shared by all flows."""
    works = selection.with_current_record(
        selection.flag_due(tables, policy), tables, policy
    )
    files = selection.with_files(works, selection.main_files(tables, policy), policy)
    return files.withColumn("released", selection.is_out_of_embargo(policy)).selectExpr(
        *_ITEM_COLUMNS,
        "file_extension",
        "title",
        "repo_id",
        "doi",
        "modified_when",
        "released",
        "due AND released AS sendable",
    )


def take_first_batch(items: DataFrame, batch_size: int) -> DataFrame:
    """Return all uploads and each payload flow's first ``batch_size`` items by work and request."""
    flow = F.col("flow")
    flow_batches = (
        items.where(flow == f).orderBy(*_BATCH_ORDER).limit(batch_size)
        for f in SUBMISSION_TYPES
    )
    return reduce(DataFrame.union, flow_batches, items.where(flow == MEDIA))


def assign_batches(items: DataFrame, batch_size: int) -> DataFrame:
    """Add ``batch_no`` and ``left_over``, the number of items left in the flow after that batch.

    ``items`` should be materialized. The batches match those from repeated calls to
    `take_first_batch`, with all uploads in the first batch.
    """
    is_upload = F.col("flow") == MEDIA
    payloads = items.where(~is_upload)
    batched_payloads = (
        with_preceding_aggregates(payloads, ["flow"], *_BATCH_ORDER, ahead=row_count())
        .join(F.broadcast(payloads.groupBy("flow").count()), "flow")
        .withColumn("batch_no", F.expr(f"ahead DIV {batch_size:d} + 1"))
        .withColumn(
            "left_over", F.expr(f"greatest(count - batch_no * {batch_size:d}, 0)")
        )
        .drop("ahead", "count")
    )
    uploads = items.where(is_upload).withColumn("batch_no", F.lit(1))
    return batched_payloads.unionByName(uploads, allowMissingColumns=True)


def pending_items(
    tables: Tables,
    policy: Policy,
    flows: Collection[str] = FLOWS,
    only_works: DataFrame | None = None,
    stored_files: DataFrame | None = None,
) -> DataFrame:
    """Return one narrow row per pending request in ``flows``, evaluated against the same ledger.

    ``request_key`` is the work ID in the ``new`` flow and the registry ID in the others.
    ``only_works`` filters the two update flows. To select against several ledgers with a single
    source scan, materialize `current_files` and pass the result as ``stored_files``.
    """

    def read_source() -> DataFrame:
        files = current_files(tables, policy) if stored_files is None else stored_files
        files = files if MEDIA in flows else files.where("sendable")
        return materialize(files) if len(flows) > 1 and stored_files is None else files

    source_files, sent, has_hot_key = _prepare_join_inputs(read_source, tables, policy)
    update_files = (
        source_files
        if only_works is None
        else semi_join(source_files, only_works, "pub_id")
    )

    def build_flow_items(flow: str) -> DataFrame:
        if flow == NEW:
            unsent = matching.unsent(
                source_files.where("sendable"), tables.submission_ledger, policy
            )
            rows = first_per_key(unsent, ["pub_id"], selection.FILE_ORDER)
        elif flow == METADATA:
            rows = changes.first_modified_file(
                update_files.where("sendable"), sent, policy, has_hot_key
            )
        else:
            files = (
                update_files.where("released")
                if policy.embargo_blocks_media_updates
                else update_files
            )
            rows = changes.first_stale_file(files, sent, policy, has_hot_key)
        key = "pub_id" if flow == NEW else "registry_id"
        extra_columns = ("title", "media_id") if flow == MEDIA else ()
        return rows.selectExpr(
            f"'{flow}' AS flow", f"{key} AS request_key", *_ITEM_COLUMNS, *extra_columns
        )

    flow_items = run_concurrently(
        source_files.sparkSession,
        *(partial(build_flow_items, f) for f in FLOWS if f in flows),
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), flow_items
    )
