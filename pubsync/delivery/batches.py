"""Per-batch counts and ledger changes for a run whose backlog is split into consecutive batches.

Items are numbered once, and requests are sent in ``batch_no`` order. No batch depends on the
outcome of another, so the number of Spark jobs is small and independent of the backlog size.
In addition to the tables from `pubsync.delivery.run`, a batched run's folder contains::

    batch_counts/    sent, succeeded and remaining item counts by batch and submission type
    batch_changes/   each ledger row that a batch inserted or updated, as of the end of that batch
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubsync.delivery.run import RunResult
from pubsync.delivery.run_log import FIRST_STAGES
from pubsync.functions.text import translate
from pubsync.operators.candidates import METADATA, NEW, SUBMISSION_TYPES
from pubsync.operators.ledger import PRIMARY_KEY, MEDIA_COLUMNS
from pubsync.operators.ranking import first_per_key
from pubsync.session import run_concurrently
from pubsync.sources.partitioned_ledger import read_ledger
from pubsync.sources.storage import Folder

BATCH_COLUMNS = ("submission_type", "batch_no", "left_over")


def _get_submissions(result: RunResult) -> DataFrame:
    """Return the pending items that have a payload, with their `BATCH_COLUMNS`."""
    items = result.pending.withColumn(
        "submission_type", translate(F.col("flow"), SUBMISSION_TYPES)
    )
    return items.where("submission_type IS NOT NULL")


def _counts(result: RunResult) -> DataFrame:
    payload_stages = [FIRST_STAGES[flow] for flow in SUBMISSION_TYPES]
    payload_log = result.log.where(F.col("run_stage").isin(payload_stages))
    outcome_counts = payload_log.groupBy("flow", "batch_no").agg(
        F.count("*").alias("sent"), F.expr("count_if(outcome = 'success') AS succeeded")
    )
    batches = _get_submissions(result).select("flow", *BATCH_COLUMNS).distinct()
    return batches.join(outcome_counts, ["flow", "batch_no"]).select(
        *BATCH_COLUMNS, "sent", "succeeded"
    )


def _get_row_batches(result: RunResult) -> DataFrame:
    """Map ledger primary keys to the batch that inserted the row or attempted a metadata update."""
    items = _get_submissions(result)
    flow = F.col("flow")
    inserted = result.ledger.join(
        result.ledger_before, PRIMARY_KEY, "left_anti"
    ).select(PRIMARY_KEY, "pub_id")
    insert_batches = inserted.join(items.where(flow == NEW), "pub_id").select(
        PRIMARY_KEY, *BATCH_COLUMNS
    )
    return insert_batches.union(
        items.where(flow == METADATA).select("request_key", *BATCH_COLUMNS)
    )


def _compute_ledger_changes(
    initial_ledger: DataFrame, final_ledger: DataFrame
) -> DataFrame:
    """Return a version of each ledger row for every batch that changed it.

    Media updates belong to the first batch, so a row can change there and in at most one later batch.
    """
    row_struct = F.struct(*initial_ledger.columns)
    batch_no = F.coalesce("batch_no", F.lit(1))
    rows = final_ledger.select(PRIMARY_KEY, row_struct.alias("new"), "batch_no")
    rows = rows.join(
        initial_ledger.select(PRIMARY_KEY, row_struct.alias("old")), PRIMARY_KEY, "left"
    )
    old, new = F.col("old"), F.col("new")
    with_new_media = (
        (new if c in MEDIA_COLUMNS else old)[c].alias(c) for c in initial_ledger.columns
    )
    after_first_batch = F.when(batch_no == 1, new).when(
        old.isNotNull(), F.struct(*with_new_media)
    )
    transitions = (
        F.struct(before.alias("was"), after.alias("became"), batch.alias("batch_no"))
        for before, after, batch in [
            (old, after_first_batch, F.lit(1)),
            (after_first_batch, new, batch_no),
        ]
    )
    changed = rows.select(F.inline(F.array(*transitions))).where("NOT (was <=> became)")
    return changed.select("became.*", "batch_no")


def record_batches(result: RunResult) -> DataFrame:
    """Write a batched run's counts and changes, and return its ledger with `BATCH_COLUMNS`."""
    folder = result.folder
    final_ledger = result.ledger.join(_get_row_batches(result), PRIMARY_KEY, "left")
    counts_folder = folder / "batch_counts"
    changes_folder = folder / "batch_changes"
    run_concurrently(
        folder.spark,
        lambda: counts_folder.write_once(lambda: _counts(result)),
        lambda: changes_folder.write_once(
            lambda: _compute_ledger_changes(result.ledger_before, final_ledger)
        ),
    )
    return final_ledger


def read_ledger_after_batch(folder: Folder, batch_no: int) -> DataFrame:
    """Return the run's ledger as of the end of ``batch_no``. Batch 0 gives the initial ledger."""
    initial_ledger = read_ledger(folder / "ledger_before").withColumn(
        "batch_no", F.lit(0)
    )
    changes = (folder / "batch_changes").read().where(F.col("batch_no") <= batch_no)
    return first_per_key(
        initial_ledger.unionByName(changes), [PRIMARY_KEY], [F.desc("batch_no")]
    ).drop("batch_no")
