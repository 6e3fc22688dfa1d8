"""Detect ledger rows with stale metadata or files, and select the work to resend for each.

Joining works to ledger rows is cheap as long as no key is shared by many ledger rows, because each
work then has few matches. With a hot key, such as a book's DOI on all of its chapters, the number
of pairs would grow quadratically with the group size. In that case only the stale pairs are
generated, and the first pair for each ledger row is found without the full join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubsync.functions import ColumnOrName, column, first_matching_label, is_true
from pubsync.functions.dates import to_millis
from pubsync.functions.text import normalize_for_comparison
from pubsync.operators.joins import (
    EXPLODED_KEY_COLUMNS,
    semi_join,
    explode_keys,
    skew_join,
)
from pubsync.operators.matching import (
    ALL_KEYS,
    match_submissions,
    submission_join_keys,
    with_submissions,
    work_join_keys,
)
from pubsync.operators.pairing import (
    join_on_differing_values,
    greater_join,
    spread_join,
)
from pubsync.operators.ranking import first_per_key, top_n_per_key
from pubsync.operators.selection import FILE_ORDER
from pubsync.operators.sequences import least, with_preceding_aggregates
from pubsync.policy import Policy
from pubsync.sources.storage import materialize

SEND_ORDER = ("pub_id", *FILE_ORDER)


def upload_reason(
    filename: ColumnOrName = "filename",
    file_size: ColumnOrName = "file_size",
    ledger_row: Column | None = None,
) -> Column:
    """Return the reason to upload a file for a ledger row, or null if unnecessary or not allowed.

    Ledger fields are read from the ``ledger_row`` struct if given, else from top-level columns.
    """
    ledger_field = F.col if ledger_row is None else ledger_row.getField
    response_code = ledger_field("media_response_code")
    reason = first_matching_label(
        {
            "no_code": response_code.isNull(),
            "failed": response_code > 300,
            "renamed": normalize_for_comparison(ledger_field("sent_filename"))
            != normalize_for_comparison(filename),
            "resized": ledger_field("sent_size") != column(file_size),
        }
    )
    return F.when(~is_true(ledger_field("media_id_deleted")), reason)


def _is_modified() -> Column:
    return to_millis("modified_when") > to_millis("sent_modified_when")


def modified_pairs(
    works: DataFrame, sent: DataFrame, policy: Policy, may_be_crowded: bool = True
) -> DataFrame:
    """Return every work-submission pair where the submission is older than the work's record.

    Timestamps are compared in whole milliseconds, since the ledger may not store finer precision.
    """
    timestamps = {
        "higher": to_millis("modified_when"),
        "lower": to_millis("sent_modified_when"),
    }
    hot_key_join = partial(greater_join, **timestamps) if may_be_crowded else None
    pairs = match_submissions(works, sent, policy.update_keys, hot_key_join)
    return pairs.where(_is_modified())


def _skewed_stale_pairs(
    files: DataFrame, sent: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Run one join per staleness condition, so that few pairs are compared and then discarded.

    The size join also matches pairs that were renamed too, but those are in the output anyway.
    """
    not_deleted = sent.where(~is_true("media_id_deleted"))
    needs_any_file = upload_reason(F.lit(None).cast("string"), F.lit(None)).isNotNull()
    uploaded = not_deleted.where(~needs_any_file)
    renamed = join_on_differing_values(
        files,
        uploaded,
        on,
        normalize_for_comparison("filename"),
        normalize_for_comparison("sent_filename"),
    )
    resized = join_on_differing_values(
        files, uploaded, on, F.col("file_size"), F.col("sent_size")
    )
    changed = renamed.unionByName(resized.where(upload_reason() == "resized"))
    return spread_join(files, not_deleted.where(needs_any_file), on).unionByName(
        changed
    )


def stale_file_pairs(
    files: DataFrame, sent: DataFrame, policy: Policy, may_be_crowded: bool = True
) -> DataFrame:
    """Return every file-submission pair where the submission lacks the file, with a ``reason``."""
    hot_key_join = _skewed_stale_pairs if may_be_crowded else None
    pairs = match_submissions(files, sent, policy.update_keys, hot_key_join)
    return pairs.withColumn("reason", upload_reason()).where("reason IS NOT NULL")


def first_modified_file(
    files: DataFrame, sent: DataFrame, policy: Policy, has_hot_key: bool
) -> DataFrame:
    """Return the first work and file in send order for each ``registry_id`` in `modified_pairs`."""
    if not has_hot_key:
        key_columns = (f"sent_{kind}" for kind in ALL_KEYS)
        sent_timestamps = sent.select("registry_id", "sent_modified_when", *key_columns)
        pairs = with_submissions(files, sent_timestamps, policy.update_keys).where(
            _is_modified()
        )
        selected = pairs.select("registry_id", *files.columns)
        return first_per_key(selected, ["registry_id"], SEND_ORDER)

    works = first_per_key(files, ["pub_id"], FILE_ORDER)
    # For each key, compute a running minimum of pub_id from the newest timestamp to the oldest.
    age = -to_millis("modified_when")
    sent_age = -to_millis("sent_modified_when")
    change_events = explode_keys(
        works, work_join_keys(policy.update_keys), "pub_id", age.alias("age")
    )
    submission_events = explode_keys(
        sent,
        submission_join_keys(policy.update_keys),
        "registry_id",
        sent_age.alias("age"),
    ).where("age IS NOT NULL")
    timeline = (
        change_events.where("age IS NOT NULL")
        .unionByName(submission_events, allowMissingColumns=True)
        .groupBy(*EXPLODED_KEY_COLUMNS, "age")
        .agg(F.min("pub_id").alias("changed_then"))
    )
    running_min = with_preceding_aggregates(
        materialize(timeline), EXPLODED_KEY_COLUMNS, "age", pub_id=least("changed_then")
    )
    selected = (
        skew_join(
            submission_events,
            running_min.where("pub_id IS NOT NULL"),
            [*EXPLODED_KEY_COLUMNS, "age"],
        )
        .groupBy("registry_id")
        .agg(F.min("pub_id").alias("pub_id"))
    )
    return skew_join(selected, works, "pub_id").select("registry_id", *works.columns)


def upload_candidate_files(
    files: DataFrame, sent: DataFrame, policy: Policy
) -> DataFrame:
    """Join each submission to its upload candidates, at most four files per key.

    For any filename in the ledger, the first file with a different name has one of the first two
    distinct names in send order. The same holds for sizes. The first file overall is included.
    """
    submissions = explode_keys(sent, submission_join_keys(policy.update_keys), "*")
    exploded_files = explode_keys(files, work_join_keys(policy.update_keys), "*")
    exploded_files = semi_join(exploded_files, submissions, *EXPLODED_KEY_COLUMNS)
    attributes = F.array(
        normalize_for_comparison("filename"), F.col("file_size").cast("string")
    )
    by_attribute = exploded_files.select(
        "*", F.posexplode(attributes).alias("_trait", "_value")
    )
    first_per_value = first_per_key(
        by_attribute.where("_value IS NOT NULL"),
        [*EXPLODED_KEY_COLUMNS, "_trait", "_value"],
        SEND_ORDER,
    )
    candidates = top_n_per_key(
        first_per_value, [*EXPLODED_KEY_COLUMNS, "_trait"], SEND_ORDER, 2, "_rank"
    )
    return skew_join(submissions, candidates, EXPLODED_KEY_COLUMNS).drop(
        *EXPLODED_KEY_COLUMNS, "_trait", "_value", "_rank"
    )


def first_stale_file(
    files: DataFrame, sent: DataFrame, policy: Policy, has_hot_key: bool
) -> DataFrame:
    """Return the first pair in send order for each ``registry_id`` in `stale_file_pairs`."""
    if has_hot_key:
        pairs = upload_candidate_files(files, sent, policy)
    else:
        pairs = with_submissions(files, sent, policy.update_keys)
    pairs = pairs.where(upload_reason().isNotNull()).select(
        *sent.columns, *files.columns
    )
    return first_per_key(pairs, ["registry_id"], SEND_ORDER)
