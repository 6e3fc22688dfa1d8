"""Represent ledger changes as a table that can be stored, reviewed and applied elsewhere.

A *write* has an ``action``, a ``registry_id`` and the ledger columns that its action sets. A table
of writes has at most one row per action and ID. Only inserts add rows, and they never modify
existing ones, so applying writes is idempotent.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubsync.functions import first_matching_label
from pubsync.functions.dates import date_literal
from pubsync.operators import ledger as ledgers
from pubsync.operators.ledger import PRIMARY_KEY
from pubsync.operators.merge import insert_missing, overwrite
from pubsync.operators.replies import TOMBSTONE
from pubsync.policy import Policy

INSERT = "insert"
SET_METADATA = "set_metadata"
SET_MEDIA = "set_media"
SET_DOI = "set_doi"

# Columns that each update action overwrites, even with nulls. The column sets are disjoint.
UPDATED_COLUMNS = {
    SET_METADATA: ledgers.METADATA_COLUMNS,
    SET_MEDIA: ledgers.UPLOAD_COLUMNS,
    TOMBSTONE: ("media_id_deleted",),
    SET_DOI: ("registry_doi",),
}


def _build_writes(df: DataFrame, action: str, *columns: Column | str) -> DataFrame:
    return df.select(F.lit(action).alias("action"), *columns)


def build_inserts(
    accepted: DataFrame, policy: Policy, is_uploaded: Column | None = None
) -> DataFrame:
    """Build an insert per accepted work, with its decoded upload where ``is_uploaded`` is true."""
    date_stamp = date_literal(policy.as_of).alias("date_stamp")
    upload_values = {} if is_uploaded is None else ledgers.sent_upload_columns()
    upload_columns = (
        F.when(is_uploaded, value).alias(name) for name, value in upload_values.items()
    )
    return _build_writes(
        accepted,
        INSERT,
        *ledgers.sent_metadata_columns(policy),
        date_stamp,
        *upload_columns,
    )


def metadata_updates(accepted: DataFrame, policy: Policy) -> DataFrame:
    """Build updates that record the resent identifiers and modification time."""
    return _build_writes(accepted, SET_METADATA, *ledgers.sent_metadata_columns(policy))


def media_updates(uploads: DataFrame) -> DataFrame:
    """Build updates that record the file and outcome of each decoded upload."""
    upload_columns = (
        value.alias(name) for name, value in ledgers.sent_upload_columns().items()
    )
    return _build_writes(uploads, SET_MEDIA, PRIMARY_KEY, *upload_columns)


def build_tombstones(uploads: DataFrame) -> DataFrame:
    """Build tombstones for files that the registry has deleted."""
    return _build_writes(
        uploads, TOMBSTONE, PRIMARY_KEY, F.lit(True).alias("media_id_deleted")
    )


def build_doi_updates(dois: DataFrame) -> DataFrame:
    """Build updates that set ``registry_doi``."""
    return _build_writes(dois, SET_DOI, PRIMARY_KEY, "registry_doi")


def union_writes(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union writes with different actions into one table."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def split_by_action(writes: DataFrame) -> dict[str, DataFrame]:
    """Split writes by action, inserts first. Updates keep only their key and own columns.

    Update actions whose columns are missing from ``writes`` are omitted.
    """
    action = F.col("action")
    updates = {
        action_name: writes.where(action == action_name).select(PRIMARY_KEY, *columns)
        for action_name, columns in UPDATED_COLUMNS.items()
        if set(columns) <= set(writes.columns)
    }
    return {INSERT: writes.where(action == INSERT).drop("action"), **updates}


def apply_writes(ledger: DataFrame, writes: DataFrame) -> DataFrame:
    """Return the updated ledger. Updating an ID that is neither present nor inserted is a no-op."""
    for action, rows in split_by_action(writes).items():
        ledger = (insert_missing if action == INSERT else overwrite)(
            ledger, rows, PRIMARY_KEY
        )
    return ledger


def effects(ledger: DataFrame, writes: DataFrame) -> DataFrame:
    """Return each written ID's ``effect``: inserted, updated, dropped or untouched (no-op insert)."""
    is_insert = F.col("action") == INSERT
    action_flags = writes.groupBy(PRIMARY_KEY).agg(
        F.max(is_insert).alias("adds"), F.max(~is_insert).alias("sets")
    )
    joined = action_flags.join(
        ledger.select(PRIMARY_KEY, F.lit(True).alias("is_held")), PRIMARY_KEY, "left"
    )
    predicates = {
        "updated": "is_held AND sets",
        "untouched": "is_held",
        "inserted": "adds",
    }
    effect = first_matching_label(
        {name: F.expr(predicate) for name, predicate in predicates.items()}, "dropped"
    )
    return joined.select(PRIMARY_KEY, effect.alias("effect"))
