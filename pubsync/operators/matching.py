"""Match works to ledger rows on any of their identifiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubsync.functions import is_true
from pubsync.functions.links import extract_ark_repo_id
from pubsync.functions.text import match_key
from pubsync.operators.joins import (
    EXPLODED_KEY_COLUMNS,
    JoinFunction,
    JoinKeys,
    find_hot_keys,
    join_on_any_key,
    explode_keys,
    skew_join,
    with_min_match,
    anti_join_on_any_key,
)
from pubsync.policy import Policy

TEXT_KEYS = ("doi", "repo_id")
ALL_KEYS = (*TEXT_KEYS, "pub_id")


def work_join_keys(kinds: Sequence[str] = TEXT_KEYS) -> JoinKeys:
    """Return the join keys for a record, or for a work joined to its record."""
    return {
        kind: F.col(kind) if kind == "pub_id" else match_key(kind) for kind in kinds
    }


def submission_join_keys(kinds: Sequence[str] = TEXT_KEYS) -> JoinKeys:
    """Return the join keys for `submissions` rows, corresponding to `work_join_keys`."""
    return {
        kind: F.col("sent_pub_id") if kind == "pub_id" else match_key(f"sent_{kind}")
        for kind in kinds
    }


def submissions(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Return the ledger with its identifiers renamed to ``sent_*`` so it can be joined to works.

    The repository ID is extracted from the ARK because the ledger's ``repo_id`` is unreliable.
    """
    return (
        ledger.withColumn("sent_repo_id", extract_ark_repo_id("ark", policy))
        .withColumnsRenamed({"pub_id": "sent_pub_id", "doi": "sent_doi"})
        .drop("ark", "repo_id", "report_number")
    )


def is_updatable(policy: Policy) -> Column:
    """Return whether the registry accepts updates to a submission. Older ones still count as sent."""
    return F.col("registry_id") >= policy.first_updatable_id


def unsent(works: DataFrame, ledger: DataFrame, policy: Policy) -> DataFrame:
    """Return the works with no matching ledger row, regardless of the row's age."""
    kinds = policy.sent_keys
    sent = submissions(ledger, policy)
    return anti_join_on_any_key(
        works, work_join_keys(kinds), sent, submission_join_keys(kinds)
    )


def flag_sent(works: DataFrame, ledger: DataFrame, policy: Policy) -> DataFrame:
    """Add ``is_sent`` (false exactly for the works `unsent` returns) and the ``first_sent`` date."""
    kinds = policy.sent_keys
    sent = submissions(ledger, policy)
    match_columns = {"is_sent": F.lit(True), "first_sent": F.col("date_stamp")}
    flagged = with_min_match(
        works, work_join_keys(kinds), sent, submission_join_keys(kinds), **match_columns
    )
    return flagged.withColumn("is_sent", is_true("is_sent"))


def has_crowded_key(sent: DataFrame, kinds: Sequence[str]) -> bool:
    """Return whether `submissions` have a hot key that could make a plain join quadratic."""
    return not find_hot_keys(
        explode_keys(sent, submission_join_keys(kinds)), *EXPLODED_KEY_COLUMNS
    ).isEmpty()


def match_submissions(
    works: DataFrame,
    sent: DataFrame,
    kinds: Sequence[str],
    hot_key_join: JoinFunction | None = None,
) -> DataFrame:
    """Join works to `submissions` on any shared key, adding a ``by_KIND`` flag per key.

    ``hot_key_join`` is used if a hot key is detected. Omit it only if hot keys are ruled out.
    """
    effective_join = (
        hot_key_join if hot_key_join and has_crowded_key(sent, kinds) else None
    )
    return join_on_any_key(
        works, work_join_keys(kinds), sent, submission_join_keys(kinds), effective_join
    )


def _with_work_ids(
    sent: DataFrame, works: DataFrame, kinds: Sequence[str]
) -> DataFrame:
    """Return one row per submission and ``pub_id`` that any of its keys resolves to."""
    id_matches = sent.withColumn("pub_id", F.col("sent_pub_id"))
    if not (text_kinds := [kind for kind in kinds if kind != "pub_id"]):
        return id_matches
    exploded_works = explode_keys(works, work_join_keys(text_kinds), "pub_id")
    exploded_sent = explode_keys(sent, submission_join_keys(text_kinds), "*")
    text_matches = skew_join(exploded_works, exploded_sent, EXPLODED_KEY_COLUMNS).drop(
        *EXPLODED_KEY_COLUMNS
    )
    if "pub_id" not in kinds:
        return text_matches.distinct()
    return id_matches.unionByName(
        text_matches.where("NOT pub_id <=> sent_pub_id").distinct()
    )


def with_submissions(
    files: DataFrame, sent: DataFrame, kinds: Sequence[str]
) -> DataFrame:
    """Return the `match_submissions` pairs without flags, for wide rows with no hot keys.

    Submissions are resolved to works using only the identifiers, so ``files`` is shuffled once
    rather than once per key. All rows with the same ``pub_id`` must have the same identifiers.
    """
    return skew_join(files, _with_work_ids(sent, files, kinds), "pub_id")
