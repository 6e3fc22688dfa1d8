"""Assign each work a verdict: its reporting status, or the reason it is exempt."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubsync.functions import first_matching_label, is_true
from pubsync.functions.dates import fiscal_year
from pubsync.operators import matching, selection
from pubsync.operators.joins import skew_join
from pubsync.policy import Policy
from pubsync.sources.tables import Tables

# The verdict for failing each of selection.DUE_CRITERIA, in the same order.
EXEMPT_VERDICTS = ("type", "date", "funder", "affiliation")
UNDEPOSITED_VERDICTS = ("no_record", "no_file")


def _with_reporting_status(
    works: DataFrame, tables: Tables, policy: Policy
) -> DataFrame:
    """Add each work's ``verdict``, assuming it is due, and the columns it is derived from."""
    records = selection.record_details(
        selection.get_latest_records(tables.publication_record, policy)
    )
    release_info = F.struct("embargo_release_date", "filename", "file_size")
    file_summary = (
        selection.main_files(tables, policy)
        .groupBy("record_id")
        .agg(
            F.bool_or(selection.is_out_of_embargo(policy)).alias("has_sendable_file"),
            F.min(release_info).alias("first_released"),
        )
    )
    enriched_works = skew_join(
        works.join(records, "pub_id", "left"), file_summary, "record_id", "left"
    )
    verdict = first_matching_label(
        {
            "no_record": F.isnull("record_id"),
            "no_file": F.isnull("has_sendable_file"),
            "embargo": ~F.col("has_sendable_file"),
            "sent": F.col("is_sent"),
        },
        otherwise="new",
    )
    return matching.flag_sent(
        enriched_works, tables.submission_ledger, policy
    ).withColumns({"verdict": verdict, "fiscal_year": fiscal_year("reporting_date")})


def due_verdicts(tables: Tables, policy: Policy) -> DataFrame:
    """Return the due works with their ``verdict`` and ``fiscal_year``."""
    return _with_reporting_status(selection.due_works(tables, policy), tables, policy)


def all_verdicts(tables: Tables, policy: Policy) -> DataFrame:
    """Return every work with its ``verdict``, which is the first failed criterion if not ``due``."""
    verdict_criteria = zip(EXEMPT_VERDICTS, selection.DUE_CRITERIA, strict=True)
    exemption = first_matching_label(
        {verdict: ~is_true(criterion) for verdict, criterion in verdict_criteria}
    )
    return _with_reporting_status(
        selection.flag_due(tables, policy), tables, policy
    ).withColumns({"verdict": F.coalesce(exemption, "verdict"), "due": is_true("due")})
