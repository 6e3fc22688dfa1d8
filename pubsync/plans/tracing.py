"""Jobs that trace each work from the source through the ledger to the registry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pubsync.functions import first_matching_label, is_true
from pubsync.functions import registry as fields
from pubsync.functions.dates import from_micros, parse_instant_micros, to_micros
from pubsync.functions.text import is_one_of
from pubsync.operators import matching, replies
from pubsync.operators.joins import skew_join, summarize_matches
from pubsync.operators.sequences import with_preceding_aggregates, row_count
from pubsync.operators.verdicts import due_verdicts
from pubsync.policy import DEFAULT_POLICY, Policy
from pubsync.sources.storage import materialize
from pubsync.sources.tables import TableSource, Tables, open_tables

# Full-text access levels of a submission, from worst to best.
ACCESS_LEVELS = ("missing", "hidden", "unreleased", "no_full_text", "public")
# Event types, in tie-break order for events with the same timestamp.
EVENT_KINDS = ("deposited", "modified", "submitted", "audit", "comment")


def _submissions_with_access(tables: Tables, policy: Policy) -> DataFrame:
    """Return each ledger row with the ``access`` level of its registry record."""
    restrictions = {
        "hidden": F.col("hidden_flag"),
        "unreleased": ~is_true(F.col("workflow_status") == "R"),
        "no_full_text": F.size(fields.media_files("media")) == 0,
    }
    access = first_matching_label(restrictions, otherwise="public").alias("access")
    return (
        matching.submissions(tables.submission_ledger, policy)
        .join(
            tables.registry_record.select("registry_id", access), "registry_id", "left"
        )
        .fillna({"access": "missing"})
    )


def public_access_status(
    spark: SparkSession, source: TableSource, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the best full-text access level across each due work's submissions.

    ``submissions`` counts the ledger rows that match the work on any join key, including legacy
    rows. ``access`` is the best of their `ACCESS_LEVELS` and ``registry_id`` is the lowest id at
    that level. A work with no submissions is ``unreported``.
    """
    tables = open_tables(spark, source)
    work_columns = ("pub_id", "fiscal_year", "verdict")
    works = materialize(
        due_verdicts(tables, policy).select(*work_columns, *matching.TEXT_KEYS)
    )
    access_rank = -F.array_position(F.lit(list(ACCESS_LEVELS)), F.col("access"))
    match_summary = summarize_matches(
        works,
        matching.work_join_keys(matching.ALL_KEYS),
        _submissions_with_access(tables, policy),
        matching.submission_join_keys(matching.ALL_KEYS),
        work_columns,
        F.struct(access_rank, "registry_id", "access"),
    )
    access = "coalesce(least.access, 'unreported') AS access"
    return match_summary.selectExpr(
        *work_columns, "matches AS submissions", "least.registry_id", access
    )


def _source_events(tables: Tables, policy: Policy) -> DataFrame:
    records = tables.publication_record.where(
        is_one_of("data_source", [policy.repository_source])
    )
    unpivot_expr = "stack(2, 'deposited', created_when, 'modified', modified_when) AS (kind, event_time)"
    return (
        records.selectExpr("*", unpivot_expr)
        .where("kind = 'deposited' OR modified_when > created_when")
        .selectExpr("pub_id", "kind", "record_id AS ref_id", "event_time")
    )


def _registry_events(tables: Tables) -> DataFrame:
    """Return each ledger row's initial submission, audit and comment events, keyed by work."""
    entry = F.col("entry")

    def explode_events(
        df: DataFrame, array_column: str, kind: str, time_field: str, detail: Column
    ) -> DataFrame:
        return df.select(
            "registry_id", F.posexplode(array_column).alias("line_no", "entry")
        ).select(
            F.lit(kind).alias("kind"),
            F.col("registry_id").alias("ref_id"),
            from_micros(parse_instant_micros(entry[time_field])).alias("event_time"),
            detail.alias("detail"),
            "line_no",
        )

    records = tables.registry_record
    threads = replies.comment_threads(tables.registry_reply)
    audit = explode_events(
        records, "audit_logs", "audit", "audit_date", fields.audit_line(entry)
    )
    comments = explode_events(
        threads, "comments", "comment", "date_added", fields.comment_line(entry)
    )
    submitted = tables.submission_ledger.selectExpr(
        "pub_id",
        "'submitted' AS kind",
        "registry_id AS ref_id",
        "CAST(date_stamp AS timestamp_ntz) AS event_time",
    )
    log_events = audit.union(comments).join(
        submitted.select("pub_id", "ref_id"), "ref_id"
    )
    return submitted.unionByName(log_events, allowMissingColumns=True)


def work_timeline(
    spark: SparkSession, source: TableSource, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return a numbered timeline of each work's deposits, submissions, audit entries and comments.

    ``ref_id`` is the id of the repository record or of the submission. Timestamps are in UTC. Events
    with a missing or unparseable timestamp sort last, and duplicates are kept.
    """
    tables = open_tables(spark, source)
    events = _source_events(tables, policy).unionByName(
        _registry_events(tables), allowMissingColumns=True
    )
    sort_key = F.coalesce(to_micros("event_time"), F.lit(2**63 - 1))
    matched_events = skew_join(events, tables.publications, "pub_id", "left_semi")
    tiebreakers = (
        F.array_position(F.lit(list(EVENT_KINDS)), F.col("kind")),
        "ref_id",
        "line_no",
    )
    materialized = materialize(matched_events.withColumn("moment", sort_key))
    return with_preceding_aggregates(
        materialized, ["pub_id"], "moment", *tiebreakers, earlier=row_count()
    ).selectExpr(
        "pub_id",
        "int(earlier + 1) AS step_no",
        "kind",
        "ref_id",
        "event_time",
        "detail",
    )
