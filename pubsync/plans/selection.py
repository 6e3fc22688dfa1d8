"""Jobs that select the works and updates pending submission."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pubsync.functions import coalesce_zero
from pubsync.functions.text import translate
from pubsync.operators import candidates, matching, selection
from pubsync.operators.candidates import BATCH_SIZE, SUBMISSION_TYPES
from pubsync.operators.pairing import spread_join
from pubsync.operators.ranking import first_per_key
from pubsync.operators.selection import FILE_COLUMNS
from pubsync.operators.sequences import with_preceding_aggregates, row_count
from pubsync.policy import DEFAULT_POLICY, Policy
from pubsync.sources.storage import materialize
from pubsync.sources.tables import TableSource, open_tables

_CANDIDATE_COLUMNS = (*candidates.WORK_COLUMNS, *FILE_COLUMNS, "file_url")


def current_records(
    spark: SparkSession, source: TableSource, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each work's latest repository record and the number of ``superseded`` records."""
    tables = open_tables(spark, source)
    record = F.struct("record_id", "repo_id", "doi", "created_when", "modified_when")
    return (
        tables.publication_record.where(selection.is_repository_record(policy))
        .groupBy("pub_id")
        .agg(
            F.max_by(record, "record_id").alias("record"),
            (F.count("*") - 1).alias("superseded"),
        )
        .join(tables.publications, "pub_id", "left_semi")
        .select("pub_id", "record.*", "superseded")
    )


def deposited_files(
    spark: SparkSession, source: TableSource, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each work with the main files of its current record, including embargoed files.

    Works whose current record has no main file are dropped, with no fallback to an older record.
    """
    tables = open_tables(spark, source)
    works = selection.with_current_record(tables.publications, tables, policy)
    files = selection.main_files(tables, policy)
    work_columns = ("pub_id", "title", "record_id", "repo_id", "doi")
    return selection.with_distinct_files(
        works, files, policy, "embargo_release_date"
    ).select(*work_columns, *FILE_COLUMNS, "embargo_release_date", "file_url")


def ledger_matches(
    spark: SparkSession, source: TableSource, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Join works to their past submissions and flag which of the three join keys match."""
    tables = open_tables(spark, source)
    works = selection.with_current_record(tables.publications, tables, policy)
    submissions = matching.submissions(tables.submission_ledger, policy)
    work_keys = works.select(*matching.ALL_KEYS)
    return matching.match_submissions(
        work_keys, submissions, matching.ALL_KEYS, spread_join
    ).select(
        "pub_id",
        "registry_id",
        *(f"by_{key}" for key in matching.ALL_KEYS),
        matching.is_updatable(policy).alias("updatable"),
    )


def new_publications(
    spark: SparkSession, source: TableSource, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return due works that are deposited, unembargoed and not in the ledger, one row per file."""
    return candidates.new_files(open_tables(spark, source), policy).select(
        *_CANDIDATE_COLUMNS
    )


def metadata_updates(
    spark: SparkSession, source: TableSource, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return eligible works modified since they were sent, one row per submission and file."""
    updates = candidates.modified_files(open_tables(spark, source), policy)
    return updates.select("registry_id", "sent_repo_id", *_CANDIDATE_COLUMNS)


def media_updates(
    spark: SparkSession, source: TableSource, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return submissions whose upload is missing, failed or stale, one row per deposited file."""
    return candidates.stale_files(open_tables(spark, source), policy).select(
        "registry_id",
        "sent_repo_id",
        "media_id",
        "media_file_id",
        "sent_filename",
        "sent_size",
        "pub_id",
        "title",
        "record_id",
        "repo_id",
        *FILE_COLUMNS,
        "file_url",
    )


def next_submission_batch(
    spark: SparkSession,
    source: TableSource,
    policy: Policy = DEFAULT_POLICY,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Return the next batch of new works and metadata updates, with the number remaining."""
    tables = open_tables(spark, source)
    items = materialize(
        candidates.pending_items(tables, policy, SUBMISSION_TYPES.keys())
    )
    flow = F.col("flow")
    overflow_count = F.greatest(F.count("*") - batch_size, F.lit(0))
    remaining_counts = items.groupBy("flow").agg(overflow_count.alias("left_over"))
    batch_window = Window.partitionBy("flow").orderBy("pub_id", "request_key")
    return (
        candidates.take_first_batch(items, batch_size)
        .join(remaining_counts, "flow")
        .select(
            translate(flow, SUBMISSION_TYPES).alias("submission_type"),
            F.row_number().over(batch_window).alias("place"),
            "pub_id",
            F.when(flow == candidates.METADATA, F.col("request_key")).alias(
                "registry_id"
            ),
            "filename",
            "left_over",
        )
    )


def backlog_batches(
    spark: SparkSession,
    source: TableSource,
    policy: Policy = DEFAULT_POLICY,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Split the backlog into consecutive batches by ``pub_id``, with the total bytes per batch."""
    works = candidates.new_works(open_tables(spark, source), policy).select(
        "pub_id", "file_size"
    )
    batched = with_preceding_aggregates(
        materialize(works), [], "pub_id", ahead=row_count()
    ).selectExpr(
        "pub_id",
        f"ahead DIV {batch_size:d} + 1 AS batch_no",
        f"CAST(ahead % {batch_size:d} + 1 AS int) AS place",
        "file_size",
    )
    batch_bytes = F.sum(coalesce_zero("file_size")).over(Window.partitionBy("batch_no"))
    return batched.withColumn("batch_bytes", batch_bytes).drop("file_size")


def lookback_shift(
    spark: SparkSession,
    source: TableSource,
    policy: Policy = DEFAULT_POLICY,
    as_of_dates: Mapping[str, date] | None = None,
) -> DataFrame:
    """Forecast the backlog as the cutoff moves and embargoes expire, assuming nothing is sent.

    For each named date, ``record_NAME`` is the record that qualifies the work as new, or null. The
    default compares a September as-of date with the next two dates on which the cutoff moves.
    """
    tables = open_tables(spark, source)
    year = policy.as_of.year
    as_of_dates = as_of_dates or {
        "september": policy.as_of,
        "october": date(year, 10, 1),
        "january": date(year + 1, 1, 1),
    }
    policies = {
        f"record_{name}": replace(policy, as_of=as_of)
        for name, as_of in as_of_dates.items()
    }

    def matching_date_labels(predicate: Callable[[Policy], Column]) -> Column:
        labels = (
            F.when(predicate(dated_policy), name)
            for name, dated_policy in policies.items()
        )
        return F.array_compact(F.array(*labels))

    # Tag rows with the dates on which they pass the date-dependent filters, to scan each table once.
    records = tables.publication_record.withColumn(
        "day", F.explode(matching_date_labels(selection.is_repository_record))
    )
    latest_records = first_per_key(records, ["pub_id", "day"], [F.desc("record_id")])
    widest_policy = min(policies.values(), key=lambda dated_policy: dated_policy.cutoff)
    works = latest_records.join(
        selection.due_works(tables, widest_policy), "pub_id"
    ).where(
        F.array_contains(
            matching_date_labels(selection.in_reporting_window), F.col("day")
        )
    )
    unsent = matching.unsent(works, tables.submission_ledger, policy)
    new_works = selection.with_files(
        unsent, selection.main_files(tables, policy), policy
    ).where(
        F.array_contains(
            matching_date_labels(selection.is_out_of_embargo), F.col("day")
        )
    )
    return new_works.groupBy("pub_id").pivot("day", list(policies)).max("record_id")
