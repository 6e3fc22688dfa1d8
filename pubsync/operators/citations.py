"""Resolve citation fields whose values can come from either a work or its records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubsync.functions.dates import format_registry_date
from pubsync.functions.products import report_number
from pubsync.functions.text import is_one_of
from pubsync.operators import nesting, selection
from pubsync.operators.bloom import id_screen
from pubsync.operators.joins import find_hot_keys, skew_join
from pubsync.policy import Policy
from pubsync.session import run_concurrently
from pubsync.sources.tables import Tables

# Publication types that may have been presented at a conference.
CONFERENCE_WORK_TYPES = ("Report", "Poster", "Conference papers")
DATE_COLUMNS = ("reporting_date", "publication_date", "online_publication_date")


def with_conference_name(works: DataFrame, records: DataFrame) -> DataFrame:
    """Fill a null ``conference_name`` from the work's latest record (of any source) that has one.

    The work's original value is preserved as ``own_conference_name``.
    """
    fallback_names = (
        records.where("conference_name IS NOT NULL")
        .groupBy("pub_id")
        .agg(F.max_by("conference_name", "record_id").alias("borrowed_name"))
    )
    resolved_name = F.coalesce("own_conference_name", "borrowed_name")
    return (
        works.withColumnRenamed("conference_name", "own_conference_name")
        .join(fallback_names, "pub_id", "left")
        .withColumn(
            "conference_name",
            F.when(is_one_of("pub_type", CONFERENCE_WORK_TYPES), resolved_name),
        )
        .drop("borrowed_name")
    )


def with_citation_fields(works: DataFrame, policy: Policy) -> DataFrame:
    """Resolve journal, volume, issue and report number for works with records, and format dates."""
    return works.withColumns(
        {
            "journal_name": F.coalesce("canonical_journal_title", "journal"),
            "volume": F.coalesce("volume", "record_volume"),
            "issue": F.coalesce("issue", "record_issue"),
            "report_number": report_number("pub_number", policy),
            **{name: format_registry_date(name) for name in DATE_COLUMNS},
        }
    )


def get_works_with_citations(tables: Tables, policy: Policy) -> DataFrame:
    """Return every work that has a current record, with its citation fields."""
    works = with_conference_name(tables.publications, tables.publication_record)
    return with_citation_fields(
        selection.with_current_record(works, tables, policy), policy
    )


def _load_details(
    selected: DataFrame, tables: Tables, policy: Policy
) -> tuple[DataFrame, DataFrame]:
    """Return the selected works and records, one row each, with their nested array columns."""
    keys = ("pub_id", "record_id")
    selected_count = selected.count()
    work_ids, record_ids = (selected.select(key).distinct() for key in keys)
    work_prefilter, record_prefilter = run_concurrently(
        selected.sparkSession,
        *(partial(id_screen, selected, key, selected_count) for key in keys),
    )

    def filter_by_work(df: DataFrame) -> DataFrame:
        return df.where(work_prefilter).join(work_ids, "pub_id", "left_semi")

    def filter_by_record(df: DataFrame) -> DataFrame:
        return df.where(record_prefilter).join(record_ids, "record_id", "left_semi")

    works = with_conference_name(
        filter_by_work(tables.publications), filter_by_work(tables.publication_record)
    )
    works = nesting.with_sponsors(
        works, filter_by_work(selection.agency_links(tables, policy))
    )
    records = selection.record_details(
        filter_by_record(tables.publication_record)
    ).drop("pub_id")
    records = nesting.with_persons(
        records, filter_by_record(tables.record_person), policy
    )
    return works, nesting.with_supplements(
        records, filter_by_record(tables.record_file), policy
    )


def enrich_with_details(
    selected: DataFrame, tables: Tables, policy: Policy
) -> DataFrame:
    """Join full work and record details onto rows that have a ``pub_id`` and ``record_id``.

    Selection runs on narrow rows; abstracts and array columns are loaded only here, after each
    table is filtered to the selected IDs. ``selected`` is read many times and should be
    materialized. If it is small, the large tables are then filtered without a shuffle. Otherwise a
    Bloom filter (`id_screen`) drops nearly all unrelated rows before the shuffles.

    The details keep their partitioning and the selected rows are shuffled to match. The details
    are reshuffled only if ``pub_id`` has a hot key, so that the skewed partition can be split.
    """
    (works, records), is_balanced = run_concurrently(
        selected.sparkSession,
        lambda: _load_details(selected, tables, policy),
        find_hot_keys(selected, "pub_id").isEmpty,
    )
    if is_balanced:
        enriched = selected.join(works, "pub_id").join(records, "record_id")
    else:
        enriched = skew_join(skew_join(selected, works, "pub_id"), records, "record_id")
    return with_citation_fields(enriched, policy)
