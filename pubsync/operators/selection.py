"""Select the works that must be reported, and the record and file to use for each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubsync.functions.dates import date_literal, timestamp_literal
from pubsync.functions.links import file_url
from pubsync.functions.text import is_one_of, contains_ignore_case
from pubsync.operators.joins import skew_join
from pubsync.operators.ranking import first_per_key
from pubsync.policy import Policy
from pubsync.sources.tables import Tables

DUE_CRITERIA = ("reportable", "recent", "funded", "affiliated")
FILE_COLUMNS = ("filename", "file_extension", "file_size")
# A record may have several main files; only the first in this sort order is sent.
FILE_ORDER = ("filename", "file_size", "file_extension")


def has_reportable_type(policy: Policy) -> Column:
    """Check whether a work's type must be reported to the agency."""
    return is_one_of("pub_type", policy.reportable_types)


def in_reporting_window(policy: Policy) -> Column:
    """Check whether a work's reporting date is on or after the cutoff, including future dates."""
    return F.col("reporting_date") >= date_literal(policy.cutoff)


def is_repository_record(policy: Policy) -> Column:
    """Check whether a record is from the lab's repository and was created in the lookback window."""
    cutoff = timestamp_literal(policy.cutoff)
    return is_one_of("data_source", [policy.repository_source]) & (
        F.col("created_when") >= cutoff
    )


def is_supplement(policy: Policy) -> Column:
    """Check whether a file is a supplement.

    The result is null for a file without an id, which is thus neither a supplement nor a main file.
    """
    return contains_ignore_case("file_id", policy.supplement_marker)


def is_main_file(policy: Policy) -> Column:
    """Check whether a file has a filename and source URL and is not a supplement."""
    return F.expr("filename IS NOT NULL AND source_url IS NOT NULL") & ~is_supplement(
        policy
    )


def is_out_of_embargo(policy: Policy) -> Column:
    """Check whether a file has no embargo, or one that ended before the as-of date."""
    release_date = F.col("embargo_release_date")
    return release_date.isNull() | (release_date < date_literal(policy.as_of))


def agency_links(tables: Tables, policy: Policy) -> DataFrame:
    """Return links from works to agency grants, with ``funder_name``. Duplicates are preserved."""
    grants = tables.funding_grant.where(
        contains_ignore_case("funder_name", policy.funder_marker)
    )
    return skew_join(tables.grant_publication, grants, "grant_id")


def lab_links(tables: Tables, policy: Policy) -> DataFrame:
    """Return links from works to lab users, with ``primary_group``. Duplicates are preserved."""
    users = tables.staff_user.where(
        contains_ignore_case("primary_group", policy.group_marker)
    )
    return skew_join(tables.publication_user, users, "user_id")


def flag_due(tables: Tables, policy: Policy) -> DataFrame:
    """Flag every work with the four `DUE_CRITERIA`, and ``due`` if all hold. Null means false.

    Links are deduplicated by ``pub_id`` first to avoid join fan-out. When filtering on ``due``, the
    optimizer converts the outer joins to inner joins and pushes the other predicates to the scan.
    """
    works = tables.publications
    for criterion, get_links in {
        "funded": agency_links,
        "affiliated": lab_links,
    }.items():
        linked_ids = (
            get_links(tables, policy)
            .select("pub_id")
            .distinct()
            .withColumn(criterion, F.lit(True))
        )
        works = works.join(linked_ids, "pub_id", "left")
    flagged_works = works.withColumns(
        {
            "reportable": has_reportable_type(policy),
            "recent": in_reporting_window(policy),
        }
    )
    return flagged_works.withColumn("due", F.expr(" AND ".join(DUE_CRITERIA)))


def due_works(tables: Tables, policy: Policy) -> DataFrame:
    """Return recent works of a reportable type that have an agency grant and a lab author."""
    return flag_due(tables, policy).where("due")


def record_details(records: DataFrame) -> DataFrame:
    """Drop or rename the record columns that would collide with work columns in a join."""
    column_renames = {"volume": "record_volume", "issue": "record_issue"}
    return records.drop("conference_name").withColumnsRenamed(column_renames)


def get_latest_records(records: DataFrame, policy: Policy) -> DataFrame:
    """Return each work's current record: the repository record with the highest id."""
    return first_per_key(
        records.where(is_repository_record(policy)), ["pub_id"], [F.desc("record_id")]
    )


def with_current_record(works: DataFrame, tables: Tables, policy: Policy) -> DataFrame:
    """Join each work to its current record, dropping works without one."""
    return works.join(
        record_details(get_latest_records(tables.publication_record, policy)), "pub_id"
    )


def main_files(tables: Tables, policy: Policy) -> DataFrame:
    """Return the main files of all records, including embargoed files."""
    return tables.record_file.where(is_main_file(policy))


def sendable_files(tables: Tables, policy: Policy) -> DataFrame:
    """Return the main files that are not under embargo."""
    return main_files(tables, policy).where(is_out_of_embargo(policy))


def with_files(works: DataFrame, files: DataFrame, policy: Policy) -> DataFrame:
    """Join each work to its record's files and add ``file_url``, dropping works without a file."""
    return skew_join(works, files, "record_id").withColumn(
        "file_url", file_url("repo_id", policy)
    )


def with_distinct_files(
    works: DataFrame, files: DataFrame, policy: Policy, *extra_cols: str
) -> DataFrame:
    """Apply `with_files` to each record's distinct `FILE_COLUMNS` and ``extra_cols`` values."""
    return with_files(
        works, files.select("record_id", *FILE_COLUMNS, *extra_cols).distinct(), policy
    )


def with_first_file(works: DataFrame, files: DataFrame, policy: Policy) -> DataFrame:
    """Join each work to the one file to send. Joining first avoids ranking unrelated files."""
    return first_per_key(with_files(works, files, policy), ["pub_id"], FILE_ORDER)
