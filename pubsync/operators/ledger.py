"""Ledger column definitions and the expressions that populate them from a run's outcomes.

Outcomes have one row per ``registry_id``. `pubsync.operators.ledger_writes` converts them to a
change table; the functions here that take a ledger apply them directly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubsync.functions.dates import (
    MICROS_PER_MILLISECOND,
    truncate_timestamp,
    date_literal,
)
from pubsync.functions.links import ark, extract_ark_repo_id
from pubsync.functions.text import placeholder_to_null
from pubsync.operators.merge import insert_missing, overwrite, require_unique
from pubsync.operators.ranking import first_per_key
from pubsync.policy import Policy

PRIMARY_KEY = "registry_id"
METADATA_COLUMNS = (
    "pub_id",
    "ark",
    "repo_id",
    "doi",
    "report_number",
    "sent_modified_when",
)
MEDIA_OUTCOME_COLUMNS = ("media_response_code", "media_id", "media_file_id")
UPLOAD_COLUMNS = ("sent_filename", "sent_size", *MEDIA_OUTCOME_COLUMNS)
MEDIA_COLUMNS = (*UPLOAD_COLUMNS, "media_id_deleted")


def check_key(ledger: DataFrame) -> None:
    """Fail if the ledger has a duplicate primary key, since every merge would multiply that row."""
    require_unique(ledger, PRIMARY_KEY, "submission_ledger")


def staged(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Select the eleven columns that determine what a run sends, normalized for comparison."""
    return ledger.select(
        PRIMARY_KEY,
        "pub_id",
        "doi",
        extract_ark_repo_id("ark", policy).alias("repo_id"),
        truncate_timestamp("sent_modified_when", MICROS_PER_MILLISECOND).alias(
            "sent_modified_when"
        ),
        "sent_filename",
        "sent_size",
        *MEDIA_OUTCOME_COLUMNS,
        F.when(F.col("media_id_deleted"), True).alias("media_id_deleted"),
    )


def sent_metadata_columns(policy: Policy) -> list[Column | str]:
    """Return the primary key and `METADATA_COLUMNS` expressions for an accepted request."""
    return [
        PRIMARY_KEY,
        "pub_id",
        ark("repo_id", policy).alias("ark"),
        *(
            placeholder_to_null(name).alias(name)
            for name in ("repo_id", "doi", "report_number")
        ),
        F.col("modified_when").alias("sent_modified_when"),
    ]


def sent_upload_columns() -> dict[str, Column]:
    """Return the `UPLOAD_COLUMNS` expressions for a decoded upload."""
    file_columns = {
        "sent_filename": placeholder_to_null("filename"),
        "sent_size": F.col("file_size"),
    }
    return file_columns | {name: F.col(name) for name in MEDIA_OUTCOME_COLUMNS}


def get_rows_to_insert(accepted: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the accepted work with the lowest ``pub_id`` for each ID not yet in the ledger."""
    return first_per_key(accepted, [PRIMARY_KEY], ["pub_id"]).join(
        ledger, PRIMARY_KEY, "left_anti"
    )


def insert_submissions(
    ledger: DataFrame, accepted: DataFrame, policy: Policy
) -> DataFrame:
    """Insert a row, stamped with the as-of date, for each accepted work whose ID is new."""
    rows = accepted.select(
        *sent_metadata_columns(policy), date_literal(policy.as_of).alias("date_stamp")
    )
    return insert_missing(ledger, rows, PRIMARY_KEY)


def record_uploads(ledger: DataFrame, uploads: DataFrame) -> DataFrame:
    """Record each file and its outcome. A failure clears the media IDs, so a retry is a create."""
    return overwrite(
        ledger,
        uploads.withColumns(sent_upload_columns()).select(PRIMARY_KEY, *UPLOAD_COLUMNS),
        PRIMARY_KEY,
    )


def lacks_doi(policy: Policy) -> Column:
    """Return whether a submission from this fiscal year has neither its own nor a registry DOI."""
    in_fiscal_year = F.col("date_stamp") >= date_literal(policy.fiscal_year_start)
    return F.expr("doi IS NULL AND registry_doi IS NULL") & in_fiscal_year
