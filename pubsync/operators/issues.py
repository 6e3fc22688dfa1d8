"""Select the site's registry records and report those that have issues."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubsync.functions import coalesce_empty_array
from pubsync.functions.dates import date_literal
from pubsync.operators.replies import decode_comments
from pubsync.policy import Policy

# Issue types in report order, each mapped to the field and value that identify it.
# Workflow status SV means that a record was submitted but not yet released.
ISSUE_CONDITIONS = {
    "SV Status": ("workflow_status", "SV"),
    "Hidden": ("hidden_flag", "true"),
}


def is_own_record(policy: Policy) -> Column:
    """Return whether the site owns the record, or null if the owner is missing."""
    return F.col("site_ownership_code") == policy.site_code


def filter_site_records(records: DataFrame, since: date, policy: Policy) -> DataFrame:
    """Return the site's records that were first submitted on or after ``since``."""
    is_recent = F.col("date_first_submitted") >= date_literal(since)
    return records.where(is_own_record(policy) & is_recent)


def site_search_params(since: date, policy: Policy) -> dict[str, str]:
    """Return the registry query parameters equivalent to `filter_site_records`."""
    start_date = since.strftime("%m/%d/%Y")
    return {
        "site_ownership_code": policy.site_code,
        "date_first_submitted_from": start_date,
    }


def issue_search_params(policy: Policy) -> dict[str, dict[str, str]]:
    """Return the registry query parameters for each issue type."""
    base_params = site_search_params(policy.issues_since, policy)
    return {
        issue: base_params | {field: value}
        for issue, (field, value) in ISSUE_CONDITIONS.items()
    }


def flagged_records(records: DataFrame, policy: Policy) -> DataFrame:
    """Return the site's recent records that have issues, one row per record and ``problem``."""
    predicates = {
        issue: f"{field} = '{value}'"
        for issue, (field, value) in ISSUE_CONDITIONS.items()
    }
    flagged = filter_site_records(records, policy.issues_since, policy).where(
        " OR ".join(predicates.values())
    )
    issue_labels = (
        F.when(F.expr(predicate), issue) for issue, predicate in predicates.items()
    )
    return flagged.withColumn(
        "problem", F.explode(F.array_compact(F.array(*issue_labels)))
    )


def with_comments(records: DataFrame, comment_lookups: DataFrame) -> DataFrame:
    """Add ``comments``, defaulting to an empty array if the lookup is missing or unparseable."""
    comments = decode_comments(comment_lookups).selectExpr(
        "request_key AS registry_id", "comments"
    )
    return records.join(comments, "registry_id", "left").withColumn(
        "comments", coalesce_empty_array("comments")
    )


def count_issues(flagged: DataFrame) -> DataFrame:
    """Count ``records`` per ``problem``, with an additional ``Total`` row."""
    counts = [
        F.count_if(F.col("problem") == issue).alias(issue) for issue in ISSUE_CONDITIONS
    ]
    totals = flagged.agg(*counts, F.count("*").alias("Total"))
    return totals.unpivot([], None, "problem", "records")


def section() -> Column:
    """Return the 1-based report section index for a row's ``problem``."""
    return F.array_position(F.lit(list(ISSUE_CONDITIONS)), F.col("problem"))


def format_issue_report(entries: DataFrame) -> DataFrame:
    """Format the issue report as text: summary counts, then one paragraph per entry, in order."""
    counts = (F.count_if(F.col("problem") == issue) for issue in ISSUE_CONDITIONS)
    summary_template = "".join(f"{name}: %d\n" for name in (*ISSUE_CONDITIONS, "Total"))
    summary = entries.agg(
        F.format_string(summary_template, *counts, F.count("*")).alias("text")
    )
    array_columns = {
        "Links": "urls",
        "Audit trail": "audit_lines",
        "Comments": "comment_lines",
    }
    paragraph = F.concat_ws(
        "\n",
        F.format_string("%s: record %d", "problem", "registry_id"),
        "record_url",
        "doi_url",
        *(
            F.when(F.size(c) > 0, F.concat_ws("\n  ", F.lit(f"{heading}:"), c))
            for heading, c in array_columns.items()
        ),
        F.lit(""),
    )
    paragraphs = entries.select(
        section().alias("section"), "registry_id", paragraph.alias("text")
    )
    report = summary.unionByName(paragraphs, allowMissingColumns=True)
    return report.orderBy("section", "registry_id").select("text")
