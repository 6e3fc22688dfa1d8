"""Reports on the site's records in the registry."""

from __future__ import annotations

from fractions import Fraction
from urllib.parse import urlencode

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pubsync.delivery.outbox import build_lookup_requests
from pubsync.delivery.registry import RecordedRegistry, Registry
from pubsync.delivery.searches import (
    PAGE_ROWS,
    RangeSearch,
    Searches,
    plan_date_ranges,
    build_initial_ranges,
)
from pubsync.errors import InvalidInput
from pubsync.functions import first_matching_label, coalesce_empty_array
from pubsync.functions import registry as fields
from pubsync.functions.dates import (
    MICROS_PER_MILLISECOND,
    date_literal,
    floor_div,
    from_micros,
)
from pubsync.functions.documents import is_explicit_null, is_object, member
from pubsync.functions.links import link
from pubsync.operators import issues, replies
from pubsync.operators.ranking import first_per_key
from pubsync.operators.sequences import summarize_distribution
from pubsync.policy import DEFAULT_POLICY, Policy
from pubsync.session import run_concurrently
from pubsync.sources.registry_export import SearchResponses
from pubsync.sources.storage import Folder, OutputPath, resolve_job_folder, materialize
from pubsync.sources.tables import TableSource, open_tables

# JSON fields of a record lookup that are upserted into the local copy, mapped to their types.
REFRESHED_FIELDS = {
    "doi": "string",
    "workflow_status": "string",
    "hidden_flag": "boolean",
}


def _build_issue_entries(
    flagged: DataFrame,
    registry: Registry,
    folder: Folder,
    policy: Policy,
    *extra_columns: str,
) -> DataFrame:
    """Fetch comments for records with a ``problem`` and return formatted entries in report order."""
    lookups = registry.deliver(
        build_lookup_requests(flagged, replies.COMMENT_LOOKUP, policy),
        [replies.COMMENT_LOOKUP],
        folder / "comment_lookups",
    )
    ordered = issues.with_comments(flagged, lookups).orderBy(
        issues.section(), "registry_id"
    )
    return ordered.select(
        "problem",
        "registry_id",
        *extra_columns,
        link(policy.links.registry_record, "registry_id").alias("record_url"),
        link(policy.links.doi, "doi").alias("doi_url"),
        fields.record_urls(policy).alias("urls"),
        F.transform(coalesce_empty_array("audit_logs"), fields.audit_line).alias(
            "audit_lines"
        ),
        F.transform("comments", fields.comment_line).alias("comment_lines"),
    )


def issue_report(
    spark: SparkSession,
    source: TableSource,
    policy: Policy = DEFAULT_POLICY,
    output: OutputPath = None,
    registry: Registry | None = None,
) -> DataFrame:
    """Report the site's unreleased and hidden records with their URLs, audit trail and comments.

    Writes the ``report``, unreleased records first, and its ``counts``.
    """
    tables = open_tables(spark, source)
    folder = resolve_job_folder(spark, "issue_report", output)
    flagged = issues.flagged_records(tables.registry_record, policy)
    report = _build_issue_entries(
        flagged, registry or RecordedRegistry(tables), folder, policy
    )
    saved_report, _ = run_concurrently(
        spark,
        lambda: (folder / "report").write_once(lambda: report),
        lambda: (folder / "counts").write_once(lambda: issues.count_issues(flagged)),
    )
    return saved_report


def report_searched_issues(
    responses: SearchResponses,
    registry: Registry,
    policy: Policy = DEFAULT_POLICY,
    output: OutputPath = None,
) -> DataFrame:
    """Build `issue_report` from responses to `issues.issue_search_params`, without a registry copy.

    Each row also includes its search's result count as ``found``. Writes the ``report`` and its
    ``text`` version; neither is written if a search response is malformed or incomplete.
    """
    flagged = responses.records(issues.ISSUE_CONDITIONS, policy).withColumnRenamed(
        "search", "problem"
    )
    folder = resolve_job_folder(flagged.sparkSession, "issue_report", output)
    entries = _build_issue_entries(flagged, registry, folder, policy, "found")
    report = (folder / "report").write_once(lambda: entries)
    if not (folder / "text").exists():
        (folder / "text").publish(issues.format_issue_report(report).write.text)
    return report


def registry_counts(
    spark: SparkSession, source: TableSource, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the issue report's summary counts without lookups; a record can have both problems."""
    records = open_tables(spark, source).registry_record
    return issues.count_issues(issues.flagged_records(records, policy))


def search_registry(
    spark: SparkSession,
    registry: Registry,
    policy: Policy = DEFAULT_POLICY,
    output: OutputPath = None,
    searches: Searches | None = None,
    plan: DataFrame | None = None,
) -> DataFrame:
    """Fetch registry records into ``records``, an input table for the reports in this module.

    The default search covers all the site's records since ``policy.search_since``. It needs fewer
    requests when given a ``plan`` built by `registry_search_plan` from an earlier copy. Nothing is
    published unless every search is complete; a restart fetches only what is still missing.
    """
    if searches and plan is not None:
        raise InvalidInput("a plan fits only the default search")
    searches = searches or {
        "site": issues.site_search_params(policy.search_since, policy)
    }
    if plan is None:
        ranges = build_initial_ranges(spark, searches)
    else:
        query_string = urlencode({"site_ownership_code": policy.site_code})
        ranges = plan.withColumns(
            {"search": F.lit("site"), "terms": F.lit(query_string)}
        )
    folder = resolve_job_folder(spark, "registry_search", output)
    folder.claim("searches.txt", repr(searches))
    responses = RangeSearch(registry, policy).fetch(ranges, folder / "searches")
    search_results = responses.records(searches, policy)
    records = first_per_key(search_results, ["registry_id"], ["search"]).drop(
        "search", "found"
    )
    return (folder / "records").write_once(lambda: records)


def registry_search_plan(
    spark: SparkSession,
    source: TableSource,
    policy: Policy = DEFAULT_POLICY,
    page_rows: int = PAGE_ROWS,
) -> DataFrame:
    """Plan the next search for the site's records as date ranges that each fit on one page.

    Each range includes its number of ``records`` in the local copy and the ``pages`` they fill.
    A range needs multiple pages only when a single day exceeds the page size.
    """
    site_records = open_tables(spark, source).registry_record.where(
        issues.is_own_record(policy)
    )
    page_count = F.expr(f"greatest((records - 1) DIV {page_rows:d} + 1, 1)")
    return plan_date_ranges(site_records, policy.search_since, page_rows).withColumn(
        "pages", page_count
    )


def registry_search_count(
    spark: SparkSession, source: TableSource, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count records for ``policy.site_code`` since ``policy.search_since``, by status and in total."""
    records = open_tables(spark, source).registry_record
    site_records = issues.filter_site_records(records, policy.search_since, policy)
    by_status = site_records.groupBy("workflow_status").agg(
        F.count("*").alias("records")
    )
    total_row = by_status.selectExpr(
        "true AS is_total", "coalesce(sum(records), 0) AS records"
    )
    status_rows = by_status.selectExpr(
        "false AS is_total", "workflow_status", "records"
    )
    return status_rows.unionByName(total_row, allowMissingColumns=True)


def registry_record_urls(
    spark: SparkSession, source: TableSource, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each record's distinct URLs from its identifiers, site URL and media files."""
    records = open_tables(spark, source).registry_record
    return records.select("registry_id", fields.record_urls(policy).alias("urls"))


def registry_audit_lines(spark: SparkSession, source: TableSource) -> DataFrame:
    """Format each record's audit trail as readable lines, in stored order."""
    records = open_tables(spark, source).registry_record
    entries = records.select(
        "registry_id", F.posexplode("audit_logs").alias("line_no", "entry")
    )
    return entries.select(
        "registry_id", "line_no", fields.audit_line(F.col("entry")).alias("line")
    )


def _comment_threads(spark: SparkSession, source: TableSource) -> DataFrame:
    return replies.comment_threads(open_tables(spark, source).registry_reply)


def registry_comment_lines(spark: SparkSession, source: TableSource) -> DataFrame:
    """Format each record's most recently fetched comments as readable lines, in stored order."""
    comment = F.col("comment")
    return (
        _comment_threads(spark, source)
        .select("registry_id", F.posexplode("comments").alias("line_no", "comment"))
        .withColumns(
            {
                "state_label": fields.comment_state_label(comment),
                "line": fields.comment_line(comment),
            }
        )
        .drop("comment")
    )


def open_comment_issues(
    spark: SparkSession, source: TableSource, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find records with an issue opened since the last closing comment, and its age in days."""
    threads = _comment_threads(spark, source).select(
        "registry_id",
        F.reverse(fields.build_timeline("comments", "date_added", "state")).alias(
            "newest"
        ),
    )
    last_close_index = F.expr("nullif(array_position(newest.kind, 'C'), 0) - 1")
    return (
        threads.select(
            "registry_id", last_close_index.alias("closed_at"), F.posexplode("newest")
        )
        .where("col.kind = 'O' AND coalesce(pos < closed_at, true)")
        .groupBy("registry_id")
        .agg(
            F.count("*").alias("open_comments"),
            from_micros(F.min("col.micros")).alias("open_since"),
        )
        .withColumn("days_open", F.datediff(date_literal(policy.as_of), "open_since"))
    )


def audit_step_durations(spark: SparkSession, source: TableSource) -> DataFrame:
    """Compute counts and exact duration quantiles for transitions between registry workflow steps."""
    timeline = fields.build_timeline("audit_logs", "audit_date", "type")
    steps = open_tables(spark, source).registry_record.select(
        "registry_id",
        F.filter(timeline, lambda step: step["kind"].isNotNull()).alias("steps"),
    )
    start_ms, end_ms = (
        floor_div(F.expr(f"{step}.micros"), MICROS_PER_MILLISECOND)
        for step in ("get(steps, pos - 1)", "col")
    )
    group_keys = ["from_type", "to_type"]
    transitions = materialize(
        steps.select("*", F.posexplode("steps"))
        .where("pos > 0")
        .withColumn("millis", end_ms - start_ms)
        .selectExpr(
            "registry_id",
            "get(steps, pos - 1).kind AS from_type",
            "col.kind AS to_type",
            "millis",
        )
    )
    quantiles = {
        "median_ms": Fraction(1, 2),
        "p90_ms": Fraction(9, 10),
        "max_ms": Fraction(1),
    }
    record_counts = transitions.groupBy(*group_keys).agg(
        F.count_distinct("registry_id").alias("records")
    )
    durations = summarize_distribution(
        transitions, group_keys, "millis", quantiles
    ).join(record_counts, group_keys)
    return durations.selectExpr(*group_keys, "count AS moves", "records", *quantiles)


def unreleased_by_day(
    spark: SparkSession, source: TableSource, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count the site's submitted, released and waiting records for each day before the as-of date."""
    start_date = policy.issues_since
    submitted_date = F.col("date_first_submitted")
    records = issues.filter_site_records(
        open_tables(spark, source).registry_record, start_date, policy
    )
    release_date = from_micros(fields.first_audit_micros("audit_logs", "RELEASE")).cast(
        "date"
    )
    events = records.select(submitted_date, release_date.alias("logged")).selectExpr(
        """stack(2,
            date_first_submitted, 1, 0,
            IF(logged < date_first_submitted, date_first_submitted, logged), 0, 1
        ) AS (report_day, submitted, released)"""
    )
    date_spine = spark.range((policy.as_of - start_date).days, numPartitions=1).select(
        F.date_add(date_literal(start_date), F.col("id").cast("int")),
        F.lit(0),
        F.lit(0),
    )
    daily_counts = (
        events.where(F.col("report_day") < date_literal(policy.as_of))
        .union(date_spine)
        .groupBy("report_day")
        .agg(F.sum("submitted").alias("submitted"), F.sum("released").alias("released"))
    )
    # The unpartitioned window is safe: its input is one row per day, regardless of record count.
    backlog = F.sum(F.expr("submitted - released")).over(Window.orderBy("report_day"))
    return daily_counts.withColumn("waiting", backlog)


def registry_lookup_refresh(
    spark: SparkSession, source: TableSource, output: OutputPath = None
) -> DataFrame:
    """Upsert each record's latest valid lookup into the local copy of the registry.

    An explicit null overwrites the stored value; a missing or wrongly typed field leaves it unchanged.
    Writes the refreshed ``records``, each with its ``effect``, and the ``unusable_lookups``.
    """
    tables = open_tables(spark, source)
    reply_log = replies.filter_by_stage(tables.registry_reply, [replies.RECORD_LOOKUP])
    lookups = replies.with_parsed_body(reply_log)
    is_valid = F.expr("registry_id IS NOT NULL AND http_status <=> 200") & is_object(
        "document"
    )

    def extract_field_update(name: str, data_type: str) -> Column:
        value = member("document", f"$.{name}", data_type)
        is_provided = value.isNotNull() | is_explicit_null("document", f"$.{name}")
        return F.when(is_provided, F.struct(value.alias("value"))).alias(
            f"given_{name}"
        )

    updates = lookups.where(is_valid).select(
        "registry_id",
        "reply_id",
        *(extract_field_update(*entry) for entry in REFRESHED_FIELDS.items()),
    )
    latest_updates = first_per_key(updates, ["registry_id"], [F.desc("reply_id")])
    new_values = {
        n: F.expr(f"IF(given_{n} IS NULL, {n}, given_{n}.value)")
        for n in REFRESHED_FIELDS
    }
    is_unchanged = F.struct(*REFRESHED_FIELDS) == F.struct(
        *(v.alias(n) for n, v in new_values.items())
    )
    effect = first_matching_label(
        {"inserted": F.isnull("known"), "unchanged": is_unchanged}, "updated"
    )
    records = tables.registry_record.drop("effect")
    refreshed = (
        records.withColumn("known", F.lit(True))
        .join(latest_updates, "registry_id", "full")
        .withColumns({**new_values, "effect": effect})
        .select(*records.columns, "effect")
    )

    folder = resolve_job_folder(spark, "registry_lookup_refresh", output)
    invalid_lookups = lookups.where(~is_valid).drop("document").distinct()
    saved_records, _ = run_concurrently(
        spark,
        lambda: (folder / "records").write(refreshed),
        lambda: (folder / "unusable_lookups").write(invalid_lookups),
    )
    return saved_records.select("registry_id", *REFRESHED_FIELDS, "effect")
