"""Plans that build each work's registry payload, in full or by section."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubsync.functions.text import translate
from pubsync.operators import citations, nesting, payloads, selection
from pubsync.operators.candidates import SUBMISSION_TYPES, pending_items
from pubsync.policy import DEFAULT_POLICY, PayloadTemplate, Policy
from pubsync.sources.storage import OutputPath, resolve_job_folder, materialize
from pubsync.sources.tables import TableSource, Tables, open_tables
from pubsync.sources.text_files import write_payload_documents

# Sample template covering every kind of field, for trying out templating before a site has its own.
EXAMPLE_TEMPLATE = {
    "site_ownership_code": "LBNLSCH",
    "access": ["OPEN"],
    "title": "Untitled",
    "description": "No abstract",
    "volume": "0",
    "identifiers": [{"type": "CONTRACT", "value": "X-700"}],
    "persons": [
        {"type": "RELEASE", "last_name": "Desk", "email": ["desk@example.org"]}
    ],
    "organizations": [{"type": "RESEARCHING", "name": "Example Lab", "code": 7}],
}

_PAYLOAD_KEY = ("submission_type", "request_key")
_TEMPLATED_FIELDS_SCHEMA = """
    site_ownership_code string, access array<string>, title string, description string,
    volume string, identifiers array<struct<type: string, value: string>>,
    persons array<struct<
        last_name: string, first_name: string, middle_name: string, email: array<string>,
        phone: string, type: string, contributor_type: string>>,
    organizations array<struct<type: string, name: string, code: bigint>>"""


def citation_fields(
    spark: SparkSession, source: TableSource, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return journal, volume, issue, report number, conference and dates per work with a record."""
    citation_cols = (
        "journal_name",
        "volume",
        "issue",
        "report_number",
        "conference_name",
    )
    works = citations.get_works_with_citations(open_tables(spark, source), policy)
    return works.select("pub_id", *citation_cols, *citations.DATE_COLUMNS)


def product_fields(
    spark: SparkSession, source: TableSource, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each work's registry product type, type-specific fields and identifiers."""
    works = citations.get_works_with_citations(open_tables(spark, source), policy)
    products = payloads.with_product_fields(works, policy)
    return products.select("pub_id", *payloads.PRODUCT_COLUMNS, "identifiers")


def record_people(
    spark: SparkSession, source: TableSource, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each record with its ordered authors and editors and their registry roles."""
    tables = open_tables(spark, source)
    records = tables.publication_record.select("record_id")
    return nesting.with_persons(records, tables.record_person, policy)


def work_sponsors(
    spark: SparkSession, source: TableSource, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each work with one sponsor entry per agency grant."""
    tables = open_tables(spark, source)
    works = tables.publications.select("pub_id")
    return nesting.with_sponsors(works, selection.agency_links(tables, policy))


def record_supplements(
    spark: SparkSession, source: TableSource, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each record with links to its supplemental files."""
    tables = open_tables(spark, source)
    records = nesting.with_supplements(
        tables.publication_record, tables.record_file, policy
    )
    return records.select("record_id", "supplements")


def payload_contributors(
    spark: SparkSession, source: TableSource, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each work's ``persons`` (individuals) and ``organizations`` (groups and sponsors)."""
    tables = open_tables(spark, source)
    current_records = selection.with_current_record(tables.publications, tables, policy)
    current_records = current_records.select("pub_id", "record_id")
    works = nesting.with_sponsors(
        current_records, selection.agency_links(tables, policy)
    )
    people = tables.record_person.join(current_records, "record_id", "left_semi")
    works = nesting.with_persons(works, people, policy)
    return payloads.with_contributors(works, policy).select(
        "pub_id", "persons", "organizations"
    )


def pending_payloads(tables: Tables, policy: Policy) -> DataFrame:
    """Build the payload of each pending new submission and metadata update, as columns and JSON."""
    items = materialize(pending_items(tables, policy, SUBMISSION_TYPES.keys()))
    payload_rows = payloads.with_payload(
        citations.enrich_with_details(items, tables, policy), policy
    )
    submissions = payload_rows.withColumn(
        "submission_type", translate(F.col("flow"), SUBMISSION_TYPES)
    )
    return submissions.select(*_PAYLOAD_KEY, *payloads.PAYLOAD_COLUMNS, "payload")


def submission_payloads(
    spark: SparkSession, source: TableSource, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the nested payload of each new submission and metadata update, template entries first."""
    return pending_payloads(open_tables(spark, source), policy).drop("payload")


def payload_validation(
    spark: SparkSession,
    source: TableSource,
    policy: Policy = DEFAULT_POLICY,
    output: OutputPath = None,
) -> DataFrame:
    """Quarantine payloads that the registry would reject, returning one row per validation error.

    A single write partitions the payloads into ``standing=ready`` and ``standing=quarantined``.
    """
    validated = payloads.with_validation_errors(
        pending_payloads(open_tables(spark, source), policy)
    )
    status = F.expr("IF(size(faults) = 0, 'ready', 'quarantined')")
    folder = resolve_job_folder(spark, "payload_validation", output)
    stored = folder.write(
        validated.withColumn("standing", status), partition_by="standing"
    )
    return stored.where("standing = 'quarantined'").selectExpr(
        *_PAYLOAD_KEY, "explode(faults) AS fault", "site_unique_id AS pub_id"
    )


def dry_run_export(
    spark: SparkSession,
    source: TableSource,
    policy: Policy = DEFAULT_POLICY,
    output: OutputPath = None,
) -> DataFrame:
    """Write the pending JSON documents without sending them, then read them back and return them."""
    pending = pending_payloads(open_tables(spark, source), policy)
    documents = write_payload_documents(
        pending, resolve_job_folder(spark, "dry_run_export", output)
    )
    field_names = F.sort_array(F.json_object_keys("payload")).alias("member_names")
    return documents.select(*_PAYLOAD_KEY, field_names, "payload")


def templated_payloads(
    spark: SparkSession,
    source: TableSource,
    policy: Policy = DEFAULT_POLICY,
    output: OutputPath = None,
    template: Mapping[str, Any] = EXAMPLE_TEMPLATE,
) -> DataFrame:
    """Write the documents using ``template``, and return the fields it affects.

    ``template`` replaces the policy's template and may contain any fields. Its list entries are
    prepended to the work's. For other fields, the work's value overrides the template's, even if null.
    """
    templated_policy = replace(policy, template=PayloadTemplate.from_document(template))
    documents = dry_run_export(spark, source, templated_policy, output)
    parsed = documents.withColumn(
        "members", F.from_json("payload", _TEMPLATED_FIELDS_SCHEMA)
    )
    return parsed.select(*_PAYLOAD_KEY, "member_names", "members.*", "payload")
