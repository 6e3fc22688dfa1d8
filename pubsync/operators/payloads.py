"""Build, serialize and validate the registry payload for each work."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubsync.functions import people, products
from pubsync.functions.documents import elements, with_explicit_null
from pubsync.operators.candidates import METADATA
from pubsync.policy import Policy

LIST_COLUMNS = ("identifiers", "persons", "organizations")
REQUIRED_COLUMNS = ("site_unique_id", "title", "publication_date", "product_size")
OPTIONAL_COLUMNS = ("doi", "description")
PRODUCT_COLUMNS = ("product_type", *products.TYPE_SPECIFIC_FIELDS)
PAYLOAD_COLUMNS = (
    *REQUIRED_COLUMNS,
    *OPTIONAL_COLUMNS,
    *PRODUCT_COLUMNS,
    *LIST_COLUMNS,
)

# SQL predicates on the payload columns; the registry rejects a payload that matches any of them.
VALIDATION_RULES = {
    "no_title": "coalesce(trim(title), '') = ''",
    "no_size": "coalesce(product_size, 0) <= 0",
    "no_people": "size(persons) = 0 AND NOT exists(organizations, o -> o.type <=> 'AUTHOR')",
    "no_last_name": "exists(persons, p -> p.last_name IS NULL)",
    "null_identifier": "exists(identifiers, i -> i.value IS NULL)",
    "no_journal": "product_type = 'JA' AND coalesce(journal_name, '') = ''",
    "bad_doi": "NOT startswith(doi, '10.')",
}


def with_product_fields(works: DataFrame, policy: Policy) -> DataFrame:
    """Add the product type, its type-specific fields and the identifiers."""
    typed_works = works.withColumn("product_type", products.product_type("pub_type"))
    return typed_works.withColumns(
        {**products.type_specific_fields(), "identifiers": products.identifiers(policy)}
    )


def with_contributors(works: DataFrame, policy: Policy) -> DataFrame:
    """Move group authors out of ``persons`` into ``organizations``, ahead of the ``sponsors``."""
    return works.withColumns(
        {
            "persons": people.extract_individuals("persons", policy),
            "organizations": F.concat(
                people.extract_group_authors("persons", policy), "sponsors"
            ),
        }
    )


def _json_literal(value: Any) -> Column:
    return F.lit(json.dumps(value, default=str))


def _build_payload_json(policy: Policy) -> Column:
    """Serialize the payload to JSON. The array columns must not yet include template entries.

    The registry distinguishes null fields from absent ones, while `to_json` treats all nulls alike.
    Required fields are therefore converted to VARIANT, which can represent a JSON null. Template
    entries are converted too, which preserves fields that the work's own entries do not have.
    """
    fields = {
        name: with_explicit_null(F.col(name))
        for name in (*REQUIRED_COLUMNS, "product_type")
    }
    fields |= {name: F.col(name) for name in OPTIONAL_COLUMNS}
    product_type = F.col("product_type")
    for name, applicable_type in products.TYPE_SPECIFIC_FIELDS.items():
        fields[name] = F.when(
            product_type == applicable_type, with_explicit_null(F.col(name))
        )
    fields |= {name: F.col(name) for name in LIST_COLUMNS}
    fields["identifiers"] = F.transform(
        "identifiers",
        lambda entry: entry.withField("value", with_explicit_null(entry["value"])),
    )

    for name in LIST_COLUMNS:
        if entries := getattr(policy.template, name):
            template_value = elements(F.parse_json(_json_literal(entries)))
            fields[name] = F.concat(
                template_value, elements(F.parse_json(_to_json(fields[name])))
            )
    for name, value in policy.template.members.items():
        template_value = F.parse_json(_json_literal(value))
        work_value = fields.get(name, F.lit(None))
        fields[name] = F.coalesce(work_value.cast("variant"), template_value)
    return _to_json(F.struct(*(value.alias(name) for name, value in fields.items())))


def _to_json(value: Column) -> Column:
    return F.to_json(value, {"ignoreNullFields": "true"})


def _prepend(
    df: DataFrame, array_col: str, entries: Sequence[Mapping[str, Any]]
) -> DataFrame:
    parsed_entries = F.from_json(
        _json_literal(entries), df.schema[array_col].dataType, {"mode": "FAILFAST"}
    )
    return df.withColumn(array_col, F.concat(parsed_entries, array_col))


def with_payload(items: DataFrame, policy: Policy) -> DataFrame:
    """Add the `PAYLOAD_COLUMNS` and their JSON form, ``payload``, to metadata-enriched items."""
    if not policy.updates_borrow_conference_name:
        name = F.expr(f"IF(flow = '{METADATA}', own_conference_name, conference_name)")
        items = items.withColumn("conference_name", name)
    payloads = with_contributors(
        with_product_fields(items, policy), policy
    ).withColumns(
        {
            "site_unique_id": F.col("pub_id"),
            "publication_date": F.col("reporting_date"),
            "product_size": F.col("file_size"),
            "description": F.col("abstract"),
        }
    )
    payloads = payloads.withColumn("payload", _build_payload_json(policy))
    for name in LIST_COLUMNS:
        if entries := getattr(policy.template, name):
            payloads = _prepend(payloads, name, entries)
    return payloads


def with_validation_errors(payloads: DataFrame) -> DataFrame:
    """Add ``faults``, the names of the `VALIDATION_RULES` that each payload violates."""
    violations = (
        F.when(F.expr(condition), name) for name, condition in VALIDATION_RULES.items()
    )
    return payloads.withColumn("faults", F.array_compact(F.array(*violations)))
