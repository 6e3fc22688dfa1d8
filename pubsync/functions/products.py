"""Mapping of publication types and identifiers to the registry's codes and formats."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from pubsync.functions import ColumnOrName, column
from pubsync.functions.links import ark
from pubsync.functions.text import (
    normalize_for_comparison,
    contains_ignore_case,
    empty_to_null,
    translate,
)
from pubsync.policy import Policy

# Registry product and conference type codes, keyed by publication type.
PRODUCT_TYPES = {
    "journal article": "JA",
    "internet publication": "JA",
    "conference papers": "CO",
    "poster": "CO",
    "book": "B",
    "chapter": "B",
    "report": "TR",
}
CONFERENCE_TYPES = {"conference papers": "A", "poster": "O"}
# Journal type code for an accepted manuscript, the version stored in the repository.
ACCEPTED_MANUSCRIPT = "AM"

# Maps each type-specific field to the only product type it applies to.
TYPE_SPECIFIC_FIELDS = {
    "journal_type": "JA",
    "journal_name": "JA",
    "volume": "JA",
    "issue": "JA",
    "conference_type": "CO",
    "conference_information": "CO",
}


def product_type(pub_type: ColumnOrName) -> Column:
    """Map a publication type to its registry code, or null if the type is unsupported."""
    return translate(normalize_for_comparison(pub_type), PRODUCT_TYPES)


def type_specific_fields() -> dict[str, Column]:
    """Build the type-specific columns from a work's ``product_type`` and citation fields."""
    values = {
        "journal_type": F.lit(ACCEPTED_MANUSCRIPT),
        "journal_name": F.col("journal_name"),
        "volume": F.col("volume"),
        "issue": F.col("issue"),
        "conference_type": translate(
            normalize_for_comparison("pub_type"), CONFERENCE_TYPES
        ),
        "conference_information": F.coalesce(
            empty_to_null("conference_name"), "journal_name"
        ),
    }
    actual_type = F.col("product_type")
    return {
        name: F.when(actual_type == required_type, values[name])
        for name, required_type in TYPE_SPECIFIC_FIELDS.items()
    }


def report_number(pub_number: ColumnOrName, policy: Policy) -> Column:
    """Return ``pub_number`` if it is a lab report number, else null (e.g. for article numbers)."""
    marker_matches = (
        contains_ignore_case(pub_number, marker) for marker in policy.report_markers
    )
    return F.when(
        reduce(operator.or_, marker_matches, F.lit(False)), column(pub_number)
    )


def prefixed_report_number(number: ColumnOrName, policy: Policy) -> Column:
    """Add the lab's prefix if missing. A null number becomes ``policy.missing_report_number``."""
    number = column(number)
    prefix = F.when(number.startswith(policy.report_prefix), "").otherwise(
        policy.report_prefix
    )
    return F.coalesce(F.concat(prefix, number), F.lit(policy.missing_report_number))


def identifiers(policy: Policy) -> Column:
    """Build the registry's identifier array from a work's ARK, public URL and report number."""
    entries = [
        ("OTHER_ID", ark("repo_id", policy)),
        ("OTHER_ID", F.col("public_url")),
        ("RN", prefixed_report_number("report_number", policy)),
    ]
    return F.array(
        *(
            F.struct(F.lit(id_type).alias("type"), value.alias("value"))
            for id_type, value in entries
        )
    )
