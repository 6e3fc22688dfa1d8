"""Mapping of individuals and group authors to the registry's schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pubsync.functions import ColumnOrName, is_true
from pubsync.functions.text import (
    normalize_for_comparison,
    contains_ignore_case,
    translate,
)
from pubsync.policy import Policy

AUTHOR = "AUTHOR"
SPONSOR = "SPONSOR"

# Registry person and contributor types, keyed by the source property that lists the person.
PERSON_TYPES = {
    "authors": AUTHOR,
    "associated-authors": AUTHOR,
    "editors": "CONTRIBUTING",
}
CONTRIBUTOR_TYPES = {"editors": "Editor"}
AUTHOR_PROPERTIES = tuple(
    name for name, person_type in PERSON_TYPES.items() if person_type == AUTHOR
)


def role_columns(source_property: ColumnOrName) -> list[Column]:
    """Build ``type`` and ``contributor_type``. Both are null for unmapped roles (e.g. translators)."""
    property_name = normalize_for_comparison(source_property)
    return [
        translate(property_name, PERSON_TYPES).alias("type"),
        translate(property_name, CONTRIBUTOR_TYPES).alias("contributor_type"),
    ]


def is_group(
    first_name: ColumnOrName, last_name: ColumnOrName, policy: Policy
) -> Column:
    """Check whether the name fields identify a group author that was entered as a person."""
    marker = policy.group_author_marker
    return is_true(
        contains_ignore_case(first_name, marker)
        | contains_ignore_case(last_name, marker)
    )


def extract_individuals(people: ColumnOrName, policy: Policy) -> Column:
    """Return the non-group entries in order, wrapping each email in an array for the registry."""

    def with_email_list(person: Column) -> Column:
        email = person["email"]
        return person.withField("email", F.when(email.isNotNull(), F.array(email)))

    individuals = F.filter(
        people, lambda p: ~is_group(p["first_name"], p["last_name"], policy)
    )
    return F.transform(individuals, with_email_list)


def extract_group_authors(people: ColumnOrName, policy: Policy) -> Column:
    """Return the group entries in order, converted to authoring organizations."""

    def to_organization(group: Column) -> Column:
        # The source system requires a first name, so "." is used as a placeholder.
        first = group["first_name"]
        last = group["last_name"]
        name = F.concat_ws(
            " ", F.when(first != ".", first), F.coalesce(last, F.lit(""))
        )
        return F.struct(F.lit(AUTHOR).alias("type"), name.alias("name"))

    groups = F.filter(
        people, lambda p: is_group(p["first_name"], p["last_name"], policy)
    )
    return F.transform(groups, to_organization)
