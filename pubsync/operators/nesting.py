"""Nest a work's people, sponsors and supplements as sorted arrays, empty rather than null."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubsync.functions import ColumnOrName, coalesce_empty_array
from pubsync.functions.links import supplement_url
from pubsync.functions.people import SPONSOR, role_columns
from pubsync.operators.selection import is_supplement
from pubsync.policy import Policy


def with_child_list(
    parents: DataFrame,
    children: DataFrame,
    join_key: str,
    output_col: str,
    sort_key: ColumnOrName,
    entry: Column,
) -> DataFrame:
    """Add the array ``output_col`` with one entry per child, sorted by ``sort_key``, then entry."""
    # Build the entries first: inside collect_list they would be interpreted, not code-generated.
    entries = children.select(
        join_key, F.struct(sort_key, entry.alias("entry")).alias("ranked")
    )
    child_arrays = entries.groupBy(join_key).agg(
        F.sort_array(F.collect_list("ranked"))["entry"].alias(output_col)
    )
    return parents.join(child_arrays, join_key, "left").withColumn(
        output_col, coalesce_empty_array(output_col)
    )


def is_listed_person(policy: Policy) -> Column:
    """Check whether a person is within the registry's author limit, which also caps array size."""
    return F.col("person_index") < policy.person_index_limit


def with_persons(records: DataFrame, people: DataFrame, policy: Policy) -> DataFrame:
    """Add each record's listed people with their roles, preserving duplicates."""
    entry = F.struct(
        "last_name",
        "first_name",
        "middle_name",
        "email",
        "phone",
        *role_columns("property"),
    )
    listed_people = people.where(is_listed_person(policy))
    return with_child_list(
        records, listed_people, "record_id", "persons", "person_index", entry
    )


def with_sponsors(works: DataFrame, agency_links: DataFrame) -> DataFrame:
    """Add one sponsor entry per grant link, so a funder with two grants appears twice."""
    entry = F.struct(F.lit(SPONSOR).alias("type"), F.col("funder_name").alias("name"))
    return with_child_list(works, agency_links, "pub_id", "sponsors", "grant_id", entry)


def with_supplements(records: DataFrame, files: DataFrame, policy: Policy) -> DataFrame:
    """Add links to supplemental files. URLs are built after the shuffle to keep it small."""
    filename = F.coalesce("filename", F.lit(""))
    entry = F.struct(filename.alias("filename"), "file_extension")
    supplements = files.where(is_supplement(policy))
    nested = with_child_list(
        records, supplements, "record_id", "supplements", filename, entry
    )

    def build_link(file: Column) -> Column:
        url = supplement_url("repo_id", file["filename"], policy)
        return F.struct(
            url.alias("url"), file["file_extension"].alias("file_extension")
        )

    return nested.withColumn("supplements", F.transform("supplements", build_link))
