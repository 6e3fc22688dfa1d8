"""Helpers for building and parsing URLs and persistent identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pubsync.functions import ColumnOrName
from pubsync.functions.text import normalize_for_grouping
from pubsync.policy import Policy


def link(base_url: str, identifier: ColumnOrName) -> Column:
    """Append the identifier to ``base_url``. Returns null if the identifier is null."""
    return F.concat(F.lit(base_url), identifier)


def ark(repo_id: ColumnOrName, policy: Policy) -> Column:
    """Build a deposit's Archival Resource Key (ARK). A null ID yields just the prefix."""
    return F.concat_ws("", F.lit(policy.ark_prefix), repo_id)


def extract_ark_repo_id(identifier: ColumnOrName, policy: Policy) -> Column:
    """Extract the repository ID from an ARK. The prefix is stripped by length, not validated."""
    return F.substr(identifier, F.lit(len(policy.ark_prefix) + 1))


def file_url(repo_id: ColumnOrName, policy: Policy) -> Column:
    """Build a deposit's download URL. The repository serves a PDF whatever the original format."""
    return F.concat_ws(
        "", F.lit(policy.links.content), repo_id, F.lit("/"), repo_id, F.lit(".pdf")
    )


def supplement_url(
    repo_id: ColumnOrName, filename: ColumnOrName, policy: Policy
) -> Column:
    """Build a supplementary file's download URL. The filename is not URL-encoded."""
    return F.concat_ws(
        "", F.lit(policy.links.content), repo_id, F.lit("/supp/"), filename
    )


def upload_name(url: ColumnOrName) -> Column:
    """Return the upload filename, which is the last segment of the URL."""
    return F.substring_index(url, "/", -1)


def normalize_doi(doi: ColumnOrName, policy: Policy) -> Column:
    """Lowercase a DOI and strip the resolver URL. Returns null if the result is not a DOI."""
    resolver = policy.links.doi.lower()
    normalized = normalize_for_grouping(doi)
    suffix = F.substr(normalized, F.lit(len(resolver) + 1))
    bare_doi = F.when(normalized.startswith(resolver), suffix).otherwise(normalized)
    return F.when(bare_doi.startswith("10."), bare_doi)
