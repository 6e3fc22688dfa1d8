"""The site's reporting rules: which works are due and how their registry payloads are built."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import Any

FISCAL_YEAR_FIRST_MONTH = 10


@dataclass(frozen=True)
class Links:
    """Base URLs of the systems that payloads and reports link to."""

    work: str = "https://source.example.org/work/"
    content: str = "https://repo.example.org/content/"
    item: str = "https://repo.example.org/item/"
    registry_record: str = "https://registry.example.org/record/"
    doi: str = "https://doi.example.org/"


@dataclass(frozen=True)
class PayloadTemplate:
    """Static content included in every payload, such as the releasing official or site contract.

    List entries are prepended to the work's own. ``members`` holds additional top-level JSON
    fields; the work's value takes precedence on conflict.
    """

    identifiers: Sequence[Mapping[str, Any]] = ()
    persons: Sequence[Mapping[str, Any]] = ()
    organizations: Sequence[Mapping[str, Any]] = ()
    members: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> PayloadTemplate:
        """Build a template from a payload-shaped document, with all fields at the top level."""
        members = dict(document)
        list_fields = (
            members.pop(name, ())
            for name in ("identifiers", "persons", "organizations")
        )
        return cls(*list_fields, members)


@dataclass(frozen=True)
class Policy:
    """Site-specific configuration. No job reads the system clock, so results are reproducible."""

    as_of: date = date(2025, 9, 15)
    fixed_cutoff: date | None = None

    # Eligibility rules. Markers are matched as case-insensitive substrings.
    reportable_types: Sequence[str] = (
        "Book",
        "Chapter",
        "Conference papers",
        "Internet publication",
        "Journal article",
        "Poster",
        "Report",
    )
    funder_marker: str = "USDOE"
    group_marker: str = "lbl"
    supplement_marker: str = "/supp/"
    repository_source: str = "repository"

    # Ledger join keys for detecting already-sent works and for matching updates to their rows.
    sent_keys: Sequence[str] = ("doi", "repo_id")
    update_keys: Sequence[str] = ("doi", "repo_id", "pub_id")
    # Lower ids were issued by the registry's legacy API and cannot be updated.
    first_updatable_id: int = 2568336
    embargo_blocks_media_updates: bool = False

    # Settings for building registry payloads.
    ark_prefix: str = "ark:/13030/"
    report_markers: Sequence[str] = ("LBL", "LBNL")
    report_prefix: str = "LBNL-"
    missing_report_number: str = "None"
    group_author_marker: str = "collaboration"
    person_index_limit: int = 500
    updates_borrow_conference_name: bool = False
    template: PayloadTemplate = field(default_factory=PayloadTemplate)
    links: Links = field(default_factory=Links)

    # The site's registry settings, and the reply field that holds a record's id.
    site_code: str = "LBNLSCH"
    issues_since: date = date(2024, 10, 1)
    search_since: date = date(2024, 6, 1)
    id_member: str = "registry_id"

    @property
    def cutoff(self) -> date:
        """First day of the lookback window; older works and records are excluded.

        Defaults to 1 October two years before ``as_of``, or three years from October to December.
        """
        if self.fixed_cutoff is not None:
            return self.fixed_cutoff
        years_back = 3 if self.as_of.month >= FISCAL_YEAR_FIRST_MONTH else 2
        return date(self.as_of.year - years_back, FISCAL_YEAR_FIRST_MONTH, 1)

    @property
    def fiscal_year_start(self) -> date:
        """The latest 1 October on or before the as-of date."""
        start = date(self.as_of.year, FISCAL_YEAR_FIRST_MONTH, 1)
        return start if start <= self.as_of else start.replace(year=start.year - 1)

    @classmethod
    def from_mapping(cls, settings: Mapping[str, Any]) -> Policy:
        """Build a policy from nested settings, as read from a TOML file."""
        nested = {
            "links": Links(**settings.get("links", {})),
            "template": PayloadTemplate(**settings.get("template", {})),
        }
        return cls(**{**settings, **nested})


DEFAULT_POLICY = Policy()
