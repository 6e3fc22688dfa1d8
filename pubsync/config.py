"""Site configuration, loaded from a single TOML file so staging and production cannot be mixed."""

from __future__ import annotations

import os
import tomllib
from dataclasses import dataclass
from datetime import date
from pathlib import Path
from string import Template
from typing import Any

from pubsync.delivery.http import Endpoint
from pubsync.errors import InvalidInput
from pubsync.policy import Policy
from pubsync.sources.database import Database


@dataclass(frozen=True)
class SiteConfig:
    """Parsed configuration with one field per TOML section. All sections are optional."""

    policy: Policy
    registry: Endpoint | None = None
    source_database: Database | None = None
    ledger_database: Database | None = None

    def __post_init__(self):
        if self.ledger_database and not self.registry:
            raise InvalidInput(
                "[ledger_database] needs [registry]: rehearsals must not reach it"
            )


_CONNECTION_TYPES = {
    "registry": Endpoint,
    "source_database": Database,
    "ledger_database": Database,
}


def _expand_env_vars(value: Any) -> Any:
    """Recursively expand ``${NAME}`` from the environment, so secrets can stay out of the file."""
    if isinstance(value, dict):
        return {name: _expand_env_vars(item) for name, item in value.items()}
    if isinstance(value, list):
        return tuple(_expand_env_vars(item) for item in value)
    try:
        return (
            Template(value).substitute(os.environ) if isinstance(value, str) else value
        )
    except KeyError as error:
        raise InvalidInput(
            f"the environment variable {error.args[0]} is not set"
        ) from None


def load_config(path: str | os.PathLike | None, as_of: date) -> SiteConfig:
    """Load the site configuration. Without a file, use the default policy and no connections."""
    settings = tomllib.loads(Path(path).read_text(encoding="utf-8")) if path else {}
    policy = Policy.from_mapping({**settings.pop("policy", {}), "as_of": as_of})
    if unknown := settings.keys() - _CONNECTION_TYPES.keys():
        raise InvalidInput(f"unknown sections in {path}: {', '.join(sorted(unknown))}")
    connections = {
        name: _CONNECTION_TYPES[name](**_expand_env_vars(section))
        for name, section in settings.items()
    }
    return SiteConfig(policy, **connections)
