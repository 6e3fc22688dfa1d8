"""Incremental reporting of funded publications to a registry, on Apache Spark.

A lab stores its publications ("works") in a source system and must report the agency-funded ones
to the agency's registry. A ledger tracks what has been submitted. The jobs in this package find
pending submissions, send them, merge the outcomes into the ledger and reconcile all three systems.
"""

from pubsync.policy import Links, PayloadTemplate, Policy
from pubsync.sources.tables import Tables

__all__ = ["Links", "PayloadTemplate", "Policy", "Tables"]
