"""Strictly typed access to JSON documents stored in VARIANT columns.

A field of the wrong type is treated as missing. Values are never coerced: ``"7"`` is not an
integer and ``7`` is not a string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pubsync.functions import ColumnOrName


def member(document: ColumnOrName, path: str, data_type: str) -> Column:
    """Return the value at a JSON path if its type matches ``data_type``, else null.

    Supported types are ``string``, ``bigint`` and ``boolean``.
    """
    value = F.try_variant_get(document, path, "variant")
    return F.when(
        F.schema_of_variant(value) == data_type.upper(), value.cast(data_type)
    )


def is_explicit_null(document: ColumnOrName, path: str) -> Column:
    """Return true if the field is an explicit JSON ``null``. A missing field returns false."""
    return F.is_variant_null(F.try_variant_get(document, path, "variant"))


def is_object(document: ColumnOrName) -> Column:
    """Check whether the document is a JSON object. Never returns null."""
    return F.try_variant_get(document, "$", "map<string, variant>").isNotNull()


def elements(document: ColumnOrName, path: str = "$") -> Column:
    """Return the array at a JSON path, or null if the value is missing or not an array."""
    return F.try_variant_get(document, path, "array<variant>")


def with_explicit_null(value: Column) -> Column:
    """Cast to VARIANT so that `to_json` writes a null as ``null`` instead of omitting the field."""
    return F.coalesce(value.cast("variant"), F.expr("parse_json('null')"))
