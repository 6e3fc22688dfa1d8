"""Set-based inserts, updates and comparisons for tables with a unique key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, TimestampNTZType

from pubsync.errors import InvalidInput
from pubsync.functions.dates import format_timestamp


def require_unique(rows: DataFrame, key: str, table_name: str) -> None:
    """Raise `InvalidInput` unless ``key`` is filled and unique."""
    violations = rows.groupBy(key).count().where(f"count > 1 OR {key} IS NULL").take(1)
    for value, count in violations:
        display_value = "null" if value is None else value
        raise InvalidInput(
            f"{table_name}.{key} must be filled and unique; {count} row(s) have {display_value}"
        )


def insert_missing(target: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Append the rows whose key is not in ``target``, filling missing columns with null."""
    return target.unionByName(
        rows.join(target, key, "left_anti"), allowMissingColumns=True
    )


def overwrite(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Update rows matched on ``key`` with the column values in ``updates``, including nulls."""
    update_columns = [name for name in updates.columns if name != key]
    joined = target.join(
        updates.select(key, F.struct(*update_columns).alias("_update")), key, "left"
    )
    return joined.selectExpr(
        *(
            (
                f"IF(_update IS NULL, {name}, _update.{name}) AS {name}"
                if name in update_columns
                else name
            )
            for name in target.columns
        )
    )


def _join_changed_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    old = before.select(key, F.struct(*after.columns).alias("old"))
    new = after.select(key, F.struct(*after.columns).alias("new"))
    return new.join(old, key, "left").where("NOT (old <=> new)")


def changed_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``after`` that are new or differ from ``before`` in any column."""
    return _join_changed_rows(before, after, key).select("new.*")


def changed_values(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return one row per key and changed ``column_name``, with old and new values as strings."""

    def format_value(side: str, field: StructField) -> Column:
        value = F.col(f"{side}.{field.name}")
        is_timestamp = isinstance(field.dataType, TimestampNTZType)
        return (
            format_timestamp(value) if is_timestamp else value.cast("string")
        ).alias(f"{side}_value")

    column_diffs = (
        F.struct(
            F.lit(field.name).alias("column_name"),
            format_value("old", field),
            format_value("new", field),
        )
        for field in after.schema
        if field.name != key
    )
    change_type = F.expr("IF(old IS NULL, 'insert', 'update')").alias("effect")
    return (
        _join_changed_rows(before, after, key)
        .select(key, change_type, F.inline(F.array(*column_diffs)))
        .where("NOT (old_value <=> new_value)")
        .select(key, "column_name", "effect", "old_value", "new_value")
    )
