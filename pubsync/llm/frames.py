"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from pubsync.sources.storage import materialize
from pubsync.sources.tables import get_table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
ORIGIN_COLUMNS = ("file", "index")

_MOST_FILES_TO_BROADCAST = 500_000


def read_table(spark: SparkSession, folder: str | os.PathLike, name: str) -> DataFrame:
    """Read the table ``NAME.parquet`` from a corpus folder."""
    return spark.read.parquet(get_table_path(folder, name))


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Embed a few config rows in the query plan as a literal, so reading needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(struct_type)))
    )


def pack_rows(rows: DataFrame, **extra_cols: Column) -> DataFrame:
    """Pack each row into a ``row`` struct and add ``extra_cols`` without name collisions."""
    aliased_cols = (column.alias(name) for name, column in extra_cols.items())
    return rows.select(F.struct("*").alias("row"), *aliased_cols)


def unpack_rows(rows: DataFrame, *extra_cols: str) -> DataFrame:
    """Reverse `pack_rows`, keeping ``extra_cols``, which replace any columns of the same name."""
    field_names = rows.schema["row"].dataType.names
    original_cols = (
        F.col("row")[name].alias(name)
        for name in field_names
        if name.lower() not in extra_cols
    )
    return rows.select(*original_cols, *extra_cols)


def _is_plain_scan(rows: DataFrame) -> bool:
    """Check whether the plan is a Parquet scan with no step that could duplicate or reorder rows."""
    plan = node = rows._jdf.queryExecution().analyzed()
    while node.nodeName() in ("Project", "Filter"):
        node = node.child()
    is_parquet = (
        node.nodeName() == "LogicalRelation" and node.relation().toString() == "parquet"
    )
    return is_parquet and plan.deterministic()


def pack_rows_with_origin(rows: DataFrame) -> DataFrame:
    """Apply `pack_rows` and add a unique key: each row's Parquet ``file`` and its ``index`` in it.

    Input that is not a plain Parquet scan is materialized first, preserving row order.
    """
    packed_df = (
        pack_rows(rows) if _is_plain_scan(rows) else materialize(pack_rows(rows))
    )
    metadata = packed_df.metadataColumn("_metadata")
    return packed_df.select("row", metadata["file_path"], metadata["row_index"]).toDF(
        "row", *ORIGIN_COLUMNS
    )


def with_stored_position(rows: DataFrame) -> DataFrame:
    """Add each row's ``position`` in its table, ordered by source file name and row index.

    Spark does not guarantee file read order, so this column preserves the order of a sorted table.
    Per-file row counts are broadcast, unless there are so many files that a shuffle join is needed.
    """
    packed_df = pack_rows_with_origin(rows)
    row_counts_df = packed_df.groupBy("file").agg((F.max("index") + 1).alias("size"))
    offsets_df = row_counts_df.withColumn(
        "end", F.sum("size").over(Window.orderBy("file"))
    )
    if len(packed_df.inputFiles()) <= _MOST_FILES_TO_BROADCAST:
        offsets_df = F.broadcast(offsets_df)
    joined_df = packed_df.join(offsets_df, "file")
    return unpack_rows(
        joined_df.withColumn("position", F.expr("end - size + index")), "position"
    )
