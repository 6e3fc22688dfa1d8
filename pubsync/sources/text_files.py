"""CSV and JSON Lines I/O for users and external systems. Written values round-trip losslessly."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from pubsync.sources.split_csv import read_csv_records
from pubsync.sources.storage import Folder

ISO_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Escape quotes by doubling them (RFC 4180). Without charToEscapeQuoteEscaping, the reader drops
# NUL characters.
_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "header": True,
    "timestampNTZFormat": ISO_TIMESTAMP_FORMAT,
}
# Nulls are written as unquoted empty fields and empty strings as "". The reader distinguishes them
# only if nullValue is set to something else, so use a sentinel that never occurs in the data.
_UNUSED_NULL_MARKER = uuid.uuid4().hex


def _get_nested_fields(schema: StructType) -> list[StructField]:
    return [
        f for f in schema if isinstance(f.dataType, (ArrayType, MapType, StructType))
    ]


def write_csv(df: DataFrame, folder: Folder) -> DataFrame:
    """Publish ``df`` as CSV with a header and JSON-encoded nested columns, then read it back."""
    serialized_df = df.withColumns(
        {f.name: F.to_json(f.name) for f in _get_nested_fields(df.schema)}
    )
    writer = serialized_df.write.options(
        **_CSV_OPTIONS,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    folder.publish(writer.csv)
    return read_csv(folder, df.schema)


def read_csv(folder: Folder, schema: StructType) -> DataFrame:
    """Read the output of `write_csv`, restoring the original column types."""
    nested_types = {f.name: f.dataType for f in _get_nested_fields(schema)}
    csv_schema = StructType(
        [
            StructField(f.name, StringType()) if f.name in nested_types else f
            for f in schema
        ]
    )
    reader = folder.spark.read.schema(csv_schema).options(
        **_CSV_OPTIONS, lineSep="\n", multiLine=True, nullValue=_UNUSED_NULL_MARKER
    )
    parsed_columns = {
        name: F.from_json(name, data_type) for name, data_type in nested_types.items()
    }
    return reader.csv(folder.path).withColumns(parsed_columns)


def read_csv_as_text(spark: SparkSession, path: str | os.PathLike) -> DataFrame:
    """Read an arbitrary CSV with a header, with all columns as strings and empty fields as null.

    Large files are read in parallel, even with multiline fields, unless their quoting is
    irregular; see `pubsync.sources.split_csv`.
    """
    whole_file_df = spark.read.options(**_CSV_OPTIONS, multiLine=True).csv(
        os.fspath(path)
    )
    if (records_df := read_csv_records(spark, os.fspath(path))) is None:
        return whole_file_df
    schema = ", ".join(f"field_{i} string" for i in range(len(whole_file_df.columns)))
    quote_options = {
        name: _CSV_OPTIONS[name] for name in ("escape", "charToEscapeQuoteEscaping")
    }
    parsed_df = records_df.select(
        F.inline(F.array(F.from_csv("record", schema, quote_options)))
    )
    return parsed_df.toDF(*whole_file_df.columns)


def write_json_if_absent(df: DataFrame, folder: Folder) -> DataFrame:
    """Publish ``df`` as JSON Lines, keeping null fields, unless ``folder`` exists; read it back."""
    if not folder.exists():
        writer = df.write.options(
            ignoreNullFields=False, timestampNTZFormat=ISO_TIMESTAMP_FORMAT
        )
        folder.publish(writer.json)
    reader = folder.spark.read.schema(df.schema).options(
        timestampNTZFormat=ISO_TIMESTAMP_FORMAT
    )
    return reader.json(folder.path)


def write_payload_documents(payloads_df: DataFrame, folder: Folder) -> DataFrame:
    """Publish payloads as JSON Lines partitioned by submission type, then read them back.

    Each line is ``{"request_key": N, "payload": {...}}``, with the payload exactly as it would be
    sent.
    """
    json_line = F.format_string(
        '{"request_key":%d,"payload":%s}', "request_key", "payload"
    )
    writer = payloads_df.select("submission_type", json_line).write.partitionBy(
        "submission_type"
    )
    folder.publish(writer.text)
    reader = folder.spark.read.schema(
        "request_key bigint, payload string, submission_type string"
    )
    return reader.json(folder.path).select("submission_type", "request_key", "payload")
