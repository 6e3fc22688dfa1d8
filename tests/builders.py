"""Builders for small test tables. All names, URLs and replies are synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pubsync.sources.schemas import SCHEMAS

RowsByTable = dict[str, list[dict]]

SENT_AT = datetime(2025, 3, 1, 12)
PDF = b"%PDF-1.7 made up %%EOF"


def make_arrow_table(rows: list[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    column_names = StructType.fromDDL(schema).names
    table = make_arrow_table(
        [dict(zip(column_names, row, strict=True)) for row in rows], schema
    )
    return spark.createDataFrame(table, StructType.fromDDL(schema))


def write_tables(folder: Path, *datasets: RowsByTable) -> Path:
    for name, schema in SCHEMAS.items():
        rows = [row for dataset in datasets for row in dataset.get(name, ())]
        pq.write_table(make_arrow_table(rows, schema), folder / f"{name}.parquet")
    return folder


def file_url(repo_id: str) -> str:
    return f"https://repo.example.org/content/{repo_id}/{repo_id}.pdf"


def record(record_id: int, pub_id: int, **changes) -> dict:
    return {
        "record_id": record_id,
        "pub_id": pub_id,
        "data_source": "repository",
        "repo_id": f"qt{record_id}",
        "doi": f"10.5555/{pub_id}",
        "public_url": f"https://repo.example.org/item/{record_id}",
        "created_when": datetime(2025, 1, 1),
        "modified_when": SENT_AT,
    } | changes


def main_file(record_id: int, **changes) -> dict:
    return {
        "record_id": record_id,
        "file_id": f"qt{record_id}/main",
        "filename": "paper.pdf",
        "file_extension": "pdf",
        "file_size": 1234,
        "source_url": "https://source.example.org/file",
    } | changes


def work(pub_id: int, publication=None, current=None, file=None) -> RowsByTable:
    """Build the rows for a deposited work that is due for reporting, with optional overrides.

    The work's record, grant and user all use ``pub_id`` as their id.
    """
    default_publication = {
        "pub_id": pub_id,
        "title": f"Work {pub_id}",
        "pub_type": "Journal article",
        "reporting_date": date(2025, 3, 5),
        "journal": "J",
    }
    return {
        "publications": [default_publication | (publication or {})],
        "publication_record": [record(pub_id, pub_id, **(current or {}))],
        "record_file": [main_file(pub_id, **(file or {}))],
        "funding_grant": [{"grant_id": pub_id, "funder_name": "USDOE Sample Office"}],
        "grant_publication": [{"grant_id": pub_id, "pub_id": pub_id}],
        "staff_user": [{"user_id": pub_id, "primary_group": "LBL-physics"}],
        "publication_user": [{"pub_id": pub_id, "user_id": pub_id}],
        "file_download": [
            {"file_url": file_url(f"qt{pub_id}"), "http_status": 200, "file_bytes": PDF}
        ],
    }


def make_submission(registry_id: int, work_id: int, **changes) -> dict:
    """Build a ledger row that is up to date for ``work(work_id)``, with optional overrides."""
    return {
        "registry_id": registry_id,
        "pub_id": work_id,
        "date_stamp": SENT_AT.date(),
        "ark": f"ark:/13030/qt{work_id}",
        "doi": f"10.5555/{work_id}",
        "sent_modified_when": SENT_AT,
        "sent_filename": "paper.pdf",
        "sent_size": 1234,
        "media_response_code": 201,
        "media_id": 7,
        "media_file_id": 8,
    } | changes


def reply(
    reply_id: int, stage: str, key: int | None, status: int | None, body, **changes
) -> dict:
    return {
        "reply_id": reply_id,
        "stage": stage,
        "pub_id" if stage == "metadata_create" else "registry_id": key,
        "received_at": datetime(2025, 9, 16),
        "http_status": status,
        "body": json.dumps(body) if isinstance(body, dict | list) else body,
    } | changes


def make_stored_file_response(media_id: int) -> dict:
    return {"files": [{"media_id": media_id, "media_file_id": media_id + 1}]}
