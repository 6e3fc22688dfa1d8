"""Lazily loaded input tables for jobs."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pubsync.operators.ledger_writes import apply_writes
from pubsync.sources.buckets import BUCKET_KEYS, read_bucket_count, read_bucketed
from pubsync.sources.partitioned_ledger import PartitionedLedger
from pubsync.sources.schemas import LEDGER_TABLE, SCHEMAS
from pubsync.sources.storage import Folder


class Tables:
    """Storage-independent access to the source tables, the ledger and registry data.

    ``load_fn`` is called once per table on first access, so unused tables need not exist.
    If given, ``partitioned_ledger`` overrides the ledger that ``load_fn`` would return.
    """

    publications: DataFrame
    publication_record: DataFrame
    record_file: DataFrame
    record_person: DataFrame
    funding_grant: DataFrame
    grant_publication: DataFrame
    staff_user: DataFrame
    publication_user: DataFrame
    submission_ledger: DataFrame
    registry_record: DataFrame
    registry_reply: DataFrame
    file_download: DataFrame

    def __init__(
        self,
        load_fn: Callable[[str], DataFrame],
        partitioned_ledger: PartitionedLedger | None = None,
    ):
        self._load = load_fn
        self.partitioned_ledger = partitioned_ledger
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name == LEDGER_TABLE and self.partitioned_ledger:
            return self.partitioned_ledger.rows
        if name not in self._opened:
            self._opened[name] = self._load(name)
        return self._opened[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(f"there is no table named {name}")
        return self[name]

    def replace(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the given tables overridden, e.g. with a newly written ledger."""
        if unknown_names := overrides.keys() - SCHEMAS.keys():
            raise ValueError(
                f"there is no table named {', '.join(sorted(unknown_names))}"
            )
        ledger = None if LEDGER_TABLE in overrides else self.partitioned_ledger
        return Tables(
            lambda name: overrides[name] if name in overrides else self[name], ledger
        )

    def with_ledger(self, ledger: PartitionedLedger) -> Tables:
        """Return a copy that uses a partitioned ledger, which jobs update incrementally."""
        return Tables(self.__getitem__, ledger)


TableSource = str | os.PathLike | Tables


def get_table_path(folder: str | os.PathLike, name: str) -> str:
    """Return a table's path in a source folder. It may be a single file or a directory."""
    return f"{os.fspath(folder).rstrip('/')}/{name}.parquet"


def open_tables(spark: SparkSession, source: TableSource) -> Tables:
    """Open a folder's ``NAME.parquet`` tables with their declared schemas.

    If ``source`` is already a `Tables` instance, it is returned unchanged.
    """
    if isinstance(source, Tables):
        return source

    def load_table(name: str) -> DataFrame:
        if name in BUCKET_KEYS and (
            num_buckets := read_bucket_count(Folder(spark, source))
        ):
            return read_bucketed(spark, name, get_table_path(source, name), num_buckets)
        return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(source, name))

    return Tables(load_table)


def publish_next_ledger(
    tables: Tables, writes_df: DataFrame, folder: Folder
) -> DataFrame:
    """Apply the writes and publish the ledger in its current layout, unless already published."""
    if tables.partitioned_ledger:
        return tables.partitioned_ledger.apply(writes_df, folder).rows
    return folder.write_once(lambda: apply_writes(tables.submission_ledger, writes_df))
