"""Flatten registry search results from landed JSON files or API responses into tables."""

from __future__ import annotations

import os
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from pubsync.errors import InvalidInput
from pubsync.functions import coalesce_empty_array
from pubsync.functions.documents import elements
from pubsync.functions.registry import media_files
from pubsync.operators.ranking import first_per_key
from pubsync.operators.replies import with_parsed_body
from pubsync.policy import Policy
from pubsync.session import run_concurrently
from pubsync.sources.schemas import SCHEMAS
from pubsync.sources.storage import Folder, materialize


def _wire_schema(policy: Policy) -> StructType:
    return StructType.fromDDL(
        SCHEMAS["registry_record"].replace("registry_id", policy.id_member)
    )


@dataclass(frozen=True)
class SearchResponses:
    """Paginated registry responses to named searches.

    ``pages`` has the columns ``search`` and ``body``, a JSON array of records. ``totals`` has
    ``search`` and ``total``, the record count that the registry reports for that search.
    """

    pages: DataFrame
    totals: DataFrame

    @classmethod
    def landed_in(cls, folder: Folder) -> SearchResponses:
        """Load responses from ``pages/search=NAME`` (one file per page) and ``totals`` (JSON)."""
        pages_df = folder.spark.read.text((folder / "pages").path, wholetext=True)
        search_expr = "search" if "search" in pages_df.columns else "NULL"
        totals_df = folder.spark.read.json(
            (folder / "totals").path, "search string, total bigint"
        )
        return cls(
            pages_df.selectExpr(f"string({search_expr}) AS search", "value AS body"),
            totals_df,
        )

    def listed(self, policy: Policy) -> DataFrame:
        """Explode all pages into one row per record with its ``search``, without validation."""
        parsed_body = F.from_json("body", ArrayType(_wire_schema(policy)))
        # A non-array body becomes one null record, so it fails validation like a record with no ID.
        record_array = F.coalesce(
            F.when(elements("document").isNotNull(), parsed_body), F.array(F.lit(None))
        )
        records_df = with_parsed_body(self.pages).select(
            "search", F.inline(record_array)
        )
        return records_df.withColumnRenamed(policy.id_member, "registry_id")

    def records(self, searches: Iterable[str], policy: Policy) -> DataFrame:
        """Return records deduplicated per ``search``, with that search's count in ``found``.

        Page order and duplicate pages do not affect the result. Raises `InvalidInput` if a page is
        malformed, or if any of ``searches`` has no total or fewer records than its total.
        """
        searches = list(searches)
        records_df = self.listed(policy).where(F.col("search").isin(searches))
        row_hash = F.xxhash64(*records_df.columns)
        deduped_df = materialize(
            first_per_key(records_df, ["search", "registry_id"], [row_hash])
        )

        counts_df = deduped_df.groupBy("search").agg(
            F.count("registry_id").alias("found"), F.count("*")
        )
        expected_df = (
            self.totals.where(F.col("search").isin(searches))
            .groupBy("search")
            .max("total")
        )
        counts_by_search = {
            name: counts
            for name, *counts in expected_df.join(counts_df, "search", "full").collect()
        }
        for name in searches:
            expected_count, valid_count, received_count = counts_by_search.get(
                name, (None, None, None)
            )
            if valid_count != received_count:
                raise InvalidInput(
                    f"the registry did not answer a page of search {name} readably"
                )
            if expected_count is None or (valid_count or 0) < expected_count:
                raise InvalidInput(
                    f"search {name} is incomplete: {valid_count or 0} of {expected_count}"
                )
        return deduped_df.join(
            F.broadcast(counts_df.select("search", "found")), "search"
        )


def explode_child_tables(records_df: DataFrame) -> dict[str, DataFrame]:
    """Explode nested arrays into child tables with one row per element and its position."""

    def explode_array(column_name: str) -> DataFrame:
        return records_df.select(
            "registry_id", F.posexplode(column_name).alias("position", "element")
        )

    files_df = explode_array("media").selectExpr(
        "registry_id",
        "position AS media_position",
        "posexplode(element.files) AS (position, file)",
    )
    return {
        "identifiers": explode_array("identifiers").select(
            "registry_id", "position", "element.*"
        ),
        "media_files": files_df.select(
            "registry_id", "media_position", "position", "file.url"
        ),
        "audit_entries": explode_array("audit_logs").select(
            "registry_id", "position", "element.*"
        ),
    }


def ingest_search_results(
    landing_path: str | os.PathLike, folder: Folder, policy: Policy
) -> DataFrame:
    """Ingest JSON files of record arrays and return a summary of each record with its array sizes.

    Writes ``records``, the tables from `explode_child_tables`, and ``unreadable_files`` to
    ``folder``. The last lists files that were skipped entirely because of a corrupt record or a
    missing ID. Records from overlapping searches are deduplicated, keeping the latest file's copy.
    """
    spark = folder.spark
    reader = spark.read.schema(
        _wire_schema(policy).add("_unreadable", "string")
    ).options(multiLine=True, columnNameOfCorruptRecord="_unreadable")
    parsed_df = materialize(
        reader.json(os.fspath(landing_path))
        .selectExpr(
            "*", "_metadata.file_path", "_metadata.file_modification_time AS landed_at"
        )
        .withColumnRenamed(policy.id_member, "registry_id")
        .withColumn(
            "_unreadable", F.expr("_unreadable IS NOT NULL OR registry_id IS NULL")
        )
    )
    corrupt_files_df = parsed_df.where("_unreadable").select("file_path").distinct()
    valid_df = parsed_df.join(corrupt_files_df, "file_path", "left_anti")
    latest_df = first_per_key(
        valid_df, ["registry_id"], [F.desc("landed_at"), F.desc("file_path")]
    )
    records_df = (folder / "records").write(
        latest_df.drop("_unreadable", "file_path", "landed_at")
    )

    auxiliary_tables = {
        **explode_child_tables(records_df),
        "unreadable_files": corrupt_files_df,
    }
    run_concurrently(
        spark,
        *(partial((folder / name).write, df) for name, df in auxiliary_tables.items()),
    )
    return records_df.select(
        "registry_id",
        "title",
        "site_ownership_code",
        "date_first_submitted",
        "workflow_status",
        "hidden_flag",
        F.size(coalesce_empty_array("identifiers")).alias("identifier_count"),
        F.size(media_files("media")).alias("file_count"),
        F.size(coalesce_empty_array("audit_logs")).alias("audit_count"),
    )
