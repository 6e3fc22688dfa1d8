"""A ledger range-partitioned by ID, so that write volume scales with the number of changes.

New submissions are concentrated in the last ranges, while updates are spread across all of them.
A range is therefore rewritten only when a significant fraction of it has changed. Until then, its
changed rows are kept in the *patch*, a size-bounded table that overrides base rows by ID on read.

Each version is an immutable folder. It contains its rewritten ranges and its patch as Parquet,
plus a manifest of all ranges in which unchanged ones still reference earlier versions. Retain those
versions, or use `PartitionedLedger.create` to copy the rows into a self-contained folder.
"""

from __future__ import annotations

import json
import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pubsync.errors import InvalidInput
from pubsync.operators.ledger import PRIMARY_KEY, check_key
from pubsync.operators.ledger_writes import apply_writes
from pubsync.sources.storage import Folder, materialize, scratch_scope

ROWS_PER_RANGE = 250_000
# A range is rewritten when more than this fraction of its rows would be in the patch.
MAX_PATCH_FRACTION = 1 / 16
# Cap the patch size so that its IDs can always be broadcast.
MOST_PATCHED_ROWS = 1_000_000
_MANIFEST_FILE = "_ranges.json"


class IdRange(NamedTuple):
    """A partition of IDs from ``start`` up to the next range, with its row count and path."""

    start: float
    rows: int
    path: str


def _with_id_range(rows: DataFrame, range_starts: Sequence[float]) -> DataFrame:
    """Add ``id_range`` using binary search. IDs below the first start go to the first range."""
    if len(range_starts) < 2:
        return rows.withColumn("id_range", F.lit(0))
    splits = [-math.inf, *range_starts[1:], math.inf]
    bucketed_df = Bucketizer(
        splits=splits, inputCol=PRIMARY_KEY, outputCol="id_range"
    ).transform(rows)
    return bucketed_df.withColumn("id_range", F.col("id_range").cast("int"))


def _compute_range_starts(rows: DataFrame, rows_per_range: int) -> set[float]:
    """Return the minimum ID and the boundaries that split the rows into roughly equal ranges."""
    num_ranges = max(math.ceil(rows.count() / rows_per_range), 1)
    return set(
        rows.approxQuantile(
            PRIMARY_KEY, [i / num_ranges for i in range(num_ranges)], 0.05 / num_ranges
        )
    )


def _apply_patch(stored: DataFrame, patch: DataFrame) -> DataFrame:
    unpatched_df = stored.join(
        F.broadcast(patch.select(PRIMARY_KEY)), PRIMARY_KEY, "left_anti"
    )
    return patch.unionByName(unpatched_df)


@dataclass(frozen=True)
class PartitionedLedger:
    """A single ledger version. A range is split when it could exceed twice ``rows_per_range``."""

    folder: Folder
    schema: StructType
    rows_per_range: int
    ranges: Sequence[IdRange]
    patch_path: str | None = None

    @staticmethod
    def is_at(folder: Folder) -> bool:
        """Return whether ``folder`` contains a partitioned ledger version."""
        return (folder / _MANIFEST_FILE).exists()

    @classmethod
    def open(cls, folder: Folder) -> PartitionedLedger:
        """Load the ledger version in ``folder`` from its manifest."""
        manifest = json.loads((folder / _MANIFEST_FILE).read_note())
        ranges = [IdRange(*entry) for entry in manifest["ranges"]]
        schema = StructType.fromJson(manifest["schema"])
        return cls(
            folder, schema, manifest["rows_per_range"], ranges, manifest.get("patch")
        )

    @classmethod
    def create(
        cls, rows: DataFrame, folder: Folder, rows_per_range: int = ROWS_PER_RANGE
    ) -> PartitionedLedger:
        """Write a full ledger as the initial version, unless ``folder`` already contains one."""
        if rows_per_range < 1:
            raise InvalidInput("a range must hold at least one row")
        if not folder.exists():
            range_starts = _compute_range_starts(rows, rows_per_range)
            cls(folder, rows.schema, rows_per_range, [])._publish(rows, range_starts)
        return cls.open(folder)

    @cached_property
    def rows(self) -> DataFrame:
        """The full ledger with the patch applied. Reading it requires no shuffle."""
        base_df = self._stored(range(len(self.ranges)))
        return _apply_patch(base_df, self._patch) if self.patch_path else base_df

    def rows_near(self, writes: DataFrame) -> DataFrame:
        """Return the current rows of only the ranges affected by ``writes``."""
        return self._current(self._counts(writes))

    def apply(self, writes: DataFrame, folder: Folder) -> PartitionedLedger:
        """Apply ``writes`` and publish the next version to ``folder``, unless it already exists.

        Unchanged ranges are neither read nor written. ``writes`` should be materialized.
        """
        if not self.ranges:
            return self.create(
                apply_writes(self.rows, writes), folder, self.rows_per_range
            )
        if not folder.exists():
            change_counts = self._counts(
                writes.select(PRIMARY_KEY)
                .union(self._patch.select(PRIMARY_KEY))
                .distinct()
            )
            patch_indices = self._left_to_patch(change_counts)
            rewrite_counts = {
                i: count for i, count in change_counts.items() if i not in patch_indices
            }
            merged_df = apply_writes(
                self._current(rewrite_counts), self._within(writes, rewrite_counts)
            )
            retained_ranges = [
                id_range
                for i, id_range in enumerate(self.ranges)
                if i not in rewrite_counts
            ]
            with scratch_scope():
                patch = (
                    self._next_patch(writes, patch_indices) if patch_indices else None
                )
                next_version = replace(self, folder=folder, ranges=retained_ranges)
                next_version._publish(
                    merged_df, self._next_starts(merged_df, rewrite_counts), patch
                )
        return self.open(folder)

    def pin(self, folder: Folder) -> PartitionedLedger:
        """Shallow-clone this version to ``folder``, or open the version that is already there."""
        if not folder.exists():
            folder.publish(self._list)
        return self.open(folder)

    @property
    def _starts(self) -> list[float]:
        return [id_range.start for id_range in self.ranges]

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return self.folder.spark.createDataFrame([], self.schema).limit(0)
        return self.folder.spark.read.schema(self.schema).parquet(*paths)

    @cached_property
    def _patch(self) -> DataFrame:
        return self._read([self.patch_path] if self.patch_path else [])

    def _stored(self, range_indices: Collection[int]) -> DataFrame:
        return self._read(
            [
                id_range.path
                for i, id_range in enumerate(self.ranges)
                if i in range_indices
            ]
        )

    def _current(self, range_indices: Collection[int]) -> DataFrame:
        base_df = self._stored(range_indices)
        return (
            _apply_patch(base_df, self._within(self._patch, range_indices))
            if self.patch_path
            else base_df
        )

    def _within(self, rows: DataFrame, range_indices: Collection[int]) -> DataFrame:
        bucketed_df = _with_id_range(rows, self._starts)
        return bucketed_df.where(F.col("id_range").isin(list(range_indices))).drop(
            "id_range"
        )

    def _counts(self, rows: DataFrame) -> dict[int, int]:
        """Count ``rows`` by range index, omitting ranges with no rows."""
        return dict(
            _with_id_range(rows, self._starts).groupBy("id_range").count().collect()
        )

    def _left_to_patch(self, change_counts: Mapping[int, int]) -> set[int]:
        """Select ranges below the rewrite threshold, fewest changes first, up to the patch cap."""
        candidates = (
            i
            for i, count in change_counts.items()
            if count <= MAX_PATCH_FRACTION * self.ranges[i].rows
        )
        sorted_indices = sorted(candidates, key=lambda i: (change_counts[i], i))
        running_totals = accumulate(change_counts[i] for i in sorted_indices)
        return {
            i
            for i, total in zip(sorted_indices, running_totals, strict=True)
            if total <= MOST_PATCHED_ROWS
        }

    def _next_patch(
        self, writes: DataFrame, patch_indices: Collection[int]
    ) -> DataFrame:
        """Build the next patch from these ranges' already patched rows and newly written rows."""
        writes = materialize(self._within(writes, patch_indices))
        write_ids_df = F.broadcast(writes.select(PRIMARY_KEY).distinct())
        matched_df = self._stored(self._counts(writes)).join(
            write_ids_df, PRIMARY_KEY, "left_semi"
        )
        current_df = materialize(
            _apply_patch(matched_df, self._within(self._patch, patch_indices))
        )
        return apply_writes(current_df, writes).select(*self.schema.names)

    def _next_starts(
        self, merged_df: DataFrame, change_counts: Mapping[int, int]
    ) -> set[float]:
        max_rows = 2 * self.rows_per_range
        oversized_indices = [
            i
            for i, count in change_counts.items()
            if self.ranges[i].rows + count > max_rows
        ]
        if not oversized_indices:
            return set(self._starts)
        return {
            *self._starts,
            *_compute_range_starts(
                self._within(merged_df, oversized_indices), self.rows_per_range
            ),
        }

    def _list(self, path: str) -> None:
        manifest = {
            "schema": self.schema.jsonValue(),
            "rows_per_range": self.rows_per_range,
            "ranges": sorted(self.ranges),
            "patch": self.patch_path,
        }
        (Folder(self.folder.spark, path) / _MANIFEST_FILE).write_note(
            json.dumps(manifest)
        )

    def _publish(
        self, rows: DataFrame, boundaries: set[float], patch: DataFrame | None = None
    ) -> None:
        """Publish a version with the retained ranges, new ranges from ``rows``, and ``patch``."""
        range_starts = sorted(boundaries)
        base_path = self.folder.qualified_path
        bucketed_df = _with_id_range(rows, range_starts)

        def write_version(path: str) -> None:
            staging_folder = Folder(self.folder.spark, path)
            sorted_df = bucketed_df.repartition("id_range").sortWithinPartitions(
                "id_range", PRIMARY_KEY
            )
            sorted_df.write.parquet(
                (staging_folder / "ranges").path, partitionBy="id_range"
            )
            check_key(
                written_df := (staging_folder / "ranges").read(bucketed_df.schema)
            )
            row_counts = written_df.groupBy("id_range").count().collect()
            new_ranges = [
                IdRange(range_starts[i], count, f"{base_path}/ranges/id_range={i}")
                for i, count in row_counts
            ]
            if patch is not None:
                (staging_folder / "patch").write_checked(
                    patch.hint("rebalance"), check_key
                )
            patch_path = None if patch is None else f"{base_path}/patch"
            replace(
                self, ranges=[*self.ranges, *new_ranges], patch_path=patch_path
            )._list(path)

        self.folder.publish(write_version)


def read_ledger(folder: Folder, schema: str | None = None) -> DataFrame:
    """Read the ledger in ``folder``, whether it is partitioned or a plain table."""
    if PartitionedLedger.is_at(folder):
        return PartitionedLedger.open(folder).rows
    return folder.read(schema)
