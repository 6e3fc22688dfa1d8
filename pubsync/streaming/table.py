"""A merge-on-read Parquet table that a stream updates one micro-batch at a time."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubsync.operators.ranking import first_per_key
from pubsync.sources.storage import Folder


@dataclass(frozen=True)
class StreamTable:
    """A table that stores each batch's changes under its batch id, making writes idempotent.

    With ``keys``, rows are upserted, or deleted if their ``removed`` column is true; without keys,
    rows are appended. Compaction is tiered: every ``compact_every`` batches are merged into one
    partition, every ``compact_every`` of those are merged again, and so on. Each row is thus
    rewritten only a logarithmic number of times, and a reader opens only a few partitions per tier.
    """

    folder: Folder
    schema: str
    keys: Sequence[str] = ()
    compact_every: int = 32

    def apply(self, changes_df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's changes unless already written, and return the stored changes."""
        batch_dir = self.folder / f"kind=changes/batch={batch_id}"
        if batch_dir.exists():
            # A stateful stream commits its state only when the batch is fully consumed.
            changes_df.write.format("noop").mode("append").save()
        else:
            batch_dir.publish(changes_df.write.parquet)
        compacted_dir = self.folder / f"kind=merged/batch={batch_id}"
        span = self._span(batch_id)
        if span > 1 and not compacted_dir.exists():
            compacted_dir.write(self._latest(self._parts(after=batch_id - span)))
        return batch_dir.read(self.schema)

    def replace(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a full snapshot as of a batch unless it exists, and return the stored snapshot."""
        return (self.folder / f"kind=whole/batch={batch_id}").write_once(lambda: rows)

    def start_from(self, rows: DataFrame) -> DataFrame:
        """Initialize a new table with ``rows``, and return the table's initial snapshot."""
        return self.replace(rows, -1)

    def _span(self, batch_id: int) -> int:
        """Return the number of batches, ending with this one, to compact once it is written."""
        span = 1
        while (batch_id + 1) % (span * self.compact_every) == 0:
            span *= self.compact_every
        return span

    def _parts(self, after: float = -math.inf) -> list[str]:
        """Return the minimal set of partition paths covering all batch ids greater than ``after``."""
        kind_by_batch_id = {
            int(match[1]): kind
            for kind in ("changes", "merged", "whole")
            for name in (self.folder / f"kind={kind}").names()
            if (match := re.fullmatch(r"batch=(-?\d+)", name))
        }
        paths, max_uncovered_id = [], math.inf
        for batch_id, kind in sorted(kind_by_batch_id.items(), reverse=True):
            if after < batch_id <= max_uncovered_id:
                paths.append((self.folder / f"kind={kind}/batch={batch_id}").path)
                if kind == "whole":
                    break
                max_uncovered_id = batch_id - (
                    self._span(batch_id) if kind == "merged" else 1
                )
        return paths

    def _latest(self, paths: list[str]) -> DataFrame:
        """Read the partitions, keeping the latest row per key (if keyed), including tombstones."""
        schema = f"{self.schema}, removed boolean, kind string, batch bigint"
        reader = self.folder.spark.read.schema(schema).option(
            "basePath", self.folder.path
        )
        df = reader.parquet(*paths)
        if self.keys:
            df = first_per_key(df, self.keys, [F.desc("batch")])
        return df.drop("kind", "batch")

    def read(self) -> DataFrame:
        """Read the table as of its last stored batch. Key filters are pushed down to the scan."""
        if not (paths := self._parts()):
            return self.folder.spark.createDataFrame([], self.schema)
        return self._latest(paths).where("removed IS NOT TRUE").drop("removed")
