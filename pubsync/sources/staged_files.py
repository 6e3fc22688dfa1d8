"""PDFs prefetched before a run and stored for random access from tasks.

Requests are joined to their file's location (``file_place``), never to its content. The task that
uploads a file reads only the small row group containing it, so PDF content is never shuffled.
"""

from __future__ import annotations

import bisect
import itertools
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubsync.sources.storage import Folder
from pubsync.sources.task_folder import TaskFolder

# Parquet writer options: target 1 MiB row groups and check their size from the first row onward.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 1 << 20,
    "parquet.page.size.row.check.min": 1,
}
_MAX_OPEN_PART_FILES = 16


@dataclass(frozen=True)
class StagedFiles:
    """A folder of Parquet files with the columns ``file_url`` and ``file_bytes``."""

    folder: Folder

    @classmethod
    def write(cls, files_df: DataFrame, folder: Folder) -> StagedFiles:
        """Stage the files with non-null content, unless ``folder`` already exists."""
        if not folder.exists():
            content_df = files_df.where("file_bytes IS NOT NULL").select(
                "file_url", "file_bytes"
            )
            folder.publish(content_df.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet)
        return cls(folder)

    def places(self) -> DataFrame:
        """Return each distinct ``file_url`` with its ``file_place``, without reading content."""
        location = F.expr(
            "struct(_metadata.file_name AS part, _metadata.row_index AS row)"
        )
        locations_df = self.folder.read("file_url string").select(
            "file_url", location.alias("file_place")
        )
        return locations_df.groupBy("file_url").agg(
            F.min("file_place").alias("file_place")
        )


class StagedFileReader:
    """Task-side reader for staged files. Reads are fastest in ``file_place`` order."""

    def __init__(self, uri: str):
        self._folder = TaskFolder(uri)
        self._part = lru_cache(_MAX_OPEN_PART_FILES)(self._open_part)
        self._group = lru_cache(1)(self._read_group)

    def _open_part(self, part_name: str) -> tuple[pq.ParquetFile, list[int]]:
        parquet_file = pq.ParquetFile(self._folder.open(part_name))
        row_counts = (
            parquet_file.metadata.row_group(i).num_rows
            for i in range(parquet_file.num_row_groups)
        )
        return parquet_file, [0, *itertools.accumulate(row_counts)]

    def _read_group(self, part_name: str, group_index: int) -> pa.ChunkedArray:
        return (
            self._part(part_name)[0]
            .read_row_group(group_index, ["file_bytes"])
            .column(0)
        )

    def read(self, part: str, row: int) -> bytes | None:
        """Return the file content at the given ``file_place``."""
        _, group_offsets = self._part(part)
        group_index = bisect.bisect_right(group_offsets, row) - 1
        return self._group(part, group_index)[row - group_offsets[group_index]].as_py()
