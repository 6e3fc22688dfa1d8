"""Streaming job runner and file-based stream sources."""

from __future__ import annotations

import math
import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pubsync.sources.schemas import SCHEMAS
from pubsync.sources.storage import Folder
from pubsync.sources.tables import TableSource, Tables, open_tables, get_table_path

REPLAY_BATCHES = 3
_MIN_ROWS_PER_FILE = 50_000


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame (``changes``), its micro-batch handler and a reader for its result.

    Offsets and state are checkpointed in ``folder``, so a job recreated with the same folder
    resumes where it stopped. Spark may then replay the last batch, so ``apply`` must be idempotent.
    """

    changes: DataFrame
    apply: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]
    folder: Folder

    def start(self, **trigger_options) -> StreamingQuery:
        """Start the query in the background with a trigger, e.g. ``processingTime="1 minute"``."""
        return (
            self.changes.writeStream.outputMode("update")
            .foreachBatch(self.apply)
            .option("checkpointLocation", (self.folder / "checkpoint").path)
            .trigger(**trigger_options)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str | os.PathLike,
    table_name: str,
    files_per_batch: int,
) -> DataFrame:
    """Stream Parquet files from a landing directory using the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(os.fspath(landing_dir))


def _write_batch_files(df: DataFrame, landing_dir: Folder, num_batches: int) -> None:
    rows_per_batch = math.ceil(df.count() / num_batches)
    parallelism = landing_dir.spark.sparkContext.defaultParallelism
    rows_per_file = math.ceil(
        rows_per_batch / min(rows_per_batch // _MIN_ROWS_PER_FILE + 1, parallelism)
    )
    landing_dir.publish(df.write.option("maxRecordsPerFile", rows_per_file).parquet)


def replay_table(
    source: TableSource,
    table_name: str,
    folder: Folder,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a stored table as a stream of roughly ``num_batches`` micro-batches, for backfills.

    A table with enough files is streamed in place. Any other is first copied into ``folder``.
    """
    spark = folder.spark
    landing_dir = folder / "replayed"
    if not landing_dir.exists():
        df = open_tables(spark, source)[table_name]
        if isinstance(source, Tables) or len(df.inputFiles()) < num_batches:
            _write_batch_files(df, landing_dir, num_batches)
        else:
            landing_dir = Folder(spark, get_table_path(source, table_name))
    num_files = len(landing_dir.read(SCHEMAS[table_name]).inputFiles())
    return read_landing_stream(
        spark, landing_dir, table_name, math.ceil(num_files / num_batches)
    )
