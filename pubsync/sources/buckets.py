"""Source tables bucketed and sorted by the join keys that nearly every job uses.

The shuffle happens once, when the snapshot is written. After that, selecting each work's current
record and joining it to the work needs no shuffle, and joins to files and persons shuffle only the
selected records. The trade-off is that a single task reads all rows for a key, so leave a source
with a heavily skewed record unbucketed, which lets its joins be split across tasks.

Use at least as many buckets as shuffle partitions. When both sides of a join are already
partitioned, Spark shuffles the side with fewer partitions.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubsync.sources.schemas import SCHEMAS
from pubsync.sources.storage import Folder

BUCKET_KEYS = {
    "publications": "pub_id",
    "publication_record": "pub_id",
    "record_file": "record_id",
    "record_person": "record_id",
}
_BUCKET_METADATA_FILE = "_buckets.txt"
_STAYS_IN_PLACE = "stays_in_place"


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only through its catalog. Dropping an external table keeps its files.
    """
    name = f"pubsync_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def write_bucket_count(source: Folder, num_buckets: int) -> None:
    """Record the bucket count that `write_bucketed` used for this folder's `BUCKET_KEYS` tables."""
    (source / _BUCKET_METADATA_FILE).write_note(str(num_buckets))


def read_bucket_count(source: Folder) -> int:
    """Return the bucket count of a source folder, or 0 if its tables are not bucketed."""
    metadata_file = source / _BUCKET_METADATA_FILE
    return int(metadata_file.read_note()) if metadata_file.exists() else 0


def write_bucketed(df: DataFrame, table: str, path: str, num_buckets: int) -> None:
    """Write a bucketed table to a new path. Skewed buckets are split across several tasks."""
    key = BUCKET_KEYS[table]
    bucketed_df = df.withColumn("_bucket", F.pmod(F.hash(key), F.lit(num_buckets)))
    writer = bucketed_df.hint("rebalance", "_bucket").drop("_bucket").write
    with _temporary_catalog_table(df.sparkSession) as name:
        location = Folder(df.sparkSession, path).qualified_path
        writer.bucketBy(num_buckets, key).sortBy(key).saveAsTable(
            name, "parquet", path=location
        )


def read_bucketed(
    spark: SparkSession, table: str, path: str, num_buckets: int
) -> DataFrame:
    """Read a table written by `write_bucketed`, exposing its bucketing to the optimizer."""
    key = BUCKET_KEYS[table]
    folder = Folder(spark, path)
    if not folder.exists():
        raise FileNotFoundError(f"there is no table at {path}")
    location = folder.qualified_path.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_catalog_table(spark) as name:
        spark.sql(
            f"""CREATE TABLE {name} ({SCHEMAS[table]}) USING parquet LOCATION '{location}'
            CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets:d} BUCKETS"""
        )
        df = spark.table(name)
    return df.withMetadata(key, {_STAYS_IN_PLACE: True}) if key == "record_id" else df


def stays_in_place(df: DataFrame, keys: list[str]) -> bool:
    """Return whether ``df`` comes from a file or person table bucketed by exactly ``keys``."""
    return keys == ["record_id"] and _STAYS_IN_PLACE in df.schema["record_id"].metadata
