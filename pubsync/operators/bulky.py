"""Select rows that are too large to shuffle, such as those holding binary file content."""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubsync.sources.storage import materialize

KEYS_PER_BROADCAST = 1_000_000


def _origin(rows: DataFrame, key: str) -> Column:
    """Return the row's source file path to enable file pruning, falling back to its key."""
    try:
        return rows.metadataColumn("_metadata")["file_path"]
    except AnalysisException:
        return F.col(key)


def iter_large_rows_by_key(
    rows: DataFrame, wanted: DataFrame, key: str
) -> Iterator[DataFrame]:
    """Yield the rows whose unique ``key`` is in ``wanted``, in batches to process sequentially.

    A key-only semi-join finds the files that contain the requested rows. The files are hashed into
    buckets, and each bucket is read with a broadcast join on its own keys. The keys are counted
    first, and a bucket with more than `KEYS_PER_BROADCAST` is read in several passes. At least one
    batch is always yielded.
    """
    origin = _origin(rows, key)
    locations_df = materialize(
        rows.select(key, origin.alias("origin")).join(wanted, key, "left_semi")
    )
    num_buckets = F.lit(2 * locations_df.count() // KEYS_PER_BROADCAST + 1)
    bucket = F.pmod(F.xxhash64("origin"), num_buckets)
    for bucket_id, key_count in sorted(
        locations_df.groupBy(bucket).count().collect()
    ) or [(0, 1)]:
        bucket_df = rows.where(F.pmod(F.xxhash64(origin), num_buckets) == bucket_id)
        num_passes = math.ceil(key_count / KEYS_PER_BROADCAST)
        for pass_index in range(num_passes):
            keys_df = locations_df.where(
                (bucket == bucket_id)
                & (F.pmod(F.hash(key), F.lit(num_passes)) == pass_index)
            )
            yield bucket_df.join(F.broadcast(keys_df), key, "left_semi")
