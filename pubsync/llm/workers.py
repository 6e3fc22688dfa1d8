"""Run vectorized code in Spark's Python workers on size-bounded slices of Arrow batches."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pubsync.functions import ColumnOrName, column
from pubsync.shipping import ship_package

SLICE_BYTES = 1 << 20


def _estimate_byte_sizes(values: pa.Array) -> np.ndarray:
    if pa.types.is_string(values.type):
        return pc.binary_length(values).fill_null(0).to_numpy()
    if pa.types.is_list(values.type):
        return pc.list_value_length(values).fill_null(0).to_numpy()
    return np.full(len(values), 8)


def slices(
    columns: Sequence[pa.Array], slice_bytes: int = SLICE_BYTES
) -> Iterator[list[pa.Array]]:
    """Split columns into slices of whole rows, each at most ``slice_bytes`` plus one row."""
    columns = [
        c.cast(pa.string()) if pa.types.is_large_string(c.type) else c for c in columns
    ]
    slice_ids = (
        np.cumsum(
            sum(_estimate_byte_sizes(values) for values in columns), dtype=np.int64
        )
        // slice_bytes
    )
    boundaries = np.flatnonzero(np.diff(slice_ids, prepend=-1, append=-1))
    for start, stop in itertools.pairwise(boundaries):
        yield [values[start:stop] for values in columns]


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        values if isinstance(values, pa.Array) else pa.array(values)
        for values in columns
    ]
    return pa.record_batch(arrays, names=schema.names).cast(schema)


def with_computed_columns(
    df: DataFrame,
    compute: Callable[..., Sequence],
    input_cols: Sequence[ColumnOrName],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to each slice of ``input_cols``.

    Only the inputs are serialized to Python; other columns stay in the JVM and can still be pruned.
    """
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in slices(batch.flatten(), slice_bytes):
                yield _to_record_batch(compute(*chunk), arrow_schema).to_struct_array()

    result = compute_udf(
        F.struct(*(column(c).alias(f"input_{i}") for i, c in enumerate(input_cols)))
    )
    return df.withColumns({name: result[name] for name in spark_schema.names})


def map_partitions(
    df: DataFrame,
    transform: Callable[[Iterator[list[pa.Array]]], Iterable[Sequence]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``transform`` to each partition's slices. It must yield batches as lists of columns."""
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk for batch in batches for chunk in slices(batch.columns, slice_bytes)
        )
        return (
            _to_record_batch(columns, arrow_schema) for columns in transform(chunks)
        )

    return df.mapInArrow(transform_partition, spark_schema)
