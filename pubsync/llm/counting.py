"""Count the units of a corpus, such as words, and sum a per-unit value over each document.

The unit table grows with the corpus, so it stays distributed. Only its most frequent entries,
bounded in number and length, are broadcast. They cover most occurrences, which are summed map-side;
the remaining rare units go through a join, so the sums are exact at any scale.

Several kinds of units are processed together, so the corpus is read once to count and once to sum.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubsync.llm.arrays import flatten_bytes
from pubsync.llm.workers import map_partitions
from pubsync.sources.storage import materialize

MAX_BROADCAST_UNITS = 500_000
DOCUMENT_KEY = ("doc_id", "text_hash")

_MAX_BROADCAST_UNIT_LENGTH = 48
_TALLIES_BEFORE_MERGING = 600_000
_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class UnitSplitter:
    """Splits texts into units. For each kind, ``split`` returns at least one unit per text.

    ``kinds`` maps each kind's name to the SQL type of its units, ``bigint`` or ``binary``.
    ``stream`` yields the same units from the bytes of one text, in chunks of a single kind. If set,
    it handles texts larger than ``long_bytes``, so their units are never all in memory at once.
    """

    split: Callable[[pa.Array], Sequence[pa.ListArray]]
    kinds: Mapping[str, str]
    stream: Callable[[np.ndarray], Iterator[tuple[str, pa.Array]]] | None = None
    long_bytes: int = _SLICE_BYTES

    @property
    def schema(self) -> str:
        """DDL schema with one column per kind. A unit's row populates only its kind's column."""
        return ", ".join(f"{kind} {sql_type}" for kind, sql_type in self.kinds.items())

    def of(self, texts: pa.Array) -> Iterator[tuple[str, pa.ListArray]]:
        """Split the texts and return a ``(kind, unit lists)`` pair for each kind."""
        return zip(self.kinds, self.split(texts), strict=True)

    def columns(self, kind: str, values: pa.Array) -> list[pa.Array]:
        """Return the columns of `schema` for units of one kind, with nulls for the other kinds."""
        return [
            values if column_kind == kind else pa.nulls(len(values))
            for column_kind in self.kinds
        ]

    def by_length(
        self, parts: Iterator[list[pa.Array]]
    ) -> Iterator[tuple[bool, list[pa.Array]]]:
        """Split batches so each long text (first column) is in its own batch, flagged as long."""
        for batch in parts:
            is_long = (np.diff(flatten_bytes(batch[0])[1]) > self.long_bytes) & bool(
                self.stream
            )
            long_indices = np.flatnonzero(is_long)
            for start, stop in pairwise(
                np.unique([0, *long_indices, *(long_indices + 1), len(is_long)])
            ):
                yield is_long[start], [column[start:stop] for column in batch]


def _count_batch(units: pa.Array, is_training: bool) -> pa.Table:
    if pa.types.is_integer(units.type):
        distinct, counts = np.unique(units.to_numpy(), return_counts=True)
    else:
        distinct, counts = units.value_counts().flatten()
    training_counts = counts if is_training else np.zeros(len(counts), np.int64)
    return pa.table(
        {"unit": distinct, "trained": training_counts, "occurrences": counts}
    )


def _merge_counts(partial_counts: list[pa.Table]) -> pa.Table:
    grouped = pa.concat_tables(partial_counts).group_by("unit", use_threads=False)
    sums = grouped.aggregate([("trained", "sum"), ("occurrences", "sum")])
    return sums.rename_columns(partial_counts[0].column_names)


def _iter_partial_counts(
    units: UnitSplitter, parts: Iterator[list[pa.Array]]
) -> Iterator[tuple[str, pa.Table]]:
    for is_long, (texts, training_mask) in units.by_length(parts):
        if is_long:
            for kind, values in units.stream(flatten_bytes(texts)[0]):
                yield kind, _count_batch(values, training_mask[0].as_py())
        else:
            for is_training, mask in (
                (True, training_mask),
                (False, pc.invert(training_mask)),
            ):
                for kind, unit_lists in units.of(texts.filter(mask)):
                    yield kind, _count_batch(unit_lists.flatten(), is_training)


def _count_partition(
    units: UnitSplitter, parts: Iterator[list[pa.Array]]
) -> Iterator[list[pa.Array]]:
    """Buffer and merge partial counts, flushing when a merge no longer frees enough space."""
    buffers: dict[str, list[pa.Table]] = {}

    def emit_batches(kind: str, count_table: pa.Table) -> Iterator[list[pa.Array]]:
        for values, *counts in (batch.columns for batch in count_table.to_batches()):
            yield [*units.columns(kind, values), *counts]

    for kind, count_table in _iter_partial_counts(units, parts):
        buffers.setdefault(kind, []).append(count_table)
        if sum(map(len, buffers[kind])) > _TALLIES_BEFORE_MERGING:
            buffers[kind] = [_merge_counts(buffers[kind])]
            if len(buffers[kind][0]) > _TALLIES_BEFORE_MERGING // 2:
                yield from emit_batches(kind, *buffers.pop(kind))
    for kind, partial_counts in buffers.items():
        yield from emit_batches(kind, _merge_counts(partial_counts))


def count_units(docs: DataFrame, units: UnitSplitter) -> dict[str, DataFrame]:
    """Return a materialized table per kind with each ``unit`` in ``text`` and its ``occurrences``.

    ``trained`` counts the occurrences in rows where ``is_training``, which must not be null, is true.
    """
    count_cols = ("trained", "occurrences")
    partial_counts_df = map_partitions(
        docs.select("text", "is_training"),
        partial(_count_partition, units),
        f"{units.schema}, trained bigint, occurrences bigint",
        _SLICE_BYTES,
    )
    counts_df = materialize(
        partial_counts_df.groupBy(*units.kinds).agg(
            *(F.sum(c).alias(c) for c in count_cols)
        )
    )
    return {
        kind: counts_df.select(F.col(kind).alias("unit"), *count_cols).where(
            "unit IS NOT NULL"
        )
        for kind in units.kinds
    }


def _is_frequent(table: DataFrame, limit: int) -> Column:
    """Build a predicate matching at most ``limit`` short units, using a frequency histogram."""
    is_short = (
        F.octet_length(F.col("unit").cast("string")) <= _MAX_BROADCAST_UNIT_LENGTH
    )
    bucket = F.floor(4 * F.log2("occurrences"))
    histogram = table.where(is_short).groupBy(bucket).count().collect()
    for cutoff_bucket, count in sorted(histogram, reverse=True):
        if (limit := limit - count) < 0:
            return is_short & (bucket > cutoff_bucket)
    return is_short


class _FrequentUnits:
    """Broadcast lookup table of frequent units. Index -1 marks a miss and contributes zero."""

    def __init__(self, table: pa.Table):
        self._units = table["unit"]
        self.known = np.append(table["known"].to_numpy().astype(bool), False)
        self.values = np.append(table["value"].to_numpy(), 0.0)

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self._units.to_numpy())

    def find(self, units: pa.Array) -> np.ndarray:
        if pa.types.is_integer(units.type):
            return self._index.get_indexer(units.to_numpy())
        # Look up the table's entries in the batch to avoid keeping an index of byte strings.
        encoded = units.dictionary_encode()
        codes = pc.index_in(self._units, encoded.dictionary).fill_null(-1).to_numpy()
        table_indices = np.full(len(encoded.dictionary), -1)
        matched = np.flatnonzero(codes >= 0)
        table_indices[codes[matched]] = matched
        return table_indices[encoded.indices.to_numpy()]


def _sum_frequent_and_emit_rare(
    unit_lists: pa.ListArray, table: _FrequentUnits
) -> Iterator[tuple]:
    """Yield each text's sums over its frequent units, then one row per distinct rare unit in it.

    Both batches have the columns: text index, unit, occurrences, known occurrences, total value.
    """
    flat_units = unit_lists.flatten()
    offsets = unit_lists.offsets.to_numpy()
    table_indices = table.find(flat_units)
    known_counts = np.add.reduceat(
        table.known[table_indices], offsets[:-1], dtype=np.int64
    )
    totals = np.add.reduceat(table.values[table_indices], offsets[:-1])
    yield np.arange(len(unit_lists)), pa.nulls(len(unit_lists)), np.diff(
        offsets
    ), known_counts, totals

    rare_indices = np.flatnonzero(table_indices < 0)
    row_indices = np.searchsorted(offsets, rare_indices, "right") - 1
    encoded = flat_units.take(rare_indices).dictionary_encode()
    packed_keys, counts = np.unique(
        row_indices << 32 | encoded.indices.to_numpy(), return_counts=True
    )
    yield packed_keys >> 32, encoded.dictionary.take(
        packed_keys & 0xFFFFFFFF
    ), counts, *[pa.nulls(len(packed_keys))] * 2


def _sum_short_texts(
    units: UnitSplitter, tables: Mapping[str, _FrequentUnits], texts: pa.Array
):
    for kind, unit_lists in units.of(texts):
        for columns in _sum_frequent_and_emit_rare(unit_lists, tables[kind]):
            yield kind, columns


def _sum_long_text(
    units: UnitSplitter, tables: Mapping[str, _FrequentUnits], text: pa.Array
):
    """Stream one long text, yielding its rare units per chunk and its sums once at the end."""
    totals = dict.fromkeys(units.kinds, (0, 0, 0.0))
    for kind, values in units.stream(flatten_bytes(text)[0]):
        chunk = pa.ListArray.from_arrays([0, len(values)], values)
        (_, _, *sums), rare_columns = _sum_frequent_and_emit_rare(chunk, tables[kind])
        totals[kind] = tuple(map(np.add, totals[kind], sums))
        yield kind, rare_columns
    for kind, sums in totals.items():
        yield kind, (np.arange(1), pa.nulls(1), *sums)


def _sum_partition(
    units: UnitSplitter, frequent: Broadcast, parts: Iterator[list[pa.Array]]
):
    kind_ids = {kind: kind_id for kind_id, kind in enumerate(units.kinds)}
    for is_long, (texts, doc_ids, text_hashes) in units.by_length(parts):
        sum_fn = _sum_long_text if is_long else _sum_short_texts
        for kind, (row_indices, values, *sums) in sum_fn(units, frequent.value, texts):
            key_columns = (
                doc_ids.take(row_indices),
                text_hashes.take(row_indices),
                np.full(len(row_indices), kind_ids[kind]),
            )
            yield *key_columns, *units.columns(kind, values), *sums


def _aggregate_kind(kind_id: int) -> Column:
    def filter_by_kind(expression: str) -> str:
        return f"{expression} FILTER (WHERE kind = {kind_id})"

    copies_sql = filter_by_kind("count(total)")
    known_sql = filter_by_kind("sum(coalesce(n_known, n_units * known))")
    total_sql = filter_by_kind("sum(coalesce(total, n_units * value))")
    return F.struct(
        F.expr(filter_by_kind("max(n_units)")).alias("n_units"),
        F.expr(f"{known_sql} DIV {copies_sql}").alias("n_known"),
        F.expr(f"{total_sql} / {copies_sql}").alias("total"),
    )


def aggregate_by_document(
    docs: DataFrame,
    units: UnitSplitter,
    tables: Mapping[str, DataFrame],
    broadcast_units: int = MAX_BROADCAST_UNITS,
) -> DataFrame:
    """Return one row per `DOCUMENT_KEY` with its number of ``copies`` and a struct per kind.

    Each struct is named after its kind and holds ``n_units``, ``n_known`` and ``total``. ``tables``
    are the materialized results of `count_units` for these documents, each with a ``value`` column
    that is summed into ``total``. A unit is known if it occurs in a training row. At most
    ``broadcast_units`` units of each kind are broadcast.
    """
    lookup_cols = [(F.col("trained") > 0).cast("int").alias("known"), "value"]
    frequent, rare_dfs = {}, []
    for kind, table in tables.items():
        is_frequent = _is_frequent(table, broadcast_units)
        frequent[kind] = _FrequentUnits(
            table.where(is_frequent).select("unit", *lookup_cols).toArrow()
        )
        rare_dfs.append(
            table.where(~is_frequent).select(F.col("unit").alias(kind), *lookup_cols)
        )
    partials_df = map_partitions(
        docs.select("text", *DOCUMENT_KEY),
        partial(
            _sum_partition, units, docs.sparkSession.sparkContext.broadcast(frequent)
        ),
        f"doc_id bigint, text_hash bigint, kind tinyint, {units.schema},"
        " n_units bigint, n_known bigint, total double",
        _SLICE_BYTES,
    )
    # Pre-summed rows have null units and never match. Salt the join key so they don't skew one task.
    unit_hash = F.hash(*units.kinds)
    document_hash = F.hash(*DOCUMENT_KEY)
    salt = F.when(F.col("total").isNull(), unit_hash).otherwise(document_hash)
    partials_df = partials_df.withColumn("salt", salt)
    rare_df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), rare_dfs)
    rare_df = rare_df.withColumn("salt", unit_hash)
    join_condition = [
        partials_df.salt == rare_df.salt,
        *(partials_df[k].eqNullSafe(rare_df[k]) for k in units.kinds),
    ]
    return (
        partials_df.join(rare_df, join_condition, "left")
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.expr(f"count(total) DIV {len(units.kinds)}").alias("copies"),
            *(
                _aggregate_kind(kind_id).alias(kind)
                for kind_id, kind in enumerate(units.kinds)
            ),
        )
    )
