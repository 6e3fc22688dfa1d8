"""Running aggregates and exact quantiles that scale to groups of any size.

A window function processes each group in a single task. Unless all groups are small, the ordering
column is therefore range-partitioned into spans of roughly equal size. Windows run within each
span, and only one partial aggregate row per span is carried over to later spans.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pubsync.functions import ColumnOrName, coalesce_zero
from pubsync.operators.joins import skew_join
from pubsync.sources.storage import materialize

MAX_UNSPLIT_GROUP_ROWS = 20_000
_SPANS_PER_PARTITION = 4
_MAX_SPANS = 16_384


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate whose partial results over two row ranges can be merged."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    merge: Callable[[ColumnOrName, ColumnOrName], Column]


def total(value: ColumnOrName) -> MergeableAggregate:
    """Return a sum aggregate that yields 0 for empty input."""
    return MergeableAggregate(
        value, F.sum, lambda a, b: coalesce_zero(a) + coalesce_zero(b)
    )


def row_count() -> MergeableAggregate:
    """Return a row count aggregate."""
    return total(F.lit(1))


def max_aggregate(value: ColumnOrName) -> MergeableAggregate:
    """Return a max aggregate. On a struct that starts with the sort key, it acts like ``lag``."""
    return MergeableAggregate(value, F.max, F.greatest)


def least(value: ColumnOrName) -> MergeableAggregate:
    """Return a min aggregate that yields null for empty input."""
    return MergeableAggregate(value, F.min, F.least)


def with_range_spans(df: DataFrame, order_col: str) -> DataFrame:
    """Add ``_span``, which buckets a numeric column into ranges with roughly equal row counts."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_spans = min(_SPANS_PER_PARTITION * num_partitions, _MAX_SPANS)
    boundaries = df.approxQuantile(
        order_col, [i / num_spans for i in range(1, num_spans)], 0.25 / num_spans
    )
    splits = [-math.inf, *sorted({0.0, *boundaries}), math.inf]
    bucketed = Bucketizer(
        splits=splits, inputCol=order_col, outputCol="_span"
    ).transform(df)
    return bucketed.withColumn("_span", F.col("_span").cast("int"))


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    *tiebreakers: ColumnOrName,
    **measures: MergeableAggregate,
) -> DataFrame:
    """Add a column for each measure, aggregated over the preceding rows of the same group.

    ``order_col`` must be a non-null numeric column that, together with ``tiebreakers``, is unique
    within a group. Null keys compare equal, and with no keys the whole table is one group. ``df``
    is scanned several times, so it should be materialized.
    """
    preceding_frame = Window.rowsBetween(Window.unboundedPreceding, -1)
    # The struct makes the join null-safe; the leading hash makes sorting cheap.
    group_cols = {
        "_hash": F.xxhash64(F.lit(0), *keys),
        "_group": F.struct(F.lit(0), *keys),
    }
    keyed = df.withColumns(group_cols)
    if (
        keys
        and df.groupBy(*keys)
        .count()
        .where(f"count > {MAX_UNSPLIT_GROUP_ROWS}")
        .isEmpty()
    ):
        bucketed = keyed.withColumns(
            {"_span": F.lit(0), **dict.fromkeys(measures, F.lit(None))}
        )
    else:
        bucketed = with_range_spans(keyed, order_col)
        span_window = preceding_frame.partitionBy(*group_cols).orderBy("_span")
        preceding_span_aggs = (
            bucketed.groupBy(*group_cols, "_span")
            .agg(*(m.aggregate(m.value).alias(name) for name, m in measures.items()))
            .withColumns(
                {n: m.aggregate(n).over(span_window) for n, m in measures.items()}
            )
        )
        bucketed = bucketed.join(preceding_span_aggs, [*group_cols, "_span"])

    row_window = preceding_frame.partitionBy(*group_cols, "_span").orderBy(
        order_col, *tiebreakers
    )
    merged_aggs = {
        n: m.merge(n, m.aggregate(m.value).over(row_window))
        for n, m in measures.items()
    }
    return bucketed.withColumns(merged_aggs).drop(*group_cols, "_span")


def summarize_distribution(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Compute the ``count``, ``mean`` and exact quantiles of a non-null integer column per group.

    Quantile q of n values is the value at rank ceiling(q * n) (the nearest-rank method). Equal
    values are counted before the shuffle and ranked by `with_preceding_aggregates`, so no single
    task has to hold a large group.
    """
    grouped = df.groupBy(F.struct(*keys).alias("_keys"), value_col)
    histogram = materialize(grouped.agg(F.count("*").alias("_times")))
    ranked = with_preceding_aggregates(
        histogram, ["_keys"], value_col, _below=total("_times")
    )
    group_sizes = histogram.groupBy("_keys").agg(F.sum("_times").alias("count"))

    def compute_quantile(q: Fraction) -> Column:
        reaches_rank = F.expr(
            f"(_below + _times) * {q.denominator} >= count * {q.numerator}"
        )
        return F.min(F.when(reaches_rank, F.col(value_col)))

    weighted_value = F.col(value_col).cast("decimal(20, 0)") * F.col("_times")
    return (
        skew_join(ranked, group_sizes, "_keys")
        .groupBy(*(F.col("_keys")[key].alias(key) for key in keys), "count")
        .agg(
            (F.sum(weighted_value).cast("double") / F.col("count")).alias("mean"),
            *(compute_quantile(q).alias(name) for name, q in quantiles.items()),
        )
    )
