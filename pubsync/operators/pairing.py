"""Many-to-many joins whose cost is proportional to the number of output pairs.

Adaptive query execution splits skewed joins by input size. A key with a few thousand rows on each
side is small by that measure but still produces millions of pairs in one task, most of which a
filter may then discard. These joins handle such high-fan-out keys without losing any matches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubsync.operators.joins import skew_join
from pubsync.sources.storage import materialize

ROWS_PER_PART = 1_000


def _join_key_aggregates(
    left: DataFrame,
    left_agg: Column,
    right: DataFrame,
    right_agg: Column,
    on: Sequence[str],
) -> DataFrame:
    """Aggregate each side by join key and inner join the results."""
    return (
        left.groupBy(*on)
        .agg(left_agg)
        .join(right.groupBy(*on).agg(right_agg), list(on))
    )


def spread_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join with both sides salted, distributing each key's pairs across tasks.

    Each side of a key is hashed into buckets of about `ROWS_PER_PART` rows, and every pair of
    buckets gets its own salted key. The partition count is explicit to stop Spark from coalescing
    the small partitions.
    """
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = F.ceil(F.count("*") / ROWS_PER_PART)
    bucket_counts = _join_key_aggregates(
        left, num_buckets.alias("_rows"), right, num_buckets.alias("_columns"), on
    )
    salted_keys = [*on, "_row", "_column"]

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        return (
            skew_join(df, bucket_counts, on)
            .withColumn(salt_col, F.pmod(F.xxhash64(*df.columns), f"{salt_col}s"))
            .withColumn(
                replica_col,
                F.explode(F.sequence(F.lit(0), F.col(f"{replica_col}s") - 1)),
            )
            .drop("_rows", "_columns")
            .repartition(num_partitions, *salted_keys)
        )

    pairs = salt_and_replicate(left, "_row", "_column").join(
        salt_and_replicate(right, "_column", "_row"), salted_keys
    )
    return pairs.drop("_row", "_column")


def greater_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], higher: Column, lower: Column
) -> DataFrame:
    """Join on the keys where the left integer ``higher`` exceeds the right integer ``lower``.

    Rows outside the range where the two sides overlap are filtered out first. The greater of two
    numbers has a 1 at the most significant bit where they differ, so left rows are keyed by the
    prefix before each 1 bit and right rows by the prefix before each 0 bit. An equi-join on those
    prefixes produces only the matching pairs, each exactly once.
    """
    upper_bound = F.max(higher).alias("_top")
    lower_bound = F.min(lower).alias("_bottom")
    bounds = materialize(
        _join_key_aggregates(left, upper_bound, right, lower_bound, on).where(
            "_top > _bottom"
        )
    )

    def explode_bit_prefixes(df: DataFrame, value: Column, bit_value: int) -> DataFrame:
        offset = value - F.col("_bottom")
        bit_index = F.col("_bit")
        return (
            skew_join(df, bounds, on)
            .where(value.between(F.col("_bottom"), F.col("_top")))
            .withColumn(
                "_bit", F.expr("explode(sequence(0, length(bin(_top - _bottom)) - 1))")
            )
            .where(F.bit_get(offset, bit_index) == bit_value)
            .withColumn(
                "_leading", F.call_function("shiftright", offset, bit_index + 1)
            )
            .drop("_top", "_bottom")
        )

    if bounds.isEmpty():
        return left.limit(0).join(right, list(on))
    pairs = spread_join(
        explode_bit_prefixes(left, higher, 1),
        explode_bit_prefixes(right, lower, 0),
        [*on, "_bit", "_leading"],
    )
    return pairs.drop("_bit", "_leading")


def classwise_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    traits: Sequence[str],
    wanted: Column,
) -> DataFrame:
    """Join on the keys and the predicate ``wanted``, which may use only ``traits`` from the right.

    Each left row is tested once per distinct combination of ``traits`` values (an equivalence
    class), and only matching classes are joined back to their rows. This suits predicates such as
    "not equal", which reject few classes.
    """
    classes = right.select(*on, F.struct(*traits).alias("_class")).distinct()
    candidates = spread_join(left, classes, on).select("*", "_class.*")
    matches = materialize(candidates.where(wanted).drop(*traits))
    if matches.isEmpty():
        return left.limit(0).join(right, list(on))
    right_with_class = right.withColumn("_class", F.struct(*traits))
    return spread_join(matches, right_with_class, [*on, "_class"]).drop("_class")


def join_on_differing_values(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_value: Column,
    right_value: Column,
) -> DataFrame:
    """Join on the keys where ``left_value`` differs from ``right_value``.

    Null values never match, so they are filtered out first. Each left row is then compared with
    the distinct right values: at most one is rejected, and each of the rest yields at least one pair.
    """
    non_null_sides = left.where(left_value.isNotNull()), right.where(
        right_value.isNotNull()
    ).withColumn("_value", right_value)
    return classwise_join(
        *non_null_sides, on, ["_value"], left_value != F.col("_value")
    ).drop("_value")
