"""Join helpers that always run as equi-joins and handle data skew from hot keys."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubsync.functions import first_matching_label, is_true, coalesce_zero
from pubsync.session import run_concurrently
from pubsync.sources.buckets import stays_in_place
from pubsync.sources.storage import materialize

JoinKeys = Mapping[str, Column]
JoinFunction = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]

# A key with more rows than this on the right side of a join is treated as a hot key.
MOST_PARTNERS_PER_KEY = 100
# Columns added by `explode_keys`.
EXPLODED_KEY_COLUMNS = ("key", "key_kind")


def skew_join(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an equi-join in which adaptive query execution can always split hot keys in ``rows``.

    Spark splits a skewed partition only if both inputs come directly from a shuffle and nothing
    downstream relies on the join's partitioning. An aggregation on the join key, before or after,
    breaks that and leaves the hot key in a single task. Adding a hash of the key to the join
    condition forces dedicated shuffles, and the hash sorts faster than strings with a common
    prefix, such as DOIs. The key must have the same type on both sides.

    A side that is bucketed by the join key is not shuffled at all; see `sources.buckets`.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if stays_in_place(rows, keys) or stays_in_place(other, keys):
        return rows.join(other, keys, how)
    key_hash = F.xxhash64(*keys)
    joined = rows.withColumn("_route", key_hash).join(
        other.withColumn("_route", key_hash), ["_route", *keys], how
    )
    return joined.drop("_route")


def semi_join(rows: DataFrame, wanted: DataFrame, *key: str) -> DataFrame:
    """Return the rows whose key exists in ``wanted``. Either side may contain duplicate keys."""
    return skew_join(rows, wanted.select(*key).distinct(), key, "left_semi")


def flag_key_match(
    rows: DataFrame, wanted: DataFrame, key: str, flag_column: str
) -> DataFrame:
    """Add a non-null ``flag_column`` indicating whether the row's key exists in ``wanted``."""
    lookup = wanted.select(key, F.lit(True).alias(flag_column)).distinct()
    return skew_join(rows, lookup, key, "left").withColumn(
        flag_column, is_true(flag_column)
    )


def explode_keys(rows: DataFrame, keys: JoinKeys, *columns: Column | str) -> DataFrame:
    """Return one row per non-null key, with ``columns``, ``key_kind`` and ``key`` as a string."""
    key_structs = (
        F.struct(F.lit(kind).alias("key_kind"), key.cast("string").alias("key"))
        for kind, key in keys.items()
    )
    return rows.select(*columns, F.inline(F.array(*key_structs))).where(
        "key IS NOT NULL"
    )


def find_hot_keys(rows: DataFrame, *key: str) -> DataFrame:
    """Return the keys shared by more than `MOST_PARTNERS_PER_KEY` rows."""
    return (
        rows.groupBy(*key)
        .count()
        .where(f"count > {MOST_PARTNERS_PER_KEY}")
        .drop("count")
    )


def _join_with_hot_key_split(
    left: DataFrame, right: DataFrame, hot_key_join: JoinFunction
) -> DataFrame:
    hot_keys = materialize(find_hot_keys(right, *EXPLODED_KEY_COLUMNS)).withColumn(
        "_crowded", F.lit(True)
    )
    flagged = (
        skew_join(side, hot_keys, EXPLODED_KEY_COLUMNS, "left")
        for side in (left, right)
    )
    sides = run_concurrently(
        left.sparkSession, *(partial(materialize, side) for side in flagged)
    )
    regular_sides = (side.where("_crowded IS NULL").drop("_crowded") for side in sides)
    hot_sides = (side.where("_crowded").drop("_crowded") for side in sides)
    return skew_join(*regular_sides, EXPLODED_KEY_COLUMNS).unionByName(
        hot_key_join(*hot_sides, EXPLODED_KEY_COLUMNS)
    )


def join_on_any_key(
    left: DataFrame,
    left_keys: JoinKeys,
    right: DataFrame,
    right_keys: JoinKeys,
    hot_key_join: JoinFunction | None = None,
) -> DataFrame:
    """Join rows that match on at least one of the named keys, adding a ``by_NAME`` flag per key.

    Spark would run ``a = a' OR b = b'`` as a nested loop join. Instead, both sides are exploded to
    one row per key and combined in a single equi-join. A pair that matches on several keys is kept
    only for the first of them, so no second shuffle is needed to deduplicate.

    If a ``hot_key_join`` from `pubsync.operators.pairing` is given, it joins the rows with hot
    keys and may omit pairs that the caller would discard. Both sides are then materialized, so
    they should be narrow.
    """

    def explode_side(rows: DataFrame, keys: JoinKeys, side: str) -> DataFrame:
        keyed = rows.withColumn(
            side, F.struct(*(keys[kind].alias(kind) for kind in left_keys))
        )
        return explode_keys(
            keyed, {kind: F.col(f"{side}.{kind}") for kind in left_keys}, "*"
        )

    sides = explode_side(left, left_keys, "_left"), explode_side(
        right, right_keys, "_right"
    )
    pairs = (
        _join_with_hot_key_split(*sides, hot_key_join)
        if hot_key_join
        else skew_join(*sides, EXPLODED_KEY_COLUMNS)
    )
    match_flags = {
        kind: is_true(F.expr(f"_left.{kind} = _right.{kind}")) for kind in left_keys
    }
    return (
        pairs.where(F.col("key_kind") == first_matching_label(match_flags))
        .withColumns({f"by_{kind}": flag for kind, flag in match_flags.items()})
        .drop(*EXPLODED_KEY_COLUMNS, "_left", "_right")
    )


def with_min_match(
    left: DataFrame,
    left_keys: JoinKeys,
    right: DataFrame,
    right_keys: JoinKeys,
    **values: Column,
) -> DataFrame:
    """Add the minimum of each value over the ``right`` rows matching on any key, or null if none.

    ``right`` is pre-aggregated to one row per key, so the joins do not fan out.
    """
    left = left.withColumns({name: F.lit(None) for name in values})
    for kind, key in left_keys.items():
        min_per_key = right.groupBy(right_keys[kind].alias("_key")).agg(
            *(F.min(value).alias(f"_{name}") for name, value in values.items())
        )
        left = (
            skew_join(left.withColumn("_key", key), min_per_key, "_key", "left")
            .withColumns({name: F.least(name, f"_{name}") for name in values})
            .drop(*min_per_key.columns)
        )
    return left


def _key_combinations(keys: JoinKeys) -> JoinKeys:
    """Build a composite key for each non-empty subset of ``keys``, null if any part is null."""
    subsets = (
        c
        for size in range(len(keys))
        for c in itertools.combinations(sorted(keys), size + 1)
    )
    key_arrays = {
        " ".join(kinds): F.array(*(keys[k].cast("string") for k in kinds))
        for kinds in subsets
    }
    return {
        name: F.when(F.forall(v, F.isnotnull), F.to_json(v))
        for name, v in key_arrays.items()
    }


def summarize_matches(
    left: DataFrame,
    left_keys: JoinKeys,
    right: DataFrame,
    right_keys: JoinKeys,
    identity: Sequence[str],
    value: Column,
) -> DataFrame:
    """Return each left row's count of ``matches`` on any key and their minimum value as ``least``.

    The ``identity`` columns must uniquely identify a left row. Right rows are counted for every
    key combination, and inclusion-exclusion then counts each row once without a join fan-out.
    """
    exploded_right = explode_keys(
        right, _key_combinations(right_keys), value.alias("_value")
    )
    key_stats = exploded_right.groupBy(*EXPLODED_KEY_COLUMNS).agg(
        F.count("*").alias("_rows"), F.min("_value").alias("_least")
    )
    exploded_left = explode_keys(
        left, _key_combinations(left_keys), F.struct(*identity).alias("_identity")
    )
    sign = F.expr("IF(size(split(key_kind, ' ')) % 2 = 1, 1, -1)")
    matched = skew_join(exploded_left, key_stats, EXPLODED_KEY_COLUMNS).selectExpr(
        "_identity.*", "*"
    )
    return (
        matched.unionByName(left.select(*identity), allowMissingColumns=True)
        .groupBy(*identity)
        .agg(
            coalesce_zero(F.sum(sign * F.col("_rows"))).alias("matches"),
            F.min("_least").alias("least"),
        )
    )


def anti_join_on_any_key(
    left: DataFrame, left_keys: JoinKeys, right: DataFrame, right_keys: JoinKeys
) -> DataFrame:
    """Return the ``left`` rows with no match in ``right`` on any key, via one anti-join per key."""
    for kind, key in left_keys.items():
        existing_keys = right.select(right_keys[kind].alias("_key")).distinct()
        left = skew_join(
            left.withColumn("_key", key), existing_keys, "_key", "left_anti"
        )
    return left.drop("_key")
