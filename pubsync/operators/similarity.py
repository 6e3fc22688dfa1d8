"""An exact Jaccard similarity join on word sets, using prefix filtering to avoid a cross join.

Every set is sorted in the same global order, rarest word first. If two sets meet the similarity
threshold, their first three shared words lie within a short prefix of each (Wang et al., "Can We
Beat the Prefix Filtering?", SIGMOD 2012). Sets are indexed by the word triples in that prefix, and
become a candidate pair only if they share a triple that is followed by enough words on both sides.
Identical sets are deduplicated before comparison.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubsync.operators.joins import skew_join
from pubsync.session import run_concurrently
from pubsync.sources.storage import materialize

# The number of triples is cubic in a set's slack (the number of words allowed to go unmatched).
# Above this limit, and for sets too small to share three words, single words serve as signatures.
_MAX_SLACK_FOR_TRIPLES = 10


def _materialize_with_set_ids(df: DataFrame) -> DataFrame:
    """Materialize the rows with ``words`` as a canonical sorted string and its hash as ``set_id``."""
    normalized = df.withColumn("words", F.array_join(F.sort_array("words"), " "))
    return materialize(normalized.withColumn("set_id", F.unhex(F.md5("words"))))


def _build_ordered_sets(
    left: DataFrame, right: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each side's distinct sets with their ``size`` and their ``known`` words, rarest first.

    A word that appears in no left set can never match, so it only counts towards the size.
    """

    def explode_words(df: DataFrame, is_left: bool) -> DataFrame:
        sets = (
            df.select("set_id", "words")
            .distinct()
            .withColumn("words", F.split("words", " "))
        )
        return sets.withColumn("size", F.size("words")).selectExpr(
            f"{is_left} AS is_left", "set_id", "size", "explode(words) AS word"
        )

    left_words = explode_words(left, True)
    frequencies = left_words.groupBy("word").count()
    return (
        skew_join(
            left_words.unionByName(explode_words(right, False)), frequencies, "word"
        )
        .withColumn("ranked", F.struct("count", "word"))
        .groupBy("set_id", "is_left", "size")
        .agg(F.sort_array(F.collect_list("ranked"))["word"].alias("known"))
        .withColumn(
            "slack", (F.size("known") - _times("size", threshold, F.ceil)).cast("int")
        )
        .where("slack >= 0")
    )


def _times(count_col: str, ratio: Fraction, round_fn) -> Column:
    return round_fn(
        F.col(count_col).cast("bigint") * ratio.numerator / ratio.denominator
    )


def _prefix_signatures(sets: DataFrame, length: int) -> DataFrame:
    """Generate a ``signature`` for each combination of ``length`` prefix words.

    ``reach`` is an upper bound on the overlap, assuming these are the first shared words.
    """
    sets = sets.withColumn("slack", F.expr(f"least(slack, size(known) - {length})"))
    sets = sets.where("slack >= 0")
    word_exprs = []
    start = "0"
    for step in range(length):
        sets = sets.withColumn(
            f"p{step}", F.expr(f"explode(sequence({start}, slack + {step}))")
        )
        word_exprs.append(f"known[p{step}]")
        start = f"p{step} + 1"
    return sets.selectExpr(
        "set_id",
        "size",
        f"xxhash64({', '.join(word_exprs)}) AS signature",
        f"{length} + size(known) - ({start}) AS reach",
    )


def _find_candidate_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    # The left set's size determines the signature length, so each right set generates signatures
    # for every left size it could match.
    min_size_for_triples = math.floor(2 / threshold) + 1
    max_size_for_triples = (
        math.floor(_MAX_SLACK_FOR_TRIPLES / (1 - threshold))
        if threshold < 1
        else math.inf
    )

    def build_signatures(
        df: DataFrame, min_size: Column, max_size: Column
    ) -> DataFrame:
        triples = _prefix_signatures(
            df.where(
                (max_size >= min_size_for_triples) & (min_size <= max_size_for_triples)
            ),
            3,
        )
        singles = _prefix_signatures(
            df.where(
                (min_size < min_size_for_triples) | (max_size > max_size_for_triples)
            ),
            1,
        )
        return triples.unionByName(singles)

    size = F.col("size")
    left = build_signatures(sets.where("is_left"), size, size).selectExpr(
        "signature", "set_id AS left_set", "size AS left_size", "reach AS left_reach"
    )
    left_size_bounds = _times("size", threshold, F.ceil), _times(
        "size", 1 / threshold, F.floor
    )
    right = build_signatures(sets.where("NOT is_left"), *left_size_bounds)

    # Filter on distinct classes of right sets first to avoid join fan-out from near misses.
    class_keys = ["signature", "size", "reach"]
    candidate_classes = skew_join(
        left, right.select(*class_keys).distinct(), "signature"
    ).where(_meets_threshold("least(left_reach, reach)", threshold))
    return (
        skew_join(candidate_classes, right, class_keys)
        .select("left_set", "set_id")
        .distinct()
    )


def _meets_threshold(overlap: str, threshold: Fraction) -> Column:
    union_size = f"(left_size + size - {overlap})"
    return F.expr(
        f"{overlap} * {threshold.denominator}L >= {union_size} * {threshold.numerator}L"
    )


def find_similar_pairs(
    left: DataFrame, right: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return all row pairs whose ``words`` have a Jaccard ``similarity`` of at least ``threshold``.

    ``words`` must be an array of distinct strings without spaces. All other columns of both sides
    are passed through, so keep the inputs narrow, such as one id column each.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    materialized = run_concurrently(
        left.sparkSession,
        lambda: _materialize_with_set_ids(left),
        lambda: _materialize_with_set_ids(right),
    )
    left, right = (df.where("words != ''") for df in materialized)
    sets = materialize(_build_ordered_sets(left, right, threshold))
    left_sets = sets.where("is_left").selectExpr(
        "set_id AS left_set", "size AS left_size", "known AS left_known"
    )
    candidates = skew_join(
        _find_candidate_pairs(sets, threshold), left_sets, "left_set"
    )
    matches = (
        skew_join(candidates, sets.where("NOT is_left"), "set_id")
        .withColumn("shared", F.size(F.array_intersect("left_known", "known")))
        .where(_meets_threshold("shared", threshold))
        .selectExpr(
            "left_set", "set_id", "shared / (left_size + size - shared) AS similarity"
        )
    )
    left_matches = skew_join(
        left.withColumnRenamed("set_id", "left_set"), matches, "left_set"
    )
    return skew_join(right, left_matches.drop("words"), "set_id").drop(
        "words", "set_id", "left_set"
    )
