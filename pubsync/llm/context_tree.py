"""Document scoring with a byte-level context-tree weighting (CTW) language model.

Based on Willems, Shtarkov and Tjalkens, "The Context-Tree Weighting Method" (1995). Each byte is
decomposed into eight binary decisions. Each decision is identified by the preceding bits of its
byte and has a context tree over the preceding bytes. A node's weighted probability is the mean of
its own Krichevsky-Trofimov (KT) estimate and the product of its children's weighted probabilities.
The ratio of those two terms sets the node's weight relative to deeper nodes when predicting a bit.

An *n-gram* (``gram``) is a context followed by one byte, packed into an integer. A *node* is a
context followed by the bits decided so far, which are prefixed with a sentinel 1 bit. Each tree
level is a DataFrame aggregated from the level below, with at most 256 children per node.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import partial, reduce
from operator import mul

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubsync.functions import is_true, coalesce_zero
from pubsync.llm.arrays import pack_byte_ngrams, flatten_bytes
from pubsync.llm.counting import (
    MAX_BROADCAST_UNITS,
    UnitSplitter,
    count_units,
    aggregate_by_document,
)
from pubsync.sources.storage import materialize

CONTEXT_BYTES = 4
BASELINE_SMOOTHING = 0.1
CHUNK_BYTES = 1 << 19

# End-of-text marker and initial context padding. Words contain no whitespace, so it is unambiguous.
_BOUNDARY = "\n"


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Split each text into lowercase words, followed by an empty end-of-text token."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts.fill_null("")))
    terminated = pc.ascii_ltrim_whitespace(
        pc.binary_join_element_wise(trimmed, " ", "")
    )
    return pc.ascii_split_whitespace(terminated)


def _extract_ngrams(depth: int, tokens: pa.ListArray) -> pa.ListArray:
    """Return one n-gram per byte of the space-joined words, plus one for the end-of-text marker."""
    joined = pc.ascii_rtrim_whitespace(pc.binary_join(tokens, " "))
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(_BOUNDARY * depth, joined, _BOUNDARY, "")
    )
    cross_boundary_idx = (offsets[1:-1, None] - np.arange(1, depth + 1)).ravel()
    ngrams = np.delete(pack_byte_ngrams(data, depth + 1), cross_boundary_idx).view(
        np.int64
    )
    return pa.ListArray.from_arrays(offsets - depth * np.arange(len(offsets)), ngrams)


def _extract_ngrams_and_tokens(
    depth: int, texts: pa.Array
) -> tuple[pa.ListArray, pa.ListArray]:
    tokens = _tokenize(texts)
    return _extract_ngrams(depth, tokens), tokens.cast(pa.list_(pa.binary()))


def _iter_chunk_units(
    depth: int, size: int, text: np.ndarray
) -> Iterator[tuple[str, pa.Array]]:
    """Yield the n-grams and tokens of one text in chunks of about ``size`` bytes.

    Each chunk ends on a word boundary, and its trailing bytes become the next chunk's context.
    """

    def iter_ngrams(data: bytes) -> Iterator[tuple[str, pa.Array]]:
        for start in range(0, len(data) - depth, size):
            window = np.frombuffer(data, np.uint8)[start : start + size + depth]
            yield "gram", pa.array(pack_byte_ngrams(window, depth + 1).view(np.int64))

    context = _BOUNDARY.encode() * depth
    separator = b""
    for chunk in re.finditer(rb"\S.{0,%d}\S*+" % size, text.data, re.DOTALL):
        words = bytes(chunk[0]).lower().split()
        yield "token", pa.array(words, pa.binary())
        joined = context + separator + b" ".join(words)
        yield from iter_ngrams(joined)
        context = joined[len(joined) - depth :]
        separator = b" "
    yield "token", pa.array([b""])
    yield from iter_ngrams(context + _BOUNDARY.encode())


def build_unit_splitter(depth: int, chunk_bytes: int = CHUNK_BYTES) -> UnitSplitter:
    """Build a splitter that produces n-grams for the model and tokens for the baseline."""
    return UnitSplitter(
        partial(_extract_ngrams_and_tokens, depth),
        {"gram": "bigint", "token": "binary"},
        partial(_iter_chunk_units, depth, chunk_bytes),
        chunk_bytes,
    )


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma via Stirling's series at x + 6, accurate to ten decimal places."""
    z = x + 6
    series = (
        1 / 12 - (1 / 360 - (1 / 1260 - 1 / 1680 / (z * z)) / (z * z)) / (z * z)
    ) / z
    rising_factorial = reduce(mul, (x + i for i in range(6)))
    return (
        (z - 0.5) * F.log(z)
        - z
        + math.log(2 * math.pi) / 2
        + series
        - F.log(rising_factorial)
    )


def _log_kt_estimate() -> Column:
    """Return the Krichevsky-Trofimov log probability of a node's ``zeros`` and ``ones`` counts."""
    zeros, ones = F.col("zeros"), F.col("ones")
    log_beta = (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
    )
    return F.when(zeros + ones > 0, log_beta - math.log(math.pi)).otherwise(0.0)


def _ancestor(depth: int) -> Column:
    return F.col("node").bitwiseAND((1 << 8 * (depth + 1)) - 1)


def _compute_tree_weights(decisions: DataFrame, depth: int) -> list[DataFrame]:
    """Return the tree levels, roots first. ``trust`` is the weight of a node's own KT estimate."""
    output_cols = ("node", "zeros", "ones", "log_weighted", "trust")
    leaves = decisions.groupBy("node").agg(
        F.sum(F.col("trained") * (1 - F.col("bit"))).alias("zeros"),
        F.sum(F.col("trained") * F.col("bit")).alias("ones"),
    )
    log_kt = _log_kt_estimate()
    levels = [
        materialize(leaves.withColumns({"log_weighted": log_kt, "trust": F.lit(1.0)}))
    ]
    log_own = F.col("own")
    log_children = F.col("deeper")
    log_sum = F.greatest(log_own, log_children) + F.log1p(
        F.exp(-F.abs(log_own - log_children))
    )
    for level in reversed(range(depth)):
        parents = (
            levels[0]
            .groupBy(_ancestor(level).alias("node"))
            .agg(
                F.sum("zeros").alias("zeros"),
                F.sum("ones").alias("ones"),
                F.sum("log_weighted").alias("deeper"),
            )
            .withColumn("own", log_kt)
            .withColumns(
                {
                    "log_weighted": log_sum - math.log(2),
                    "trust": F.exp(log_own - log_sum),
                }
            )
        )
        levels.insert(0, materialize(parents.select(*output_cols)))
    return levels


def _predict(levels: list[DataFrame]) -> DataFrame:
    """Compute each leaf's ``p_zero`` and ``p_one`` as a weighted mix of the estimates on its path."""

    def add_level_estimates(nodes: DataFrame) -> DataFrame:
        weight = (
            F.col("unspent") * F.col("trust") / (F.col("zeros") + F.col("ones") + 1)
        )
        return nodes.select(
            "node",
            (F.col("p_zero") + weight * (F.col("zeros") + 0.5)).alias("p_zero"),
            (F.col("p_one") + weight * (F.col("ones") + 0.5)).alias("p_one"),
            (F.col("unspent") * (1 - F.col("trust"))).alias("unspent"),
        )

    initial_cols = {"p_zero": F.lit(0.0), "p_one": F.lit(0.0), "unspent": F.lit(1.0)}
    mixture = add_level_estimates(levels[0].withColumns(initial_cols))
    for depth, nodes in enumerate(levels[1:]):
        parents = mixture.withColumnRenamed("node", "parent")
        mixture = add_level_estimates(
            nodes.withColumn("parent", _ancestor(depth)).join(parents, "parent")
        )
    return mixture


def compute_ngram_log_probs(counts: DataFrame, depth: int) -> DataFrame:
    """Add ``value``, the log10 of P(byte | context), to materialized n-gram counts."""
    decisions = counts.selectExpr("*", "explode(sequence(0, 7)) AS place").selectExpr(
        "*",
        "unit & ~255L | shiftright(256 | unit & 255, 8 - place) AS node",
        "int(shiftright(unit, 7 - place) & 1) AS bit",
    )
    return (
        decisions.join(_predict(_compute_tree_weights(decisions, depth)), "node")
        .groupBy(*counts.columns)
        .agg(F.expr("sum(log10(IF(bit = 1, p_one, p_zero))) AS value"))
    )


def _compute_token_log_probs(counts: DataFrame) -> tuple[DataFrame, int]:
    """Return counts with the baseline log10 probability ``value``, and the training token total."""
    total, vocab_size = counts.agg(
        coalesce_zero(F.sum("trained")), F.count_if(counts.trained > 0)
    ).first()
    smoothed_total = total + BASELINE_SMOOTHING * (vocab_size + 1)
    log_prob = F.log10((F.col("trained") + BASELINE_SMOOTHING) / smoothed_total)
    return counts.withColumn("value", log_prob), total


def score_documents(
    docs: DataFrame,
    is_training: Column,
    depth: int = CONTEXT_BYTES,
    max_broadcast_units: int = MAX_BROADCAST_UNITS,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score the ``text`` of every row.

    Each text is ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-text
    marker. The model uses ``depth`` bytes of context and is not updated during scoring. To score
    one corpus against another, union them and flag the second as training rows.

    Each output row has ``doc_id``, the log10 probability ``score``, ``n_bytes`` (the length of the
    space-joined words plus the end marker) and the code length ``bits_per_byte``. For comparison,
    ``base_score`` is the log10 probability of the row's ``n_tokens`` tokens under a smoothed
    unigram model; ``n_known`` of them occur among the ``train_tokens`` training tokens.

    A null or blank text consists of only the end marker. A null ``is_training`` is treated as
    false, and with no training rows every byte costs eight bits. Duplicate rows and rows with a
    null ID are kept in both training and output. ``max_broadcast_units`` affects performance but
    not the result.

    Texts are never truncated. Those longer than ``chunk_bytes`` are processed in chunks with the
    same result, so working memory grows only with the longest word. Empty input returns no rows.
    """
    if not 0 <= depth <= 6:
        raise ValueError("a context holds from 0 to 6 bytes")
    input_df = docs.select(
        F.col("doc_id").cast("bigint"),
        F.xxhash64("text").alias("text_hash"),
        "text",
        is_true(is_training).alias("is_training"),
    )
    splitter = build_unit_splitter(depth, chunk_bytes)
    tables = count_units(input_df, splitter)
    tables["gram"] = materialize(compute_ngram_log_probs(tables["gram"], depth))
    tables["token"], train_tokens = _compute_token_log_probs(tables["token"])
    return (
        aggregate_by_document(input_df, splitter, tables, max_broadcast_units)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .select(
            "doc_id",
            F.col("token.n_units").alias("n_tokens"),
            "token.n_known",
            F.lit(train_tokens).cast("bigint").alias("train_tokens"),
            F.col("token.total").alias("base_score"),
            F.col("gram.total").alias("score"),
            F.col("gram.n_units").alias("n_bytes"),
        )
        .withColumn("bits_per_byte", -F.col("score") * math.log2(10) / F.col("n_bytes"))
    )
