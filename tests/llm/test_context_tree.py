import math
import tracemalloc
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pubsync.llm import counting
from pubsync.llm.context_tree import (
    compute_ngram_log_probs,
    score_documents,
    build_unit_splitter,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    table,
    add_conflicting_columns,
)


class ReferenceContextTrees:
    """Reference implementation of context tree weighting, written directly from the definition.

    A bit's probability is the ratio of the weighted probabilities with and without that bit.
    """

    def __init__(self, texts, depth):
        self.depth, self.known = depth, {}
        self.counts = defaultdict(lambda: [0, 0])
        self.children = defaultdict(set)
        for (bit_prefix, context, bit), count in sum(
            map(self.decisions, texts), Counter()
        ).items():
            for level in range(depth + 1):
                self.counts[bit_prefix, context[:level]][bit] += count
                if level:
                    self.children[bit_prefix, context[: level - 1]].add(context[:level])

    def decisions(self, text):
        data = b"\n" * self.depth + b" ".join(words(text)) + b"\n"
        return Counter(
            (
                bits[:bit_index],
                data[offset - self.depth : offset][::-1],
                int(bits[bit_index]),
            )
            for offset in range(self.depth, len(data))
            for bits in [f"{data[offset]:08b}"]
            for bit_index in range(8)
        )

    def log_weighted(self, bit_prefix, node, path=None, bit=None):
        on_path = path is not None and path.startswith(node)
        if not on_path and (bit_prefix, node) in self.known:
            return self.known[bit_prefix, node]
        zeros, ones = (
            n + (on_path and bit == b)
            for b, n in enumerate(self.counts[bit_prefix, node])
        )
        log_prob = (
            math.lgamma(zeros + 0.5)
            + math.lgamma(ones + 0.5)
            - math.lgamma(zeros + ones + 1)
        )
        log_prob -= math.log(math.pi)
        if len(node) < self.depth:
            children = self.children[bit_prefix, node] | (
                {path[: len(node) + 1]} if on_path else set()
            )
            children_log_prob = sum(
                self.log_weighted(bit_prefix, child, path, bit) for child in children
            )
            log_prob = np.logaddexp(log_prob, children_log_prob) - math.log(2)
        return (
            log_prob if on_path else self.known.setdefault((bit_prefix, node), log_prob)
        )

    def score(self, text):
        return sum(
            count
            * (
                self.log_weighted(bit_prefix, b"", context, bit)
                - self.log_weighted(bit_prefix, b"")
            )
            for (bit_prefix, context, bit), count in self.decisions(text).items()
        ) / math.log(10)


def words(text):
    return (text or "").encode().lower().split()


@pytest.mark.parametrize(
    ("depth", "sizes"), [(4, [30]), (1, [100_000]), (2, [30, 300])]
)
def test_scores_match_reference(spark, depth, sizes):
    rows = [*make_edge_case_rows(), *((n, prose(n)) for n in range(200, 215))]
    training_texts = [
        text for doc_id, text in rows if doc_id is not None and doc_id % 3
    ]
    trees = ReferenceContextTrees(training_texts, depth)
    counts = Counter(token for text in training_texts for token in [*words(text), None])
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)

    def compute_expected_row(doc_id, text):
        token_counts = [counts[token] for token in [*words(text), None]]
        unigram_score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        score = trees.score(text)
        n_bytes = len(b" ".join(words(text))) + 1
        integer_fields = (
            doc_id,
            len(token_counts),
            np.count_nonzero(token_counts),
            counts.total(),
        )
        return (
            *integer_fields,
            unigram_score,
            score,
            n_bytes,
            -score / math.log10(2) / n_bytes,
        )

    def sort_rows(scored_rows):
        return sorted(scored_rows, key=lambda row: (row[0] is None, row[0], row[5]))

    docs = add_conflicting_columns(
        documents(spark, rows), "unit", "score", "is_training"
    )
    actual_rows = score_documents(
        docs, F.col("doc_id") % 3 != 0, depth, *sizes
    ).collect()
    expected_rows = sort_rows(compute_expected_row(*row) for row in rows)
    for actual, expected in zip(sort_rows(actual_rows), expected_rows, strict=True):
        assert actual[:4] == expected[:4] and actual[4:] == pytest.approx(
            expected[4:], rel=1e-7
        )


def test_next_byte_probabilities_sum_to_one_per_context(spark):
    seen = [*range(0x616200, 0x616300), *range(0x636200, 0x636300)]
    unseen = range(0x100)
    ngrams = [(ngram, ngram % 7, 9) for ngram in seen] + [
        (ngram, 0, 1) for ngram in unseen
    ]
    counts_df = table(spark, ngrams, "unit bigint, trained bigint, occurrences bigint")
    totals = compute_ngram_log_probs(counts_df, 2).groupBy(F.shiftright("unit", 8))
    totals = totals.agg(F.sum(F.pow(10, "value")).alias("total")).collect()
    assert [row.total for row in totals] == pytest.approx([1, 1, 1])


def test_untrained_model_scores_eight_bits_per_byte(spark):
    (row,) = score_documents(
        documents(spark, [(1, "some text")]), F.lit(None), depth=1
    ).collect()
    assert row[:5] == (1, 3, 0, 0, 0.0) and row.bits_per_byte == pytest.approx(8)


def count_contexts(splitter, texts):
    counts = Counter()
    batch = [
        pa.array(texts, pa.string()),
        pa.array([n % 2 == 0 for n in range(len(texts))]),
    ]
    for columns in counting._count_partition(splitter, iter([batch])):
        for *unit, trained, occurrences in zip(
            *(c.to_pylist() for c in columns), strict=True
        ):
            counts.update({(*unit, "trained"): trained, (*unit, "seen"): occurrences})
    return counts


@pytest.mark.parametrize("depth", [0, 1, 4, 6])
@pytest.mark.parametrize("stretch_bytes", [1, 3, 50])
def test_chunking_does_not_change_unit_counts(depth, stretch_bytes):
    texts = [
        prose(1),
        None,
        " " * 200,
        "X" * 300,
        "",
        f"\t A{' ' * 99}b\x0bÉ\x00é\r\n",
        "a b c d",
    ]
    assert count_contexts(
        build_unit_splitter(depth, stretch_bytes), texts
    ) == count_contexts(build_unit_splitter(depth), texts)


def test_peak_memory_for_long_text_is_under_twice_its_size():
    passage = " ".join(map(prose, range(50))) + "\n"
    text = passage * (20_000_000 // len(passage))
    texts = pa.array([text])
    splitter = build_unit_splitter(4)
    key = pa.array([1])
    lookup_tables = {}
    for kind, unit_lists in splitter.of(pa.array([passage])):
        vocabulary = unit_lists.flatten().unique()
        entries = {
            "unit": vocabulary,
            "known": np.ones(len(vocabulary)),
            "value": -np.ones(len(vocabulary)),
        }
        lookup_tables[kind] = counting._FrequentUnits(pa.table(entries))

    tracemalloc.start()
    partial_counts = list(
        counting._count_partition(splitter, iter([[texts, pa.array([True])]]))
    )
    *_, ngram_sums, token_sums = counting._sum_partition(
        splitter, SimpleNamespace(value=lookup_tables), iter([[texts, key, key]])
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert peak < 2 * len(text)
    n_ngrams = len(b" ".join(words(text))) + 1
    n_tokens = len(words(text)) + 1
    assert (
        sum(columns[-1].to_numpy().sum() for columns in partial_counts)
        == n_ngrams + n_tokens
    )
    assert (ngram_sums[-3].item(), token_sums[-3].item()) == (n_ngrams, n_tokens)


def test_handles_empty_input(spark):
    assert score_documents(documents(spark, []), F.lit(True), depth=1).isEmpty()
