"""Detect and mask personally identifiable information (PII).

Regex rules detect PII that can be validated; see `pubsync.llm.pii_rules`. A conditional random
field (CRF) over word shapes adds PII that is only recognizable from its form and context, such as a
name after a title, a street address or a phone number without a country code. The CRF learns its
entity kinds from a small labelled dataset.

Tagging runs within each input partition and requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubsync.errors import InvalidInput
from pubsync.functions import ColumnOrName, coalesce_empty_array
from pubsync.llm import crf
from pubsync.llm.arrays import to_binary_array, ranges
from pubsync.llm.pii_rules import RULE_KINDS, find_rule_spans
from pubsync.llm.word_shapes import Tokens, Vocabulary
from pubsync.llm.workers import with_computed_columns
from pubsync.sources.storage import scratch_table

Span = tuple[str, int, int]

LABELLED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
)
_DETECTED_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: bigint, end: bigint, by_rule: boolean>>"
)
_TOKENS_AT_ONCE = 1 << 14
_TOKENS_IN_A_BATCH = 1 << 16
_LONG_STRETCH = 1 << 10
_MAX_KINDS = 32


@dataclass(frozen=True)
class Tagger:
    """A trained CRF with BIO labels: kind k is 2k + 1 on its first token and 2k + 2 on the rest."""

    kinds: Sequence[str]
    vocabulary: Vocabulary
    field: crf.LinearChainCRF

    def _emissions(self, tokens: Tokens, wanted: np.ndarray) -> Iterator[np.ndarray]:
        for chunk in np.array_split(wanted, len(wanted) // _TOKENS_AT_ONCE + 1):
            yield self.field.emissions(self.vocabulary.features(tokens, chunk))

    def _doubtful_stretches(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of each run of candidate entity tokens within a text."""
        emission_chunks = self._emissions(tokens, np.arange(len(tokens)))
        gains = np.concatenate(
            [
                crf.compute_max_gains(chunk, self.field.transitions)
                for chunk in emission_chunks
            ]
        )
        is_candidate = crf.compute_candidate_mask(gains, self.field.transitions)
        run_bounds = np.union1d(
            np.flatnonzero(np.diff(is_candidate)) + 1, tokens.bounds
        )
        is_candidate_run = is_candidate[run_bounds[:-1]]
        return run_bounds[:-1][is_candidate_run], np.diff(run_bounds)[is_candidate_run]

    def labels(self, tokens: Tokens) -> np.ndarray:
        """Return the highest-scoring label sequence for each text.

        A first scoring pass prunes the tokens that are provably background, which is most of them.
        Each remaining run is decoded as a separate sequence: short runs in batches, and long runs,
        such as contact lists, in chunks. Only a bounded number of emissions is held in memory.
        """
        labels = np.zeros(len(tokens), np.uint8)
        transitions = self.field.transitions
        if not self.kinds:
            return labels
        starts, lengths = self._doubtful_stretches(tokens)
        is_long = lengths > _LONG_STRETCH
        for start, stop in zip(
            starts[is_long], (starts + lengths)[is_long], strict=True
        ):
            emission_chunks = self._emissions(tokens, np.arange(start, stop))
            labels[start:stop] = crf.chunked_viterbi(emission_chunks, transitions)
        short_runs = np.flatnonzero(~is_long)
        batch_ids = np.cumsum(lengths[short_runs]) // _TOKENS_IN_A_BATCH
        for batch in np.split(short_runs, np.flatnonzero(np.diff(batch_ids)) + 1):
            token_indices = ranges(starts[batch], lengths[batch])
            emissions = np.concatenate(list(self._emissions(tokens, token_indices)))
            bounds = np.append(0, np.cumsum(lengths[batch]))
            labels[token_indices] = crf.viterbi(emissions, bounds, transitions)
        return labels

    def spans(self, texts: list[str]) -> list[list[Span]]:
        """Return each text's tagged (kind, start, end) spans in order, with code point offsets."""
        tokens = Tokens(texts)
        labels = self.labels(tokens)
        inside_labels = labels + labels % 2
        run_bounds = np.union1d(
            np.flatnonzero(labels[1:] != inside_labels[:-1]) + 1, tokens.bounds
        )
        is_span = labels[run_bounds[:-1]] > 0
        first_tokens = run_bounds[:-1][is_span]
        last_tokens = run_bounds[1:][is_span] - 1
        spans_by_text = [[] for _ in texts]
        for first, last, text_index in zip(
            first_tokens, last_tokens, tokens.owners(first_tokens), strict=True
        ):
            text_start = tokens.text_bounds[text_index]
            start = tokens.starts[first] - text_start
            end = tokens.ends[last] - text_start
            spans_by_text[text_index].append(
                (self.kinds[(labels[first] - 1) // 2], int(start), int(end))
            )
        return spans_by_text


def _encode_labels(
    tokens: Tokens, spans: Sequence[Sequence[Span]], kinds: list[str]
) -> np.ndarray:
    labels = np.zeros(len(tokens), np.uint8)
    for text_index, text_spans in enumerate(spans):
        text_start, text_end = tokens.text_bounds[text_index : text_index + 2]
        for kind, start, end in sorted(text_spans, key=lambda span: (span[1], span)):
            first = np.searchsorted(tokens.ends, text_start + start, "right")
            last = np.searchsorted(tokens.starts, min(text_start + end, text_end))
            labels[first:last] = (
                2 * kinds.index(kind) + 1 + (np.arange(first, last) > first)
            )
    return labels


def _filter_valid_examples(labelled: DataFrame) -> DataFrame:
    def is_valid_span(span: Column) -> Column:
        return span["kind"].isNotNull() & span["start"].between(0, span["end"] - 1)

    return labelled.where("text != ''").select(
        "text", F.filter("spans", is_valid_span).alias("spans")
    )


def train_tagger(
    labelled: DataFrame,
    max_examples: int = 20_000,
    max_chars: int = 4_000_000,
    min_count: int = 4,
) -> Tagger:
    """Train a tagger on rows of ``text`` and all its ``spans`` (``kind``, ``start``, ``end``).

    Training uses at most ``max_examples`` rows, sampled by row hash. Raises `InvalidInput` if the
    sample exceeds ``max_chars`` characters, which also bounds the model size. A word or shape must
    occur at least ``min_count`` times to get its own features.

    Rows without text are ignored, as are spans that are empty or have a null field. A null span
    list means the text has no PII. When spans overlap, the later one takes precedence. Rows are not
    deduplicated. Training data without spans produces a tagger that detects nothing.
    """
    valid_df = _filter_valid_examples(labelled)
    sample_df = (
        valid_df.withColumn("draw", F.xxhash64("text", "spans"))
        .orderBy("draw")
        .limit(max_examples)
    )
    with scratch_table(labelled.sparkSession, sample_df) as staged_df:
        if (staged_df.agg(F.sum(F.length("text"))).first()[0] or 0) > max_chars:
            raise InvalidInput(
                f"the examples hold over {max_chars} characters; draw fewer"
            )
        examples = sorted(staged_df.collect(), key=lambda row: row.draw)

    spans = [[(s.kind, s.start, s.end) for s in row.spans or ()] for row in examples]
    kinds = sorted({kind for text_spans in spans for kind, _, _ in text_spans})
    if len(kinds) > _MAX_KINDS:
        raise InvalidInput(
            f"the examples name {len(kinds)} kinds; {_MAX_KINDS} are possible"
        )
    tokens = Tokens([row.text for row in examples])
    vocabulary = Vocabulary.of(tokens, min_count)
    features = vocabulary.features(tokens)
    shape = (len(vocabulary), 2 * len(kinds) + 1)
    crf_model = crf.fit(
        features, _encode_labels(tokens, spans, kinds), tokens.bounds, shape
    )
    return Tagger(kinds, vocabulary, crf_model)


def _decode_texts(texts: pa.Array) -> list[str]:
    return [
        text.decode(errors="replace") for text in to_binary_array(texts).to_pylist()
    ]


def _filter_uncovered_spans(
    rule_spans: list[Span], tagger_spans: list[Span]
) -> list[Span]:
    """Return the tagger spans that are not fully covered by rule spans."""
    if not rule_spans or not tagger_spans:
        return tagger_spans
    is_covered = np.zeros(max(end for _, _, end in rule_spans + tagger_spans), bool)
    for _, start, end in rule_spans:
        is_covered[start:end] = True
    return [span for span in tagger_spans if not is_covered[span[1] : span[2]].all()]


def with_pii_spans(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add the PII ``spans`` detected in ``text``: ``kind``, ``start``, ``end``, ``by_rule``.

    Offsets are in code points and ``end`` is exclusive. Includes all rule spans, plus the tagger
    spans they do not fully cover. Spans are sorted by kind (rule kinds first), then by start.

    Null or empty text produces an empty list, and long texts are never truncated. Rows are scanned
    independently, so duplicate rows get identical results. Empty input returns an empty DataFrame.
    """
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)
    kind_order = [*RULE_KINDS, *tagger.kinds]

    def detect_spans(values: pa.Array) -> list[pa.Array]:
        texts, spans_by_text = _decode_texts(values), []
        for text, tagger_spans in zip(
            texts, broadcast_tagger.value.spans(texts), strict=True
        ):
            rule_spans = find_rule_spans(text)
            spans = [(*s, True) for s in rule_spans] + [
                (*s, False) for s in _filter_uncovered_spans(rule_spans, tagger_spans)
            ]
            spans_by_text.append(
                sorted(spans, key=lambda span: (kind_order.index(span[0]), span))
            )
        fields = {"kind": "string", "start": "int64", "end": "int64", "by_rule": "bool"}
        return [pa.array(spans_by_text, pa.list_(pa.struct(fields)))]

    return with_computed_columns(docs, detect_spans, ["text"], _DETECTED_SPANS_SCHEMA)


def evaluate_tagger(labelled: DataFrame, tagger: Tagger) -> DataFrame:
    """Evaluate `with_pii_spans` on labelled texts, which should be held out from training.

    For each ``kind``, returns the counts of ground-truth (``labelled``), predicted (``found``) and
    true positive (``right``) spans, plus ``precision`` and ``recall``, which are null if their
    denominator is zero. A true positive must match on kind, start and end. Rows are filtered as in
    `train_tagger` but not sampled, and spans are deduplicated per row. Empty input returns no rows.
    """

    # Spark intersects string arrays by hashing, but struct arrays in quadratic time.
    def serialize_span(span: Column) -> Column:
        return F.concat_ws(":", span["start"], span["end"], span["kind"])

    def tag_with_metric(name: str, spans: Column) -> Column:
        metric = F.lit(name).alias("tally")
        return F.transform(
            spans, lambda s: F.struct(F.split(s, ":", 3)[2].alias("kind"), metric)
        )

    predictions_df = with_pii_spans(
        _filter_valid_examples(labelled).toDF("text", "truth"), tagger
    )
    truth, predicted = (
        F.array_distinct(F.transform(coalesce_empty_array(c), serialize_span))
        for c in ("truth", "spans")
    )
    spans_by_metric = {
        "labelled": truth,
        "found": predicted,
        "right": F.array_intersect(truth, predicted),
    }
    spans_df = predictions_df.select(
        F.inline(
            F.concat(*(tag_with_metric(*entry) for entry in spans_by_metric.items()))
        )
    )
    counts_df = spans_df.groupBy("kind").agg(
        *(F.count_if(F.col("tally") == n).alias(n) for n in spans_by_metric)
    )
    return counts_df.withColumns(
        {
            "precision": F.try_divide("right", "found"),
            "recall": F.try_divide("right", "labelled"),
        }
    )


def _iter_masked_parts(text: str, spans: Sequence[dict]) -> Iterator[str]:
    cursor = 0
    for span in sorted(
        spans, key=lambda span: (span["start"], -span["end"], span["kind"])
    ):
        if span["start"] >= cursor:
            yield f"{text[cursor : span['start']]}[{span['kind'].upper()}]"
        cursor = max(cursor, span["end"])
    yield text[cursor:]


def with_masked_text(rows: DataFrame) -> DataFrame:
    """Add ``masked``: ``text`` with each of its ``spans`` replaced by a placeholder like ``[EMAIL]``.

    Overlapping spans are merged and use the kind of the first span. Null text stays null.
    """

    def mask(texts: pa.Array, spans: pa.Array) -> list[pa.Array]:
        pairs = zip(_decode_texts(texts), spans.to_pylist(), strict=True)
        masked = [
            "".join(_iter_masked_parts(text, text_spans or ()))
            for text, text_spans in pairs
        ]
        return [pa.array(masked, pa.string(), mask=texts.is_null())]

    return with_computed_columns(rows, mask, ["text", "spans"], "masked string")


def format_spans(spans: ColumnOrName) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")
