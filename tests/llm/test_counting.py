from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from pubsync.llm import counting
from tests.llm.corpus import prose


def words_and_lengths(texts):
    words = pc.ascii_split_whitespace(texts).cast(pa.list_(pa.binary()))
    lengths = pc.binary_length(words.flatten()).cast(pa.int64())
    return words, pa.ListArray.from_arrays(words.offsets, lengths)


@pytest.mark.parametrize("room", [4, 100, 10_000])
def test_flushing_partial_counts_early_preserves_totals(monkeypatch, room):
    monkeypatch.setattr(counting, "_TALLIES_BEFORE_MERGING", room)
    splitter = counting.UnitSplitter(
        words_and_lengths, {"word": "binary", "length": "bigint"}
    )
    texts = [prose(n) for n in range(20)]
    batches = (
        [pa.array([text]), pa.array([n % 2 == 0])] for n, text in enumerate(texts)
    )
    trained, occurrences = Counter(), Counter()
    for columns in counting._count_partition(splitter, batches):
        for word, length, n_trained, n_occurrences in zip(
            *(c.to_pylist() for c in columns), strict=True
        ):
            trained[word, length] += n_trained
            occurrences[word, length] += n_occurrences

    def compute_expected_counts(selected_texts):
        words = " ".join(selected_texts).encode().split()
        return Counter(
            unit for word in words for unit in [(word, None), (None, len(word))]
        )

    assert (trained, occurrences) == (
        compute_expected_counts(texts[::2]),
        compute_expected_counts(texts),
    )


def test_repeated_rare_unit_is_emitted_once_per_text():
    frequent_units = pa.table(
        {"unit": [b"of", b"the"], "known": [1, 1], "value": [-2.0, -1.0]}
    )
    unit_lists = pa.array([[b"the", *[b"rare"] * 1_000, b"the"], [b"odd", b"rare"]])
    sums, rare_rows = (
        list(zip(*(values.tolist() for values in columns), strict=True))
        for columns in counting._sum_frequent_and_emit_rare(
            unit_lists, counting._FrequentUnits(frequent_units)
        )
    )
    assert sums == [(0, None, 1_002, 2, -2.0), (1, None, 2, 0, 0.0)]
    assert [row[:3] for row in rare_rows] == [
        (0, b"rare", 1_000),
        (1, b"rare", 1),
        (1, b"odd", 1),
    ]


def test_all_units_are_rare_when_broadcast_table_is_empty():
    schema = pa.schema(
        {"unit": pa.binary(), "known": pa.int32(), "value": pa.float64()}
    )
    empty_lookup = counting._FrequentUnits(pa.Table.from_batches([], schema))
    assert empty_lookup.find(pa.array([b"a", b"", b"a"])).tolist() == [-1] * 3
