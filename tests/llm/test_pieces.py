import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from pubsync.llm import pieces
from pubsync.llm.jobs import PIECE_MODEL, resolve_tokenizer_path
from pubsync.llm.pieces import SentencePieceModel, with_decoded_text, with_pieces
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    collect_sorted_rows,
    table,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def model_file():
    return str(resolve_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def model(model_file):
    return SentencePieceModel(model_file)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


def enumerate_segmentations(processor, text):
    if not text:
        yield ()
    for length in range(1, len(text) + 1):
        if (piece_id := processor.piece_to_id(text[:length])) != processor.unk_id():
            yield from (
                (piece_id, *rest)
                for rest in enumerate_segmentations(processor, text[length:])
            )


@pytest.mark.parametrize(
    ("text", "alpha"), [("other", 0.0), ("thére  is", 0.2), ("inning", 0.5)]
)
def test_sampled_segmentations_match_expected_distribution(model, library, text, alpha):
    segmentations = list(
        enumerate_segmentations(library, f" {text}".replace(" ", "\u2581"))
    )
    weights = np.exp(
        [alpha * model.log_probabilities[list(ids)].sum() for ids in segmentations]
    )
    n_samples = 40_000
    seeds = np.random.default_rng(1).integers(-(2**63), 2**63, n_samples)
    sample_counts = Counter(
        map(tuple, model.encode(pa.array([text] * n_samples), seeds, alpha).to_pylist())
    )
    assert 5 < len(sample_counts) and sample_counts.keys() <= set(segmentations)
    for ids, expected in zip(
        segmentations, n_samples * weights / weights.sum(), strict=True
    ):
        assert abs(sample_counts[ids] - expected) <= 3 + 5 * expected**0.5


@settings(deadline=None)
@given(st.lists(st.none() | st.text() | st.text(" a\u2581\n"), min_size=1, max_size=5))
def test_encoding_round_trips_and_is_independent_of_batching(model, texts):
    text_array = pa.array(texts, pa.string())
    seeds = np.arange(len(texts))
    encoded = model.encode(text_array, seeds)
    assert model.decode(encoded).cast(pa.string()).to_pylist() == texts
    assert (
        model.encode(text_array[-1:], seeds[-1:]).to_pylist()
        == encoded[-1:].to_pylist()
    )


def test_chunked_sampling_matches_single_pass(model, monkeypatch):
    texts = pa.array([prose(1, words=400), "", prose(2)])
    seeds = np.arange(3)
    expected = model.encode(texts, seeds)
    monkeypatch.setattr(pieces, "_STRETCH_BYTES", 100)
    assert model.encode(texts, seeds) == expected


@pytest.mark.parametrize("alpha", [0.0, 0.5, 200.0])
@pytest.mark.parametrize("word_bytes", [1, 7, 100])
def test_chunked_forward_filtering_matches_single_pass(
    model, monkeypatch, alpha, word_bytes
):
    dna_sequence = "".join(np.random.default_rng(1).choice(list("acgt"), 300))
    runs = [
        " " * 300,
        "-" * 300,
        "\N{EM DASH}" * 100,
        dna_sequence,
        "né\U0001f9ec\u2581\u9f98" * 9,
        "",
    ]
    texts = pa.array([*runs, f"a {dna_sequence} b {dna_sequence}"])
    seeds = np.arange(len(runs) + 1)
    expected = model.encode(texts, seeds, alpha)
    monkeypatch.setattr(pieces, "_WORD_BYTES", word_bytes)
    assert model.encode(texts, seeds, alpha) == expected


@pytest.mark.parametrize("repeated", [" ", "-", "ta", "\N{EM DASH}"])
def test_long_unbroken_run_is_fully_encoded_with_bounded_memory(
    model, library, repeated
):
    text = repeated * 1_000_000
    tracemalloc.start()
    encoded = model.encode(pa.array(["first", text]), np.array([0, 1]))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 30 * len(text.encode())
    assert library.decode(encoded[1].as_py()) == text
    assert not any(map(library.is_byte, encoded[1].values.unique().to_pylist()))
    assert model.encode(pa.array([text]), np.array([1])) == encoded[1:]


def test_edge_case_rows_round_trip_in_spark_and_sentencepiece(
    spark, model_file, library
):
    docs = add_conflicting_columns(documents(spark, make_edge_case_rows()), "piece_ids")
    encoded_df = with_pieces(docs, model_file)
    for row in encoded_df.collect():
        assert row.round_trips and row.n_pieces == len(row.piece_ids or [])
        assert row.text == (
            None if row.piece_ids is None else library.decode(row.piece_ids)
        )
    decoded_df = with_decoded_text(encoded_df.drop("text"), model_file)
    assert collect_sorted_rows(
        decoded_df.select("doc_id", "text")
    ) == collect_sorted_rows(make_edge_case_rows())


def test_sampling_depends_only_on_key_and_seed(spark, model_file):
    docs = documents(spark, [(n // 2, prose(1)) for n in range(40)])

    def sample_pieces(df, seed):
        return collect_sorted_rows(
            with_pieces(df, model_file, seed=seed).select("doc_id", "piece_ids")
        )

    baseline = sample_pieces(docs, 0)
    assert baseline == sample_pieces(docs.repartition(7), 0) != sample_pieces(docs, 1)
    assert len({tuple(ids) for _, ids in baseline}) == 20


def test_decode_handles_control_and_invalid_ids(spark, model_file, library):
    word_id = library.piece_to_id("\u2581the")
    lead_byte_id = library.piece_to_id("<0xC3>")
    id_lists = [
        [library.bos_id(), word_id, library.eos_id()],
        [None, -5, 10**6, 0],
        [lead_byte_id],
    ]
    df = table(spark, enumerate(id_lists), "n int, piece_ids array<int>")
    decoded_rows = with_decoded_text(df, model_file).orderBy("n").collect()
    assert [row.text for row in decoded_rows] == ["the", "\ufffd" * 4, "\ufffd"]


def test_handles_empty_input(spark, model_file):
    encoded_df = with_pieces(documents(spark, []), model_file)
    assert with_decoded_text(encoded_df, model_file).collect() == []
