import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from pubsync.llm import token_counts
from pubsync.llm.jobs import WORD_TOKENIZER, resolve_tokenizer_path
from pubsync.llm.token_counts import TokenCounter, find_whole_tokens, with_token_counts
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    add_conflicting_columns,
)


def reference_token_count(tokenizer, text):
    return len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counters():
    path = resolve_tokenizer_path(WORD_TOKENIZER)
    return TokenCounter(path), Tokenizer.from_file(str(path))


def test_whole_tokens_exclude_vocabulary_entries_unreachable_by_merges():
    vocabulary = {text: n for n, text in enumerate(["a", "b", "c", "bc", "ab", "abc"])}
    model = models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")])
    assert find_whole_tokens(Tokenizer(model)) == {"a", "b", "c", "ab", "bc"}


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_counts_match_reference_tokenizer(spark, name):
    docs = add_conflicting_columns(documents(spark, make_edge_case_rows()), "n_tokens")
    rows = with_token_counts(docs, resolve_tokenizer_path(name)).collect()
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    assert len(rows) == len(make_edge_case_rows())
    assert [row.n_tokens for row in rows] == [
        reference_token_count(tokenizer, row.text) for row in rows
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text() | st.sampled_from([*" \t\n\u0301\u00a0'sΣ1", "<|endoftext|>"]))
)
def test_per_word_counting_matches_full_text_tokenization(counters, parts):
    counter, tokenizer = counters
    text = "".join(parts)
    assert counter.count(pa.array([text]))[0][0] == reference_token_count(
        tokenizer, text
    )


def test_cache_eviction_does_not_change_counts(counters, monkeypatch):
    monkeypatch.setattr(token_counts, "_REMEMBERED_WORDS", 20)
    counter, tokenizer = counters
    for text in map(prose, [1, 2, 1, 3, 2]):
        assert counter.count(pa.array([text]))[0][0] == reference_token_count(
            tokenizer, text
        )


def test_common_words_use_whole_token_fast_path(counters):
    n_tokens, n_whole_tokens = counters[0].count(
        pa.array(["The house, the garden", "qzxqzx"])
    )
    assert (
        n_tokens[0] == n_whole_tokens[0] == 5
        and n_tokens[1] > 1
        and n_whole_tokens[1] == 0
    )


def test_handles_empty_input(spark):
    assert (
        with_token_counts(
            documents(spark, []), resolve_tokenizer_path(WORD_TOKENIZER)
        ).collect()
        == []
    )
