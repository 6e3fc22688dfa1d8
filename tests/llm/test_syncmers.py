import tracemalloc

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pubsync.llm.arrays import hash_uint64
from pubsync.llm.syncmers import Syncmers, match, with_anchors, with_matches
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    table,
    add_conflicting_columns,
)


def is_closed_syncmer(kmer, s):
    smers = [
        int.from_bytes(kmer[offset : offset + s]) for offset in range(len(kmer) - s + 1)
    ]
    hashes = hash_uint64(np.array(smers, np.uint64))
    return hashes.min() in (hashes[0], hashes[-1])


@given(
    st.text("abé ", min_size=50).map(str.encode),
    st.sampled_from([(24, 6), (9, 8), (7, 2)]),
)
def test_anchor_selection_and_hash_depend_only_on_kmer_bytes(text, sizes):
    k, s = sizes
    hashes, positions, _ = Syncmers(k, s).anchors(text)
    kmers = {offset: text[offset : offset + k] for offset in range(len(text) - k + 1)}
    assert list(positions) == [
        offset for offset, kmer in kmers.items() if is_closed_syncmer(kmer, s)
    ]
    kmer_hash_pairs = {
        (kmers[offset], value) for offset, value in zip(positions, hashes, strict=True)
    }
    assert (
        len(kmer_hash_pairs)
        == len(set(hashes))
        == len({kmer for kmer, _ in kmer_hash_pairs})
    )
    assert np.diff(positions, prepend=-1, append=len(kmers)).max() <= k - s


def test_chunked_anchors_match_unchunked_with_bounded_memory(monkeypatch):
    passage = prose(1, words=20_000).encode()
    text = passage * (20_000_000 // len(passage) + 1)
    tracemalloc.start()
    chunked_anchors = Syncmers().anchors(text)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 4 * len(text)
    monkeypatch.setattr("pubsync.llm.syncmers._STRETCH_BYTES", len(text))
    assert Syncmers().anchors(text).digest() == chunked_anchors.digest()


def test_match_locates_moved_passage():
    passage = prose(1, words=100).encode()
    syncmers = Syncmers()
    prefix, other_prefix = prose(2).encode() + b"|", prose(3, words=10).encode() + b"#"
    text = prefix + passage + b"|" + prose(4).encode()
    other_text = other_prefix + passage
    result = match(syncmers.anchors(text), syncmers.anchors(other_text))
    assert result["shift"] == len(other_prefix) - len(prefix)
    assert 0 <= result["start"] - len(prefix) < syncmers.k
    assert 0 <= len(prefix + passage) - result["stop"] < syncmers.k
    assert result["likeness"] == pytest.approx(100 / 230, abs=0.1)


def test_fingerprints_are_equal_iff_texts_are_equal(spark):
    docs = add_conflicting_columns(
        documents(spark, make_edge_case_rows()), "anchors", "fingerprint"
    )
    rows = with_anchors(docs).collect()
    text_fingerprint_pairs = {(row.text or "", row.fingerprint) for row in rows}
    assert (
        len(text_fingerprint_pairs)
        == len(dict(text_fingerprint_pairs))
        == len({row.fingerprint for row in rows})
    )
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        expected = Syncmers().anchors((row.text or "").encode())
        assert [anchor.position for anchor in row.anchors] == list(expected.positions)


def test_similarity_of_edge_case_pairs(spark):
    cases = {
        (None, ""): 1,
        (None, "x"): 0,
        ("short", "short"): 1,
        (prose(1, words=30_000),) * 2: 1,
        (prose(1), prose(2)): 0,
        ("a" * 123, "a" * 423): 100 / 400,
    }
    pairs_df = add_conflicting_columns(
        table(spark, cases, "text string, other string"), "found"
    )
    rows = with_matches(pairs_df, {"found": "other"}).collect()
    assert {(row.text, row.other): row.found.likeness for row in rows} == cases
    for row in rows:
        assert (row.fingerprint == row.found.fingerprint) == (row.found.likeness == 1)
        assert (row.found.start is None) == (row.found.likeness == 0)
    assert with_matches(pairs_df.limit(0), {"found": "other"}).collect() == []


def test_handles_empty_input(spark):
    assert with_anchors(documents(spark, [])).collect() == []
