import itertools
import random
import re

import pytest
import xxhash

from pubsync.llm import simhash
from pubsync.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    build_fingerprint_edges,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    collect_sorted_rows,
    table,
    add_conflicting_columns,
)


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return to_signed_int64(
        sum(1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes))
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def brute_force_clusters(values, max_distance):
    pairs = itertools.combinations(set(values), 2)
    return find_connected_components(
        values,
        (p for p in pairs if ((p[0] ^ p[1]) % 2**64).bit_count() <= max_distance),
    )


def make_near_duplicates():
    words = prose(7, words=400).split()
    variants = ([*words[:n], "changed", *words[n + 1 :]] for n in range(0, 400, 10))
    return [
        *make_edge_case_rows(),
        *enumerate(map(" ".join, variants), start=200),
        (50, prose(101).upper()),
    ]


@pytest.mark.parametrize(
    ("distance", "crowd"), [(3, 10_000), (3, 100), (2, 10_000), (0, 10_000)]
)
def test_edges_yield_same_components_as_all_pairs_comparison(
    spark, monkeypatch, distance, crowd
):
    monkeypatch.setattr(simhash, "_SLICE_BYTES", 4_000)
    rng, values = random.Random(distance), {0, -1, -(2**63), 2**63 - 1}

    def flip_random_bits(value, n_bits):
        return to_signed_int64(
            value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))
        )

    for _ in range(40):
        value = rng.getrandbits(64)
        values |= {
            value := flip_random_bits(value, rng.randint(1, 4)) for _ in range(8)
        }
    values |= {flip_random_bits(0, rng.randint(1, 3)) for _ in range(150)}
    fingerprints_df = table(spark, [(value,) for value in values], "fingerprint bigint")
    edges = build_fingerprint_edges(fingerprints_df, distance, crowd).collect()
    assert all(high > low for high, low in edges)
    assert find_connected_components(values, edges) == brute_force_clusters(
        values, distance
    )


@pytest.fixture(scope="module")
def expected():
    fingerprints = [
        (doc_id, fingerprint(text)) for doc_id, text in make_near_duplicates()
    ]
    components = brute_force_clusters([value for _, value in fingerprints], 3)

    def get_min_doc_id(member):
        return min(
            {i for i, value in fingerprints if value in components[member]} - {None},
            default=None,
        )

    return [
        (doc_id, value, get_min_doc_id(value)) for doc_id, value in fingerprints
    ], components


def test_components_match_brute_force(spark, expected):
    docs = add_conflicting_columns(
        documents(spark, make_near_duplicates()), "fingerprint", "component_id"
    )
    assert collect_sorted_rows(find_near_duplicates(docs)) == collect_sorted_rows(
        expected[0]
    )
    assert max(map(len, expected[1].values())) > 5


def test_deduplication_keeps_only_min_doc_id_per_component(spark, expected):
    rows, components = expected
    docs = add_conflicting_columns(
        documents(spark, make_near_duplicates()), "fingerprint", "least"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.schema.simpleString() == docs.schema.simpleString()
    representatives = [
        (row.doc_id, components[fingerprint(row.text)])
        for row in deduplicated_df.collect()
    ]
    assert len(representatives) == len(set(representatives))
    assert set(representatives) == {
        (component_id, components[value]) for _, value, component_id in rows
    }


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert find_near_duplicates(docs).isEmpty() and drop_near_duplicates(docs).isEmpty()
