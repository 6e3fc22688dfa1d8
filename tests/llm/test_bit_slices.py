import math
import random

import pytest
from pyspark.errors import PySparkException

from pubsync.llm.bit_slices import build_index, quantize, search, plan_tiling
from tests.llm.corpus import collect_sorted_rows, table, add_conflicting_columns
from tests.metrics import Measured

EMBEDDINGS = "vec_id bigint, embedding array<float>"
VECTORS = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        scores = {
            vec_id: sum(a * b for a, b in zip(vector, vectors[query_id], strict=False))
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        yield from (
            (query_id, rank, i, scores[i]) for rank, i in enumerate(top_ids, start=1)
        )


@pytest.mark.parametrize("largest", [0, 1, 40, 2**29])
def test_search_matches_brute_force_across_blocks_and_ties(spark, largest):
    rng = random.Random(largest)
    vectors = {
        vec_id: [
            rng.randint(-largest, largest)
            for _ in range(rng.choice([0, 3, 12, 12, 12]))
        ]
        for vec_id in range(-100, 400)
    }
    df = table(spark, vectors.items(), VECTORS)
    result_df = search(
        build_index(df, block_rows=150), df.where("vec_id % 20 = 0"), 7, 10
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        brute_force_top_k(vectors, range(-100, 400, 20), 7)
    )


def test_queries_and_hits_are_shuffled_once_per_band_not_per_block(spark):
    rng, k = random.Random(0), 5
    vectors = {
        vec_id: [rng.randint(-2, 2) for _ in range(4)] for vec_id in range(2_000)
    }
    df = table(spark, vectors.items(), VECTORS)
    query_ids = range(0, 2_000, 20)
    index = build_index(df, block_rows=10)
    result_df = search(index, df.where("vec_id % 20 = 0"), k)
    with Measured(spark) as metrics:
        assert collect_sorted_rows(result_df) == collect_sorted_rows(
            brute_force_top_k(vectors, query_ids, k)
        )
    n_blocks = index.count()
    n_cores = spark.sparkContext.defaultParallelism
    n_bands, n_groups = plan_tiling(n_blocks, len(query_ids), n_cores, 32, 8_192)
    assert metrics.rows_shuffled <= n_groups * n_blocks + n_bands * len(query_ids) * (
        1 + k
    )


@pytest.mark.parametrize(
    ("blocks", "queries", "bands_and_groups"),
    [
        (0, 0, (1, 1)),
        (3, 9, (3, 1)),
        (20, 9, (8, 1)),
        (20, 9_000, (1, 8)),
        (640, 10**5, (20, 13)),
    ],
)
def test_tiling_bounds_tile_size_and_utilizes_eight_cores(
    blocks, queries, bands_and_groups
):
    assert (
        plan_tiling(blocks, queries, 8, band_blocks=32, group_queries=8_192)
        == bands_and_groups
    )


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    embeddings = [
        (0, [0.5, -0.01]),
        (1, [1.0, 1.0]),
        (1, [1.0, 1.0]),
        (1, [2.0, 0.0]),
        (2, []),
        (3, None),
        (4, [None, 1.0]),
        (5, [math.nan, 1.0]),
        (6, [-math.inf, 1.0]),
        (7, [4e7, 1.0]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = quantize(
        add_conflicting_columns(table(spark, embeddings, EMBEDDINGS), "vector")
    )
    assert collect_sorted_rows(vectors_df) == [
        (0, [32, -1]),
        (1, [64, 64]),
        (2, []),
        (7, [256e7, 64]),
    ]
    df = add_conflicting_columns(vectors_df, "block", "group", "band", "task")
    result_df = search(build_index(df), df.where("vec_id = 0"), 20)
    assert collect_sorted_rows(result_df) == [
        (0, 1, 7, 81_919_999_936),
        (0, 2, 1, 1984),
        (0, 3, 2, 0),
    ]


def test_large_vectors_raise_only_when_a_returned_score_overflows(spark):
    huge = 2.0**100
    embeddings = {
        0: [1.0, 0],
        1: [0.5, 0.5],
        2: [4e7, 0],
        3: [2.0, huge],
        4: [-huge, 0],
    }
    embeddings |= {5: [0, 0, huge, -huge, 1.0], 6: [0, 0, huge, huge, 3.0]}
    exact_vectors = {
        vec_id: [int(64 * x) for x in vector] for vec_id, vector in embeddings.items()
    }
    vectors_df = quantize(table(spark, embeddings.items(), EMBEDDINGS))
    index = build_index(vectors_df, block_rows=3)
    queries_df = vectors_df.where("vec_id IN (0, 5)")
    actual = collect_sorted_rows(search(index, queries_df, 5))
    assert actual == collect_sorted_rows(
        brute_force_top_k(exact_vectors, [0, 5], 5)
    ) and actual[0] == (0, 1, 2, 163_840_000_000)
    with pytest.raises(
        PySparkException, match="the score of 0 and 4 needs over 64 bits"
    ):
        search(index, queries_df, 6).collect()


def test_search_is_empty_without_queries_or_candidates(spark):
    single_row_df = table(spark, [(0, [1])], VECTORS)
    empty_df = table(spark, [], VECTORS)
    for vectors_df, queries_df in [
        (single_row_df, single_row_df),
        (single_row_df, empty_df),
        (empty_df, single_row_df),
    ]:
        assert search(build_index(vectors_df), queries_df, 3).collect() == []
