import math
import re
from collections import Counter
from dataclasses import replace
from fractions import Fraction
from itertools import islice
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from pubsync.llm import mixing
from pubsync.llm.mixing import (
    Mixture,
    earliest_deadline_first,
    build_balanced_mixture,
    mix_documents,
    build_schedule,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    make_edge_case_rows,
    get_physical_plan,
    collect_sorted_rows,
    table,
    add_conflicting_columns,
)
from tests.metrics import Measured


def make_docs_by_source(spark, sizes):
    sources = enumerate(Counter(sizes).elements())
    return table(
        spark, [(n, "text", "en", source, 4) for n, source in sources], DOCUMENTS_SCHEMA
    )


def collect_mixture_weights(mixture):
    return replace(mixture, weights=dict(mixture.weights.collect()))


def compute_max_lag(order, weights):
    scheduled_counts = Counter()
    total_weight = sum(weights.values())
    max_lag = 0
    for n_slots, source in enumerate(order, start=1):
        scheduled_counts[source] += 1
        max_lag = max(
            max_lag,
            *(
                abs(Fraction(w * n_slots, total_weight) - scheduled_counts[s])
                for s, w in weights.items()
            ),
        )
    return max_lag


def reference_schedule(weights):
    period = sum(weights)
    scheduled_counts = [0] * len(weights)
    for slot in range(period):
        _, source_index = min(
            (
                math.ceil(
                    Fraction((scheduled_counts[source_index] + 1) * period, weight)
                ),
                source_index,
            )
            for source_index, weight in enumerate(weights)
            if scheduled_counts[source_index] * period // weight <= slot
        )
        scheduled_counts[source_index] += 1
        yield source_index


def collect_period_schedule(spark, weights):
    sizes = {
        f"{source_index:03d}": weight for source_index, weight in enumerate(weights)
    }
    rows = build_schedule(
        make_docs_by_source(spark, sizes), Mixture(sizes, 1)
    ).collect()
    assert sorted(row.slot for row in rows) == list(range(sum(weights)))
    return [int(row.source) for row in sorted(rows, key=lambda row: row.slot)]


@given(st.lists(st.integers(1, 30), min_size=1, max_size=8))
def test_reference_schedule_lag_is_under_one_block(weights):
    assert compute_max_lag(reference_schedule(weights), dict(enumerate(weights))) < 1


def test_consecutive_periods_match_reference_schedule(spark):
    rng, blocks, cases = Random(0), [], []
    for _ in range(300):
        weights = [rng.randint(1, 30) for _ in range(rng.randint(1, 8))]
        start, period = len(blocks), sum(weights)
        cases.append((start, weights))
        blocks += [
            (
                source_index,
                start + j * period // w,
                start + math.ceil(Fraction((j + 1) * period, w)),
            )
            for source_index, w in enumerate(weights)
            for j in range(w)
        ]
    windows_df = table(spark, blocks, "lane int, release bigint, deadline bigint")
    source_by_slot = dict(
        earliest_deadline_first(windows_df, len(blocks))
        .select("slot", "lane")
        .collect()
    )
    for start, weights in cases:
        order = [source_by_slot[start + slot] for slot in range(sum(weights))]
        assert order == list(reference_schedule(weights))
        assert compute_max_lag(order, dict(enumerate(weights))) < 1


def test_release_times_throttle_high_weight_source(spark):
    assert collect_period_schedule(spark, [4, 1, 1, 1, 1]) == [0, 1, 0, 2, 0, 3, 0, 4]


def test_pending_blocks_carry_over_between_spans(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_SPAN_BITS", [4])
    weights = [1, 47, 2, 3, 1, 19, 1, 5, 2, 1, 29, 1, 1]
    assert collect_period_schedule(spark, weights) == list(reference_schedule(weights))


def test_handles_tied_releases_and_deadlines_exceeding_span_size(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_SPAN_BITS", [5])
    weights = [1, 2, 2, 1, 3] * 22 + [41, 7]
    assert collect_period_schedule(spark, weights) == list(reference_schedule(weights))


def test_high_precision_weights_are_not_rounded(spark):
    weights = {"a": 0.1234567, "b": 0.5, "c": 1 / 3}
    mixture = Mixture(weights, 1, 50)
    mixed_df = mix_documents(
        make_docs_by_source(spark, dict.fromkeys(weights, 30)), mixture
    )
    expected = islice(
        reference_schedule(list(mixture.blocks_per_period().values())), 50
    )
    assert [row.source for row in mixed_df.collect()] == [
        "abc"[source_index] for source_index in expected
    ]


def test_handles_high_source_cardinality(spark):
    docs = spark.range(50_001).selectExpr(
        "id AS doc_id", "'text' AS text", "string(id) AS source"
    )
    slots = (
        build_schedule(docs, build_balanced_mixture(docs))
        .where("in_mix")
        .select("slot")
        .collect()
    )
    assert sorted(slot for (slot,) in slots) == list(range(50_001))


def test_blocks_fill_every_slot_within_their_windows(spark):
    weights = {"hot": 5, None: 1, "b": 3, "c": 1}
    docs = make_docs_by_source(
        spark, {"hot": 900, None: 60, "b": 150, "c": 61, "unlisted": 5}
    )
    rows = build_schedule(docs, Mixture(weights, block_docs=3, slots=160)).collect()
    assert sorted(row.doc_id for row in rows) == list(range(1176))
    assert {(row.slot, row.in_mix) for row in rows if row.source == "unlisted"} == {
        (None, False)
    }

    mixed_rows = sorted(
        (row for row in rows if row.in_mix), key=lambda row: row.position
    )
    assert [row.position for row in mixed_rows] == list(range(480))
    assert all(row.release <= row.slot < row.deadline for row in mixed_rows)
    assert all(row.target_share == weights[row.source] / 10 for row in mixed_rows)
    assert len({(row.slot, row.source, row.block) for row in mixed_rows}) == 160
    assert compute_max_lag([row.source for row in mixed_rows[::3]], weights) < 1


def test_mix_follows_schedule_order_regardless_of_partitioning(spark, settings):
    docs = make_docs_by_source(spark, {"a": 200, "b": 50})
    mixture = Mixture({"a": 0.75, "b": 0.25}, 2, 80)
    scheduled_rows = (
        build_schedule(docs, mixture).where("in_mix").orderBy("position").collect()
    )
    settings({"spark.sql.shuffle.partitions": "7"})
    mixed_df = mix_documents(docs.repartition(5), mixture)
    assert [row.doc_id for row in mixed_df.collect()] == [
        row.doc_id for row in scheduled_rows
    ]
    assert mix_documents(docs, mixture, seed=1).collect() != mixed_df.collect()
    assert not re.search(
        "Python|Pandas|InArrow|SinglePartition|NestedLoop", get_physical_plan(mixed_df)
    )


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
def test_texts_are_shuffled_twice_regardless_of_broadcast_threshold(
    spark, settings, broadcast_bytes
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    settings({"spark.sql.ui.explainMode": "formatted"})
    with Measured(spark) as metrics:
        mix_documents(
            make_docs_by_source(spark, {"a": 4, "b": 4}), Mixture({"a": 1, "b": 1})
        ).collect()
    assert metrics.shuffles_of("row") == 2


def test_exhausted_source_leaves_its_slots_empty(spark):
    mixed_df = mix_documents(
        make_docs_by_source(spark, {"a": 4, "b": 1, "c": 4}),
        Mixture({"a": 1, "b": 1, "c": 1}, 1),
    )
    assert "".join(row.source for row in mixed_df.collect()) == "abcacacac"


def test_balanced_mixture_downsamples_only_largest_sources(spark):
    docs = make_docs_by_source(spark, {"hot": 600, "large": 299, "small": 100, None: 1})
    expected_weights = {"hot": 400, "large": 299, "small": 100, None: 1}
    assert collect_mixture_weights(
        build_balanced_mixture(docs, keep=0.8, block_docs=1)
    ) == Mixture(expected_weights, 1, 800)
    already_balanced = build_balanced_mixture(
        make_docs_by_source(spark, {"a": 40, "b": 40})
    )
    assert collect_mixture_weights(already_balanced) == Mixture(
        {"a": 10, "b": 10}, 4, 20
    )


def test_small_sources_are_fully_retained_in_large_mix(spark):
    source_expr = "if(id < 95000, string(id % 1000), 'hot') AS source"
    docs = spark.range(150_001).selectExpr(
        "id AS doc_id", "'text' AS text", source_expr
    )
    mixture = build_balanced_mixture(docs, keep=0.8, block_docs=1)
    quotas = {"hot": 25_001} | {str(n): 95 for n in range(1000)}
    assert (
        collect_mixture_weights(mixture).weights == quotas
        and mixture.slots >= 0.8 * 150_001
    )
    retained_df = build_schedule(docs, mixture).where(
        "in_mix AND release <= slot AND slot < deadline"
    )
    assert dict(retained_df.groupBy("source").count().collect()) == quotas


def test_exhausted_source_retains_partial_last_block(spark):
    docs = make_docs_by_source(spark, {"a": 7, "b": 50, "c": 50, None: 1})
    rows = (
        build_schedule(docs, build_balanced_mixture(docs, keep=1))
        .where("in_mix")
        .orderBy("position")
        .collect()
    )
    assert [row.position for row in rows] == list(range(108))
    assert [row.slot for row in rows] == sorted(row.slot for row in rows)


def test_partial_blocks_do_not_reduce_retained_fraction(spark):
    docs = make_docs_by_source(spark, {"hot": 400} | {str(n): 1 for n in range(100)})
    assert (
        collect_mixture_weights(build_balanced_mixture(docs, keep=0.8)).weights["hot"]
        * 4
        + 100
        == 400
    )


def test_preserves_edge_case_rows_and_conflicting_columns(spark):
    docs = add_conflicting_columns(
        documents(spark, make_edge_case_rows()), "slot", "lane", "draw"
    )
    mixture = build_balanced_mixture(docs, keep=1, block_docs=1)
    assert collect_sorted_rows(mix_documents(docs, mixture)) == collect_sorted_rows(
        docs
    )
    positions = [row.position for row in build_schedule(docs, mixture).collect()]
    assert sorted(positions) == list(range(len(make_edge_case_rows())))


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert (
        build_schedule(docs, build_balanced_mixture(docs)).isEmpty()
        and mix_documents(docs, build_balanced_mixture(docs)).isEmpty()
    )


@pytest.mark.parametrize("weights", [{"a": -1}, {"a": 1e-30, "b": 0.5}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        Mixture(weights).blocks_per_period()
