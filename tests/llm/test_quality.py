import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pubsync.llm.frames import read_table
from pubsync.llm.quality import (
    CoTrainingConfig,
    co_train,
    drop_low_quality,
    train_and_score,
    with_quality_scores,
)
from pubsync.llm.quality_views import (
    INPUT_COLUMNS,
    VIEWS,
    extract_features,
    get_view_features,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    collect_sorted_rows,
    table,
    add_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def sigmoid(log_odds):
    return np.exp(-np.logaddexp(0, -log_odds))


def made_up(doc_id):
    """Generate synthetic prose, corrupting every fourth document in one of three ways."""
    words = prose(doc_id, words=30 + doc_id % 90).split()
    corrupted_variants = {
        0: words[:3] * 20,
        4: [f"{word.upper()}!?" for word in words],
        8: [f"{word}@@@" for word in words],
    }
    return " ".join(corrupted_variants.get(doc_id % 12, words))


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, [(n, made_up(n)) for n in range(200, 1_000)])


@pytest.fixture(scope="module")
def labels(spark):
    return table(spark, [(n, int(n % 4 > 0)) for n in range(200, 600)], LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(docs, labels):
    return co_train(docs, labels, CoTrainingConfig(exchanges=2, max_pseudo_labelled=50))


def test_both_views_add_pseudo_labels_and_unlabelled_docs_are_classified_correctly(
    docs, model
):
    assert all(0 < count <= 100 for count in model.pseudo_labels.values())
    for row in with_quality_scores(docs.where("doc_id >= 600"), model).collect():
        assert row.keep == (row.doc_id % 4 > 0) == (row.content_score > 0.5)


def fit_logistic_regression(inputs, targets, penalty):
    """Fit an L2-regularized logistic regression and return a function that predicts log-odds."""
    design = np.column_stack([inputs, np.ones(len(inputs))])
    ridge = np.diag([penalty] * (design.shape[1] - 1) + [1e-3])
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        probs = sigmoid(design @ weights)
        hessian = design.T * (probs * (1 - probs)) @ design + ridge
        weights -= np.linalg.solve(
            hessian, design.T @ (probs - targets) + ridge @ weights
        )
    return lambda rows: np.column_stack([rows, np.ones(len(rows))]) @ weights


def test_pseudo_labels_and_scores_match_reference_co_training(spark, docs, labels):
    arrow_table = docs.orderBy("doc_id").toArrow()
    ids = arrow_table["doc_id"].to_numpy()
    features = extract_features(
        *(arrow_table[name].combine_chunks() for name in INPUT_COLUMNS)
    )
    features_df = table(
        spark, zip(ids[:400], map(bytes, features)), "id bigint, features binary"
    )
    hash_ordered_df = features_df.orderBy(F.expr("xxhash64(0, id, features)"))
    sample_indices = [row.id - 200 for row in hash_ordered_df.collect()]
    is_good = ids % 4 > 0
    held_out = [
        n
        for label in (0, 1)
        for n in [n for n in sample_indices if is_good[n] == label][::4]
    ]
    targets = np.where(is_good[held_out], 76 / 77, 1 / 27)

    def predict_log_odds(view):
        (train_indices, train_labels), inputs = map(
            list, zip(*train_sets[view])
        ), get_view_features(features, view)
        raw_logits = fit_logistic_regression(
            inputs[train_indices], np.array(train_labels), 1.0
        )(inputs)
        return fit_logistic_regression(raw_logits[held_out], targets, 0.01)(raw_logits)

    train_sets = {
        view: [(n, is_good[n]) for n in sample_indices if n not in held_out]
        for view in VIEWS
    }
    for _ in range(2):
        logits = {view: predict_log_odds(view) for view in VIEWS}
        for teacher, student in (VIEWS, VIEWS[::-1]):
            for n in range(400, 800):
                if (
                    sigmoid(abs(logits[teacher][n])) >= 0.95
                    and logits[teacher][n] * logits[student][n] > 0
                ):
                    train_sets[student].append((n, logits[teacher][n] > 0))

    trained_model = co_train(docs, labels, CoTrainingConfig(exchanges=2))
    assert trained_model.pseudo_labels == {
        view: len(train_sets[view]) - 300 for view in VIEWS
    }
    assert len(set(trained_model.pseudo_labels.values())) == 2
    scores = with_quality_scores(docs, trained_model).orderBy("doc_id").toArrow()
    for view in VIEWS:
        np.testing.assert_allclose(
            scores[f"{view}_score"], sigmoid(predict_log_odds(view)), atol=5e-3
        )


def test_training_does_not_depend_on_partitioning(docs, labels, model):
    retrained_model = co_train(
        docs.repartition(7),
        labels,
        CoTrainingConfig(exchanges=2, max_pseudo_labelled=50),
    )
    np.testing.assert_allclose(retrained_model.blend, model.blend)


def test_held_out_accuracy_and_calibration_on_sample(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = co_train(docs, labels.where("doc_id % 3 > 0"))
    scored_df = with_quality_scores(docs, model).join(
        labels.where("doc_id % 3 = 0"), "doc_id"
    )
    keep_rates = dict(
        scored_df.groupBy("quality").agg(F.avg(F.col("keep").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.98 and keep_rates[0] <= 0.1
    assert (
        scored_df.agg(F.avg((F.col("quality_score") - F.col("quality")) ** 2)).first()[
            0
        ]
        < 0.02
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    docs = add_conflicting_columns(
        documents(spark, make_edge_case_rows()), "keep", "features"
    )
    scored_rows = with_quality_scores(docs, model).collect()
    assert len(scored_rows) == len(make_edge_case_rows()) and all(
        0 <= row.quality_score <= 1 for row in scored_rows
    )
    assert {
        row.quality_score for row in scored_rows if not (row.text or "").strip()
    } == {0}
    assert [row.keep for row in scored_rows if row.doc_id in (100, 101)] == [True] * 4

    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.columns == docs.columns and filtered_df.first().keep == {
        1: "keep"
    }
    assert collect_sorted_rows(filtered_df.select("text")) == collect_sorted_rows(
        [r.text] for r in scored_rows if r.keep
    )


def test_unusable_labels_produce_neutral_scores(spark):
    docs = add_conflicting_columns(
        documents(spark, make_edge_case_rows()), "good", "quality"
    )
    labels = [
        (4, 1),
        (5, 1),
        (6, 0),
        (6, 0),
        (7, 0),
        (7, 1),
        (8, None),
        (999, 0),
        (None, 0),
    ]
    scored_rows = with_quality_scores(
        docs, co_train(docs, table(spark, labels, LABELS_SCHEMA))
    ).collect()
    assert {
        (r.quality_score, r.keep) for r in scored_rows if (r.text or "").strip()
    } == {(0.5, True)}


def test_fully_labelled_corpus_has_no_pseudo_labels(docs, labels):
    model = co_train(
        docs.where("doc_id < 600"),
        labels,
        CoTrainingConfig(max_labelled=100, exchanges=1),
    )
    assert set(model.pseudo_labels.values()) == {0}


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert drop_low_quality(
        docs, co_train(docs, table(spark, [], LABELS_SCHEMA))
    ).isEmpty()


def test_scores_from_stored_features_match_scores_from_text(spark, docs):
    input_df = add_conflicting_columns(
        docs.unionByName(documents(spark, make_edge_case_rows())), "filled", "good"
    )
    labels = table(spark, [(n, int(n % 4 > 0)) for n in range(200, 260)], LABELS_SCHEMA)
    config = CoTrainingConfig(exchanges=1)
    one_step_df = train_and_score(input_df, labels, config)
    two_step_df = with_quality_scores(
        input_df, co_train(input_df, labels, config)
    ).select(*one_step_df.columns)
    actual, expected = (
        df.orderBy(df.columns).collect() for df in (one_step_df, two_step_df)
    )
    np.testing.assert_allclose(np.array(actual, float), np.array(expected, float))
    assert train_and_score(input_df.limit(0), labels).collect() == []


def test_chunked_features_match_unchunked_with_bounded_memory(monkeypatch):
    passage = prose(1, words=20_000)
    texts = pa.array(["a", passage * (20_000_000 // len(passage)), "", "BC"])
    names = pa.nulls(4)
    tracemalloc.start()
    chunked_features = extract_features(texts, names, names)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 10 * texts.nbytes
    monkeypatch.setattr("pubsync.llm.quality_views._STRETCH_BYTES", texts.nbytes)
    assert (extract_features(texts, names, names) == chunked_features).all()


def test_byte_pairs_are_counted_across_chunk_boundaries(monkeypatch):
    texts = pa.array(["abc", "", "dé F!", prose(1, words=5)])
    names = pa.nulls(4)
    unchunked_features = extract_features(texts, names, names)
    monkeypatch.setattr("pubsync.llm.quality_views._STRETCH_BYTES", 3)
    assert (extract_features(texts, names, names) == unchunked_features).all()
