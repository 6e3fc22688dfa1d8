"""Verify holdout metrics independently and check that holdout labels never leak into training."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pubsync.models.funding import missing_funding_model
from pubsync.models.rejection import rejection_risk_model
from pubsync.models.release_delay import release_delay_model
from pubsync.models.work_type import publication_type_model
from pubsync.sources.tables import open_tables
from pubsync.statements import expand_dependencies
from tests.compare import assert_same_rows, open_database, query

LABEL_QUERIES = {
    rejection_risk_model: """-- uses: current_records, last_replies
        SELECT c.pub_id, c.pub_id % 5 = 0 AS held_out,
            CASE WHEN http_status = 400 THEN true WHEN http_status < 300 THEN false END AS rejected
        FROM current_records c
        LEFT JOIN last_replies ON stage = 'metadata_create' AND request_key = c.pub_id""",
    missing_funding_model: """
        SELECT pub_id, pub_id % 5 = 0 AS held_out, bool_or(funder_name ILIKE '%USDOE%') AS funded
        FROM publications LEFT JOIN grant_publication USING (pub_id)
        LEFT JOIN funding_grant USING (grant_id) GROUP BY pub_id""",
    publication_type_model: """
        SELECT pub_id, pub_id % 5 = 0 AS held_out,
            nullif(lower(rtrim(pub_type, ' ')), '') AS known_type
        FROM publications""",
    release_delay_model: """-- uses: audit_entries
        SELECT registry_id, registry_id % 5 = 0 AS held_out,
            CASE WHEN delay >= 0 THEN delay / 3.6e9 END AS actual_hours
        FROM registry_record LEFT JOIN (
            SELECT registry_id,
                min(micros) FILTER (type = 'RELEASE') - min(micros) FILTER (type = 'SUBMIT') delay
            FROM audit_entries GROUP BY registry_id) USING (registry_id)""",
}
# Source table and column of each model's label, and a SQL value used to corrupt it.
LABEL_OVERRIDES = {
    rejection_risk_model: ("registry_reply", "http_status", "400"),
    missing_funding_model: ("grant_publication", "grant_id", "-1"),
    publication_type_model: ("publications", "pub_type", "'Novel'"),
    release_delay_model: ("registry_record", "audit_logs", "NULL"),
}


def held_out(scored_df, label_col: str) -> tuple[pd.DataFrame, pd.Series]:
    labelled_pdf = scored_df.toPandas().dropna(subset=label_col)
    return (
        labelled_pdf[labelled_pdf.held_out],
        labelled_pdf[~labelled_pdf.held_out][label_col],
    )


def quality(spark, output_dir):
    assert (output_dir / "model").exists()
    return spark.read.parquet(str(output_dir / "quality")).first()


@pytest.mark.parametrize(
    ("job", "label", "score", "floor"),
    [
        (rejection_risk_model, "rejected", "risk", 0.8),
        (missing_funding_model, "funded", "score", 0.75),
    ],
)
def test_holdout_auc_meets_threshold(
    spark, sample_dir, tmp_path, job, label, score, floor
):
    holdout, _ = held_out(job(spark, sample_dir, output=tmp_path), label)
    positives, negatives = (
        holdout[holdout[label] == value][score].to_numpy() for value in (True, False)
    )
    auc = (positives[:, None] > negatives).mean() + (
        positives[:, None] == negatives
    ).mean() / 2
    assert auc >= floor
    assert holdout[score].between(0, 1).all()
    assert quality(spark, tmp_path).area_under_roc == pytest.approx(auc, abs=0.01)


def test_type_model_beats_majority_class_baseline(spark, sample_dir, tmp_path):
    holdout, train_labels = held_out(
        publication_type_model(spark, sample_dir, output=tmp_path), "known_type"
    )
    accuracy = (holdout.predicted_type == holdout.known_type).mean()
    assert accuracy >= (holdout.known_type == train_labels.mode()[0]).mean() + 0.2
    assert set(holdout.predicted_type) <= set(train_labels)
    assert quality(spark, tmp_path).accuracy == pytest.approx(accuracy)


def test_type_model_predicts_rare_class_with_distinctive_features(spark, tables_of):
    common = [
        {"pub_id": n, "pub_type": f"Type {n % 151}", "journal": "J"}
        for n in range(1_000)
    ]
    rare = [
        {"pub_id": n, "pub_type": "Zine", "parent_title": "P"} for n in (1_000, 1_001)
    ]
    unlabelled = {"pub_id": 1_002, "parent_title": "P", "issue": "2"}
    scored_df = publication_type_model(
        spark, tables_of(publications=[*common, *rare, unlabelled])
    )
    assert [
        row.predicted_type for row in scored_df.where("pub_id >= 1000").collect()
    ] == ["zine"] * 3


def test_delay_model_beats_median_baseline(spark, sample_dir, tmp_path):
    holdout, train_labels = held_out(
        release_delay_model(spark, sample_dir, output=tmp_path), "actual_hours"
    )
    mae = (holdout.predicted_hours - holdout.actual_hours).abs().mean()
    assert mae <= 0.7 * (train_labels.median() - holdout.actual_hours).abs().mean()
    assert quality(spark, tmp_path).mean_absolute_error == pytest.approx(mae)


@pytest.mark.parametrize("job", LABEL_QUERIES)
def test_labels_match_reference_sql_and_holdout_labels_do_not_leak(spark, odd_dir, job):
    tables = open_tables(spark, odd_dir)
    scored_df = job(spark, tables)
    expected_labels = query(
        open_database(odd_dir), expand_dependencies(LABEL_QUERIES[job])
    )
    assert_same_rows(scored_df.select(expected_labels.column_names), expected_labels)

    key_col = scored_df.columns[0]
    prediction_col = scored_df.columns[-1]
    table, column, bad_value = LABEL_OVERRIDES[job]
    corrupted_df = tables[table].withColumn(
        column, F.expr(f"IF({key_col} % 5 = 0, {bad_value}, {column})")
    )
    before, after = (
        dict(df.select(key_col, prediction_col).collect())
        for df in (scored_df, job(spark, tables.replace(**{table: corrupted_df})))
    )
    assert None not in before.values()
    assert after == pytest.approx(before)
