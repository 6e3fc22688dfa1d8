"""Predict which works are agency-funded from their text, even if no grant link was entered."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubsync.functions.text import contains_ignore_case, words
from pubsync.models import training
from pubsync.operators.joins import skew_join
from pubsync.policy import DEFAULT_POLICY, Policy
from pubsync.sources.storage import OutputPath, resolve_job_folder, materialize
from pubsync.sources.tables import TableSource, Tables, open_tables

NUM_HASH_FEATURES = 1 << 16
# Additive smoothing for hashed term counts. Most buckets are empty, so it is kept well below 1.
_SMOOTHING = 0.25


def _labelled_works(tables: Tables, policy: Policy) -> DataFrame:
    """Label each work with ``funded``, which is null if it has no grant with a funder name."""
    grants_df = tables.funding_grant.select(
        "grant_id",
        contains_ignore_case("funder_name", policy.funder_marker).alias("funded"),
    )
    labels_df = (
        skew_join(tables.grant_publication, grants_df, "grant_id")
        .groupBy("pub_id")
        .agg(F.bool_or("funded").alias("funded"))
    )
    works_df = tables.publications.join(labels_df, "pub_id", "left")
    return works_df.select("pub_id", "funded", training.is_held_out("pub_id"))


def _collect_texts(tables: Tables) -> DataFrame:
    headings_df = tables.publications.selectExpr(
        "pub_id",
        "true AS is_heading",
        "concat_ws(' ', title, canonical_journal_title, journal) AS text",
    )
    abstracts_df = tables.publication_record.selectExpr("pub_id", "false", "abstract")
    return headings_df.union(abstracts_df.where("abstract IS NOT NULL"))


def _with_features(texts_df: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    return hashing_tf.transform(texts_df.withColumn("words", words("text")))


def missing_funding_model(
    spark: SparkSession,
    source: TableSource,
    policy: Policy = DEFAULT_POLICY,
    output: OutputPath = None,
) -> DataFrame:
    """Predict each work's probability of agency funding (``score``) from title, journal and abstracts.

    Naive Bayes trains in one pass. Texts are scored map-side, so only one number per text is
    shuffled. A work's abstracts are mostly duplicates, so their log-likelihood ratios are averaged.
    """
    tables = open_tables(spark, source)
    folder = resolve_job_folder(spark, "missing_funding_model", output)
    works_df = materialize(_labelled_works(tables, policy))
    texts_df = _collect_texts(tables)
    labelled_df = skew_join(
        texts_df, training.get_training_rows(works_df, "funded"), "pub_id"
    )
    train_df = training.with_prior_examples(
        labelled_df.selectExpr("text", "double(funded) AS label", "1 AS weight"),
        blank=F.lit("").alias("text"),
    )
    estimator = NaiveBayes(smoothing=_SMOOTHING)
    model = training.fit_and_reload(estimator, _with_features(train_df), folder)

    prior_log_odds = float(model.pi[1] - model.pi[0])
    log_probs = vector_to_array(F.col("rawPrediction"))
    evidence_df = (
        model.transform(_with_features(texts_df))
        .select(
            "pub_id",
            "is_heading",
            (log_probs[1] - log_probs[0] - prior_log_odds).alias("evidence"),
        )
        .groupBy("pub_id")
        .agg(
            F.expr("avg(evidence) FILTER (WHERE is_heading) AS heading"),
            F.expr(
                "coalesce(avg(evidence) FILTER (WHERE NOT is_heading), 0) AS abstracts"
            ),
        )
    )
    score = 1 / (1 + F.exp(-(F.expr("heading + abstracts") + prior_log_odds)))
    scored_df = works_df.join(evidence_df, "pub_id").select(
        *works_df.columns, score.alias("score")
    )
    saved_df = (folder / "scores").write(scored_df)
    training.write_area_under_roc(saved_df, "funded", "score", folder)
    return saved_df
