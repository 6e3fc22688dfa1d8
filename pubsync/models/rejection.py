"""Predict which works the registry will reject."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubsync.functions.products import product_type
from pubsync.models import training
from pubsync.operators import replies, selection
from pubsync.operators.nesting import is_listed_person
from pubsync.policy import DEFAULT_POLICY, Policy
from pubsync.sources.storage import OutputPath, resolve_job_folder, materialize
from pubsync.sources.tables import TableSource, Tables, open_tables

# Flags for missing, malformed and overlong content. The registry's limits are unknown, so each
# length is tested against several thresholds and the model learns which ones matter.
RISK_FEATURES = (
    "coalesce(trim(title), '') = ''",
    *(f"length(title) > {limit}" for limit in (250, 500, 1000)),
    "abstract IS NULL",
    *(f"length(abstract) > {limit}" for limit in (2500, 5000, 10000)),
    "doi IS NULL",
    "NOT startswith(doi, '10.')",
    "public_url IS NULL",
    "product_type IS NULL",
    "product_type = 'JA' AND coalesce(canonical_journal_title, journal, '') = ''",
    "product_type = 'CO' AND coalesce(conference_name, '') = ''",
    "people IS NULL",
    "people > surnames",
)


def _build_examples(tables: Tables, policy: Policy) -> DataFrame:
    person_counts_df = (
        tables.record_person.where(is_listed_person(policy))
        .groupBy("record_id")
        .agg(F.count("*").alias("people"), F.count("last_name").alias("surnames"))
    )
    latest_status = F.max_by("http_status", "reply_id")
    labels_df = (
        replies.filter_by_stage(tables.registry_reply, [replies.METADATA_CREATE])
        .groupBy("pub_id")
        .agg(
            F.when(latest_status == 400, True)
            .when(latest_status < 300, False)
            .alias("rejected")
        )
    )
    return (
        selection.with_current_record(tables.publications, tables, policy)
        .withColumn("product_type", product_type("pub_type"))
        .join(labels_df, "pub_id", "left")
        .join(person_counts_df, "record_id", "left")
        .select(
            "pub_id",
            "rejected",
            training.is_held_out("pub_id"),
            training.feature_array(RISK_FEATURES),
        )
    )


def rejection_risk_model(
    spark: SparkSession,
    source: TableSource,
    policy: Policy = DEFAULT_POLICY,
    output: OutputPath = None,
) -> DataFrame:
    """Predict the rejection ``risk`` of each work with a current record, training on past replies.

    Works with identical features and labels are aggregated into weighted examples, so the cost of
    fitting does not grow with the number of works.
    """
    folder = resolve_job_folder(spark, "rejection_risk_model", output)
    works_df = materialize(_build_examples(open_tables(spark, source), policy))
    weighted_df = (
        training.get_training_rows(works_df, "rejected")
        .groupBy("traits", F.expr("double(rejected) AS label"))
        .agg(F.count("*").alias("weight"))
    )
    train_df = training.with_prior_examples(
        weighted_df, training.feature_array("0" for _ in RISK_FEATURES)
    )
    model = training.fit_and_reload(
        training.logistic_regression(penalty=2e-4),
        training.with_features(train_df),
        folder,
    )
    scored_df = model.transform(training.with_features(works_df)).select(
        "pub_id", "rejected", "held_out", training.positive_probability().alias("risk")
    )
    training.write_area_under_roc(scored_df, "rejected", "risk", folder)
    return scored_df
