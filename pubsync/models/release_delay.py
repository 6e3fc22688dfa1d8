"""Predict the registry's release delay, to distinguish stuck records from slow ones."""

from __future__ import annotations

import math

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubsync.functions.dates import MICROS_PER_HOUR, date_literal
from pubsync.functions.products import PRODUCT_TYPES
from pubsync.functions.registry import first_audit_micros, media_files
from pubsync.models import training
from pubsync.operators.issues import is_own_record
from pubsync.policy import DEFAULT_POLICY, Policy
from pubsync.sources.storage import OutputPath, resolve_job_folder, materialize
from pubsync.sources.tables import TableSource, open_tables

FEATURE_EXPRESSIONS = (
    *(f"product_type = '{code}'" for code in sorted(set(PRODUCT_TYPES.values()))),
    "files > 0",
    "files > 1",
    "doi IS NULL",
    "site_url IS NULL",
    "own_site",
    *(f"age_in_months > {months}" for months in (6, 12, 18, 24, 36)),
)
_MAX_DELAY_HOURS = 24 * 365 * 100


def release_delay_model(
    spark: SparkSession,
    source: TableSource,
    policy: Policy = DEFAULT_POLICY,
    output: OutputPath = None,
) -> DataFrame:
    """Return the actual and predicted hours from submission to release for each record.

    Delay factors are multiplicative, so a linear model is fitted to the log delay in one pass.
    The back-transformed prediction estimates the median, which minimizes absolute error.
    """
    folder = resolve_job_folder(spark, "release_delay_model", output)
    delay_micros = first_audit_micros("audit_logs", "RELEASE") - first_audit_micros(
        "audit_logs", "SUBMIT"
    )
    enriched_df = open_tables(spark, source).registry_record.withColumns(
        {
            "hours": delay_micros / MICROS_PER_HOUR,
            "files": F.size(media_files("media")),
            "own_site": is_own_record(policy),
            "age_in_months": F.months_between(
                date_literal(policy.as_of), "date_first_submitted"
            ),
        }
    )
    records_df = materialize(
        enriched_df.select(
            "registry_id",
            F.expr("IF(hours >= 0, hours, NULL) AS actual_hours"),
            training.is_held_out("registry_id"),
            training.feature_array(FEATURE_EXPRESSIONS),
        )
    )

    labelled_df = training.get_training_rows(records_df, "actual_hours").selectExpr(
        "traits", "log1p(actual_hours) AS label", "1 AS weight"
    )
    train_df = training.with_prior_examples(
        labelled_df, training.feature_array("0" for _ in FEATURE_EXPRESSIONS)
    )
    estimator = LinearRegression(solver="normal", regParam=1e-3, weightCol="weight")
    model = training.fit_and_reload(estimator, training.with_features(train_df), folder)
    clipped_sql = f"least(greatest(prediction, 0), {math.log(_MAX_DELAY_HOURS)})"
    scored_df = model.transform(training.with_features(records_df)).selectExpr(
        "registry_id",
        "actual_hours",
        "held_out",
        f"expm1({clipped_sql}) AS predicted_hours",
    )
    metrics_df = scored_df.where("held_out").selectExpr(
        "count(actual_hours) AS held_out",
        "avg(abs(predicted_hours - actual_hours)) AS mean_absolute_error",
    )
    (folder / "quality").write(metrics_df)
    return scored_df
