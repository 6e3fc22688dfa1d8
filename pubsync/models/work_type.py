"""Predict each work's type, so that untyped works are not silently excluded from reporting.

`FEATURE_EXPRESSIONS` encodes each work as a bit pattern. The model is a lookup table of the most
frequent type for every pattern and pattern prefix seen in training. Prediction uses the longest
matching prefix. Types are stored as rows, so there is no limit on the number of classes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pubsync.functions.products import report_number
from pubsync.functions.text import normalize_for_comparison, empty_to_null
from pubsync.models import training
from pubsync.operators.ranking import first_per_key
from pubsync.policy import DEFAULT_POLICY, Policy
from pubsync.sources.storage import OutputPath, resolve_job_folder
from pubsync.sources.tables import TableSource, open_tables

# Most informative features first, because unseen patterns back off by dropping trailing features.
FEATURE_EXPRESSIONS = (
    "coalesce(canonical_journal_title, journal) != ''",
    "parent_title != ''",
    "conference_name != ''",
    "report_number IS NOT NULL",
    "volume != ''",
    "issue != ''",
    "pub_number != ''",
    "pub_number RLIKE '^[a-z]?[0-9]+$'",
    "canonical_journal_title != ''",
    "journal != ''",
    "publication_status != ''",
    "lower(publication_status) = 'published'",
)


def _starts() -> Column:
    """Explode ``pattern`` into one row per prefix (``start``), from empty to full length."""
    return F.expr(
        f"explode(transform(sequence(0, {len(FEATURE_EXPRESSIONS)}), n -> left(pattern, n))) AS start"
    )


def _fit(train_df: DataFrame) -> DataFrame:
    pattern_counts_df = (
        train_df.groupBy("pattern", "known_type").count().select("*", _starts())
    )
    prefix_counts_df = pattern_counts_df.groupBy("start", "known_type").agg(
        F.sum("count").alias("works")
    )
    top_types_df = first_per_key(
        prefix_counts_df, ["start"], [F.desc("works"), "known_type"]
    )
    return top_types_df.withColumnRenamed("known_type", "predicted_type")


def _predict(works_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Expand the model to one row per possible pattern and broadcast-join it to the works."""
    patterns_df = works_df.sparkSession.range(
        2 ** len(FEATURE_EXPRESSIONS), numPartitions=1
    ).select(F.lpad(F.bin("id"), len(FEATURE_EXPRESSIONS), "0").alias("pattern"))
    matches_df = patterns_df.select("*", _starts()).join(model_df, "start")
    lookup_df = first_per_key(matches_df, ["pattern"], [F.length("start").desc()])
    return works_df.join(F.broadcast(lookup_df), "pattern", "left")


def publication_type_model(
    spark: SparkSession,
    source: TableSource,
    policy: Policy = DEFAULT_POLICY,
    output: OutputPath = None,
) -> DataFrame:
    """Return each work's ``predicted_type``, based on which fields are populated and their format.

    Writes the ``model``, scores with the saved copy, and writes holdout metrics to ``quality``.
    """
    folder = resolve_job_folder(spark, "publication_type_model", output)
    pattern = F.concat(
        *(F.expr(f"IF({expression}, '1', '0')") for expression in FEATURE_EXPRESSIONS)
    )
    works_df = (
        open_tables(spark, source)
        .publications.withColumn("report_number", report_number("pub_number", policy))
        .select(
            "pub_id",
            empty_to_null(normalize_for_comparison("pub_type")).alias("known_type"),
            training.is_held_out("pub_id"),
            pattern.alias("pattern"),
        )
    )
    model_df = (folder / "model").write(
        _fit(training.get_training_rows(works_df, "known_type"))
    )
    scored_df = _predict(works_df, model_df).select(
        "pub_id", "known_type", "held_out", "predicted_type"
    )

    majority_type = model_df.where("start = ''").agg(F.max("predicted_type")).first()[0]
    metrics_df = scored_df.where("held_out AND known_type IS NOT NULL").agg(
        F.count("*").alias("held_out"),
        F.expr("avg(int(predicted_type = known_type)) AS accuracy"),
        F.avg((F.col("known_type") == majority_type).cast("int")).alias(
            "baseline_accuracy"
        ),
    )
    (folder / "quality").write(metrics_df)
    return scored_df
