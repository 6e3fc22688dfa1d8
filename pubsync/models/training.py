"""Training and evaluation helpers shared by all models."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pubsync.sources.storage import Folder

HOLDOUT_MODULUS = 5
_ROC_BINS = 10_000


def is_held_out(id_col: str) -> Column:
    """Return the ``held_out`` flag. It depends only on the id, so the split is deterministic."""
    return F.expr(f"{id_col} % {HOLDOUT_MODULUS} = 0 AS held_out")


def feature_array(expressions: Iterable[str]) -> Column:
    """Build the ``traits`` array from boolean or numeric SQL expressions, treating null as 0."""
    values = ", ".join(
        f"coalesce(CAST({expression} AS double), 0)" for expression in expressions
    )
    return F.expr(f"array({values}) AS traits")


def with_features(df: DataFrame) -> DataFrame:
    """Add the ``features`` vector that estimators expect, built from the ``traits`` array."""
    return df.withColumn("features", array_to_vector(F.col("traits")))


def get_training_rows(df: DataFrame, label_col: str) -> DataFrame:
    """Return the labelled rows that are not in the holdout set."""
    return df.where(f"NOT held_out AND {label_col} IS NOT NULL")


def fit_and_reload(estimator: Estimator, train_df: DataFrame, folder: Folder) -> Model:
    """Fit, save and reload a model, so that scoring uses exactly what was persisted."""
    model = estimator.fit(train_df)
    model_folder = folder / "model"
    model_folder.publish(model.save)
    return type(model).load(model_folder.path)


def logistic_regression(penalty: float, family: str = "binomial") -> LogisticRegression:
    """Create a weighted logistic regression for binary features, which need no standardization."""
    return LogisticRegression(
        family=family,
        weightCol="weight",
        regParam=penalty,
        standardization=False,
        tol=1e-3,
    )


def with_prior_examples(train_df: DataFrame, blank: Column) -> DataFrame:
    """Add one blank example per class, so that the fit is well defined when labels are scarce."""
    prior_df = train_df.sparkSession.range(2, numPartitions=1).select(
        blank, F.col("id").cast("double").alias("label"), F.lit(1).alias("weight")
    )
    return train_df.unionByName(prior_df)


def positive_probability() -> Column:
    """Return the positive-class probability from a classifier's output."""
    return vector_to_array(F.col("probability"))[1]


def write_area_under_roc(
    scored_df: DataFrame, label_col: str, score_col: str, folder: Folder
) -> None:
    """Write the holdout ROC AUC, computed from a fixed-size histogram of scores."""
    histogram_df = (
        scored_df.where(f"held_out AND {label_col} IS NOT NULL")
        .groupBy(F.floor(F.col(score_col) * _ROC_BINS).alias("bin"))
        .agg(
            F.expr(f"count_if({label_col}) AS hits"),
            F.expr(f"count_if(NOT {label_col}) AS misses"),
        )
        .withColumn(
            "beaten", F.sum("misses").over(Window.orderBy("bin")) - F.col("misses") / 2
        )
    )
    metrics_df = histogram_df.selectExpr(
        "coalesce(sum(hits + misses), 0) AS held_out",
        "try_divide(sum(hits * beaten), double(sum(hits)) * sum(misses)) AS area_under_roc",
    )
    (folder / "quality").write(metrics_df)
