"""Reports on submissions, uploads and retries, derived from the registry reply log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubsync.functions import first_matching_label
from pubsync.functions.dates import MICROS_PER_SECOND, to_micros
from pubsync.functions.documents import elements, member
from pubsync.operators import replies
from pubsync.operators.sequences import (
    max_aggregate,
    with_preceding_aggregates,
    row_count,
    total,
)
from pubsync.policy import DEFAULT_POLICY, Policy
from pubsync.sources.storage import materialize
from pubsync.sources.tables import TableSource, open_tables


def metadata_outcomes(
    spark: SparkSession, source: TableSource, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Classify each metadata submission reply as success or failure and extract the returned id."""
    reply_log = replies.filter_by_stage(
        open_tables(spark, source).registry_reply, replies.METADATA_STAGES
    )
    log_columns = ("reply_id", "stage", "pub_id", "registry_id", "http_status")
    decoded = replies.decode_metadata(reply_log, policy)
    return decoded.select(*log_columns, "is_json", "success", "accepted_id").distinct()


def _decoded_uploads(spark: SparkSession, source: TableSource) -> DataFrame:
    reply_log = open_tables(spark, source).registry_reply
    return replies.decode_media(
        replies.filter_by_stage(reply_log, replies.MEDIA_STAGES)
    )


def media_outcomes(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return each upload reply with its outcome, media ids and ledger update action."""
    decoded_columns = (
        "media_response_code",
        "success",
        "media_id",
        "media_file_id",
        "update_action",
    )
    uploads = _decoded_uploads(spark, source)
    return uploads.select(
        "reply_id", "stage", "registry_id", *decoded_columns
    ).distinct()


def media_state_history(spark: SparkSession, source: TableSource) -> DataFrame:
    """Build an SCD Type 2 history of each submission's PDF, since the ledger keeps only the latest state.

    Consecutive replies that result in the same state and file are collapsed into one version.
    """
    media_state = first_matching_label(
        {
            "deleted": F.col("update_action") == replies.TOMBSTONE,
            "stored": F.col("success"),
        },
        otherwise="failed",
    )
    state = F.struct(media_state.alias("media_state"), "media_file_id")
    events = materialize(
        _decoded_uploads(spark, source)
        .where(f"registry_id IS NOT NULL AND update_action != '{replies.SKIP}'")
        .select("registry_id", "reply_id", "received_at", state.alias("state"))
        .distinct()
    )
    previous_event = max_aggregate(F.struct("reply_id", "state"))
    flagged = with_preceding_aggregates(
        events, ["registry_id"], "reply_id", previous=previous_event
    ).selectExpr(
        *events.columns, "CAST(NOT (previous.state <=> state) AS int) AS opens"
    )
    versioned = with_preceding_aggregates(
        materialize(flagged), ["registry_id"], "reply_id", opened=total("opens")
    )

    # A reply that starts a version is also emitted under the previous version to set its valid_to.
    return (
        versioned.withColumn("closes", F.expr("explode(sequence(0, opens))"))
        .groupBy(
            "registry_id", F.expr("CAST(opened + opens - closes AS int) AS version_no")
        )
        .agg(
            F.expr("max(state) FILTER (WHERE closes = 0) AS state"),
            F.expr("count_if(closes = 0) AS replies"),
            F.expr(
                "max(received_at) FILTER (WHERE closes = 0 AND opens = 1) AS valid_from"
            ),
            F.expr("max(received_at) FILTER (WHERE closes = 1) AS valid_to"),
        )
        .where("version_no > 0")
        .select(
            "registry_id", "version_no", "state.*", "replies", "valid_from", "valid_to"
        )
    )


def rejection_reasons(spark: SparkSession, source: TableSource) -> DataFrame:
    """Aggregate the registry's 4xx errors by stage, field and message, with numbers masked as ``#``."""
    rejections = open_tables(spark, source).registry_reply.where(
        "http_status BETWEEN 400 AND 499"
    )
    errors = replies.with_parsed_body(rejections).select(
        "reply_id",
        "stage",
        "received_at",
        F.posexplode(elements("document", "$.errors")).alias("position", "error"),
    )
    field_name = member("error", "$.field", "string")
    message = F.regexp_replace(member("error", "$.detail", "string"), "[0-9]+", "#")
    return (
        errors.withColumns({"field_name": field_name, "message": message})
        .fillna("", ["field_name", "message"])
        .groupBy("stage", "field_name", "message", "reply_id", "received_at")
        .agg(F.size(F.collect_set("position")).alias("errors"))
        .groupBy("stage", "field_name", "message")
        .agg(
            F.sum("errors").alias("errors"),
            F.count("*").alias("replies"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def retry_effectiveness(spark: SparkSession, source: TableSource) -> DataFrame:
    """Compute success counts and the mean retry delay by stage and attempt number."""
    request_keys = ["stage", "pub_id", "registry_id"]
    attempts = open_tables(spark, source).registry_reply.select(
        *request_keys,
        "reply_id",
        to_micros("received_at").alias("micros"),
        replies.is_success_status().alias("ok"),
    )
    history = with_preceding_aggregates(
        materialize(attempts.distinct()),
        request_keys,
        "reply_id",
        earlier=row_count(),
        earlier_ok=total(F.col("ok").cast("int")),
        previous=max_aggregate(F.struct("reply_id", "micros")),
    )
    return history.groupBy(
        "stage", F.expr("CAST(earlier + 1 AS int) AS attempt_no")
    ).agg(
        F.count("*").alias("attempts"),
        F.count_if("ok").alias("ok"),
        F.expr("count_if(ok AND earlier_ok = 0) AS first_ok"),
        (F.expr("avg(micros - previous.micros)") / MICROS_PER_SECOND).alias(
            "mean_wait_seconds"
        ),
    )
