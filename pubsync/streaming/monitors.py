"""Reply log monitors for outages, missing uploads, delivery sessions and stuck requests."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pubsync.functions import first_matching_label, is_true, coalesce_zero
from pubsync.functions.dates import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    truncate_timestamp,
    floor_div,
    to_micros,
)
from pubsync.operators import replies
from pubsync.operators.joins import skew_join
from pubsync.policy import DEFAULT_POLICY, Policy
from pubsync.sources.storage import (
    Folder,
    OutputPath,
    resolve_job_folder,
    scratch_table,
)
from pubsync.sources.tables import TableSource
from pubsync.streaming.job import StreamJob, replay_table
from pubsync.streaming.table import StreamTable

SESSION_GAP_MICROS = 30 * MICROS_PER_MINUTE
FOLLOWUP_MICROS = 10 * MICROS_PER_MINUTE
STUCK_AFTER_FAILURES = 3


def _deduplicate_replies(log: DataFrame, max_lateness: str | None) -> DataFrame:
    """Drop duplicate replies.

    By default every id is kept in state, so a reply is counted once however late it arrives. A
    ``max_lateness`` such as ``"7 days"`` sets a watermark that evicts old ids and drops late data.
    """
    projected_df = log.select("reply_id", "stage", "received_at", "http_status")
    if max_lateness is None:
        return projected_df.dropDuplicates(["reply_id"])
    timestamped_df = projected_df.withColumn(
        "event_time", F.timestamp_micros(to_micros("received_at"))
    )
    watermarked_df = timestamped_df.withWatermark("event_time", max_lateness)
    return watermarked_df.dropDuplicates(["reply_id", "event_time"])


def track_reply_health(
    log: DataFrame, folder: Folder, max_lateness: str | None = None
) -> StreamJob:
    """Count replies by hour, stage and status category; flag an ``outage`` at 20% or more faults."""
    hourly_table = StreamTable(
        folder / "hours",
        """hour_start timestamp_ntz, stage string, replies bigint, ok bigint, throttled bigint,
        faults bigint, refused bigint, outage boolean""",
        keys=["hour_start", "stage"],
    )
    hourly_counts_df = (
        _deduplicate_replies(log, max_lateness)
        .groupBy(
            truncate_timestamp("received_at", MICROS_PER_HOUR).alias("hour_start"),
            "stage",
        )
        .agg(
            F.count("*").alias("replies"),
            F.count_if(replies.is_success_status()).alias("ok"),
            F.expr("count_if(http_status = 429) AS throttled"),
            F.expr("count_if(http_status IS NULL OR http_status >= 500) AS faults"),
        )
        .withColumn("refused", F.expr("replies - ok - throttled - faults"))
        .withColumn("outage", F.expr("5 * faults >= replies"))
    )
    return StreamJob(hourly_counts_df, hourly_table.apply, hourly_table.read, folder)


def _merge_slots_into_sessions(slots_df: DataFrame) -> DataFrame:
    """Merge time slots into sessions. A stage has at most 48 slots a day, regardless of volume."""
    stage_window = Window.partitionBy("stage").orderBy("first_at")
    gap_micros = to_micros("first_at") - F.lag(to_micros("last_at")).over(stage_window)
    return (
        slots_df.withColumn("breaks", gap_micros > SESSION_GAP_MICROS)
        .withColumn("session", F.count_if("breaks").over(stage_window))
        .groupBy("stage", "session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("replies").alias("replies"),
            F.sum("ok").alias("ok"),
        )
        .drop("session")
    )


def track_delivery_sessions(
    log: DataFrame, folder: Folder, max_lateness: str | None = None
) -> StreamJob:
    """Sessionize each stage's replies, ending a session after a gap of more than 30 minutes.

    A session window would put each stage in a single task. Instead, replies are pre-aggregated into
    slots as long as the gap. No session can split within a slot, so only slots need to be merged.
    """
    session_schema = """stage string, first_at timestamp_ntz, last_at timestamp_ntz, replies bigint,
        ok bigint"""
    slots_table = StreamTable(
        folder / "slots", f"slot bigint, {session_schema}", keys=["stage", "slot"]
    )
    sessions_table = StreamTable(folder / "sessions", session_schema)
    slot_counts_df = (
        _deduplicate_replies(log, max_lateness)
        .groupBy(
            floor_div(to_micros("received_at"), SESSION_GAP_MICROS).alias("slot"),
            "stage",
        )
        .agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
            F.count("*").alias("replies"),
            F.count_if(replies.is_success_status()).alias("ok"),
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        slots_table.apply(batch_df, batch_id)
        sessions_table.replace(_merge_slots_into_sessions(slots_table.read()), batch_id)

    return StreamJob(slot_counts_df, process_batch, sessions_table.read, folder)


def _bucket_by_period(events_df: DataFrame) -> DataFrame:
    """Bucket events into ten-minute periods, copying each upload into the preceding period too."""
    shifts = F.expr("explode(IF(is_upload, array(0, 1), array(0)))")
    position = to_micros("received_at") - F.col("shift") * FOLLOWUP_MICROS
    shifted_df = events_df.withColumn("shift", shifts).withColumn("position", position)
    return shifted_df.withColumn(
        "period", floor_div(F.col("position"), FOLLOWUP_MICROS)
    )


def _compute_followups(events_df: DataFrame) -> DataFrame:
    """Summarize the uploads in the ten minutes after each accepted submission.

    Running aggregates avoid a range join. They cover the later uploads in the submission's own
    period and the earlier-positioned ones shifted in from the next period.
    """
    period_window = Window.partitionBy("registry_id", "period")
    same_period_upload_at = F.expr("IF(is_upload AND shift = 0, received_at, NULL)")
    next_period_upload_at = F.expr("IF(shift = 1, received_at, NULL)")
    following_window = period_window.orderBy(F.desc("position"))
    preceding_window = period_window.orderBy("position")
    is_success = F.col("success")
    upload_stats_df = events_df.withColumns(
        {
            "uploads": F.count(same_period_upload_at).over(following_window)
            + F.count(next_period_upload_at).over(preceding_window),
            "stored_at": F.least(
                F.min(F.when(is_success, same_period_upload_at)).over(following_window),
                F.min(F.when(is_success, next_period_upload_at)).over(preceding_window),
            ),
        }
    )
    followup_status = first_matching_label(
        {"stored": F.isnotnull("stored_at"), "failed": F.expr("uploads > 0")},
        otherwise="missing",
    )
    return upload_stats_df.where("NOT is_upload").select(
        "reply_id",
        "pub_id",
        "registry_id",
        F.col("received_at").alias("accepted_at"),
        "uploads",
        "stored_at",
        followup_status.alias("followup"),
    )


def track_upload_followups(
    log: DataFrame, folder: Folder, policy: Policy = DEFAULT_POLICY
) -> StreamJob:
    """Check that each accepted submission has its PDF stored within ten minutes.

    A stream-stream join would need a watermark and therefore drop late replies. Instead, the state
    holds the distinct replies per record and period, a set bounded by the rate limit, and each
    batch recomputes only the affected periods.
    """
    followups_table = StreamTable(
        folder / "followups",
        """reply_id bigint, pub_id bigint, registry_id bigint, accepted_at timestamp_ntz,
        uploads bigint, stored_at timestamp_ntz, followup string""",
        keys=["reply_id"],
    )
    create_replies_df = replies.filter_by_stage(
        log, [replies.METADATA_CREATE, replies.MEDIA_CREATE]
    )
    decoded_df = (
        replies.decode_metadata(create_replies_df, policy)
        .withColumn("is_upload", F.col("stage") == replies.MEDIA_CREATE)
        .withColumn("registry_id", F.expr("IF(is_upload, registry_id, accepted_id)"))
        .where("registry_id IS NOT NULL")
    )
    event_columns = (
        "reply_id",
        "pub_id",
        "received_at",
        "is_upload",
        "success",
        "shift",
        "position",
    )
    grouped_by_period = _bucket_by_period(decoded_df).groupBy("registry_id", "period")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        events_df = batch_df.select("registry_id", "period", F.inline("events"))
        followups_table.apply(_compute_followups(events_df), batch_id)

    period_events_df = grouped_by_period.agg(
        F.collect_set(F.struct(*event_columns)).alias("events")
    )
    return StreamJob(period_events_df, process_batch, followups_table.read, folder)


def _build_request_and_failure_rows(log: DataFrame) -> DataFrame:
    """Return one row per failed reply, plus one row of running aggregates per request.

    The aggregates are the reply ids ``last_ok``, ``first_failure`` and ``last_failure``, and the
    count ``all_failures``. The ``failure`` column is non-null only on the failed-reply rows.
    """
    reply_struct = F.struct("reply_id", "received_at", "http_status")
    failed_reply = F.when(~replies.is_success_status(), reply_struct)
    return (
        replies.filter_keyed_replies(log)
        .withColumn(
            "failure", F.explode(F.array_distinct(F.array(F.lit(None), failed_reply)))
        )
        .groupBy(*replies.REQUEST_ID_COLUMNS, "failure")
        .agg(
            F.max(F.when(replies.is_success_status(), F.col("reply_id"))).alias(
                "last_ok"
            ),
            F.min(failed_reply["reply_id"]).alias("first_failure"),
            F.max(failed_reply["reply_id"]).alias("last_failure"),
            F.count(failed_reply).alias("all_failures"),
        )
    )


def _compute_failure_streaks(
    failures_df: DataFrame, requests_df: DataFrame
) -> DataFrame:
    """Return upserts and deletes to the stuck-requests table for the given requests.

    Requests whose total failures are below the threshold were never inserted, so they are skipped.
    """
    streaks_df = failures_df.groupBy(*replies.REQUEST_ID_COLUMNS).agg(
        F.count("*").alias("failures"),
        F.min("received_at").alias("failing_since"),
        F.max_by("http_status", "reply_id").alias("last_status"),
    )
    candidates_df = requests_df.where(f"all_failures >= {STUCK_AFTER_FAILURES}").select(
        *replies.REQUEST_ID_COLUMNS
    )
    is_below_threshold = coalesce_zero("failures") < STUCK_AFTER_FAILURES
    return candidates_df.join(
        streaks_df, replies.REQUEST_ID_COLUMNS, "left"
    ).withColumn("removed", is_below_threshold)


def track_stuck_requests(log: DataFrame, folder: Folder) -> StreamJob:
    """Maintain a table of requests that have failed three or more times since their last success.

    The state holds each request's last success. A late-arriving success can fall anywhere in a
    failure streak, so subsequent failures are stored in a table, which supports streaks of any
    length. Each batch reads only the ``reply_id`` range spanning the affected requests' failures.
    """
    request_keys = replies.REQUEST_ID_COLUMNS
    unresolved_table = StreamTable(
        folder / "unresolved",
        """stage string, request_key bigint, reply_id bigint, received_at timestamp_ntz,
        http_status int""",
        keys=["reply_id"],
    )
    stuck_table = StreamTable(
        folder / "stuck",
        """stage string, request_key bigint, failures bigint, failing_since timestamp_ntz,
        last_status int""",
        keys=request_keys,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_table(
            folder.spark, batch_df.where("all_failures > 0")
        ) as changes_df:
            requests_df = changes_df.where("failure IS NULL").select(
                *request_keys, "last_ok", "all_failures"
            )
            incoming_df = changes_df.where("failure IS NOT NULL").select(
                *request_keys, "failure.*"
            )
            reply_id_range = changes_df.agg(
                F.min("first_failure"), F.max("last_failure")
            ).first()
            existing_df = unresolved_table.read().where(
                F.col("reply_id").between(*reply_id_range)
            )
            failures_df = existing_df.withColumn("is_new", F.lit(False)).unionByName(
                incoming_df.join(existing_df, "reply_id", "left_anti").withColumn(
                    "is_new", F.lit(True)
                )
            )
            failures_df = skew_join(failures_df, requests_df, request_keys).withColumn(
                "removed", is_true(F.col("reply_id") < F.col("last_ok"))
            )
            stuck_table.apply(
                _compute_failure_streaks(failures_df.where("NOT removed"), requests_df),
                batch_id,
            )
            failure_changes_df = failures_df.where("is_new != removed").select(
                *existing_df.columns, "removed"
            )
            unresolved_table.apply(failure_changes_df, batch_id)

    return StreamJob(
        _build_request_and_failure_rows(log), process_batch, stuck_table.read, folder
    )


def _run_on_replayed_replies(
    build_job: Callable[[DataFrame, Folder], StreamJob],
    spark: SparkSession,
    source: TableSource,
    output: OutputPath,
) -> DataFrame:
    folder = resolve_job_folder(spark, "reply_monitor", output)
    return build_job(replay_table(source, "registry_reply", folder), folder).catch_up()


def stream_reply_health(
    spark: SparkSession, source: TableSource, output: OutputPath = None
) -> DataFrame:
    """Replay the reply log through `track_reply_health` and return the hourly metrics."""
    return _run_on_replayed_replies(track_reply_health, spark, source, output)


def stream_delivery_sessions(
    spark: SparkSession, source: TableSource, output: OutputPath = None
) -> DataFrame:
    """Replay the reply log through `track_delivery_sessions` and return the sessions."""
    return _run_on_replayed_replies(track_delivery_sessions, spark, source, output)


def stream_upload_followup(
    spark: SparkSession,
    source: TableSource,
    policy: Policy = DEFAULT_POLICY,
    output: OutputPath = None,
) -> DataFrame:
    """Replay the reply log through `track_upload_followups` and return one row per acceptance."""
    return _run_on_replayed_replies(
        partial(track_upload_followups, policy=policy), spark, source, output
    )


def stream_stuck_requests(
    spark: SparkSession, source: TableSource, output: OutputPath = None
) -> DataFrame:
    """Replay the reply log through `track_stuck_requests` and return the requests still stuck."""
    return _run_on_replayed_replies(track_stuck_requests, spark, source, output)
