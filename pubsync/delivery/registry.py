"""The registry interface used by jobs, and implementations backed by stored replies."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubsync.delivery import outbox
from pubsync.functions.dates import to_micros
from pubsync.operators import replies
from pubsync.operators.joins import skew_join
from pubsync.operators.replies import REQUEST_ID_COLUMNS
from pubsync.policy import Policy
from pubsync.sources.storage import Folder, materialize
from pubsync.sources.tables import Tables

REPLY_COLUMNS = ("reply_id", "received_at", "http_status", "body", "error_text")
DOWNLOAD_FAILED = "the file could not be downloaded"

Row = dict[str, Any]
# Runs in a Spark task: sends one request and returns its outcome.
Send = Callable[[Row], Row]
# Runs in a Spark task: opens a connection, given the number of connections sharing the registry.
Connect = Callable[[int], AbstractContextManager[Send]]


@dataclass(frozen=True)
class Channel:
    """Requests and a connection factory for row-by-row sending by up to ``lanes`` parallel tasks."""

    requests: DataFrame
    connect: Connect
    lanes: int


def _get_attached_outcome(request: Row) -> Row:
    first_outcome = request["first_outcome"]
    return (
        first_outcome
        if first_outcome["stage"] == request["stage"]
        else request["upload_outcome"]
    )


class Registry(ABC):
    """Base class for clients that send requests to the registry and return their outcomes.

    An outcome is the request row plus the `REPLY_COLUMNS` and ``attempted``, which is false for an
    upload whose file could not be downloaded. Failed calls are returned as outcomes, never raised.
    """

    @property
    def address(self) -> str:
        """The registry's identifier, which keeps simulated outcomes from being reused as real ones."""
        return "recorded replies"

    @property
    def known_records(self) -> DataFrame | None:
        """All registry records if they are available without a search, otherwise None."""
        return None

    def for_ledger(self, ledger: DataFrame) -> Registry:
        """Return the registry for a run starting from ``ledger``, whose records predate the run."""
        return self

    @abstractmethod
    def answer(
        self, requests: DataFrame, stages: Sequence[str], receipts: Folder
    ) -> DataFrame:
        """Return a lazy DataFrame of outcomes for the given stages; evaluating it sends the requests."""

    def deliver(
        self, requests: DataFrame, stages: Sequence[str], folder: Folder
    ) -> DataFrame:
        """Send the requests unless ``folder`` already has their outcomes; return the stored outcomes.

        Downstream steps read the stored table, so recomputation cannot resend a request.
        The payload column, by far the largest, is dropped to avoid storing it twice.
        """
        folder.claim("registry.txt", self.address)
        return (folder / "outcomes").write_once(
            lambda: self.answer(requests, stages, folder / "receipts").drop("payload")
        )

    def channel(
        self, requests: DataFrame, stages: Sequence[str], folder: Folder, policy: Policy
    ) -> Channel:
        """Build a channel that sends each request, and the upload following a create, individually.

        The default implementation joins both outcomes to each request in advance, which only suits
        table-backed registries. Subclasses whose calls have side effects must override it.
        """
        received_micros = to_micros("received_at").alias("received_at")
        reply_columns = (
            received_micros if name == "received_at" else name for name in REPLY_COLUMNS
        )
        outcome = F.struct("stage", "attempted", *reply_columns)
        outcomes = self.answer(requests, stages, folder).withColumn(
            "first_outcome", outcome
        )
        with_outcomes = outcomes.select(*requests.columns, "first_outcome")
        if replies.METADATA_CREATE in stages:
            uploads = outbox.first_uploads(replies.accepted_works(outcomes, policy))
            upload_outcomes = self.answer(uploads, [replies.MEDIA_CREATE], folder)
            upload_outcomes = upload_outcomes.select(
                "flow", "pub_id", outcome.alias("upload_outcome")
            )
            keyed_outcomes = upload_outcomes.withColumnRenamed("pub_id", "request_key")
            with_outcomes = with_outcomes.join(
                keyed_outcomes, ["flow", "request_key"], "left"
            )
        parallelism = folder.spark.sparkContext.defaultParallelism
        return Channel(
            with_outcomes, lambda _: nullcontext(_get_attached_outcome), parallelism
        )


def has_uploads(stages: Sequence[str]) -> bool:
    """Return whether any of the stages is a file upload stage."""
    return any(stage in replies.MEDIA_STAGES for stage in stages)


def with_downloads(
    requests: DataFrame, stages: Sequence[str], downloads: DataFrame
) -> DataFrame:
    """Left join ``downloads`` to upload requests on ``file_url``, without shuffling payloads."""
    is_upload = F.col("stage").isin(*replies.MEDIA_STAGES)
    uploads = skew_join(requests.where(is_upload), downloads, "file_url", "left")
    if set(stages) <= set(replies.MEDIA_STAGES):
        return uploads
    return requests.where(~is_upload).unionByName(uploads, allowMissingColumns=True)


@dataclass(frozen=True)
class RecordedRegistry(Registry):
    """Registry that returns the latest reply in ``registry_reply`` for each request.

    It simulates a run offline, using ``file_download`` in place of the file server.
    """

    tables: Tables

    @property
    def known_records(self) -> DataFrame:
        return self.tables.registry_record

    def answer(
        self, requests: DataFrame, stages: Sequence[str], receipts: Folder
    ) -> DataFrame:
        recorded_replies = replies.get_replies_for_requests(
            requests, self.tables.registry_reply, stages
        )
        # Include `attempted` in the join key so that unattempted uploads match no reply.
        latest_replies = replies.get_latest_replies(recorded_replies).select(
            *REQUEST_ID_COLUMNS, F.lit(True).alias("attempted"), *REPLY_COLUMNS
        )
        attempted = F.lit(True)
        if has_uploads(stages):
            downloads = self.tables.file_download.where("http_status = 200")
            downloads = downloads.selectExpr("file_url", "true AS served")
            requests = with_downloads(requests, stages, downloads)
            attempted = F.coalesce(
                "served", ~F.col("stage").isin(*replies.MEDIA_STAGES)
            )
        return (
            requests.withColumn("attempted", attempted)
            .drop("served")
            .join(latest_replies, [*REQUEST_ID_COLUMNS, "attempted"], "left")
            .withColumn(
                "error_text", F.expr(f"IF(attempted, error_text, '{DOWNLOAD_FAILED}')")
            )
        )


@dataclass(frozen=True)
class ResumingRegistry(Registry):
    """Registry that reuses successful ``stored`` replies and delegates the rest to ``registry``.

    Outcomes have an additional ``reused`` column.
    """

    stored: DataFrame
    registry: Registry
    policy: Policy

    @property
    def address(self) -> str:
        return self.registry.address

    def answer(
        self, requests: DataFrame, stages: Sequence[str], receipts: Folder
    ) -> DataFrame:
        stored_replies = replies.get_replies_for_requests(requests, self.stored, stages)
        successes = replies.decode_metadata(stored_replies, self.policy).where(
            f"IF(stage = '{replies.METADATA_CREATE}', accepted_id IS NOT NULL, success)"
        )
        latest_successes = materialize(
            replies.get_latest_replies(successes).select(
                *REQUEST_ID_COLUMNS, *REPLY_COLUMNS
            )
        )
        reused = requests.join(latest_successes, REQUEST_ID_COLUMNS).withColumns(
            {"attempted": F.lit(True), "reused": F.lit(True)}
        )
        pending_requests = requests.join(
            latest_successes, REQUEST_ID_COLUMNS, "left_anti"
        )
        sent = self.registry.answer(pending_requests, stages, receipts)
        return reused.unionByName(
            sent.withColumn("reused", F.lit(False)), allowMissingColumns=True
        )
