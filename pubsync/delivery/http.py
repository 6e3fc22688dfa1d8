"""Rate-limited HTTP delivery from the executors to the live registry.

Spark may run a task twice, and a repeated create would duplicate a record. Each task therefore
checkpoints a *receipt* to shared storage after every write request, and checks for one before
sending. A create also writes an *intent* marker before it is sent. If its outcome is then unknown,
because the executor died or the response was lost, the work is looked up in the registry, and the
create is retried only once the registry confirms that no record exists. A work may be resubmitted
after its deposit was replaced, so only records newer than those in the ledger count as a match.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any
from urllib.parse import urlencode

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pubsync.delivery.reading import Reading
from pubsync.delivery.registry import (
    DOWNLOAD_FAILED,
    Channel,
    Connect,
    Registry,
    Row,
    Send,
    has_uploads,
    with_downloads,
)
from pubsync.functions.links import upload_name
from pubsync.operators.joins import semi_join, skew_join
from pubsync.operators.ledger import PRIMARY_KEY
from pubsync.operators.replies import MEDIA_STAGES, METADATA_CREATE, PROBE, SEARCH
from pubsync.policy import DEFAULT_POLICY, Policy
from pubsync.shipping import ship_package
from pubsync.sources.staged_files import StagedFileReader, StagedFiles
from pubsync.sources.storage import Folder, materialize
from pubsync.sources.task_folder import TaskFolder

# Retryable HTTP statuses. Only 429 guarantees that the request had no effect.
TOO_MANY_CALLS, UNAVAILABLE = TRY_LATER = (429, 503)
DUPLICATE_CHECK_FAILED = (
    "held back: an earlier attempt may have made a record, and the lookup for it failed"
)

_OUTCOME_TYPES = {
    "attempted": ("boolean", pa.bool_()),
    "reply_id": ("bigint", pa.int64()),
    "received_at": ("timestamp_ntz", pa.timestamp("us")),
    "http_status": ("int", pa.int32()),
    "body": ("string", pa.string()),
    "error_text": ("string", pa.string()),
    "total": ("bigint", pa.int64()),
}


def open_http_session():
    """Create the default session for an `Endpoint`. Only the executors need ``requests``."""
    try:
        import requests
    except ImportError as error:
        raise RuntimeError(
            "live delivery needs the requests package on the executors"
        ) from error
    return requests.Session()


@dataclass(frozen=True)
class Endpoint:
    """Registry connection settings. The rate limit is shared across all connections."""

    base_url: str
    token: str = field(repr=False)
    probe_url: str = ""
    probe_login: tuple[str, str] | None = field(default=None, repr=False)
    download_user_agent: str = "pubsync"
    # Response header holding the total record count across all pages of a search.
    total_header: str = "X-Total-Count"
    calls_per_second: float = 1.0
    connections: int = 4
    timeout_seconds: float = 120.0
    attempts: int = 3
    backoff_seconds: float = 5.0
    # Folder of intent markers shared by all runs. If unset, each run sees only its own.
    intent_folder: str = ""
    open_session: Callable[[], Any] = open_http_session


class _RateLimitedConnection:
    """Per-task HTTP session that makes at most one registry call every ``interval`` seconds."""

    def __init__(
        self,
        endpoint: Endpoint,
        session: Any,
        interval: float,
        staged_reader: StagedFileReader | None,
    ):
        self._endpoint = endpoint
        self._session = session
        self._staged = staged_reader
        self._interval = interval
        self._next_call = time.monotonic()

    def send(self, request: Row) -> Row:
        try:
            request_kwargs = self._arguments(request)
        except OSError as error:
            return {"attempted": False, "error_text": f"{DOWNLOAD_FAILED}: {error}"}
        retry_statuses = (
            [TOO_MANY_CALLS] if request["stage"] == METADATA_CREATE else TRY_LATER
        )
        try:
            response = self._call(
                request["http_method"], request_kwargs, retry_statuses
            )
            reply = {"http_status": response.status_code, "body": response.text}
            if (
                total := response.headers.get(self._endpoint.total_header, "")
            ).isdecimal():
                reply["total"] = int(total)
        except OSError as error:
            reply = {"error_text": f"{type(error).__name__}: {error}"}
        now_ns = time.time_ns()
        return {
            "attempted": True,
            "reply_id": now_ns,
            "received_at": now_ns // 1000,
            **reply,
        }

    def _arguments(self, request: Row) -> Row:
        endpoint = self._endpoint
        path = request["url_path"]
        if request["stage"] == PROBE:
            return {"url": endpoint.probe_url + path, "auth": endpoint.probe_login}
        headers = {"Authorization": f"Bearer {endpoint.token}"}
        request_kwargs = {"url": endpoint.base_url + path, "headers": headers}
        if request["stage"] in MEDIA_STAGES:
            pdf = (request["upload_name"], self._file(request), "application/pdf")
            request_kwargs |= {
                "params": {"title": request["title"]},
                "files": {"file": pdf},
            }
        elif request.get("payload") is not None:
            headers["Content-Type"] = "application/json"
            request_kwargs["data"] = request["payload"].encode()
        return request_kwargs

    def _file(self, request: Row) -> bytes:
        if self._staged is not None:
            location = request["file_place"]
            if location is None or (content := self._staged.read(**location)) is None:
                raise OSError("it is not among the staged files")
            return content
        response = self._session.request(
            "GET",
            url=request["file_url"],
            headers={"User-Agent": self._endpoint.download_user_agent},
            timeout=self._endpoint.timeout_seconds,
        )
        if response.status_code != 200:
            raise OSError(f"status {response.status_code}")
        return response.content

    def _call(self, method: str, request_kwargs: Row, retry_statuses: Sequence[int]):
        endpoint = self._endpoint
        for attempt in range(endpoint.attempts):
            self.wait_for_turn()
            self.pause(self._interval)
            response = self._session.request(
                method, timeout=endpoint.timeout_seconds, **request_kwargs
            )
            if response.status_code in TRY_LATER:
                retry_after = response.headers.get("Retry-After", "")
                backoff = endpoint.backoff_seconds * 2**attempt
                self.pause(float(retry_after) if retry_after.isdecimal() else backoff)
            if response.status_code not in retry_statuses:
                break
        return response

    def pause(self, seconds: float) -> None:
        self._next_call = max(self._next_call, time.monotonic() + seconds)

    def let_registry_catch_up(self) -> None:
        self.pause(self._endpoint.backoff_seconds)

    def wait_for_turn(self) -> None:
        if (delay := self._next_call - time.monotonic()) > 0:
            time.sleep(delay)


@dataclass(frozen=True)
class _IdempotentSender:
    """Request sender that prevents retried creates from duplicating a work's record."""

    connection: _RateLimitedConnection
    intents: TaskFolder
    policy: Policy

    def __call__(self, request: Row) -> Row:
        if request["stage"] != METADATA_CREATE:
            return self.connection.send(request)
        pub_id = request["request_key"]
        recorded_id = request.get("recorded_id")
        if self.intents.read(f"{pub_id}.txt") is None:
            self.intents.write(f"{pub_id}.txt", request["url_path"])
        elif prior_outcome := self._look_up(pub_id, recorded_id):
            return prior_outcome
        outcome = self.connection.send(request)
        if Reading(outcome).is_in_doubt(self.policy.id_member):
            if (
                lookup_outcome := self._look_up(pub_id, recorded_id)
            ) and lookup_outcome["attempted"]:
                return lookup_outcome
        return outcome

    def _look_up(self, pub_id: int, recorded_id: int | None) -> Row | None:
        """Return a success outcome for the work's newest record, if its id exceeds ``recorded_id``.

        Return None only if no such record can exist: the response must list all of the work's
        records and no others. A failed or inconclusive lookup returns an unattempted outcome.
        """
        policy = self.policy
        query = urlencode(
            {"site_ownership_code": policy.site_code, "site_unique_id": pub_id}
        )
        self.connection.let_registry_catch_up()
        outcome = self.connection.send(
            {"stage": SEARCH, "http_method": "GET", "url_path": f"/records?{query}"}
        )
        parsed = Reading(outcome)
        lookup_failure = {"attempted": False, "error_text": DUPLICATE_CHECK_FAILED}
        if not parsed.success or not isinstance(records := parsed.document, list):
            return lookup_failure
        ids = {
            parsed.number(index, policy.id_member)
            for index, record in enumerate(records)
            if isinstance(record, dict)
            and str(record.get("site_unique_id")) == str(pub_id)
        } - {None}
        if ids and (recorded_id is None or max(ids) > recorded_id):
            return {
                **outcome,
                "body": json.dumps({policy.id_member: max(ids), "looked_up": True}),
            }
        is_complete = len(ids) == len(records) >= outcome.get("total", 0)
        return None if is_complete else lookup_failure


@contextmanager
def _connect(
    endpoint: Endpoint,
    policy: Policy,
    intents_uri: str,
    staged_uri: str | None,
    connections: int,
) -> Iterator[Send]:
    staged_reader = StagedFileReader(staged_uri) if staged_uri else None
    with endpoint.open_session() as session:
        connection = _RateLimitedConnection(
            endpoint, session, connections / endpoint.calls_per_second, staged_reader
        )
        yield _IdempotentSender(connection, TaskFolder(intents_uri), policy)
        # The next task in this slot starts immediately, so wait out the last rate-limit interval.
        connection.wait_for_turn()


def _send_with_checkpoint(request: Row, send: Send, receipts: TaskFolder) -> Row:
    if request["http_method"] == "GET":
        return send(request)
    filename = f"{request['stage']}-{request['request_key']}.json"
    if (receipt := receipts.read(filename)) is None:
        receipts.write(filename, receipt := json.dumps(send(request)))
    return json.loads(receipt)


def _deliver_partition(
    batches: Iterator[pa.RecordBatch],
    connect: Connect,
    connections: int,
    receipts_uri: str,
    passthrough_columns: list[str],
) -> Iterator[pa.RecordBatch]:
    receipts = TaskFolder(receipts_uri)
    with connect(connections) as send:
        for batch in batches:
            outcomes = [
                _send_with_checkpoint(request, send, receipts)
                for request in batch.to_pylist()
            ]
            result = batch.select(passthrough_columns)
            for name, (_, arrow_type) in _OUTCOME_TYPES.items():
                values = pa.array(
                    [outcome.get(name) for outcome in outcomes], arrow_type
                )
                result = result.append_column(name, values)
            yield result


@dataclass(frozen=True)
class HttpRegistry(Registry):
    """HTTP client for the live registry.

    Each upload fetches its PDF inside the task that sends it, from ``staged_files`` if set and from
    the file server otherwise, so file contents are never shuffled. ``policy`` identifies the site
    whose records are looked up, and ``ledger`` identifies those that already existed. Each
    connection sends requests in ``batch_no`` order when that column is present. Search outcomes
    have an additional ``total`` column.
    """

    endpoint: Endpoint
    staged_files: StagedFiles | None = None
    policy: Policy = DEFAULT_POLICY
    ledger: DataFrame | None = None

    @property
    def address(self) -> str:
        return self.endpoint.base_url

    def for_ledger(self, ledger: DataFrame) -> HttpRegistry:
        return replace(self, ledger=ledger)

    def _with_recorded_ids(
        self, requests: DataFrame, stages: Sequence[str]
    ) -> DataFrame:
        """Add ``recorded_id``, the work's highest id in the ledger, to each create request."""
        if self.ledger is None or METADATA_CREATE not in stages:
            return requests
        creates = requests.where(F.col("stage") == METADATA_CREATE)
        ledger_ids = self.ledger.select(
            F.col("pub_id").alias("request_key"), PRIMARY_KEY
        )
        ids_by_work = semi_join(ledger_ids, creates, "request_key").groupBy(
            "request_key"
        )
        # Few new works have ledger ids. Materialize them so Spark knows the size and can avoid
        # shuffling the payloads.
        recorded_ids = materialize(
            ids_by_work.agg(F.max(PRIMARY_KEY).alias("recorded_id"))
        )
        return requests.join(recorded_ids, "request_key", "left")

    def _connector(self, folder: Folder) -> Connect:
        ship_package(folder.spark)
        shared_path = self.endpoint.intent_folder
        intents = (
            Folder(folder.spark, shared_path) if shared_path else folder / "intents"
        )
        staged_uri = self.staged_files and self.staged_files.folder.uri_for_tasks()
        return partial(
            _connect, self.endpoint, self.policy, intents.uri_for_tasks(), staged_uri
        )

    def answer(
        self, requests: DataFrame, stages: Sequence[str], receipts: Folder
    ) -> DataFrame:
        connections = self.endpoint.connections
        passthrough_schema = requests.drop("payload").schema
        outcome_ddl = ", ".join(
            f"{name} {types[0]}" for name, types in _OUTCOME_TYPES.items()
        )
        schema = StructType([*passthrough_schema, *StructType.fromDDL(outcome_ddl)])
        requests = self._with_recorded_ids(requests, stages)
        if self.staged_files is not None and has_uploads(stages):
            requests = with_downloads(requests, stages, self.staged_files.places())
        partitioned = requests.repartition(connections, "request_key")
        if sort_columns := [
            name for name in ("batch_no", "file_place") if name in partitioned.columns
        ]:
            partitioned = partitioned.sortWithinPartitions(*sort_columns)
        task_args = (
            self._connector(receipts),
            connections,
            receipts.uri_for_tasks(),
            passthrough_schema.names,
        )
        outcomes = partitioned.mapInArrow(
            lambda batches: _deliver_partition(batches, *task_args), schema
        )
        return outcomes if SEARCH in stages else outcomes.drop("total")

    def channel(
        self, requests: DataFrame, stages: Sequence[str], folder: Folder, policy: Policy
    ) -> Channel:
        requests = self._with_recorded_ids(requests, stages)
        requests = requests.withColumn("upload_name", upload_name("file_url"))
        if self.staged_files is not None:
            requests = skew_join(
                requests, self.staged_files.places(), "file_url", "left"
            )
        return Channel(requests, self._connector(folder), self.endpoint.connections)
