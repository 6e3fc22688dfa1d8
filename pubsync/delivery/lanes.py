"""Journalled delivery: upload each PDF right after its record and keep the ledger up to date.

Items are hash-partitioned into *lanes*, each a task with one connection. A lane processes items
sequentially and writes every step to the journal before starting the next. The current ledger is
always the initial ledger with the journal's writes applied; see `read_current_ledger`. A restarted
lane, whether retried by Spark or rerun manually, skips its journalled steps and resumes after them.

Instead of ``first_calls`` and ``first_uploads``, a journalled run's folder contains::

    journal/    see `pubsync.delivery.journal`
    steps/      the full journal as one table, written once all lanes have finished
"""

from __future__ import annotations

import itertools
from collections.abc import Collection, Iterator
from functools import partial
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubsync.delivery import outbox
from pubsync.delivery.journal import ITEM, LaneJournal, read_journal
from pubsync.delivery.reading import Reading
from pubsync.delivery.registry import REPLY_COLUMNS, Connect, Registry, Row, Send
from pubsync.delivery.run import RunOptions, RunResult, finish_run, prepare_run
from pubsync.functions.dates import from_micros
from pubsync.operators import ledger as ledgers
from pubsync.operators import ledger_writes
from pubsync.operators.candidates import FLOWS, MEDIA, METADATA, NEW
from pubsync.operators.ledger import PRIMARY_KEY, MEDIA_OUTCOME_COLUMNS
from pubsync.operators.ledger_writes import INSERT, SET_MEDIA, SET_METADATA
from pubsync.operators.replies import MEDIA_CREATE, RECORD, TOMBSTONE
from pubsync.policy import DEFAULT_POLICY, Policy
from pubsync.shipping import ship_package
from pubsync.sources.partitioned_ledger import read_ledger
from pubsync.sources.storage import Folder, materialize
from pubsync.sources.tables import Tables
from pubsync.sources.task_folder import TaskFolder

NO_FILE = "no_file"


def _run_metadata_steps(request: Row, send: Send, id_member: str) -> list[Row]:
    outcome = send(request)
    parsed = Reading(outcome)
    if request["flow"] == NEW:
        registry_id = parsed.number(id_member)
        writes = [INSERT] if registry_id is not None else []
    else:
        registry_id = request["request_key"]
        writes = [SET_METADATA] if parsed.success else []
    steps = [
        {**outcome, "action": request["stage"]},
        *({"action": write} for write in writes),
    ]
    return [{**step, PRIMARY_KEY: registry_id} for step in steps]


def _run_upload_steps(request: Row, send: Send) -> list[Row]:
    """Upload a file and return the resulting journal steps.

    A new work's first upload is recorded for any HTTP status. An update may instead skip the
    ledger write or produce a tombstone.
    """
    outcome = send(request)
    parsed = Reading(outcome)
    steps = [
        {**outcome, "action": request["stage"] if outcome["attempted"] else NO_FILE}
    ]
    is_initial_response = request["flow"] == NEW and parsed.status is not None
    if is_initial_response or parsed.update_action() == RECORD:
        steps.append({"action": SET_MEDIA, **parsed.media_values()})
    elif parsed.update_action() == TOMBSTONE:
        steps.append({"action": TOMBSTONE})
    return [{**step, PRIMARY_KEY: request["request_key"]} for step in steps]


def _submit_item(
    request: Row, send: Send, journal: LaneJournal, id_member: str
) -> None:
    if request["flow"] == MEDIA:
        journal.once(request, partial(_run_upload_steps, request, send))
        return
    *_, last_step = journal.once(
        request, partial(_run_metadata_steps, request, send, id_member)
    )
    if last_step["action"] == INSERT:
        method, path = outbox.ROUTES[MEDIA_CREATE]
        route = {
            "stage": MEDIA_CREATE,
            "http_method": method,
            "url_path": path % last_step[PRIMARY_KEY],
        }
        upload_request = {**request, **route, "request_key": last_step[PRIMARY_KEY]}
        journal.once(request, partial(_run_upload_steps, upload_request, send))


def _process_lanes(
    batches: Iterator[pa.RecordBatch],
    connect: Connect,
    num_lanes: int,
    journal_uri: str,
    id_member: str,
) -> Iterator[pa.RecordBatch]:
    requests = (request for batch in batches for request in batch.to_pylist())
    for lane, lane_requests in itertools.groupby(requests, itemgetter("lane")):
        journal = LaneJournal(TaskFolder(journal_uri), lane)
        with connect(num_lanes) as send:
            for request in lane_requests:
                _submit_item(request, send, journal, id_member)
        journal.seal()
        yield pa.record_batch({"lane": [lane]})


def _execute_requests(
    requests: DataFrame,
    flows: Collection[str],
    registry: Registry,
    folder: Folder,
    policy: Policy,
) -> DataFrame:
    """Send the requests in lanes and return the journal. A restart keeps the original lane count."""
    journal = folder / "journal"
    journal.claim("registry.txt", registry.address)
    journal.claim("flows.txt", " ".join(sorted(flows)))
    channel = registry.channel(
        requests, outbox.get_initial_stages(flows), journal, policy
    )
    if not (lanes_file := journal / "lanes.txt").exists():
        lanes_file.write_note(str(channel.lanes))
    num_lanes = int(lanes_file.read_note())

    # Partition by key so that a record's metadata and media updates are never sent concurrently.
    lane = F.pmod(F.xxhash64("request_key"), F.lit(num_lanes)).cast("int")
    flow_order = F.array_position(F.lit(list(FLOWS)), F.col("flow"))
    sort_columns = [
        "lane",
        *({"batch_no"} & {*requests.columns}),
        flow_order,
        "request_key",
    ]
    partitioned = channel.requests.withColumn("lane", lane).repartitionById(
        num_lanes, "lane"
    )
    task_args = (channel.connect, num_lanes, journal.uri_for_tasks(), policy.id_member)
    ship_package(folder.spark)
    processed_lanes = partitioned.sortWithinPartitions(*sort_columns).mapInArrow(
        lambda batches: _process_lanes(batches, *task_args), "lane bigint"
    )
    processed_lanes.write.save(format="noop", mode="append")
    return read_journal(journal)


def _build_ledger_writes(
    steps: DataFrame,
    requests: DataFrame,
    before: DataFrame,
    flows: Collection[str],
    policy: Policy,
) -> DataFrame:
    """Build ledger writes from the journal steps, excluding new works that get no ledger row."""
    actions = steps.select(*ITEM, "action", PRIMARY_KEY, *MEDIA_OUTCOME_COLUMNS)
    enriched_actions = actions.join(
        requests.drop(PRIMARY_KEY, *MEDIA_OUTCOME_COLUMNS), ITEM
    )

    def filter_actions(flow: str, action: str) -> DataFrame:
        return enriched_actions.where(
            (F.col("flow") == flow) & (F.col("action") == action)
        )

    write_dfs = []
    if NEW in flows:
        new_rows = ledgers.get_rows_to_insert(filter_actions(NEW, INSERT), before)
        initial_uploads = filter_actions(NEW, SET_MEDIA).join(
            new_rows.select(*ITEM), ITEM, "left_semi"
        )
        write_dfs += [
            ledger_writes.build_inserts(new_rows, policy),
            ledger_writes.media_updates(initial_uploads),
        ]
    if METADATA in flows:
        write_dfs.append(
            ledger_writes.metadata_updates(
                filter_actions(METADATA, SET_METADATA), policy
            )
        )
    if MEDIA in flows:
        write_dfs.append(ledger_writes.media_updates(filter_actions(MEDIA, SET_MEDIA)))
        write_dfs.append(
            ledger_writes.build_tombstones(filter_actions(MEDIA, TOMBSTONE))
        )
    return ledger_writes.union_writes(write_dfs)


def _extract_outcomes(
    steps: DataFrame, requests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the outcomes of each item's first call and of the uploads that followed an insert."""
    calls = steps.where("attempted IS NOT NULL").select(
        *ITEM, "step_no", "attempted", *REPLY_COLUMNS
    )
    calls = calls.withColumn("received_at", from_micros(F.col("received_at")))
    first_calls, upload_calls = (
        calls.where(condition).drop("step_no")
        for condition in ("step_no = 1", "step_no > 1")
    )
    works = requests.select(
        *ITEM, "pub_id", "file_url", F.lit(MEDIA_CREATE).alias("stage")
    )
    return requests.drop("payload").join(first_calls, ITEM), works.join(
        upload_calls, ITEM
    )


def read_current_ledger(folder: Folder, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return the ledger with all journalled writes applied, even while the run is in progress."""
    before = read_ledger(folder / "ledger_before")
    if not (flows_file := folder / "journal" / "flows.txt").exists():
        return before
    steps = materialize(read_journal(folder / "journal"))
    requests = (folder / "requests").read()
    writes = _build_ledger_writes(
        steps, requests, before, flows_file.read_note().split(), policy
    )
    return ledger_writes.apply_writes(before, writes)


def run_in_lanes(
    tables: Tables,
    registry: Registry,
    folder: Folder,
    policy: Policy,
    options: RunOptions,
) -> RunResult:
    """Run the item-by-item equivalent of `run_reporting`, or resume the run in ``folder``.

    The final ledger is the same. Only the uploads differ: a lane uploads the PDF of every accepted
    work, even if the registry returned an id already used by another work or by the ledger.
    """
    prepared = prepare_run(tables, folder, policy, options)
    requests, flows = prepared.requests, options.flows
    registry = registry.for_ledger(prepared.ledger_before)
    execute_requests = partial(
        _execute_requests, requests, flows, registry, folder, policy
    )
    steps = (folder / "steps").write_once(execute_requests)
    build_writes = partial(
        _build_ledger_writes, steps, requests, prepared.ledger_before, flows, policy
    )
    return finish_run(prepared, *_extract_outcomes(steps, requests), build_writes)
