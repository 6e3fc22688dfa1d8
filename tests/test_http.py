import json
import random
from datetime import timedelta
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from pubsync.delivery import outbox
from pubsync.delivery.run import RunOptions
from pubsync.errors import InvalidInput
from pubsync.plans import reconciliation, runs
from pubsync.plans.registry import search_registry
from pubsync.policy import DEFAULT_POLICY, Policy
from pubsync.sources.staged_files import StagedFiles
from pubsync.sources.storage import Folder, resolve_job_folder
from tests.builders import (
    PDF,
    SENT_AT,
    file_url,
    make_df,
    make_stored_file_response,
    make_submission,
    work,
)
from tests.compare import assert_same_rows
from tests.fake_service import API_URL, CRASH_STATUS, PROBE_URL
from tests.metrics import Measured


def staged(spark, contents):
    rows = [(file_url(f"qt{key}"), content) for key, content in contents.items()]
    files_df = make_df(spark, "file_url string, file_bytes binary", *rows).coalesce(2)
    return StagedFiles.write(files_df, resolve_job_folder(spark, "staged files"))


def uploads(spark, *keys):
    rows = [(key, None, "Title", file_url(f"qt{key}")) for key in keys]
    schema = "request_key bigint, media_id bigint, title string, file_url string"
    return outbox.build_upload_requests(make_df(spark, schema, *rows))


def test_run_follows_registry_http_protocol(spark, tables_of, service):
    stale_fields = {"sent_modified_when": SENT_AT - timedelta(days=1), "sent_size": 1}
    source = tables_of(
        work(1, publication={"title": "Ünï & co"}),
        work(2),
        work(3),
        submission_ledger=[
            make_submission(3_000_002, 2, **stale_fields),
            make_submission(3_000_003, 3, **stale_fields),
        ],
    )
    service.script |= {
        f"POST {API_URL}/records/submit": [
            (429, "slow down"),
            (201, '{"registry_id": 3000001}'),
        ],
        f"POST {API_URL}/media/3000001": [
            (201, json.dumps(make_stored_file_response(10)))
        ],
        f"PUT {API_URL}/records/3000002/submit": [(200, "{}")],
        f"PUT {API_URL}/media/3000002/7": [
            (200, json.dumps(make_stored_file_response(20)))
        ],
        f"PUT {API_URL}/records/3000003/submit": [(None, "connection reset")],
        f"GET {file_url('qt1')}": [(200, PDF.decode())],
        f"GET {file_url('qt2')}": [(200, PDF.decode())],
    }
    result = runs.run(spark, source, registry=service.registry())

    ledger_rows = result.ledger.collect()
    assert {
        row.pub_id: (row.media_id, row.sent_modified_when) for row in ledger_rows
    } == {
        1: (10, SENT_AT),
        2: (20, SENT_AT),
        3: (7, stale_fields["sent_modified_when"]),
    }
    unsuccessful_by_stage = {
        row.run_stage: row for row in result.log.where("outcome != 'success'").collect()
    }
    assert "connection reset" in unsuccessful_by_stage["metadata_update"].error_text
    assert unsuccessful_by_stage["media_update"].outcome == "not_attempted"

    calls = {call["route"]: call for call in service.calls()}
    create_call = calls[f"POST {API_URL}/records/submit"]
    upload_call = calls[f"POST {API_URL}/media/3000001"]
    assert json.loads(create_call["body"])["title"] == "Ünï & co"
    assert create_call["headers"]["Authorization"] == "Bearer made-up"
    assert create_call["headers"]["Content-Type"] == "application/json"
    assert upload_call["url"].endswith("?title=%C3%9Cn%C3%AF+%26+co")
    assert (
        'name="file"; filename="qt1.pdf"' in upload_call["body"]
        and PDF.decode() in upload_call["body"]
    )
    assert "Authorization" not in calls[f"GET {file_url('qt1')}"]["headers"]
    assert f"PUT {API_URL}/media/3000003/7" not in calls


def test_recomputed_task_reuses_receipts_without_resending(spark, service, tmp_path):
    service.script[f"POST {API_URL}/media/1"] = [(201, "first"), (201, "second")]
    registry = service.registry(staged(spark, {1: PDF}))
    outcomes_df = registry.answer(
        uploads(spark, 1, 2), ["media_create"], Folder(spark, tmp_path / "a b")
    )
    first = outcomes_df.toArrow()
    second = outcomes_df.select("*").toArrow()
    assert_same_rows(second, first)
    assert [call["route"] for call in service.calls()] == [f"POST {API_URL}/media/1"]
    assert {row["request_key"]: row["body"] for row in first.to_pylist()} == {
        1: "first",
        2: None,
    }
    assert "file_bytes" not in first.column_names


def test_retry_after_task_crash_resends_only_in_flight_request(
    spark, service, tmp_path
):
    keys = range(1, 7)
    service.script |= {f"POST {API_URL}/media/{key}": [(201, "{}")] for key in keys}
    service.script[f"POST {API_URL}/media/4"] = [
        (CRASH_STATUS, "the executor is gone"),
        (201, "{}"),
    ]
    registry = service.registry(staged(spark, dict.fromkeys(keys, PDF)), connections=1)
    delivery_args = (uploads(spark, *keys), ["media_create"], Folder(spark, tmp_path))

    with pytest.raises(PythonException, match="the executor is gone"):
        registry.deliver(*delivery_args)
    assert len(service.calls()) == 4
    assert [row.http_status for row in registry.deliver(*delivery_args).collect()] == [
        201
    ] * len(keys)
    assert sorted(int(call["route"][-1]) for call in service.calls()) == [
        1,
        2,
        3,
        4,
        4,
        5,
        6,
    ]


def test_staged_files_are_read_in_upload_task_without_shuffle(
    spark, service, large_tables, mounted_folder
):
    contents = {
        key: random.Random(key).randbytes(200_000).hex().encode()
        for key in range(1, 13)
    }
    staged_files = staged(spark, contents | {13: b"", 14: None})
    part_files = Path(urlsplit(staged_files.folder.qualified_path).path).glob(
        "*.parquet"
    )
    assert min(pq.ParquetFile(part_file).num_row_groups for part_file in part_files) > 1

    delivery_args = (
        uploads(spark, *range(1, 16)),
        ["media_create"],
        Folder(spark, mounted_folder),
    )
    with Measured(spark) as metrics:
        outcomes_df = service.registry(staged_files).deliver(*delivery_args)
    assert metrics.shuffles_of("file_place") > 0 == metrics.shuffles_of("file_bytes")
    assert {
        row.request_key for row in outcomes_df.where("NOT attempted").collect()
    } == {14, 15}
    bodies_by_route = {call["route"]: call["body"].encode() for call in service.calls()}
    assert all(
        content in bodies_by_route[f"POST {API_URL}/media/{key}"]
        for key, content in contents.items()
    )


def test_rate_limit_applies_across_all_connections(spark, service, tmp_path):
    ids_df = spark.range(22).withColumnRenamed("id", "registry_id")
    requests_df = outbox.build_lookup_requests(ids_df, "record_lookup", DEFAULT_POLICY)
    service.registry(calls_per_second=20).deliver(
        requests_df, ["record_lookup"], Folder(spark, tmp_path)
    )
    call_times = [call["at"] for call in service.calls()]
    assert len(call_times) == 22
    assert max(call_times) - min(call_times) >= 0.95


def test_audit_probes_legacy_api_and_preserves_input_columns(spark, service, tmp_path):
    service.script[f"GET {PROBE_URL}"] = [
        (200, '<records start="0" rows="0" numfound="0"></records>')
    ]
    csv_path = tmp_path / "list.csv"
    csv_path.write_bytes(
        b'id,registry_id,stage,"a. note"\r\n1,77,x,"two\nlines, ""quoted"""\r\n2,junk,y,\r\n'
    )
    problems_df = reconciliation.audit_submissions(
        spark, csv_path, service.registry(), output=tmp_path / "out"
    )
    assert sorted(map(tuple, problems_df.collect())) == [
        ("1", "77", "x", 'two\nlines, "quoted"', "empty_record"),
        ("2", "junk", "y", None, "no_reply"),
    ]
    (call,) = service.calls()
    assert call["url"] == f"{PROBE_URL}?registry_id=77"
    assert call["headers"]["Authorization"].startswith("Basic ")
    assert spark.read.parquet(str(tmp_path / "out" / "count")).first().problems == 2


def test_search_returns_records_as_dataframe(spark, service):
    response_body = json.dumps(
        [{"record_no": 1, "workflow_status": "SV"}, {"record_no": 2, "media": []}]
    )
    service.script[f"GET {API_URL}/records"] = [(200, response_body), (500, "")]
    service.headers["x-total-count"] = "2"
    records_df = search_registry(
        spark, service.registry(), Policy(id_member="record_no")
    )
    assert dict(records_df.select("registry_id", "workflow_status").collect()) == {
        1: "SV",
        2: None,
    }
    query = "site_ownership_code=LBNLSCH&date_first_submitted_from=06%2F01%2F2024"
    assert service.calls()[0]["url"] == f"{API_URL}/records?{query}&page=0&rows=100"
    with pytest.raises(InvalidInput, match="did not answer"):
        search_registry(spark, service.registry())


def test_search_paginates_and_writes_nothing_if_incomplete(spark, service, tmp_path):
    def page_route(page_number, page_size):
        return f"GET {API_URL}/records?title=a+b&page={page_number}&rows={page_size}"

    def make_responses(*ids):
        return [(200, json.dumps([{"registry_id": n} for n in ids]))]

    service.headers["X-Total-Count"] = "5"
    service.script |= {
        page_route(0, 100): make_responses(1, 2),
        page_route(1, 2): make_responses(3, 4),
        page_route(2, 2): make_responses(5),
    }
    searches = {"by title": {"title": "a b"}}
    records_df = search_registry(spark, service.registry(), searches=searches)
    assert sorted(row.registry_id for row in records_df.collect()) == [1, 2, 3, 4, 5]

    service.script[page_route(2, 2)] = make_responses(4)
    with pytest.raises(InvalidInput, match="incomplete: 4 of 5"):
        search_registry(spark, service.registry(), output=tmp_path, searches=searches)
    assert not (tmp_path / "records").exists()


def test_batches_are_sent_in_order(spark, tables_of, service):
    source = tables_of(*map(work, range(1, 10)))
    registry = service.registry(connections=1)
    options = RunOptions(["new"], batch_size=3)
    runs.run(spark, source, registry=registry, options=options)
    sent_pub_ids = [
        json.loads(call["body"])["site_unique_id"] for call in service.calls()
    ]
    assert [(pub_id - 1) // 3 for pub_id in sent_pub_ids] == [0, 0, 0, 1, 1, 1, 2, 2, 2]


def test_replay_run_cannot_be_resumed_against_live_registry(
    spark, tables_of, service, tmp_path
):
    source = tables_of(submission_ledger=[make_submission(3_000_001, 1, doi=None)])
    reconciliation.doi_backfill(spark, source, output=tmp_path)
    with pytest.raises(InvalidInput, match="other settings"):
        reconciliation.doi_backfill(
            spark, source, output=tmp_path, registry=service.registry()
        )


def test_registry_repr_hides_secrets(service):
    assert "made-up" not in repr(service.registry())
