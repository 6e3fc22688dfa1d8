"""Test journalled runs, which process items one at a time. All replies are synthetic."""

import itertools
import json
from datetime import timedelta
from operator import attrgetter

import pytest
from pyspark.errors import PythonException

from pubsync.cli import main
from pubsync.delivery.lanes import read_current_ledger
from pubsync.operators import replies
from pubsync.plans.runs import journalled_run
from pubsync.sources.staged_files import StagedFiles
from pubsync.sources.storage import Folder
from pubsync.sources.tables import open_tables
from pubsync.statements import load_statement
from tests.builders import (
    PDF,
    SENT_AT,
    reply,
    make_stored_file_response,
    make_submission,
    work,
)
from tests.compare import assert_same_rows, assert_same_table, open_database, query
from tests.fake_service import API_URL, CRASH_STATUS

STALE_FIELDS = {"sent_modified_when": SENT_AT - timedelta(days=1), "sent_size": 1}
ITEM_KEY = attrgetter("flow", "request_key")


def group_actions_by_item(steps_df):
    """Return each item's actions, asserting consecutive step numbering per lane and per item."""
    actions = {}
    sorted_steps = sorted(steps_df.collect(), key=attrgetter("lane", "seq"))
    for _, lane_steps in itertools.groupby(sorted_steps, attrgetter("lane")):
        lane_steps = list(lane_steps)
        assert [step.seq for step in lane_steps] == [*range(1, len(lane_steps) + 1)]
        for item_key, item_steps in itertools.groupby(lane_steps, ITEM_KEY):
            item_steps = list(item_steps)
            assert item_key not in actions
            assert [step.step_no for step in item_steps] == [
                *range(1, len(item_steps) + 1)
            ]
            actions[item_key] = " ".join(step.action for step in item_steps)
    return actions


def test_steps_match_reference_sql_and_ledger_matches_standard_run(
    spark, data_dir, tmp_path
):
    steps_df = journalled_run(spark, data_dir, output=tmp_path)
    database = open_database(data_dir)
    assert_same_table(
        steps_df.drop("lane", "seq"), query(database, load_statement("journal_steps"))
    )
    assert (
        group_actions_by_item(steps_df)
        and steps_df.select("lane").distinct().count() > 1
    )
    ledger_df = Folder(spark, tmp_path / "ledger").read()
    assert_same_table(ledger_df, query(database, load_statement("reporting_run")))


def test_records_actions_and_ledger_state_for_each_item_outcome(
    spark, tables_of, tmp_path
):
    work_without_file = {
        name: rows for name, rows in work(4).items() if name != "file_download"
    }
    registry_ids = {1: 11, 2: 11, 3: 3_000_007, 4: 14, 5: 15}
    source = tables_of(
        *map(work, [1, 2, 3, 5, 6, 7, 8]),
        work_without_file,
        submission_ledger=[
            make_submission(3_000_000 + n, n, **STALE_FIELDS) for n in (7, 8)
        ],
        registry_reply=[
            *(
                reply(n, "metadata_create", n, 201, {"registry_id": registry_ids[n]})
                for n in registry_ids
            ),
            reply(6, "media_create", 11, 404, {}),
            reply(7, "media_create", 3_000_007, 201, make_stored_file_response(70)),
            reply(8, "media_create", 15, None, None),
            reply(9, "metadata_replace", 3_000_007, 200, {}),
            reply(10, "metadata_replace", 3_000_008, 200, "<html>"),
            reply(11, "media_replace", 3_000_007, 409, {}),
            reply(12, "media_replace", 3_000_008, 404, {}),
        ],
    )
    assert group_actions_by_item(journalled_run(spark, source, output=tmp_path)) == {
        **{
            ("new", n): "metadata_create insert media_create set_media"
            for n in (1, 2, 3)
        },
        ("new", 4): "metadata_create insert no_file",
        ("new", 5): "metadata_create insert media_create",
        ("new", 6): "metadata_create",
        ("metadata", 3_000_007): "metadata_replace set_metadata",
        ("metadata", 3_000_008): "metadata_replace",
        ("media", 3_000_007): "media_replace",
        ("media", 3_000_008): "media_replace tombstone",
    }
    ledger_df = Folder(spark, tmp_path / "ledger").read()
    columns = (
        "registry_id",
        "pub_id",
        "media_response_code",
        "media_id",
        "media_id_deleted",
    )
    assert sorted(ledger_df.select(*columns).collect()) == [
        (11, 1, 404, None, None),
        (14, 4, None, None, None),
        (15, 5, None, None, None),
        (3_000_007, 7, 201, 7, None),
        (3_000_008, 8, 201, 7, True),
    ]


def test_resumes_after_crash_without_losing_or_repeating_completed_steps(
    spark, tables_of, service, tmp_path
):
    tables = open_tables(spark, tables_of(*map(work, (1, 2, 3))))
    upload_responses = {
        n: (201, json.dumps(make_stored_file_response(10 * n))) for n in (11, 12, 13)
    }
    service.script |= {
        f"POST {API_URL}/media/{n}": [response]
        for n, response in upload_responses.items()
    }
    service.script[f"POST {API_URL}/media/12"].insert(
        0, (CRASH_STATUS, "the executor is gone")
    )
    create_responses = [(201, json.dumps({"registry_id": n})) for n in upload_responses]
    service.script[f"POST {API_URL}/records/submit"] = create_responses
    staged_files = StagedFiles.write(
        tables.file_download, Folder(spark, tmp_path / "files")
    )
    run_folder = Folder(spark, tmp_path / "run")
    snapshot_folder = Folder(spark, tmp_path / "so far")

    serial_registry = service.registry(staged_files, connections=1)
    with pytest.raises(PythonException, match="the executor is gone"):
        journalled_run(spark, tables, output=run_folder, registry=serial_registry)
    main(["progress", run_folder.path, "--output", snapshot_folder.path], spark)
    assert dict(snapshot_folder.read().select("registry_id", "media_id").collect()) == {
        11: 110,
        12: None,
    }

    steps_df = journalled_run(
        spark, tables, output=run_folder, registry=service.registry(staged_files)
    )
    assert set(group_actions_by_item(steps_df).values()) == {
        "metadata_create insert media_create set_media"
    }
    paths = ["records/submit", "media/11", "records/submit", "media/12", "media/12"]
    assert service.routes() == [
        f"POST /{path}" for path in (*paths, "records/submit", "media/13")
    ]
    *_, create_call, upload_call = service.calls()
    assert (
        json.loads(create_call["body"])["title"]
        == upload_call["query"]["title"]
        == "Work 3"
    )
    assert (
        'filename="qt3.pdf"' in upload_call["body"]
        and PDF.decode() in upload_call["body"]
    )
    final_ledger_df = (run_folder / "ledger").read()
    assert dict(final_ledger_df.select("pub_id", "media_id").collect()) == {
        1: 110,
        2: 120,
        3: 130,
    }
    assert_same_rows(read_current_ledger(run_folder), final_ledger_df)
