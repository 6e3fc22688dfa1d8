"""Tests for reply parsing against hand-computed results. Malformed bodies are intentional."""

import pytest

from pubsync.plans import replies, runs
from tests.builders import reply, make_stored_file_response, work

HTML_ERROR_BODY = "<html>Bad gateway</html>"


@pytest.fixture
def plain_session(spark):
    """Return a session with Spark's default JSON handling, isolated from other tests' settings."""
    session = spark.newSession()
    session.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    return session


def decode_reply_cases(job, session, tables_of, stage, cases, *columns):
    reply_log = [
        reply(n, stage, 1, status, body) for n, (status, body, _) in enumerate(cases)
    ]
    outcomes_df = job(
        session, tables_of(registry_reply=reply_log + reply_log[:2])
    ).orderBy("reply_id")
    return [tuple(row) for row in outcomes_df.select(*columns).collect()]


def test_parses_metadata_replies(plain_session, tables_of):
    parse_failure = (False, False, None)
    cases = [
        (201, {"registry_id": 7}, (True, True, 7)),
        (299, ' {"registry_id"\n:7} ', (True, True, 7)),
        (
            201,
            '{"registry_id": 7, "note": {"a": 1, "a": 2}, "note": "b"}',
            (True, True, 7),
        ),
        (201, '{"registry_id": 6, "registry_id": 7}', (True, True, 7)),
        (200, {"registry_id": "7"}, (True, True, None)),
        (200, {"registry_id": 7.5}, (True, True, None)),
        (200, {"record": {"registry_id": 7}}, (True, True, None)),
        (200, "null", (True, True, None)),
        (300, {"registry_id": 7}, (True, False, None)),
        (None, {"registry_id": 7}, (True, False, None)),
        (200, '{"registry_id": 7', parse_failure),
        (200, '{"registry_id": 7} trailing', parse_failure),
        (200, '{"registry_id":7},"end of the reply body"', parse_failure),
        (200, '{"registry_id":7},"end of the reply body"] [1', parse_failure),
        (200, HTML_ERROR_BODY, parse_failure),
        (200, "", parse_failure),
        (None, None, parse_failure),
    ]
    actual = decode_reply_cases(
        replies.metadata_outcomes,
        plain_session,
        tables_of,
        "metadata_create",
        cases,
        *("is_json", "success", "accepted_id"),
    )
    assert actual == [expected for *_, expected in cases]


def test_parses_media_replies(plain_session, tables_of):
    cases = [
        (201, make_stored_file_response(10), (201, True, 10, 11, "record")),
        (
            200,
            '{"files": [], "files": [{"media_id": 3}]}',
            (200, True, 3, None, "record"),
        ),
        (200, {"files": []}, (200, True, None, None, "record")),
        (300, make_stored_file_response(10), (300, False, None, None, "record")),
        (404, {}, (404, False, None, None, "tombstone")),
        (404, HTML_ERROR_BODY, (None, False, None, None, "record")),
        (409, {}, (409, False, None, None, "skip")),
        (200, HTML_ERROR_BODY, (None, False, None, None, "record")),
        (None, None, (None, False, None, None, "skip")),
    ]
    actual = decode_reply_cases(
        replies.media_outcomes,
        plain_session,
        tables_of,
        "media_replace",
        cases,
        *(
            "media_response_code",
            "success",
            "media_id",
            "media_file_id",
            "update_action",
        ),
    )
    assert actual == [expected for *_, expected in cases]


def test_success_reply_with_duplicate_json_key_inserts_ledger_row(
    plain_session, tables_of
):
    success_reply = reply(
        1, "metadata_create", 1, 201, '{"registry_id": 3000001, "n": "a", "n": "b"}'
    )
    source = tables_of(work(1), registry_reply=[success_reply])
    ledger_df = runs.submit_new_publications(plain_session, source)
    assert [(row.registry_id, row.pub_id) for row in ledger_df.collect()] == [
        (3_000_001, 1)
    ]
