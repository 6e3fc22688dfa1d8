"""Generate random test tables with frequent key collisions and boundary cases.

Values are sampled from small sets of edge cases. All data is synthetic, and the invalid JSON,
dates and PDFs are intentional.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta

from tests.builders import PDF, RowsByTable, file_url, reply, make_stored_file_response

WORK_IDS = range(1, 121)
RECORD_IDS = range(1, 301)
REGISTRY_IDS = range(2568330, 2568400)
NEW_IDS = range(2568395, 2568440)

TEXTS = (
    None,
    "",
    " ",
    "None",
    "J",
    ' a, "b" \\ ',
    "two\r\nlines",
    "Ünï 東京 😀",
    "\\N",
    "#1",
)
WORDS = "alpha Beta gamma DELTA épsilon zeta 東京 7".split()
FILENAMES = ("a.pdf", "a.pdf", "A.PDF ", 'b\'s, "x".pdf', "", "None", None)
FILE_SIZES = (1, 1, 2, 0, 2**33, None)
DATES = (
    None,
    date(2023, 9, 30),
    date(2023, 10, 1),
    date(2024, 10, 1),
    date(2025, 9, 14),
)
EMBARGO_DATES = (
    *[None] * 6,
    date(2025, 9, 14),
    date(2025, 9, 15),
    date(2025, 10, 1),
    date(2199, 1, 1),
)
# The first three fall in the daylight saving gap of the test session's time zone.
TIMESTAMPS = (
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 9, 2, 30, 0, 999),
    datetime(2025, 3, 9, 2, 30, 0, 1000),
    datetime(2025, 3, 9, 3, 15),
    None,
)
TIMESTAMP_STRINGS = (
    "2025-01-02T03:04:05.678+00:00",
    "2025-01-02T03:04:05.678901Z",
    "2025-01-01T19:04:05-08:00",
    "2025-01-02T03:04:05Z",
    "2024-09-30T23:30:00.5-02:00",
    "2025-09-14T23:59:59-01:00",
    "2025-01-02T03:04:05",
    "2025-02-30T00:00:00Z",
    "",
    "pending",
    None,
)
MALFORMED_BODIES = (
    None,
    "",
    "<html>",
    '{"registry_id": 1',
    '{"registry_id": 1} x',
    "1,2",
    "{}]",
)
EDGE_CASE_BODIES = (
    "null",
    "[]",
    '"text"',
    "{}",
    '{"files": []}',
    '{"files": [null]}',
    '{"errors": 1}',
)
HTTP_STATUSES = (*[200] * 5, *[201] * 3, 300, 400, 400, 404, 409, 429, 500, None)


class _RandomDataGenerator(random.Random):
    def one(self, *values):
        return self.choice(values)

    def some(self, factory, max_length: int = 3) -> list | None:
        """Return None or a list of generated values, some of which may be null."""
        count = self.randint(-1, max_length)
        return (
            None
            if count < 0
            else [self.one(factory(), factory(), factory(), None) for _ in range(count)]
        )

    def key(self, prefix: str) -> str | None:
        clean_key = f"{prefix}{self.randint(1, 90)}"
        edge_case_key = self.one(
            None, None, "", "None", "NULL ", f" {clean_key}", f"{prefix}1"
        )
        return self.one(
            clean_key, clean_key, clean_key, clean_key.upper() + " ", edge_case_key
        )

    def doi(self) -> str | None:
        return self.key(self.one(*["10.5/x"] * 6, "https://doi.example.org/10.5/x"))

    def title(self) -> str | None:
        words = self.one(" ", "  ", "\t", "-").join(
            self.sample(WORDS, self.randint(1, 7))
        )
        return self.one(words, words, self.choice(TEXTS))

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.sample(rows, len(rows) // 8)
        return self.sample(rows, len(rows))


def _generate_links(
    rng: _RandomDataGenerator, key_column: str, max_id: int
) -> list[dict]:
    return rng.with_repeats(
        [
            {
                key_column: rng.randint(0, max_id),
                "pub_id": rng.randint(0, len(WORK_IDS)),
            }
            for _ in range(450)
        ]
    )


def _generate_source_tables(rng: _RandomDataGenerator) -> RowsByTable:
    pub_types = (
        "Journal article",
        "POSTER ",
        "Conference papers",
        "report",
        "Book",
        "Chapter",
    )
    text_columns = (
        """publication_status parent_title canonical_journal_title journal volume issue
        conference_name""".split()
    )
    person_names = (None, "", ".", "Lane", " LANE ", "Roe", "Zeta Collaboration")
    created_timestamps = (
        datetime(2023, 9, 30, 23, 59, 59, 999999),
        datetime(2023, 10, 1),
        *TIMESTAMPS,
    )
    return {
        "publications": [
            {
                "pub_id": pub_id,
                "title": rng.title(),
                "pub_type": rng.one(
                    *pub_types, *pub_types, "Internet publication", "Dataset", "", None
                ),
                "reporting_date": rng.one(*DATES, *DATES[2:], *DATES[2:]),
                "pub_number": rng.one(None, "LBNL-1", "LBL-1", "lbnl-1", "TR-1"),
                **{column: rng.one(None, rng.choice(TEXTS)) for column in text_columns},
            }
            for pub_id in WORK_IDS
        ],
        "publication_record": [
            {
                "record_id": record_id,
                "pub_id": rng.randint(0, len(WORK_IDS)),
                "data_source": rng.one(
                    *["repository"] * 4, "Repository ", "data-repository", None
                ),
                "repo_id": rng.key("qt"),
                "doi": rng.doi(),
                "created_when": rng.choice(created_timestamps),
                "modified_when": rng.choice(TIMESTAMPS),
                **{
                    column: rng.choice(DATES)
                    for column in ("publication_date", "online_publication_date")
                },
                **{
                    column: rng.choice(TEXTS)
                    for column in (
                        "volume",
                        "issue",
                        "abstract",
                        "public_url",
                        "conference_name",
                    )
                },
            }
            for record_id in RECORD_IDS
        ],
        "record_file": rng.with_repeats(
            [
                {
                    "record_id": rng.randint(0, len(RECORD_IDS)),
                    "file_id": rng.one(*["x/main"] * 6, "x/supp/1", "x/SUPP/2", None),
                    "filename": rng.choice(FILENAMES),
                    "file_extension": rng.one("pdf", "PDF", "", None),
                    "file_size": rng.choice(FILE_SIZES),
                    "source_url": rng.one(
                        *["https://source.example.org/f"] * 8, "", None
                    ),
                    "embargo_release_date": rng.choice(EMBARGO_DATES),
                }
                for _ in range(900)
            ]
        ),
        "record_person": rng.with_repeats(
            [
                {
                    "record_id": rng.randint(0, len(RECORD_IDS)),
                    "person_index": rng.one(-1, 0, 0, 1, 499, 500, None),
                    "property": rng.one(
                        "authors", "Associated-Authors ", "editors", "other", None
                    ),
                    "last_name": rng.choice(person_names),
                    "first_name": rng.choice(person_names),
                    "email": rng.one(None, "", "ada@example.org"),
                    **{
                        column: rng.choice(TEXTS) for column in ("middle_name", "phone")
                    },
                }
                for _ in range(700)
            ]
        ),
        "funding_grant": [
            {
                "grant_id": n,
                "funder_name": rng.one(
                    *["USDOE A", " usdoe a ", "B USDOE"] * 2, "US DOE", None
                ),
            }
            for n in range(1, 40)
        ],
        "staff_user": [
            {
                "user_id": n,
                "primary_group": rng.one(
                    *["lbl-a", " LBL-A", "lbl-b"] * 2, "lbnl", None
                ),
            }
            for n in range(1, 9)
        ],
        "grant_publication": _generate_links(rng, "grant_id", 39),
        "publication_user": _generate_links(rng, "user_id", 8),
    }


def _generate_ledger_row(rng: _RandomDataGenerator, registry_id: int) -> dict:
    repo_id = rng.key("qt")
    return {
        "registry_id": registry_id,
        "pub_id": rng.one(
            None, rng.randint(0, len(WORK_IDS) + 9), rng.choice(WORK_IDS)
        ),
        "date_stamp": rng.choice(DATES),
        "ark": rng.one(repo_id, *[f"ark:/13030/{repo_id}"] * 3),
        "repo_id": rng.key("qt"),
        "doi": rng.one(None, rng.doi()),
        "registry_doi": rng.one(None, None, None, "", "10.5/given"),
        "report_number": rng.choice(TEXTS),
        "sent_modified_when": rng.one(datetime(2024, 1, 1), rng.choice(TIMESTAMPS)),
        "sent_filename": rng.choice(FILENAMES),
        "sent_size": rng.choice(FILE_SIZES),
        "media_response_code": rng.one(None, 201, 201, 201, 300, 301),
        "media_id": rng.one(None, 5),
        "media_file_id": rng.one(None, 6),
        "media_id_deleted": rng.one(None, None, None, False, False, True),
    }


def _generate_registry_record(rng: _RandomDataGenerator, registry_id: int) -> dict:
    identifiers = (
        None,
        "",
        "ark:/13030/",
        "ark:/13030/qt1",
        "see https://repo.example.org/item/1",
    )

    def generate_audit_entry() -> dict:
        return {
            "audit_date": rng.choice(TIMESTAMP_STRINGS),
            "type": rng.one("SUBMIT", "RELEASE", "RELEASE", "release", None),
            "status": rng.choice(TEXTS),
            "messages": rng.some(lambda: rng.choice(TEXTS)),
        }

    return {
        "registry_id": registry_id,
        "site_unique_id": rng.one(None, *rng.sample(WORK_IDS, 5)),
        "title": rng.title(),
        "product_type": rng.one("JA", "CO", "ja", None),
        "doi": rng.doi(),
        "site_url": rng.choice(identifiers),
        "site_ownership_code": rng.one(*["LBNLSCH"] * 5, "lbnlsch", None),
        "date_first_submitted": rng.one(
            *DATES, *DATES[3:], date(2024, 6, 1), date(2025, 9, 15)
        ),
        "workflow_status": rng.one("SV", "SV", "sv", "R", None),
        "hidden_flag": rng.one(True, False, None),
        "identifiers": rng.some(
            lambda: {"type": "OTHER_ID", "value": rng.choice(identifiers)}
        ),
        "media": rng.some(
            lambda: {"files": rng.some(lambda: {"url": rng.choice(identifiers)})}
        ),
        "audit_logs": rng.some(generate_audit_entry, 7),
    }


def _generate_response_body(
    rng: _RandomDataGenerator, stage: str, status: int | None
) -> str | None:
    def drop_random_fields(fields: dict) -> dict:
        return {name: value for name, value in fields.items() if rng.random() < 0.85}

    def generate_comment() -> dict:
        texts = rng.one(rng.some(lambda: {"text": rng.one(7, *TEXTS)}), "text")
        state = rng.one("O", "O", "C", "I", "o", 1, None)
        return drop_random_fields(
            {
                "state": state,
                "date_added": rng.one(7, *TIMESTAMP_STRINGS),
                "comments": texts,
            }
        )

    def generate_error() -> dict:
        return drop_random_fields(
            {
                "field": rng.one("doi", 1, None),
                "detail": rng.one("No 12", "No 3", [], None),
            }
        )

    if rng.random() < 0.15:
        return rng.choice(MALFORMED_BODIES + EDGE_CASE_BODIES)
    if status == 400:
        body = {"errors": rng.some(generate_error)}
    elif stage.startswith("metadata"):
        body = {
            "registry_id": rng.one(*rng.sample(NEW_IDS, 20), "7", 7.5, 10**30, None)
        }
    elif stage.startswith("media"):
        body = rng.one(
            make_stored_file_response(10),
            make_stored_file_response(10),
            make_stored_file_response(20),
            {"files": [{"media_id": "7"}]},
        )
    elif stage == "record_lookup":
        body = drop_random_fields(
            {
                "doi": rng.one("10.5/r", "10.5/r", "", "None", 7, None),
                "hidden_flag": rng.one(True, False, "true", None),
                "workflow_status": rng.one("SV", [], None),
            }
        )
    elif stage == "comment_lookup":
        body = rng.some(generate_comment, 6)
    else:
        return f'<records start="0" rows="{(n := rng.randint(0, 1))}" numfound="{n}"></records>'
    return json.dumps(body, indent=rng.one(None, 1))


def _generate_replies(rng: _RandomDataGenerator) -> list[dict]:
    stages = (
        """metadata_create metadata_create metadata_replace media_create media_create
        media_replace record_lookup comment_lookup probe""".split()
    )
    rows = []
    for reply_id in range(1, 1801):
        stage = rng.choice(stages)
        status = rng.choice(HTTP_STATUSES)
        ids = (
            WORK_IDS
            if stage == "metadata_create"
            else range(REGISTRY_IDS.start, NEW_IDS.stop)
        )
        request_key = rng.one(None, ids[9], ids[9], *rng.sample(ids, 20))
        offset = timedelta(
            minutes=10 * int(rng.gauss(0, 12)), microseconds=rng.one(0, 0, 1)
        )
        received_at = datetime(2025, 9, 22, 2) + offset
        rows.append(
            reply(
                reply_id,
                stage,
                request_key,
                status,
                _generate_response_body(rng, stage, status),
                received_at=received_at,
            )
        )
    return rng.with_repeats(rows)


def generate_edge_case_tables(seed: int) -> RowsByTable:
    rng = _RandomDataGenerator(seed)
    source_tables = _generate_source_tables(rng)
    repo_ids = sorted(
        {row["repo_id"] or "" for row in source_tables["publication_record"]}
    )
    file_contents = (
        PDF,
        PDF,
        PDF + b"." * 1019,
        PDF + b"." * 1020,
        b"%PDF-",
        b"\xff<html>",
        b"",
        None,
    )
    return source_tables | {
        "submission_ledger": [
            _generate_ledger_row(rng, registry_id) for registry_id in REGISTRY_IDS
        ],
        "registry_record": [
            _generate_registry_record(rng, registry_id + 20)
            for registry_id in REGISTRY_IDS
        ],
        "registry_reply": _generate_replies(rng),
        "file_download": [
            {
                "file_url": file_url(repo_id),
                "http_status": rng.one(*[200] * 10, 404, None),
                "file_bytes": rng.choice(file_contents),
            }
            for repo_id in rng.sample(repo_ids, len(repo_ids) * 9 // 10)
        ],
    }
