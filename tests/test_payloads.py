import json
from datetime import timedelta

from pubsync.plans import payloads
from pubsync.policy import PayloadTemplate, Policy
from pubsync.statements import load_statement
from tests.builders import SENT_AT, record, make_submission, work
from tests.compare import open_database, query

COMMON_FIELDS = "title site_unique_id publication_date product_size product_type identifiers organizations"
FIELDS_BY_TYPE = {
    "JA": "journal_type journal_name volume issue",
    "CO": "conference_type conference_information",
}


def documents(df) -> dict:
    return {
        (r.submission_type, r.request_key): json.loads(r.payload) for r in df.collect()
    }


def person(index, source_property, last_name, **extra_fields):
    base_fields = {
        "person_index": index,
        "property": source_property,
        "last_name": last_name,
    }
    return {"record_id": 42, **base_fields, **extra_fields}


def test_export_builds_expected_document(spark, tables_of):
    source = tables_of(
        work(42, publication={"title": "Sample", "volume": "7"}, current={"doi": None}),
        # Synthetic person records.
        record_person=[
            person(499, "editors", "Roe"),
            person(500, "authors", "Beyond the limit"),
            person(1, "authors", "Zeta Collaboration", first_name="."),
            person(0, "authors", "Lane", first_name="Ada", email="ada@example.org"),
        ],
    )
    assert documents(payloads.dry_run_export(spark, source))["NEW", 42] == {
        "product_type": "JA",
        "journal_type": "AM",
        "journal_name": "J",
        "volume": "7",
        "issue": None,
        "title": "Sample",
        "site_unique_id": 42,
        "publication_date": "03/05/2025",
        "product_size": 1234,
        "identifiers": [
            {"type": "OTHER_ID", "value": "ark:/13030/qt42"},
            {"type": "OTHER_ID", "value": "https://repo.example.org/item/42"},
            {"type": "RN", "value": "None"},
        ],
        "persons": [
            {
                "last_name": "Lane",
                "first_name": "Ada",
                "email": ["ada@example.org"],
                "type": "AUTHOR",
            },
            {"last_name": "Roe", "type": "CONTRIBUTING", "contributor_type": "Editor"},
        ],
        "organizations": [
            {"name": "Zeta Collaboration", "type": "AUTHOR"},
            {"type": "SPONSOR", "name": "USDOE Sample Office"},
        ],
    }


def build_expected_document(row: dict) -> dict:
    field_names = [
        *COMMON_FIELDS.split(),
        *FIELDS_BY_TYPE.get(row["product_type"], "").split(),
    ]
    field_names += [name for name in ("doi", "description") if row[name] is not None]
    persons = [
        {k: v for k, v in entry.items() if v is not None} for entry in row["persons"]
    ]
    return {name: row[name] for name in field_names} | {"persons": persons}


def test_exported_documents_match_payload_columns(spark, data_dir, tmp_path):
    rows = query(
        open_database(data_dir), load_statement("submission_payloads")
    ).to_pylist()
    exported_df = payloads.dry_run_export(spark, data_dir, output=tmp_path / "out")
    assert documents(exported_df) == {
        (row["submission_type"], row["request_key"]): build_expected_document(row)
        for row in rows
    }
    assert all(
        row.member_names == sorted(json.loads(row.payload))
        for row in exported_df.collect()
    )
    assert {path.name for path in (tmp_path / "out").glob("submission_type=*")} == {
        "submission_type=NEW",
        "submission_type=UPDATE-METADATA",
    }


def test_template_entries_are_prepended_and_keep_custom_fields(spark, tables_of):
    template = PayloadTemplate(
        identifiers=[{"type": "CONTRACT", "value": "C-1"}],
        persons=[{"last_name": "Officer", "type": "RELEASE", "office": {"floor": 2}}],
        organizations=[{"type": "RESEARCHING", "name": "The Lab"}],
        members={
            "access": ["OPEN"],
            "title": "never used",
            "description": "none given",
        },
    )
    source = tables_of(work(42), record_person=[person(0, "authors", "Lane")])
    policy = Policy(template=template)
    document = documents(payloads.dry_run_export(spark, source, policy))["NEW", 42]
    assert document["persons"] == [
        *template.persons,
        {"last_name": "Lane", "type": "AUTHOR"},
    ]
    assert [entry["type"] for entry in document["identifiers"]] == [
        "CONTRACT",
        "OTHER_ID",
        "OTHER_ID",
        "RN",
    ]
    assert [document[name] for name in template.members] == [
        ["OPEN"],
        "Work 42",
        "none given",
    ]

    row = payloads.submission_payloads(spark, source, policy).first()
    assert [entry.last_name for entry in row.persons] == ["Officer", "Lane"]
    assert [entry.type for entry in row.organizations] == ["RESEARCHING", "SPONSOR"]


def test_templated_payloads_merge_base_document_over_template(spark, data_dir):
    template = payloads.EXAMPLE_TEMPLATE | {"odd.member": {"nested": [1, None]}}
    array_fields = ("identifiers", "persons", "organizations")
    expected = {
        key: template
        | base_doc
        | {name: template[name] + base_doc[name] for name in array_fields}
        for key, base_doc in documents(payloads.dry_run_export(spark, data_dir)).items()
    }
    templated_df = payloads.templated_payloads(spark, data_dir, template=template)
    assert documents(templated_df) == expected != {}
    for row in templated_df.collect():
        document = expected[row.submission_type, row.request_key]
        assert row.member_names == sorted(document)
        assert all(row[name] == document[name] for name in templated_df.columns[3:8])
        assert [len(row[name]) for name in array_fields] == [
            len(document[name]) for name in array_fields
        ]
        assert row.organizations[0] == ("RESEARCHING", "Example Lab", 7)


def test_conference_name_fallback_applies_to_updates_only_when_enabled(
    spark, tables_of
):
    id_only_match = {
        "doi": None,
        "ark": None,
        "sent_modified_when": SENT_AT - timedelta(1),
    }
    source = tables_of(
        work(1, publication={"pub_type": "Poster"}),
        publication_record=[
            record(0, 1, data_source="index", conference_name="Borrowed")
        ],
        submission_ledger=[make_submission(3_000_000, 1, **id_only_match)],
    )

    def get_conference_names(policy):
        rows = payloads.submission_payloads(spark, source, policy).collect()
        return {row.submission_type: row.conference_information for row in rows}

    assert get_conference_names(Policy()) == {"NEW": "Borrowed", "UPDATE-METADATA": "J"}
    assert set(
        get_conference_names(Policy(updates_borrow_conference_name=True)).values()
    ) == {"Borrowed"}


def test_report_numbers_are_prefixed_exactly_once(spark, tables_of):
    expected = {
        "LBNL-1": "LBNL-1",
        "LBL-1": "LBNL-LBL-1",
        "lbnl-1": "LBNL-lbnl-1",
        "TR-1": "None",
    }
    source = tables_of(
        *(
            work(n, publication={"pub_number": pub_number})
            for n, pub_number in enumerate(expected)
        )
    )
    rows = payloads.product_fields(spark, source).orderBy("pub_id").collect()
    assert [row.identifiers[2].value for row in rows] == list(expected.values())


def test_each_payload_is_either_ready_or_quarantined(spark, tables_of, tmp_path):
    source = tables_of(
        work(42),
        work(2, publication={"title": " "}),
        record_person=[person(0, "authors", "Lane")],
    )
    errors = payloads.payload_validation(
        spark, source, output=tmp_path / "out"
    ).collect()
    assert sorted((row.pub_id, row.fault) for row in errors) == [
        (2, "no_people"),
        (2, "no_title"),
    ]
    output_rows = spark.read.parquet(str(tmp_path / "out")).collect()
    statuses = sorted((row.request_key, row.standing) for row in output_rows)
    assert statuses == [(2, "quarantined"), (42, "ready")]
