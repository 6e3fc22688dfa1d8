"""Schemas and primary keys of the input tables. Timestamps are timezone-naive and in UTC."""

SCHEMAS = {
    "publications": """
        pub_id bigint, title string, pub_type string, publication_status string,
        parent_title string, reporting_date date, canonical_journal_title string, journal string,
        volume string, issue string, pub_number string, conference_name string""",
    "publication_record": """
        record_id bigint, pub_id bigint, data_source string, repo_id string, doi string,
        volume string, issue string, abstract string, publication_date date,
        online_publication_date date, public_url string, conference_name string,
        created_when timestamp_ntz, modified_when timestamp_ntz""",
    "record_file": """
        record_id bigint, file_id string, filename string, file_extension string,
        file_size bigint, source_url string, embargo_release_date date""",
    "record_person": """
        record_id bigint, person_index int, property string, last_name string, first_name string,
        middle_name string, email string, phone string""",
    "funding_grant": "grant_id bigint, funder_name string",
    "grant_publication": "grant_id bigint, pub_id bigint",
    "staff_user": "user_id bigint, primary_group string",
    "publication_user": "pub_id bigint, user_id bigint",
    "submission_ledger": """
        registry_id bigint, pub_id bigint, date_stamp date, ark string, repo_id string, doi string,
        registry_doi string, report_number string, sent_modified_when timestamp_ntz,
        sent_filename string, sent_size bigint, media_response_code int, media_id bigint,
        media_file_id bigint, media_id_deleted boolean""",
    "registry_record": """
        registry_id bigint, site_unique_id bigint, title string, product_type string, doi string,
        site_url string, site_ownership_code string, date_first_submitted date,
        workflow_status string, hidden_flag boolean,
        identifiers array<struct<type: string, value: string>>,
        media array<struct<files: array<struct<url: string>>>>,
        audit_logs array<struct<
            audit_date: string, type: string, status: string, messages: array<string>>>""",
    "registry_reply": """
        reply_id bigint, stage string, pub_id bigint, registry_id bigint,
        received_at timestamp_ntz, http_status int, body string, error_text string""",
    "file_download": "file_url string, http_status int, file_bytes binary",
}

# Tables that describe publications, as opposed to the ledger and registry responses.
SOURCE_TABLES = (
    "publications",
    "publication_record",
    "record_file",
    "record_person",
    "funding_grant",
    "grant_publication",
    "staff_user",
    "publication_user",
)
LEDGER_TABLE = "submission_ledger"

# Primary keys (non-null and unique). Tables not listed here may contain duplicate rows.
TABLE_KEYS = {
    "publications": "pub_id",
    "publication_record": "record_id",
    "funding_grant": "grant_id",
    "staff_user": "user_id",
    "submission_ledger": "registry_id",
    "registry_record": "registry_id",
    "file_download": "file_url",
}
