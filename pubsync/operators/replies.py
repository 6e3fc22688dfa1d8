"""Parse and classify replies from the registry API."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubsync.functions import ColumnOrName, column, first_matching_label
from pubsync.functions.documents import elements, member
from pubsync.operators.joins import skew_join
from pubsync.operators.ranking import first_per_key
from pubsync.policy import Policy

# Registry request types, as stored in the stage column.
METADATA_CREATE, METADATA_REPLACE = METADATA_STAGES = (
    "metadata_create",
    "metadata_replace",
)
MEDIA_CREATE, MEDIA_REPLACE = MEDIA_STAGES = ("media_create", "media_replace")
RECORD_LOOKUP = "record_lookup"
COMMENT_LOOKUP = "comment_lookup"
PROBE = "probe"
SEARCH = "search"

REQUEST_ID_COLUMNS = ["request_key", "stage"]

# Actions applied to a ledger row based on the upload outcome.
RECORD = "record"
TOMBSTONE = "tombstone"
SKIP = "skip"

# Returned by the registry's legacy XML API for an unknown id.
EMPTY_PROBE_RESULT = '<records start="0" rows="0" numfound="0">'


def upload_stage(media_id: ColumnOrName) -> Column:
    """Return `MEDIA_REPLACE` if the ledger has a media id, otherwise `MEDIA_CREATE`."""
    return F.when(column(media_id).isNull(), MEDIA_CREATE).otherwise(MEDIA_REPLACE)


def is_success_status() -> Column:
    """Check whether the HTTP status indicates success. Never null."""
    return F.expr("coalesce(http_status < 300, false)")


def filter_by_stage(replies: DataFrame, stages: Sequence[str]) -> DataFrame:
    """Return the replies for the given stages."""
    return replies.where(F.col("stage").isin(*stages))


def filter_keyed_replies(replies: DataFrame) -> DataFrame:
    """Add ``request_key`` and drop replies without one.

    Metadata creates are keyed by ``pub_id`` because the registry has not assigned an id yet.
    """
    request_key = F.expr(f"IF(stage = '{METADATA_CREATE}', pub_id, registry_id)")
    return replies.withColumn("request_key", request_key).where(
        "request_key IS NOT NULL"
    )


def get_replies_for_requests(
    requests: DataFrame, reply_log: DataFrame, stages: Sequence[str]
) -> DataFrame:
    """Return all attempts for the given requests. The ``stages`` filter is pushed down to the scan."""
    keyed_replies = filter_keyed_replies(filter_by_stage(reply_log, stages))
    return skew_join(
        keyed_replies,
        requests.select(*REQUEST_ID_COLUMNS),
        REQUEST_ID_COLUMNS,
        "left_semi",
    )


def get_latest_replies(keyed_replies: DataFrame) -> DataFrame:
    """Return the latest reply for each request."""
    return first_per_key(keyed_replies, REQUEST_ID_COLUMNS, [F.desc("reply_id")])


def with_parsed_body(replies: DataFrame) -> DataFrame:
    """Add ``document``: the body as VARIANT, or null unless the whole body is valid JSON.

    Spark's parser ignores anything after the first value, so the body is wrapped in an array and
    followed by a sentinel: its own MD5 hash, which the body cannot contain. Exploding the single
    result stops the optimizer from inlining the parse into every filter on the document.

    JSON allows duplicate keys, with the last value taking precedence. Spark accepts them only with
    a config flag, which this function enables on the session of ``replies`` as a side effect.
    """
    replies.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed_with_sentinel = F.expr(
        """try_parse_json(concat('[', body, ',"', md5(body), '"]'))"""
    )
    is_fully_parsed = F.expr("try_variant_get(_marked, '$[1]', 'string') = md5(body)")
    return (
        replies.withColumn("_marked", F.explode(F.array(parsed_with_sentinel)))
        .withColumn(
            "document",
            F.when(is_fully_parsed, F.try_variant_get("_marked", "$[0]", "variant")),
        )
        .drop("_marked")
    )


def with_success(replies: DataFrame) -> DataFrame:
    """Add ``is_json`` and ``success``, which requires both a success status and a valid JSON body."""
    is_json = F.col("document").isNotNull()
    return with_parsed_body(replies).withColumns(
        {"is_json": is_json, "success": is_json & is_success_status()}
    )


def decode_metadata(replies: DataFrame, policy: Policy) -> DataFrame:
    """Add ``is_json``, ``success`` and the ``accepted_id`` assigned by the registry."""
    accepted_id = F.when(
        F.col("success"), member("document", f"$.{policy.id_member}", "bigint")
    )
    return with_success(replies).withColumn("accepted_id", accepted_id).drop("document")


def accepted_works(outcomes: DataFrame, policy: Policy) -> DataFrame:
    """Return the new works that the registry accepted, with their assigned ``registry_id``."""
    decoded = decode_metadata(filter_by_stage(outcomes, [METADATA_CREATE]), policy)
    return decoded.where("accepted_id IS NOT NULL").withColumnRenamed(
        "accepted_id", "registry_id"
    )


def is_in_doubt() -> Column:
    """Check whether a create request may have succeeded although its decoded reply has no id."""
    return F.expr(
        "accepted_id IS NULL AND (http_status BETWEEN 300 AND 499) IS NOT TRUE"
    )


def decode_media(replies: DataFrame) -> DataFrame:
    """Add ``success``, the ledger's three media columns, and the ``update_action`` to take.

    404 means the registry has deleted the file, and 409 means it already has an identical one.
    A status with a non-JSON body is assumed to come from a proxy and is ignored.
    """
    status = F.col("http_status")
    response_code = F.when(F.col("is_json"), status)
    media_ids = {
        name: F.when(
            F.col("success"), member("document", f"$.files[0].{name}", "bigint")
        )
        for name in ("media_id", "media_file_id")
    }
    action = first_matching_label(
        {
            TOMBSTONE: response_code == 404,
            SKIP: (response_code == 409) | status.isNull(),
        },
        otherwise=RECORD,
    )
    decoded_columns = {
        "media_response_code": response_code,
        **media_ids,
        "update_action": action,
    }
    return with_success(replies).withColumns(decoded_columns).drop("document")


def decode_comments(replies: DataFrame) -> DataFrame:
    """Add ``comments`` with each entry's state, date and first text; null for a non-array body."""

    def parse_comment(element: Column) -> Column:
        return F.struct(
            member(element, "$.state", "string").alias("state"),
            member(element, "$.date_added", "string").alias("date_added"),
            member(element, "$.comments[0].text", "string").alias("text"),
        )

    comments = F.transform(elements("document"), parse_comment)
    return with_parsed_body(replies).withColumn("comments", comments).drop("document")


def comment_threads(reply_log: DataFrame) -> DataFrame:
    """Return the latest comment lookup for each record, with its parsed ``comments``."""
    return decode_comments(
        get_latest_replies(
            filter_keyed_replies(filter_by_stage(reply_log, [COMMENT_LOOKUP]))
        )
    )


def assigned_dois(lookups: DataFrame) -> DataFrame:
    """Return the record lookups that contain a DOI, extracted as ``registry_doi``."""
    doi = member("document", "$.doi", "string")
    parsed_lookups = (
        with_parsed_body(lookups).withColumn("registry_doi", doi).drop("document")
    )
    return parsed_lookups.where("registry_doi != 'None'")


def probe_failure_reason() -> Column:
    """Return the reason a probe failed to confirm its id, or null if it succeeded."""
    status = F.col("http_status")
    return first_matching_label(
        {
            "no_reply": status.isNull(),
            "bad_status": status != 200,
            "empty_record": F.col("body").contains(EMPTY_PROBE_RESULT),
        }
    )
