"""Build registry requests from pending items.

Every request has a ``stage``, a ``request_key``, an ``http_method`` and a ``url_path``. Metadata
requests add a ``payload``, and uploads add a ``file_url``, an ``upload_name`` and a ``title``.
Columns needed by the ledger are passed through, so outcomes need no join back to the source.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubsync.functions.links import upload_name
from pubsync.functions.text import translate
from pubsync.operators import replies
from pubsync.operators.candidates import FLOWS, MEDIA, METADATA, NEW
from pubsync.operators.citations import enrich_with_details
from pubsync.operators.payloads import with_payload
from pubsync.policy import Policy
from pubsync.sources.tables import Tables

# HTTP method and path template of the registry endpoint for each stage. The first placeholder is
# the registry's record ID and the second is its file ID.
ROUTES = {
    replies.METADATA_CREATE: ("POST", "/records/submit"),
    replies.METADATA_REPLACE: ("PUT", "/records/%s/submit"),
    replies.MEDIA_CREATE: ("POST", "/media/%s"),
    replies.MEDIA_REPLACE: ("PUT", "/media/%s/%s"),
    replies.RECORD_LOOKUP: ("GET", "/records/%s"),
    replies.COMMENT_LOOKUP: ("GET", "/comments/%s"),
}
# Possible stages of each flow's initial request.
FLOW_STAGES = {
    NEW: (replies.METADATA_CREATE,),
    METADATA: (replies.METADATA_REPLACE,),
    MEDIA: replies.MEDIA_STAGES,
}

_FILE_COLUMNS = ("pub_id", "title", "filename", "file_size", "file_url")
_METADATA_COLUMNS = ("repo_id", "doi", "report_number", "modified_when")


def get_initial_stages(flows: Collection[str]) -> list[str]:
    """Return the stages that can appear in the outbox for the given flows."""
    return [stage for flow in flows for stage in FLOW_STAGES[flow]]


def _with_route(requests: DataFrame, *id_columns: str) -> DataFrame:
    stage = F.col("stage")
    method = translate(stage, {name: route[0] for name, route in ROUTES.items()})
    path = translate(stage, {name: route[1] for name, route in ROUTES.items()})
    return requests.withColumns(
        {"http_method": method, "url_path": F.printf(path, *id_columns)}
    )


def _get_passthrough_columns(df: DataFrame) -> list[str]:
    """Return the columns needed by the ledger, plus ``batch_no`` if present."""
    return [*_FILE_COLUMNS, *_METADATA_COLUMNS, *({"batch_no"} & {*df.columns})]


def build_metadata_requests(payloads: DataFrame) -> DataFrame:
    """Build a create request for each new work and a replace request for each update."""
    is_new = F.col("flow") == NEW
    stage = F.when(is_new, replies.METADATA_CREATE).otherwise(replies.METADATA_REPLACE)
    columns = ("flow", "request_key", "payload", *_get_passthrough_columns(payloads))
    return _with_route(payloads.select(stage.alias("stage"), *columns), "request_key")


def build_upload_requests(files: DataFrame) -> DataFrame:
    """Build an upload request from each row's ``request_key``, ``media_id`` and file columns."""
    uploads = files.withColumns(
        {
            "stage": replies.upload_stage("media_id"),
            "upload_name": upload_name("file_url"),
        }
    )
    return _with_route(uploads, "request_key", "media_id").drop("media_id")


def first_uploads(accepted_works: DataFrame) -> DataFrame:
    """Build the initial upload request for each new work that was assigned a ``registry_id``."""
    id_exprs = ("registry_id AS request_key", "CAST(NULL AS bigint) AS media_id")
    return build_upload_requests(
        accepted_works.selectExpr(
            "flow", *id_exprs, *_get_passthrough_columns(accepted_works)
        )
    )


def build_lookup_requests(records: DataFrame, stage: str, policy: Policy) -> DataFrame:
    """Build one record lookup, comment lookup or probe request per distinct ``registry_id``."""
    ids = records.where("registry_id IS NOT NULL").selectExpr(
        "registry_id AS request_key"
    )
    requests = ids.distinct().withColumn("stage", F.lit(stage))
    if stage != replies.PROBE:
        return _with_route(requests, "request_key")
    query = F.format_string(f"?{policy.id_member}=%s", "request_key")
    return requests.withColumns({"http_method": F.lit("GET"), "url_path": query})


def build_outbox(
    items: DataFrame, tables: Tables, policy: Policy, flows: Collection[str] = FLOWS
) -> DataFrame:
    """Build a request for each of the persisted `pending_items` in the given flows."""
    is_upload = F.col("flow") == MEDIA
    request_dfs = []
    if NEW in flows or METADATA in flows:
        enriched = enrich_with_details(
            items.where(~is_upload).drop("title"), tables, policy
        )
        request_dfs.append(build_metadata_requests(with_payload(enriched, policy)))
    if MEDIA in flows:
        request_dfs.append(
            build_upload_requests(items.where(is_upload).drop("record_id", "left_over"))
        )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), request_dfs
    )
