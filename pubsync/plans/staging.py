"""Jobs that stage a run's inputs and planned requests: snapshots, exports, outbox and PDFs."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pubsync.delivery.outbox import build_outbox
from pubsync.functions import links
from pubsync.functions.downloads import classify_pdf_download
from pubsync.operators import candidates, citations, ledger, selection
from pubsync.operators.bulky import iter_large_rows_by_key
from pubsync.operators.changes import SEND_ORDER
from pubsync.operators.replies import MEDIA_STAGES
from pubsync.policy import DEFAULT_POLICY, Policy
from pubsync.session import run_concurrently
from pubsync.sources.read_plan import plan_parts, split_columns
from pubsync.sources.schemas import LEDGER_TABLE, SOURCE_TABLES
from pubsync.sources.snapshot import tables_as_stored, take_snapshot
from pubsync.sources.storage import (
    Folder,
    OutputPath,
    resolve_job_folder,
    materialize,
    scratch_scope,
)
from pubsync.sources.tables import TableSource, Tables, open_tables
from pubsync.sources.text_files import write_csv

CANDIDATE_EXPORT_COLUMNS = """
    pub_id pub_url title pub_type publication_status doi parent_title reporting_date
    publication_date online_publication_date record_id abstract repo_id modified_when public_url
    ark filename file_extension file_size file_url journal_name volume issue report_number
    conference_name persons sponsors supplements""".split()


def _profile_columns(rows: DataFrame, table: str) -> DataFrame:
    def build_stats_sql(name: str, data_type: str) -> str:
        empty_count = "CAST(NULL AS bigint)"
        max_length = "CAST(NULL AS int)"
        if data_type == "string":
            empty_count = f"count_if({name} = '')"
            max_length = f"max(length({name}))"
        return f"""struct(
            '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
            {empty_count} AS empty_count, {max_length} AS max_length)"""

    profile = rows.agg(
        F.array(*(F.expr(build_stats_sql(*column)) for column in rows.dtypes)).alias(
            "all"
        )
    )
    return profile.select(F.lit(table).alias("table_name"), F.inline("all"))


def column_profiles(tables: Tables) -> DataFrame:
    """Return row, null and empty-string counts and max length per column; one scan per table."""
    return reduce(
        DataFrame.unionByName,
        (_profile_columns(tables[name], name) for name in SOURCE_TABLES),
    )


def source_snapshot_load(
    spark: SparkSession,
    source: TableSource,
    output: OutputPath = None,
    buckets: int = 0,
) -> DataFrame:
    """Copy the eight source tables into a validated snapshot and profile the written data."""
    tables = source if isinstance(source, Tables) else tables_as_stored(spark, source)
    folder = resolve_job_folder(spark, "source_snapshot", output)
    return column_profiles(take_snapshot(tables, folder, buckets=buckets))


def snapshot_backlog(
    spark: SparkSession,
    source: TableSource,
    policy: Policy = DEFAULT_POLICY,
    output: OutputPath = None,
    buckets: int = 0,
) -> DataFrame:
    """Take a bucketed snapshot for the day's jobs and return its pending items.

    ``buckets`` defaults to the number of shuffle partitions.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = resolve_job_folder(spark, "source_snapshot", output)
    table_names = [*SOURCE_TABLES, LEDGER_TABLE]
    snapshot = take_snapshot(open_tables(spark, source), folder, table_names, buckets)
    items = candidates.pending_items(snapshot, policy)
    return items.select("flow", "request_key", "pub_id", "filename", "file_size")


def _count_rows_per_partition(
    rows: DataFrame, table: str, connections: int
) -> DataFrame:
    def run_query(sql: str) -> list[Row]:
        return rows.sparkSession.sql(sql, rows=rows).collect()

    partitions = plan_parts(
        run_query, "{rows}", split_columns(rows.schema), connections
    )
    matches = (
        F.when(
            F.expr(predicate),
            F.struct(F.lit(index).alias("part"), F.lit(predicate).alias("predicate")),
        )
        for index, (predicate, _) in enumerate(partitions)
    )
    assignments = rows.select(
        F.lit(table).alias("table_name"), F.inline(F.array_compact(F.array(*matches)))
    )
    return assignments.groupBy(*assignments.columns).agg(
        F.count("*").alias("row_count")
    )


def source_read_plan(
    spark: SparkSession, source: TableSource, connections: int = 8
) -> DataFrame:
    """Show how each table would be partitioned across the given number of database connections.

    Returns each non-empty partition (``part``) with its SQL ``predicate`` and ``row_count``.
    """
    tables = open_tables(spark, source)
    actions = (
        partial(_count_rows_per_partition, tables[n], n, connections)
        for n in (*SOURCE_TABLES, LEDGER_TABLE)
    )
    return reduce(DataFrame.union, run_concurrently(spark, *actions))


def ledger_snapshot(
    spark: SparkSession,
    source: TableSource,
    policy: Policy = DEFAULT_POLICY,
    output: OutputPath = None,
) -> DataFrame:
    """Stage the ledger normalized for comparison, export it as CSV, and return it read back."""
    folder = resolve_job_folder(spark, "ledger_snapshot", output)
    staged = ledger.staged(open_tables(spark, source).submission_ledger, policy)
    ledger.check_key(staged)
    return write_csv((folder / "snapshot").write(staged), folder / "csv")


def _with_full_details(
    files: DataFrame, tables: Tables, policy: Policy, *extra_columns: str
) -> DataFrame:
    selected = files.select(
        *extra_columns, "pub_id", "record_id", *selection.FILE_COLUMNS, "file_url"
    )
    return citations.enrich_with_details(
        materialize(selected), tables, policy
    ).withColumns(
        {
            "pub_url": links.link(policy.links.work, "pub_id"),
            "ark": links.ark("repo_id", policy),
        }
    )


def candidate_export(
    spark: SparkSession,
    source: TableSource,
    policy: Policy = DEFAULT_POLICY,
    output: OutputPath = None,
) -> DataFrame:
    """Export full details of unreported works as CSV for staff review, and return it read back."""
    tables = open_tables(spark, source)
    enriched = _with_full_details(candidates.new_files(tables, policy), tables, policy)
    ordered = enriched.select(*CANDIDATE_EXPORT_COLUMNS).orderBy(*SEND_ORDER)
    return write_csv(ordered, resolve_job_folder(spark, "candidate_export", output))


def update_candidate_export(
    spark: SparkSession,
    source: TableSource,
    policy: Policy = DEFAULT_POLICY,
    output: OutputPath = None,
) -> DataFrame:
    """Export full details and submission ids of modified works as CSV, and return it read back."""
    tables = open_tables(spark, source)
    submission_columns = ("registry_id", "sent_repo_id")
    modified = candidates.modified_files(tables, policy)
    enriched = _with_full_details(modified, tables, policy, *submission_columns)
    if not policy.updates_borrow_conference_name:
        enriched = enriched.withColumn("conference_name", F.col("own_conference_name"))
    exported = enriched.select(*submission_columns, *CANDIDATE_EXPORT_COLUMNS)
    ordered = exported.orderBy(*SEND_ORDER, "registry_id")
    return write_csv(
        ordered, resolve_job_folder(spark, "update_candidate_export", output)
    )


def delivery_requests(
    spark: SparkSession,
    source: TableSource,
    policy: Policy = DEFAULT_POLICY,
    output: OutputPath = None,
) -> DataFrame:
    """Write and return the outbox of requests that need no prior reply, partitioned by stage."""
    tables = open_tables(spark, source)
    folder = resolve_job_folder(spark, "delivery_requests", output)

    def build() -> DataFrame:
        return build_outbox(
            materialize(candidates.pending_items(tables, policy)), tables, policy
        )

    with scratch_scope():
        outbox = folder.write_once(build, partition_by="stage")
    is_upload = F.col("stage").isin(*MEDIA_STAGES)
    upload_columns = ("file_url", "upload_name", "title")
    return outbox.select(
        "stage",
        "request_key",
        "pub_id",
        "http_method",
        "url_path",
        *(F.when(is_upload, F.col(name)).alias(name) for name in upload_columns),
    )


def _validate_and_stage(batches: Iterable[DataFrame], folder: Folder) -> DataFrame:
    """Write downloads partitioned by ``verdict``; only valid ones keep their bytes and are staged."""
    by_verdict = folder / "by_verdict"
    valid_partition = folder / "by_verdict" / "verdict=ok"
    result_schema = "file_url string, http_status int, byte_count bigint, md5 string"

    def write(path: str) -> None:
        for downloads in batches:
            classified = downloads.withColumn(
                "verdict", classify_pdf_download("http_status", "file_bytes")
            )
            classified.selectExpr(
                "file_url",
                "http_status",
                "bigint(length(file_bytes)) AS byte_count",
                "md5(file_bytes) AS md5",
                "IF(verdict = 'ok', file_bytes, NULL) AS file_bytes",
                "verdict",
            ).write.parquet(path, mode="append", partitionBy="verdict")

    by_verdict.publish(write)
    if not valid_partition.exists():
        valid_partition.write(
            folder.spark.createDataFrame([], f"{result_schema}, file_bytes binary")
        )
    (folder / "staged").publish(valid_partition.move_to)
    staged = (folder / "staged").read(result_schema).withColumn("verdict", F.lit("ok"))
    return staged.unionByName(by_verdict.read(f"{result_schema}, verdict string"))


def media_fetch(
    spark: SparkSession,
    source: TableSource,
    policy: Policy = DEFAULT_POLICY,
    output: OutputPath = None,
) -> DataFrame:
    """Validate the downloaded PDF of every deposited work and return a ``verdict`` per URL.

    Valid files are written to ``staged`` with their bytes and the rest are listed in ``refused``.
    The URL lookup is done map-side, so each PDF is read once and never shuffled.
    """
    tables = open_tables(spark, source)
    works = selection.with_current_record(tables.publications, tables, policy)
    deposits = selection.with_files(works, selection.main_files(tables, policy), policy)
    file_urls = materialize(deposits.select("file_url").distinct())
    folder = resolve_job_folder(spark, "media_fetch", output)
    classified = _validate_and_stage(
        iter_large_rows_by_key(tables.file_download, file_urls, "file_url"), folder
    )
    results = file_urls.join(classified, "file_url", "left").select(
        "file_url",
        links.upload_name("file_url").alias("upload_name"),
        "http_status",
        "byte_count",
        "md5",
        F.coalesce("verdict", F.lit("missing")).alias("verdict"),
    )
    (folder / "refused").write(results.where("verdict != 'ok'"))
    return results
