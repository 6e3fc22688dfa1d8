"""Jobs that reconcile the ledger, the source and the registry."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pubsync.delivery import settlement
from pubsync.delivery.outbox import build_lookup_requests
from pubsync.delivery.registry import RecordedRegistry, Registry
from pubsync.delivery.write_back import write_to_database
from pubsync.errors import InvalidInput
from pubsync.functions import first_matching_label, is_true, coalesce_zero
from pubsync.functions.links import extract_ark_repo_id
from pubsync.functions.products import product_type
from pubsync.functions.registry import media_files
from pubsync.functions.text import match_key, title_key, placeholder_to_null
from pubsync.operators import ledger, ledger_writes, matching, replies, selection
from pubsync.operators.issues import is_own_record
from pubsync.operators.joins import flag_key_match, semi_join, explode_keys, skew_join
from pubsync.operators.merge import insert_missing
from pubsync.policy import DEFAULT_POLICY, Policy
from pubsync.session import run_concurrently
from pubsync.sources.database import Database
from pubsync.sources.storage import OutputPath, resolve_job_folder, materialize
from pubsync.sources.tables import TableSource, Tables, open_tables, publish_next_ledger
from pubsync.sources.text_files import read_csv_as_text, write_csv


def doi_backfill(
    spark: SparkSession,
    source: TableSource,
    policy: Policy = DEFAULT_POLICY,
    output: OutputPath = None,
    registry: Registry | None = None,
    ledger_store: Database | None = None,
) -> DataFrame:
    """Backfill registry-assigned DOIs into this fiscal year's ledger rows that have none.

    Failed lookups are skipped. Writes the updated ledger and returns its rows with ``looked_up``
    and ``backfilled`` flags. If ``ledger_store`` is given, the DOIs are also written to it.
    """
    tables = open_tables(spark, source)
    folder = resolve_job_folder(spark, "doi_backfill", output)
    current_ledger = tables.submission_ledger
    lookups = (registry or RecordedRegistry(tables)).deliver(
        build_lookup_requests(
            current_ledger.where(ledger.lacks_doi(policy)),
            replies.RECORD_LOOKUP,
            policy,
        ),
        [replies.RECORD_LOOKUP],
        folder / "lookups",
    )
    lookups = lookups.withColumnRenamed("request_key", ledger.PRIMARY_KEY)
    updates = ledger_writes.build_doi_updates(replies.assigned_dois(lookups))
    next_ledger = publish_next_ledger(tables, updates, folder / "ledger")
    if ledger_store is not None:
        write_to_database(updates, ledger_store, folder / "written_back")
    return next_ledger.join(
        lookups.select(ledger.PRIMARY_KEY, "stage"), ledger.PRIMARY_KEY, "left"
    ).selectExpr(
        ledger.PRIMARY_KEY,
        "doi",
        "registry_doi",
        "stage IS NOT NULL AS looked_up",
        "stage IS NOT NULL AND registry_doi IS NOT NULL AS backfilled",
    )


def audit_submissions(
    spark: SparkSession,
    audit_list: str | os.PathLike,
    registry: Registry,
    policy: Policy = DEFAULT_POLICY,
    output: OutputPath = None,
) -> DataFrame:
    """Return the rows of an audit CSV whose id the registry does not confirm, each with a ``reason``.

    The CSV must have a header that includes ``policy.id_member``; other columns are passed through.
    Writes the failing rows as CSV to ``problems`` and their row count to ``count``.
    """
    audit_df = read_csv_as_text(spark, audit_list)
    if policy.id_member not in audit_df.columns:
        raise InvalidInput(f"the audit list has no column {policy.id_member}")
    audit_df = materialize(audit_df)
    folder = resolve_job_folder(spark, "ledger_audit", output)
    parsed_id = F.col(policy.id_member).try_cast("bigint")
    requests = build_lookup_requests(
        audit_df.select(parsed_id.alias(ledger.PRIMARY_KEY)), replies.PROBE, policy
    )
    probes = registry.deliver(requests, [replies.PROBE], folder / "probes")

    probe_results = probes.select(
        F.col("request_key").alias("_number"),
        F.struct(replies.probe_failure_reason().alias("problem")).alias("_probe"),
    )
    problems = (
        skew_join(
            audit_df.withColumn("_number", parsed_id), probe_results, "_number", "left"
        )
        .withColumn("reason", F.expr("IF(_probe IS NULL, 'no_reply', _probe.problem)"))
        .where("reason IS NOT NULL")
        .drop("_number", "_probe")
    )
    saved_problems = write_csv(problems, folder / "problems")
    (folder / "count").write(saved_problems.agg(F.count("*").alias("problems")))
    return saved_problems


def _recover_ledger_rows(records: DataFrame, policy: Policy) -> DataFrame:
    """Reconstruct ledger rows from the fields available in registry records."""
    arks = F.filter(
        "identifiers.value", lambda value: value.startswith(policy.ark_prefix)
    )
    return records.withColumn("ark", F.get(arks, 0)).select(
        ledger.PRIMARY_KEY,
        F.col("site_unique_id").alias("pub_id"),
        F.col("date_first_submitted").alias("date_stamp"),
        "ark",
        placeholder_to_null(extract_ark_repo_id("ark", policy)).alias("repo_id"),
        placeholder_to_null("doi").alias("doi"),
    )


def ledger_recovery(
    spark: SparkSession,
    source: TableSource,
    policy: Policy = DEFAULT_POLICY,
    output: OutputPath = None,
) -> DataFrame:
    """Recover from lost ledger writes by inserting the site's registry records that the ledger lacks.

    Publishes the repaired ledger after validating its primary key, and returns the inserted rows.
    """
    tables = open_tables(spark, source)
    current_ledger = tables.submission_ledger
    recovered = _recover_ledger_rows(
        tables.registry_record.where(is_own_record(policy)), policy
    )
    repaired = insert_missing(current_ledger, recovered, ledger.PRIMARY_KEY)
    folder = resolve_job_folder(spark, "ledger_recovery", output) / "ledger"
    inserted = folder.write_checked(repaired, ledger.check_key).join(
        current_ledger, ledger.PRIMARY_KEY, "left_anti"
    )
    return inserted.select(*recovered.columns)


def lost_reply_settlement(
    spark: SparkSession,
    source: TableSource,
    policy: Policy = DEFAULT_POLICY,
    output: OutputPath = None,
    registry: Registry | None = None,
    ledger_store: Database | None = None,
) -> DataFrame:
    """Reconcile works whose submission got no usable reply with the registry before resending them.

    A work is ``answered`` if another attempt returned its id, ``found`` if the registry has a record
    of it that the ledger lacks, ``recorded`` if the ledger has all its records, and ``resend``
    otherwise. Writes the ``resend_queue`` and the updated ``ledger`` with a row for each found work.
    """
    tables = open_tables(spark, source)
    folder, registry = resolve_job_folder(
        spark, "settlement", output
    ), registry or RecordedRegistry(tables)
    folder.claim("registry.txt", registry.address)
    works = (folder / "in_doubt").write_once(
        lambda: settlement.find_in_doubt_works(tables.registry_reply, policy)
    )
    records = (folder / "records").write_once(
        lambda: settlement.fetch_registry_records(
            works, registry, folder / "lookups", policy
        )
    )
    reconciled = (folder / "settlements").write_once(
        lambda: settlement.reconcile_works(works, records, tables.submission_ledger)
    )
    found_works, resend_queue = (
        reconciled.where(F.col("settlement") == status)
        for status in (settlement.FOUND, settlement.RESEND)
    )
    recovered = _recover_ledger_rows(
        records.join(found_works, ledger.PRIMARY_KEY, "left_semi"), policy
    )
    inserts = recovered.withColumn("action", F.lit(ledger_writes.INSERT))
    run_concurrently(
        spark,
        lambda: publish_next_ledger(tables, inserts, folder / "ledger"),
        lambda: (folder / "resend_queue").write_once(
            lambda: resend_queue.select("pub_id", "doubtful")
        ),
    )
    if ledger_store is not None:
        write_to_database(inserts, ledger_store, folder / "written_back")
    return reconciled


def ledger_registry_reconciliation(
    spark: SparkSession, source: TableSource, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return a ``finding`` for each id in the ledger or the site's records, including PDF mismatches."""
    tables = open_tables(spark, source)
    ledger_rows = tables.submission_ledger.selectExpr(
        ledger.PRIMARY_KEY,
        "pub_id",
        "media_id IS NOT NULL AND media_id_deleted IS NOT TRUE AS claimed",
    )
    records = tables.registry_record.select(
        ledger.PRIMARY_KEY,
        "site_unique_id",
        is_true(is_own_record(policy)).alias("own"),
        (F.size(media_files("media")) > 0).alias("held"),
    )
    finding = first_matching_label(
        {
            "missing_in_registry": F.isnull("held"),
            "missing_in_ledger": F.isnull("claimed"),
            "other_site": F.expr("NOT own"),
            "file_missing": F.expr("claimed AND NOT held"),
            "file_unrecorded": F.expr("held AND NOT claimed"),
        },
        otherwise="ok",
    )
    joined = ledger_rows.join(records, ledger.PRIMARY_KEY, "full").where(
        "claimed IS NOT NULL OR own"
    )
    pub_id = F.coalesce("pub_id", "site_unique_id").alias("pub_id")
    return joined.select(ledger.PRIMARY_KEY, pub_id, finding.alias("finding"))


def registry_metadata_drift(
    spark: SparkSession, source: TableSource, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find titles, DOIs and product types that differ between the registry and the source.

    This catches drift that the update flow misses because it relies on modification times.
    """
    tables = open_tables(spark, source)
    works = selection.with_current_record(tables.publications, tables, policy).select(
        "pub_id",
        F.struct("title", "doi", product_type("pub_type").alias("product_type")).alias(
            "ours"
        ),
    )
    records = tables.registry_record.select(
        ledger.PRIMARY_KEY, F.struct("title", "doi", "product_type").alias("theirs")
    )
    submitted = skew_join(
        tables.submission_ledger.select(ledger.PRIMARY_KEY, "pub_id"), works, "pub_id"
    )

    def build_comparison(name: str, normalize) -> Column:
        source_col = f"ours.{name}"
        registry_col = f"theirs.{name}"
        return F.struct(
            F.lit(name).alias("field_name"),
            F.col(source_col).alias("source_value"),
            F.col(registry_col).alias("registry_value"),
            normalize(source_col).alias("expected"),
            normalize(registry_col).alias("found"),
        )

    comparisons = F.array(
        build_comparison("title", title_key),
        build_comparison("doi", match_key),
        build_comparison("product_type", F.col),
    )
    return (
        submitted.join(records, ledger.PRIMARY_KEY)
        .select(ledger.PRIMARY_KEY, "pub_id", F.inline(comparisons))
        .where("expected IS NOT NULL AND NOT (expected <=> found)")
        .select(
            ledger.PRIMARY_KEY, "field_name", "pub_id", "source_value", "registry_value"
        )
    )


def _count_shared_works(key_pairs: DataFrame, work_keys: DataFrame) -> DataFrame:
    """Count the works that have both keys of each pair, expanding only the ``rarer`` key's works."""
    rarer_key_works = skew_join(
        key_pairs, work_keys.withColumnRenamed("key", "rarer"), "rarer"
    )
    commoner_key_works = work_keys.withColumnRenamed("key", "commoner")
    shared_works = skew_join(
        rarer_key_works, commoner_key_works, ["commoner", "pub_id"], "left_semi"
    )
    return shared_works.groupBy(*key_pairs.columns).agg(F.count("*").alias("shared"))


def _summarize_relink_candidates(tables: Tables, policy: Policy) -> DataFrame:
    """Summarize the works that match each ledger row's join keys, omitting rows with no match.

    Returns the number of ``candidates``, the lowest candidate id (``first``) and whether the row's
    own work is a candidate (``confirmed``). The count uses inclusion-exclusion over the two keys
    instead of listing candidates per row, so a widely shared DOI does not cause a join explosion.
    """
    key = F.concat_ws(":", "key_kind", "key").alias("key")
    submissions = matching.submissions(tables.submission_ledger, policy)
    ledger_keys = explode_keys(
        submissions, matching.submission_join_keys(), ledger.PRIMARY_KEY, "sent_pub_id"
    )
    ledger_keys = ledger_keys.select(
        ledger.PRIMARY_KEY, F.expr("sent_pub_id AS pub_id"), key
    )

    work_keys = explode_keys(
        tables.publication_record, matching.work_join_keys(), "pub_id"
    )
    work_keys = semi_join(
        work_keys.select(key, "pub_id"), ledger_keys, "key"
    ).distinct()
    work_keys = materialize(
        skew_join(work_keys, tables.publications, "pub_id", "left_semi")
    )
    key_stats = work_keys.groupBy("key").agg(
        F.count("*").alias("works"), F.min("pub_id").alias("first")
    )

    matches = skew_join(ledger_keys, key_stats, "key")
    matches = skew_join(
        matches,
        work_keys.withColumn("confirms", F.lit(True)),
        ["key", "pub_id"],
        "left",
    )
    row_stats = materialize(
        matches.groupBy(ledger.PRIMARY_KEY).agg(
            F.sum("works").alias("works"),
            F.min("first").alias("first"),
            F.bool_or("confirms").alias("confirmed"),
            F.expr("min(struct(works, key)).key AS rarer"),
            F.expr("max(struct(works, key)).key AS commoner"),
        )
    )
    key_pairs = (
        row_stats.where("rarer != commoner").select("rarer", "commoner").distinct()
    )
    summary = skew_join(
        row_stats, _count_shared_works(key_pairs, work_keys), key_pairs.columns, "left"
    )
    return summary.withColumn("candidates", F.col("works") - coalesce_zero("shared"))


def ledger_relink(
    spark: SparkSession, source: TableSource, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Validate each ledger row's ``pub_id`` against the works matching its DOI or repository id.

    Records of any source and age are considered. If the only match is a different work, it is
    returned as ``suggested_pub_id``.
    """
    tables = open_tables(spark, source)
    ledger_rows = tables.submission_ledger.select(ledger.PRIMARY_KEY, "pub_id")
    ledger_rows = flag_key_match(ledger_rows, tables.publications, "pub_id", "known")
    candidate_count = coalesce_zero("candidates")
    finding = first_matching_label(
        {
            "confirmed": F.col("confirmed"),
            "relink": candidate_count == 1,
            "ambiguous": candidate_count > 1,
            "unverified": F.col("known"),
        },
        otherwise="orphan",
    )
    return ledger_rows.join(
        _summarize_relink_candidates(tables, policy), ledger.PRIMARY_KEY, "left"
    ).select(
        ledger.PRIMARY_KEY,
        "pub_id",
        candidate_count.alias("candidates"),
        finding.alias("finding"),
        F.when(finding == "relink", F.col("first")).alias("suggested_pub_id"),
    )
