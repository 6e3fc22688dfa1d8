"""Reconcile in-doubt submissions, whose reply was lost or could not be parsed.

Such a request may or may not have created a record. Retrying blindly risks a duplicate that only
registry staff can remove, so each in-doubt work is first looked up by its publication ID.
"""

from __future__ import annotations

from urllib.parse import urlencode

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubsync.delivery.registry import Registry
from pubsync.delivery.searches import RangeSearch
from pubsync.functions import first_matching_label, coalesce_zero
from pubsync.operators import replies
from pubsync.operators.issues import is_own_record
from pubsync.operators.joins import semi_join
from pubsync.operators.ledger import PRIMARY_KEY
from pubsync.policy import Policy
from pubsync.sources.storage import Folder

ANSWERED = "answered"
FOUND = "found"
RECORDED = "recorded"
RESEND = "resend"


def find_in_doubt_works(reply_log: DataFrame, policy: Policy) -> DataFrame:
    """Return works with in-doubt creates, their count (``doubtful``) and lowest accepted ID (``answered_id``)."""
    creates = replies.filter_by_stage(reply_log, [replies.METADATA_CREATE]).where(
        "pub_id IS NOT NULL"
    )
    attempts = replies.decode_metadata(creates, policy).select(
        "reply_id", "pub_id", "accepted_id", replies.is_in_doubt().alias("is_in_doubt")
    )
    relevant_attempts = attempts.where(
        "is_in_doubt OR accepted_id IS NOT NULL"
    ).distinct()
    works = relevant_attempts.groupBy("pub_id").agg(
        F.count_if("is_in_doubt").alias("doubtful"),
        F.min("accepted_id").alias("answered_id"),
    )
    return works.where("doubtful > 0")


def fetch_registry_records(
    works: DataFrame, registry: Registry, folder: Folder, policy: Policy
) -> DataFrame:
    """Fetch the site's registry records for these works. Raises `InvalidInput` if a lookup keeps failing."""
    records = registry.known_records
    if records is None:
        site_query = urlencode({"site_ownership_code": policy.site_code})
        searches = works.select(
            F.col("pub_id").cast("string").alias("search"),
            F.concat(F.lit(f"{site_query}&site_unique_id="), "search").alias("terms"),
            *(
                F.lit(None).cast("date").alias(bound)
                for bound in ("first_day", "last_day")
            ),
        )
        responses = RangeSearch(registry, policy).fetch(searches, folder)
        records = responses.listed(policy).dropDuplicates([PRIMARY_KEY]).drop("search")
    work_ids = works.selectExpr("pub_id AS site_unique_id")
    return semi_join(records.where(is_own_record(policy)), work_ids, "site_unique_id")


def reconcile_works(
    works: DataFrame, records: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Assign each work from `find_in_doubt_works` a ``settlement`` status and the supporting registry ID."""
    flagged_records = records.join(
        ledger.select(PRIMARY_KEY, F.lit(True).alias("is_noted")), PRIMARY_KEY, "left"
    )
    record_stats = flagged_records.groupBy(F.col("site_unique_id").alias("pub_id")).agg(
        F.count("*").alias("records"),
        F.min(F.when(F.isnull("is_noted"), F.col(PRIMARY_KEY))).alias("found_id"),
        F.min(PRIMARY_KEY).alias("recorded_id"),
    )
    id_columns = {ANSWERED: "answered_id", FOUND: "found_id", RECORDED: "recorded_id"}
    settlement = first_matching_label(
        {status: F.isnotnull(col) for status, col in id_columns.items()}, RESEND
    )
    return works.join(record_stats, "pub_id", "left").select(
        "pub_id",
        "doubtful",
        coalesce_zero("records").alias("records"),
        settlement.alias("settlement"),
        F.coalesce(*id_columns.values()).alias(PRIMARY_KEY),
    )
