"""Approximate metrics from mergeable sketches, where exact results would shuffle a whole table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pubsync.functions.dates import fiscal_year
from pubsync.functions.people import AUTHOR_PROPERTIES
from pubsync.functions.text import normalize_for_comparison, normalize_for_grouping
from pubsync.operators import bloom, matching
from pubsync.operators.joins import explode_keys, skew_join
from pubsync.operators.selection import is_supplement
from pubsync.plans.compliance import ALL_YEARS
from pubsync.policy import DEFAULT_POLICY, Policy
from pubsync.sources.storage import OutputPath, resolve_job_folder
from pubsync.sources.tables import TableSource, open_tables

# 2^13 registers give a standard error of about 1.2%.
_HLL_PRECISION = 13
# A quantile's rank error is at most the row count divided by this value.
_QUANTILE_ACCURACY = 10_000

# The (table, column) join keys of a run where a single hot key multiplies the join's cost.
JOIN_KEYS = (
    ("publication_record", "doi"),
    ("submission_ledger", "doi"),
    ("record_person", "record_id"),
    ("grant_publication", "grant_id"),
    ("publication_user", "user_id"),
)


def approx_authors_per_funder(spark: SparkSession, source: TableSource) -> DataFrame:
    """Estimate each funder's distinct author count, per fiscal year and overall (year 0).

    Authors are pre-aggregated into one HyperLogLog sketch per work before the join to funders,
    which avoids a many-to-many fan-out between long author lists and long grant lists.
    """
    tables = open_tables(spark, source)
    author_hash = F.xxhash64(
        normalize_for_grouping("last_name"),
        F.coalesce(normalize_for_grouping("first_name"), F.lit("")),
    )
    authors = tables.record_person.where(
        F.col("last_name").isNotNull()
        & normalize_for_grouping("property").isin(*AUTHOR_PROPERTIES)
    ).select("record_id", author_hash.alias("author"))
    work_years = tables.publications.where("reporting_date IS NOT NULL").select(
        "pub_id", fiscal_year("reporting_date").alias("fiscal_year")
    )
    work_sketches = (
        skew_join(authors, tables.publication_record, "record_id")
        .groupBy("pub_id")
        .agg(F.hll_sketch_agg("author", _HLL_PRECISION).alias("sketch"))
        .join(work_years, "pub_id")
    )
    grants = tables.funding_grant.where("funder_name IS NOT NULL")
    funders = skew_join(tables.grant_publication, grants, "grant_id").select(
        "pub_id", normalize_for_grouping("funder_name").alias("funder")
    )
    return (
        work_sketches.join(funders.distinct(), "pub_id")
        .groupBy("funder", "fiscal_year")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
        .withColumn("fiscal_year", F.explode(F.array("fiscal_year", F.lit(ALL_YEARS))))
        .groupBy("funder", "fiscal_year")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("authors"))
    )


def approx_file_size_quantiles(
    spark: SparkSession, source: TableSource, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate file size percentiles by role and extension, for upload capacity planning."""
    files = open_tables(spark, source).record_file.dropna(
        subset=["file_id", "file_size"]
    )
    quantiles = {"p50_bytes": 0.5, "p90_bytes": 0.9, "p99_bytes": 0.99}
    size_quantiles = F.percentile_approx(
        "file_size", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return files.groupBy(
        F.when(is_supplement(policy), "supplement")
        .otherwise("main")
        .alias("file_role"),
        F.coalesce(F.lower("file_extension"), F.lit("unknown")).alias("file_extension"),
    ).agg(
        F.count("*").alias("files"),
        F.sum("file_size").alias("total_bytes"),
        *(size_quantiles[index].alias(name) for index, name in enumerate(quantiles)),
    )


def approx_heavy_keys(
    spark: SparkSession, source: TableSource, min_share: float = 0.01
) -> DataFrame:
    """Find hot keys, such as an umbrella grant, that make up at least ``min_share`` of a join column.

    A frequent-items sketch yields at most 2 / ``min_share`` candidates per column, and a second
    scan counts only those, so no column is shuffled by value.
    """
    tables = open_tables(spark, source)

    def label_candidate_keys(table_name: str, column_name: str) -> DataFrame:
        value = (
            normalize_for_comparison(column_name)
            if column_name == "doi"
            else F.col(column_name)
        )
        values = tables[table_name].select(value.alias("value")).dropna()
        candidate_keys = values.freqItems(["value"], min_share / 2).selectExpr(
            "explode(value_freqItems) AS value", "true AS suspect"
        )
        return values.join(F.broadcast(candidate_keys), "value", "left").selectExpr(
            f"'{table_name}.{column_name}' AS key_column",
            "IF(suspect, string(value), NULL) AS key_value",
        )

    labelled = reduce(
        DataFrame.unionByName,
        (label_candidate_keys(*join_key) for join_key in JOIN_KEYS),
    )
    counts = labelled.groupBy("key_column", "key_value").agg(
        F.count("*").alias("occurrences")
    )
    return (
        counts.withColumn(
            "filled", F.sum("occurrences").over(Window.partitionBy("key_column"))
        )
        .where(
            F.col("key_value").isNotNull()
            & (F.col("occurrences") >= F.col("filled") * min_share)
        )
        .drop("filled")
    )


def ledger_summary(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Build a Bloom filter of the ledger's DOIs and repository ids, at about five bytes per row."""
    keys = explode_keys(
        matching.submissions(ledger, policy), matching.submission_join_keys()
    )
    max_keys = ledger.count() * len(matching.TEXT_KEYS)
    return bloom.build_bloom_filter(keys, F.concat("key_kind", "key"), max_keys)


def screen_records(records: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Flag each record with ``maybe_sent``, which is false only if none of its keys is in the ledger."""
    probe_keys = {
        f"by_{kind}": F.concat(F.lit(kind), key)
        for kind, key in matching.work_join_keys().items()
    }
    probed = bloom.probe_bloom_filter(records, bloom_filter, **probe_keys)
    return probed.selectExpr(
        "record_id", "pub_id", f"{' OR '.join(probe_keys)} AS maybe_sent"
    )


def approx_sent_screen(
    spark: SparkSession,
    source: TableSource,
    policy: Policy = DEFAULT_POLICY,
    output: OutputPath = None,
) -> DataFrame:
    """Write a Bloom filter of the ledger, and screen all records using only that filter."""
    tables = open_tables(spark, source)
    folder = resolve_job_folder(spark, "ledger_summary", output)
    bloom_filter = folder.write(ledger_summary(tables.submission_ledger, policy))
    return screen_records(tables.publication_record, bloom_filter)
