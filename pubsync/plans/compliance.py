"""Metrics on the lab's reporting compliance and on what blocks unreported works."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pubsync.functions import coalesce_zero
from pubsync.functions.dates import fiscal_year
from pubsync.functions.text import normalize_for_comparison, normalize_for_grouping
from pubsync.operators import selection
from pubsync.operators.joins import skew_join
from pubsync.operators.ranking import top_n_per_key
from pubsync.operators.sequences import summarize_distribution
from pubsync.operators.verdicts import UNDEPOSITED_VERDICTS, all_verdicts, due_verdicts
from pubsync.policy import DEFAULT_POLICY, Policy
from pubsync.sources.storage import materialize
from pubsync.sources.tables import TableSource, open_tables

ALL_FUNDERS = "ALL"
ALL_YEARS = 0


def eligibility_verdicts(
    spark: SparkSession, source: TableSource, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each work's verdict: its first failed eligibility check, ``sent`` or ``new``."""
    verdicts = all_verdicts(open_tables(spark, source), policy)
    return verdicts.select("pub_id", "verdict", "due", "fiscal_year", "record_id")


def funder_compliance(
    spark: SparkSession, source: TableSource, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count due works by funding office and fiscal year, with totals under funder ALL and year 0.

    A work is counted once per output row, so the ALL total is not the sum of the funder rows.
    """
    tables = open_tables(spark, source)
    funder = F.explode(
        F.array(normalize_for_grouping("funder_name"), F.lit(ALL_FUNDERS))
    ).alias("funder")
    funders = selection.agency_links(tables, policy).select("pub_id", funder).distinct()
    year = F.explode(F.array("fiscal_year", F.lit(ALL_YEARS))).alias("fiscal_year")
    funder_verdicts = funders.join(due_verdicts(tables, policy), "pub_id").select(
        "funder", year, "verdict"
    )
    grand_total = spark.range(1, numPartitions=1).select(
        F.lit(ALL_FUNDERS), F.lit(ALL_YEARS), F.lit(None)
    )
    verdict = F.col("verdict")
    return (
        funder_verdicts.union(grand_total)
        .groupBy("funder", "fiscal_year")
        .agg(
            F.count(verdict).alias("works"),
            F.count_if(verdict == "sent").alias("sent"),
            F.count_if(verdict == "new").alias("waiting"),
            F.count_if(verdict == "embargo").alias("embargoed"),
            F.count_if(verdict.isin(*UNDEPOSITED_VERDICTS)).alias("undeposited"),
        )
        .withColumn("sent_share", F.try_divide("sent", "works"))
    )


def group_compliance(
    spark: SparkSession, source: TableSource, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Rank lab groups per fiscal year by share of due works reported, with the prior year's share."""
    tables = open_tables(spark, source)
    group = normalize_for_grouping("primary_group").alias("lab_group")
    groups = selection.lab_links(tables, policy).select("pub_id", group).distinct()
    shares = (
        groups.join(due_verdicts(tables, policy), "pub_id")
        .groupBy("lab_group", "fiscal_year")
        .agg(F.count("*").alias("works"), F.expr("count_if(verdict = 'sent') AS sent"))
        .withColumn("sent_share", F.expr("sent / works"))
    )
    rank_window = Window.partitionBy("fiscal_year").orderBy(F.desc("sent_share"))
    previous_year_window = (
        Window.partitionBy("lab_group").orderBy("fiscal_year").rangeBetween(-1, -1)
    )
    return shares.withColumns(
        {
            "share_rank": F.rank().over(rank_window),
            "previous_share": F.max("sent_share").over(previous_year_window),
        }
    )


def missing_deposit_outreach(
    spark: SparkSession,
    source: TableSource,
    policy: Policy = DEFAULT_POLICY,
    listed: int = 10,
) -> DataFrame:
    """Count each lab author's due works that lack a deposit, and list the oldest for follow-up."""
    tables = open_tables(spark, source)
    undeposited = due_verdicts(tables, policy).where(
        F.col("verdict").isin(*UNDEPOSITED_VERDICTS)
    )
    authors = selection.lab_links(tables, policy).select("pub_id", "user_id").distinct()
    author_works = materialize(
        skew_join(authors, undeposited.select("pub_id", "reporting_date"), "pub_id")
    )

    contact_counts = author_works.groupBy("pub_id").agg(F.count("*").alias("contacts"))
    author_stats = (
        skew_join(author_works, contact_counts, "pub_id")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("missing_works"),
            F.expr("count_if(contacts = 1) AS sole_contact"),
            F.min("reporting_date").alias("oldest_date"),
        )
    )
    oldest_works = (
        top_n_per_key(
            author_works, ["user_id"], ["reporting_date", "pub_id"], listed, "place"
        )
        .groupBy("user_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(place, pub_id))).pub_id AS first_pub_ids"
            )
        )
    )
    return author_stats.join(oldest_works, "user_id")


def grant_backlog_ranking(
    spark: SparkSession,
    source: TableSource,
    policy: Policy = DEFAULT_POLICY,
    listed: int = 10,
) -> DataFrame:
    """Return the top ``listed`` grants per funding office by number of unreported due works."""
    tables = open_tables(spark, source)
    funder = normalize_for_grouping("funder_name").alias("funder")
    links = (
        selection.agency_links(tables, policy)
        .select("pub_id", "grant_id", funder)
        .distinct()
    )
    grants = (
        skew_join(links, due_verdicts(tables, policy), "pub_id")
        .groupBy("funder", "grant_id")
        .agg(
            F.count("*").alias("due_works"),
            F.expr("count_if(verdict != 'sent') AS unreported"),
        )
        .where("unreported > 0")
    )
    ranked = top_n_per_key(
        grants, ["funder"], [F.desc("unreported"), "grant_id"], listed, "place"
    )
    return ranked.select("funder", "place", "grant_id", "due_works", "unreported")


def embargo_release_calendar(
    spark: SparkSession, source: TableSource, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the count and total bytes of unreported works released from embargo each month."""
    month = F.trunc("first_released.embargo_release_date", "month").alias(
        "release_month"
    )
    monthly = (
        due_verdicts(open_tables(spark, source), policy)
        .where("verdict = 'embargo' AND NOT is_sent")
        .groupBy(month)
        .agg(
            F.count("*").alias("works"),
            F.sum(coalesce_zero("first_released.file_size")).alias("total_bytes"),
        )
    )
    # An unpartitioned window is safe here: the aggregation leaves one row per calendar month.
    cumulative_window = Window.orderBy("release_month")
    return monthly.withColumn(
        "cumulative_works", F.sum("works").over(cumulative_window)
    )


def backlog_by_month(
    spark: SparkSession, source: TableSource, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return monthly arrivals, clearances and the running backlog of sendable, unreported works."""
    works = due_verdicts(open_tables(spark, source), policy).where(
        "verdict IN ('sent', 'new')"
    )
    events = works.selectExpr("""stack(2,
            date(created_when), 1, 0,
            IF(is_sent, greatest(first_sent, date(created_when)), NULL), 0, 1
        ) AS (day, arrived, cleared)""")
    monthly = (
        events.where("day IS NOT NULL")
        .groupBy(F.trunc("day", "month").alias("month"))
        .agg(F.sum("arrived").alias("arrived"), F.sum("cleared").alias("cleared"))
    )
    # An unpartitioned window is safe here: the aggregation leaves one row per calendar month.
    # Each row is then exploded to forward-fill the backlog over months with no events.
    month_window = Window.orderBy("month")
    months_to_next = F.months_between(F.lead("month").over(month_window), "month").cast(
        "int"
    )
    totals = monthly.withColumns(
        {
            "backlog": F.sum(F.expr("arrived - cleared")).over(month_window),
            "span": months_to_next,
        }
    )
    month_offset = F.expr("explode(sequence(0, coalesce(span - 1, 0)))")
    return totals.withColumn("later", month_offset).selectExpr(
        "add_months(month, later) AS month_start",
        "IF(later = 0, arrived, 0) AS arrived",
        "IF(later = 0, cleared, 0) AS cleared",
        "backlog",
    )


def reporting_lag(spark: SparkSession, source: TableSource) -> DataFrame:
    """Summarize days from reporting date to first submission, by fiscal year and publication type."""
    tables = open_tables(spark, source)
    first_sent = tables.submission_ledger.groupBy("pub_id").agg(
        F.min("date_stamp").alias("sent")
    )
    lags = tables.publications.join(first_sent, "pub_id").select(
        fiscal_year("sent").alias("fiscal_year"),
        F.coalesce(normalize_for_comparison("pub_type"), F.lit("unknown")).alias(
            "pub_type"
        ),
        F.datediff("sent", "reporting_date").alias("days"),
    )
    group_cols = ["fiscal_year", "pub_type"]
    quantiles = {"median_days": Fraction(1, 2), "p90_days": Fraction(9, 10)}
    return summarize_distribution(
        lags.where("days IS NOT NULL"), group_cols, "days", quantiles
    ).selectExpr(*group_cols, "count AS works", "mean AS mean_days", *quantiles)
