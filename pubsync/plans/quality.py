"""Data quality checks that catch source and submission errors before the agency does."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pubsync.functions import is_true
from pubsync.functions.dates import date_literal
from pubsync.functions.links import normalize_doi
from pubsync.functions.text import empty_to_null, normalize_for_grouping
from pubsync.operators import candidates, changes, matching, selection
from pubsync.operators.joins import skew_join
from pubsync.operators.nesting import is_listed_person
from pubsync.operators.pairing import greater_join
from pubsync.policy import DEFAULT_POLICY, Policy
from pubsync.session import run_concurrently
from pubsync.sources.schemas import TABLE_KEYS
from pubsync.sources.storage import OutputPath, resolve_job_folder, materialize
from pubsync.sources.tables import TableSource, Tables, open_tables

# Foreign keys between the source tables as (child, parent); the join key is the parent's primary key.
FOREIGN_KEYS = (
    ("publication_record", "publications"),
    ("grant_publication", "publications"),
    ("publication_user", "publications"),
    ("record_file", "publication_record"),
    ("record_person", "publication_record"),
    ("grant_publication", "funding_grant"),
    ("publication_user", "staff_user"),
)
_FOREIGN_KEY_COLUMNS = ("child_table", "child_column")


def embargo_breaches(
    spark: SparkSession, source: TableSource, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find PDFs that were uploaded under embargo, or would be by the next file update."""
    tables = open_tables(spark, source)
    embargoes = (
        selection.main_files(tables, policy)
        .where("embargo_release_date IS NOT NULL")
        .groupBy("record_id")
        .agg(F.max("embargo_release_date").alias("embargo_end"))
    )
    works = selection.with_current_record(tables.publications, tables, policy)
    works = works.select(*matching.ALL_KEYS, "record_id").join(embargoes, "record_id")

    uploaded = matching.submissions(tables.submission_ledger, policy).where(
        "media_id IS NOT NULL"
    )
    date_bounds = {
        "higher": F.unix_date("embargo_end"),
        "lower": F.unix_date("date_stamp"),
    }
    sent_early = (
        matching.match_submissions(
            works, uploaded, ["repo_id"], partial(greater_join, **date_bounds)
        )
        .where("date_stamp < embargo_end")
        .withColumns({"breach": F.lit("sent_early"), "sent_on": F.col("date_stamp")})
    )

    today = date_literal(policy.as_of)
    embargoed = works.where(F.col("embargo_end") >= today)
    replacements = candidates.replacement_files(tables, policy)
    files = selection.with_distinct_files(embargoed, replacements, policy)
    pending = changes.stale_file_pairs(
        files, candidates.updatable_submissions(tables, policy), policy
    ).withColumns({"breach": F.lit("pending_upload"), "sent_on": today})

    days_early = F.datediff("embargo_end", "sent_on").alias("days_early")
    columns = ("registry_id", "pub_id", "breach", "embargo_end", days_early)
    return sent_early.select(*columns).unionByName(pending.select(*columns).distinct())


def doi_suggestions(
    spark: SparkSession, source: TableSource, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """For each current record without a DOI, suggest the most common DOI of the work's other records."""
    tables = open_tables(spark, source)
    repo_record_id = F.when(selection.is_repository_record(policy), F.col("record_id"))
    doi_counts = tables.publication_record.groupBy(
        "pub_id", normalize_doi("doi", policy).alias("doi")
    ).agg(
        F.count("*").alias("votes"),
        F.max("record_id").alias("newest"),
        F.max(repo_record_id).alias("newest_in_repository"),
    )
    return (
        doi_counts.groupBy("pub_id")
        .agg(
            F.expr("max_by(doi IS NULL, newest_in_repository) AS lacks_doi"),
            F.expr(
                "max(struct(votes, newest, doi)) FILTER (WHERE doi IS NOT NULL) AS winner"
            ),
            F.expr("count(doi) - 1 AS rivals"),
        )
        .where("lacks_doi AND winner IS NOT NULL")
        .join(tables.publications, "pub_id", "left_semi")
        .selectExpr("pub_id", "winner.doi AS suggested_doi", "winner.votes", "rivals")
    )


def author_list_gaps(
    spark: SparkSession, source: TableSource, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find works whose submitted author list is truncated or omits people listed in other sources."""
    tables = open_tables(spark, source)
    current_records = selection.with_current_record(
        tables.publications, tables, policy
    ).selectExpr("pub_id", "record_id AS current_id")
    records = skew_join(
        tables.publication_record.select("record_id", "pub_id"),
        current_records,
        "pub_id",
    )
    people = tables.record_person.select(
        "record_id",
        empty_to_null(normalize_for_grouping("last_name")).alias("surname"),
        is_true(is_listed_person(policy)).alias("listed"),
    )
    surname_counts = (
        skew_join(people, records, "record_id")
        .groupBy("pub_id", "current_id", "surname")
        .agg(
            F.expr("count_if(record_id = current_id AND listed) AS kept"),
            F.expr("count_if(record_id = current_id AND NOT listed) AS cut"),
        )
    )
    return (
        surname_counts.groupBy("pub_id", F.col("current_id").alias("record_id"))
        .agg(
            F.sum("kept").alias("kept"),
            F.sum("cut").alias("cut"),
            F.expr(
                "count_if(surname IS NOT NULL AND kept + cut = 0) AS only_elsewhere"
            ),
        )
        .where("cut > 0 OR only_elsewhere > 0")
    )


def _row_hash(df: DataFrame) -> list[Column]:
    """Return a 128-bit row hash as two columns, so duplicate detection avoids shuffling text."""
    hash_args = ", ".join(f"isnull({name}), {name}" for name in df.columns)
    return [
        F.expr(f"xxhash64({salt}, {hash_args}) AS half_{salt}") for salt in range(2)
    ]


def _count_rows_per_key(tables: Tables, child: str, parent: str) -> DataFrame:
    """Count ``children``, duplicate children (``repeats``) and ``parents`` per foreign key value."""
    key, child_df = TABLE_KEYS[parent], tables[child]
    dedup_keys = [TABLE_KEYS[child]] if child in TABLE_KEYS else _row_hash(child_df)
    distinct_rows = child_df.groupBy(key, *dedup_keys).count()
    child_counts = distinct_rows.selectExpr(key, "count AS copies", "0 AS parents")
    return (
        child_counts.unionByName(
            tables[parent].selectExpr(key, "0 AS copies", "1 AS parents")
        )
        .groupBy(key)
        .agg(
            F.sum("copies").alias("children"),
            F.expr("sum(greatest(copies - 1, 0)) AS repeats"),
            F.sum("parents").alias("parents"),
        )
    )


def _foreign_key_stats(tables: Tables, child: str, parent: str) -> DataFrame:
    """Compute partial stats for a foreign key: one row per orphaned ``value`` and one for the rest."""
    key = TABLE_KEYS[parent]
    return (
        _count_rows_per_key(tables, child, parent)
        .groupBy(F.expr(f"IF(parents = 0, {key}, NULL) AS value"))
        .agg(
            F.sum("children").alias("child_rows"),
            F.sum("repeats").alias("repeated_rows"),
            F.expr("sum(IF(parents = 0, children, 0)) AS dangling_rows"),
            F.expr("count_if(children = 0) AS childless_parents"),
            F.max("children").alias("max_children"),
        )
        .withColumns({"child_table": F.lit(child), "child_column": F.lit(key)})
    )


def _find_orphan_rows(
    tables: Tables, partial_stats: DataFrame, child: str, parent: str
) -> DataFrame:
    key = TABLE_KEYS[parent]
    orphan_keys = partial_stats.where(
        f"child_table = '{child}' AND child_column = '{key}'"
    )
    child_df = tables[child].selectExpr(f"{key} AS value", "struct(*) AS row")
    return child_df.join(orphan_keys, "value").selectExpr(
        *_FOREIGN_KEY_COLUMNS, "value", "to_json(row) AS row"
    )


def source_integrity_report(
    spark: SparkSession, source: TableSource, output: OutputPath = None
) -> DataFrame:
    """Report orphan rows, duplicate rows and fan-out for each foreign key in the source tables.

    Writes the ``report`` and the orphan rows, each serialized as JSON, to ``dangling_rows``. Orphans
    are selected by joining on their ids, which are usually few, to avoid shuffling full rows.
    """
    tables = open_tables(spark, source)
    stats_dfs = (_foreign_key_stats(tables, *fk) for fk in FOREIGN_KEYS)
    partial_stats = materialize(reduce(DataFrame.unionByName, stats_dfs))
    orphan_dfs = (_find_orphan_rows(tables, partial_stats, *fk) for fk in FOREIGN_KEYS)

    values_sql = ", ".join(
        f"('{child}', '{TABLE_KEYS[parent]}')" for child, parent in FOREIGN_KEYS
    )
    foreign_keys = spark.sql(f"VALUES {values_sql}").toDF(*_FOREIGN_KEY_COLUMNS)
    sum_columns = ("child_rows", "repeated_rows", "dangling_rows", "childless_parents")
    report = (
        partial_stats.unionByName(foreign_keys, allowMissingColumns=True)
        .groupBy(*_FOREIGN_KEY_COLUMNS)
        .agg(
            *(F.sum(c).alias(c) for c in sum_columns),
            F.max("max_children").alias("max_children"),
        )
        .fillna(0)
    )
    folder = resolve_job_folder(spark, "source_integrity_report", output)
    saved_report, _ = run_concurrently(
        spark,
        lambda: (folder / "report").write(report),
        lambda: (folder / "dangling_rows").write(
            reduce(DataFrame.unionByName, orphan_dfs)
        ),
    )
    return saved_report
