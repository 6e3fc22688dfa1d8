"""Entity resolution: merge a person's name spellings into one identity and impute names and emails.

There are no pairwise comparisons. Each rule checks whether a group of entries has exactly one
distinct value, which needs only a min and a max per group. Ambiguous entries, which could match
several people, are left unchanged.

No rule crosses surnames, so entries are partitioned by surname once and every rule is a window
function that needs no further shuffle. A surname with more entries than the average partition is
skewed: it goes through the same rules, but is repartitioned by each rule's grouping keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from pubsync.functions import ColumnOrName, is_true
from pubsync.functions.people import is_group
from pubsync.functions.text import normalize_name, empty_to_null, normalize_for_grouping
from pubsync.operators.joins import skew_join
from pubsync.policy import DEFAULT_POLICY, Policy
from pubsync.sources.storage import scratch_table
from pubsync.sources.tables import TableSource, open_tables

# Grouping keys for imputing missing values within a surname and initial, strongest evidence first.
GIVEN_NAME_IMPUTATION_KEYS = (("address",), ("middle",), ())
ADDRESS_IMPUTATION_KEYS = (("given", "middle"), ("given",))
MIDDLE_INITIAL_IMPUTATION_KEYS = (("given",),)

# Upper bound on the average entries per task, chosen so that a task can sort them in memory.
ENTRIES_PER_TASK = 250_000

_SPELLING_COLUMNS = ("last_name", "first_name", "middle_name", "email")
_BLOCKING_KEY = ("surname", "initial")
_POSITION_COLUMNS = ("record_id", "person_index", "works")
# Columns that an entry inherits from its resolved spelling.
_RESOLVED_COLUMNS = (
    "initial",
    "given",
    "middle",
    "address",
    "identity",
    "by_initial",
    "contested",
)
# One or more single letters in a script that uses initials, e.g. "J.-P." after `normalize_name`.
_INITIALS_ONLY_PATTERN = r"^\p{Ll}( \p{Ll})*$"


def _with_normalized_parts(spellings: DataFrame) -> DataFrame:
    """Add normalized name and email columns to each spelling.

    ``by_initial`` is true if the spelling has neither a full first name nor an email of its own.
    """
    first = F.col("first")
    return (
        spellings.withColumn("first", empty_to_null(normalize_name("first_name")))
        .withColumn("initial", F.substring(first, 1, 1))
        .withColumn("given", F.when(~first.rlike(_INITIALS_ONLY_PATTERN), first))
        .withColumn(
            "middle", F.substring(empty_to_null(normalize_name("middle_name")), 1, 1)
        )
        .withColumn(
            "address",
            F.when(F.col("email").contains("@"), normalize_for_grouping("email")),
        )
        .withColumn("by_initial", F.expr("given IS NULL AND address IS NULL"))
    )


def _has_multiple_values(value: ColumnOrName, window: WindowSpec) -> Column:
    """Return whether the window has more than one distinct non-null value; never null."""
    return is_true(F.min(value).over(window) != F.max(value).over(window))


def _has_middle_initial_conflict(is_reference: Column, window: WindowSpec) -> Column:
    """Return whether a reference row in the window has a different middle initial; never null."""
    middle = F.col("middle")
    reference_middle = F.when(is_reference, F.col("middle"))
    return is_true(
        (middle != F.min(reference_middle).over(window))
        | (middle != F.max(reference_middle).over(window))
    )


def _impute_from_groups(
    rows: DataFrame, value: str, key_sets: Sequence[Sequence[str]]
) -> DataFrame:
    """Fill nulls in ``value`` from the first grouping that has exactly one distinct value."""

    def get_unique_value(*keys: str) -> Column:
        window = Window.partitionBy(*keys)
        keys_not_null = F.expr(" AND ".join(f"{key} IS NOT NULL" for key in keys))
        is_unambiguous = (
            keys_not_null
            & ~_has_multiple_values(value, window)
            & ~_has_middle_initial_conflict(F.isnotnull(value), window)
        )
        return F.when(is_unambiguous, F.min(value).over(window))

    fill_values = (get_unique_value(*_BLOCKING_KEY, *keys) for keys in key_sets)
    return rows.withColumn(value, F.coalesce(value, *fill_values))


def _identity(*key_cols: ColumnOrName) -> Column:
    """Build an identity struct from a hash of ``key_cols`` and the row's own name and email."""
    return F.struct(
        F.md5(F.to_json(F.array(*key_cols))).alias("identity_id"),
        F.trim("last_name").alias("resolved_last_name"),
        F.trim("first_name").alias("resolved_first_name"),
        F.col("address").alias("resolved_email"),
    )


def _with_identity(spellings: DataFrame) -> DataFrame:
    """Add an ``identity`` to each distinct spelling, without using work or record context.

    The input must have the normalized name columns and ``count``. A spelling is ``contested`` if
    several identities share its surname and initial.
    """
    rows = _impute_from_groups(spellings, "given", GIVEN_NAME_IMPUTATION_KEYS)
    rows = _impute_from_groups(rows, "address", ADDRESS_IMPUTATION_KEYS)
    rows = _impute_from_groups(rows, "middle", MIDDLE_INITIAL_IMPUTATION_KEYS)
    fallback_key = F.expr(
        "IF(address IS NULL, to_json(array(coalesce(given, first), middle)), NULL)"
    )
    rows = rows.withColumn("identity", _identity("surname", "address", fallback_key))
    has_multiple_identities = _has_multiple_values(
        "identity.identity_id", Window.partitionBy(*_BLOCKING_KEY)
    )
    rows = rows.withColumn(
        "contested", F.isnotnull("initial") & has_multiple_identities
    )
    # Canonical spelling: prefer a full first name, then mixed case, the most frequent, the longest.
    preference_window = Window.partitionBy("surname", "identity.identity_id").orderBy(
        ~is_true(F.expr("first = given")),
        F.expr("last_name = upper(last_name)"),
        F.desc("count"),
        F.length("first").desc(),
        *_SPELLING_COLUMNS,
    )
    running_window = preference_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return rows.withColumn("identity", F.first("identity").over(running_window))


def _disambiguate_within_works(entries: DataFrame) -> DataFrame:
    """Resolve a contested entry with no email to a more complete identity unique within its work."""
    entries = entries.select(
        "*", F.inline_outer(F.when(F.col("contested"), F.col("works")))
    )
    # Partition entries with a null pub_id by record, or they would all form one skewed group.
    work_window = Window.partitionBy(
        "pub_id", F.expr("IF(pub_id IS NULL, record_id, NULL)"), *_BLOCKING_KEY
    )
    is_reference = F.expr("pub_id IS NOT NULL AND given IS NOT NULL")
    is_resolvable = F.isnull("address") & ~_has_middle_initial_conflict(
        is_reference, work_window
    )
    for column_name in ("given", "address", "middle"):
        is_resolvable &= ~_has_multiple_values(
            F.when(is_reference, F.col(column_name)), work_window
        )
    most_complete = F.max(
        F.when(is_reference, F.struct("address", "middle", "identity"))
    ).over(work_window)
    return entries.withColumn(
        "identity",
        F.coalesce(F.when(is_resolvable, most_complete["identity"]), "identity"),
    )


def _split_conflicts_within_records(entries: DataFrame) -> DataFrame:
    """Give an initial-only entry its own identity if another position in the record shares it."""
    identity_window = Window.partitionBy("record_id", "surname", "identity.identity_id")
    has_conflict = F.expr(
        "by_initial AND record_id IS NOT NULL"
    ) & _has_multiple_values("person_index", identity_window)
    split_identity = _identity(
        "identity.identity_id", F.concat_ws(" ", "record_id", "person_index")
    )
    split_identity = split_identity.withField(
        "resolved_email", F.lit(None).cast("string")
    )
    return entries.withColumn(
        "identity", F.when(has_conflict, split_identity).otherwise(F.col("identity"))
    )


def _profile_surname_skew(people: DataFrame) -> tuple[int, list[str]]:
    """Return the partition count and the skewed surnames, which are fewer than the partitions."""
    spark = people.sparkSession
    last_name_counts = people.groupBy("last_name").count()
    surname_counts = last_name_counts.groupBy(
        normalize_name("last_name").alias("surname")
    ).agg(F.sum("count").alias("n"))
    with scratch_table(spark, surname_counts) as stored_counts:
        num_entries = stored_counts.agg(F.sum("n")).first()[0] or 0
        min_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        num_partitions = max(min_partitions, num_entries // ENTRIES_PER_TASK + 1)
        skewed_rows = stored_counts.where(
            f"n > {num_entries // num_partitions} AND surname != ''"
        ).collect()
    return num_partitions, [row.surname for row in skewed_rows]


def _with_works(people: DataFrame, records: DataFrame) -> DataFrame:
    """Add the ``works`` of each entry's record, using a shuffle hash join to avoid sorting entries."""
    works = records.groupBy("record_id").agg(
        F.collect_list(F.struct("pub_id")).alias("works")
    )
    return skew_join(people, works.hint("shuffle_hash"), "record_id", "left")


def _resolve_within_partitions(
    people: DataFrame, records: DataFrame, num_partitions: int
) -> DataFrame:
    """Assign each entry the identity of its spelling, keeping each surname in one partition."""
    spellings = (
        _with_works(people, records)
        .withColumn("surname", normalize_name("last_name"))
        .repartition(num_partitions, "surname")
        .groupBy("surname", *_SPELLING_COLUMNS)
        .agg(
            F.count("*").alias("count"),
            F.collect_list(F.struct(*_POSITION_COLUMNS)).alias("places"),
        )
    )
    identified = _with_identity(_with_normalized_parts(spellings))
    return identified.select(
        "surname", *_SPELLING_COLUMNS, *_RESOLVED_COLUMNS, F.inline("places")
    )


def _resolve_skewed_surnames(people: DataFrame, records: DataFrame) -> DataFrame:
    """Assign identities for skewed surnames, co-locating only distinct spellings per blocking key."""
    spelling_counts = (
        people.groupBy(*_SPELLING_COLUMNS)
        .count()
        .withColumn("surname", normalize_name("last_name"))
    )
    identified = _with_identity(
        _with_normalized_parts(spelling_counts).repartition(*_BLOCKING_KEY)
    )
    spelling = F.struct(*_SPELLING_COLUMNS).alias("spelling")
    entries = _with_works(people, records).select("*", spelling)
    return skew_join(
        entries, identified.select(spelling, "surname", *_RESOLVED_COLUMNS), "spelling"
    )


def author_identity_resolution(
    spark: SparkSession, source: TableSource, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each person entry on a record with an ``identity_id`` and resolved name and email.

    Matching ignores case, accents, punctuation and padding. A surname and email define one identity
    regardless of first name, so people with the same name but different emails stay separate. An
    initial is expanded, and a missing email imputed, when exactly one value exists for that email,
    for that name overall, or for that name on the same work. Conflicting middle initials block
    imputation, and an initial alone never merges two positions in one record. Group authors and
    entries without a surname are excluded.

    Most processing runs on distinct spellings, which are far fewer than entries.
    """

    def finalize_identities(entries: DataFrame) -> DataFrame:
        resolved = _split_conflicts_within_records(_disambiguate_within_works(entries))
        return resolved.select(
            "record_id", "person_index", *_SPELLING_COLUMNS, "identity.*"
        )

    tables = open_tables(spark, source)
    people = tables.record_person.where(~is_group("first_name", "last_name", policy))
    records = tables.publication_record
    surname = normalize_name("last_name")
    num_partitions, skewed_surnames = _profile_surname_skew(people)
    non_skewed = finalize_identities(
        _resolve_within_partitions(
            people.where(~surname.isin("", *skewed_surnames)), records, num_partitions
        )
    )
    if not skewed_surnames:
        return non_skewed
    return non_skewed.union(
        finalize_identities(
            _resolve_skewed_surnames(
                people.where(surname.isin(skewed_surnames)), records
            )
        )
    )
