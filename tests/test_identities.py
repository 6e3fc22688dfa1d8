import pytest
from pyspark.sql import functions as F

from pubsync.plans import identities
from pubsync.plans.identities import author_identity_resolution
from pubsync.sources.tables import open_tables
from tests.builders import record
from tests.compare import assert_same_rows, assert_same_table, open_database, query
from tests.metrics import Measured

# Synthetic people as (true identity, record ID, last name, first name, email). Records 1 and 2
# describe the same work.
ENTRIES = [
    ("zoe", 1, "Müller", "Zoé", "zoe@example.org"),
    ("zoe", 2, "MULLER ", "ZOE", "ZOE@EXAMPLE.ORG"),
    ("zoe", 3, "Müller", "Z.", None),
    ("ada", 1, "Lane", "Ada", "ada@example.org"),
    ("ada", 2, "Lane", "A.", None),
    ("ada", 4, "Lane", "A", "ada@example.org"),
    ("alan", 3, "Lane", "Alan", None),
    ("either lane", 5, "Lane", "A.", None),
    ("kim north", 1, "Roe", "Kim", "kim@north.example.org"),
    ("kim north", 2, "Roe", "Kim", None),
    ("kim south", 3, "Roe", "Kim", "kim@south.example.org"),
    ("either kim", 99, "Roe", "Kim", ""),
    ("some roe", 1, "Roe", None, None),
    ("wei", 1, "王", "伟", None),
    ("weimin", 1, "王", "伟民", None),
    (None, 1, "Zeta Collaboration", ".", None),
    (None, 1, None, "Nobody", None),
]


def test_merges_name_variants_and_separates_people_with_same_name(spark, tables_of):
    columns = ("record_id", "last_name", "first_name", "email")
    source = tables_of(
        publication_record=[
            record(1, 1),
            record(2, 1),
            record(3, 3),
            record(4, 4),
            record(5, 5),
        ],
        record_person=[
            {"person_index": index, **dict(zip(columns, entry[1:], strict=True))}
            for index, entry in enumerate(ENTRIES)
        ],
    )
    rows = author_identity_resolution(spark, source).orderBy("person_index").collect()
    labels = [label for label, *_ in ENTRIES if label]
    pairs = {(label, row.identity_id) for label, row in zip(labels, rows, strict=True)}
    assert len(pairs) == len(set(labels)) == len({row.identity_id for row in rows})
    assert tuple(rows[2][-3:]) == ("Müller", "Zoé", "zoe@example.org")
    assert tuple(rows[4][-3:]) == ("Lane", "Ada", "ada@example.org")


def test_merges_by_email_and_separates_by_middle_initial_and_author_position(
    spark, tables_of
):
    # Synthetic people as (true identity, record ID, last name, first name, middle name, email).
    entries = [
        ("robert", 1, "Jones", "Robert", None, "rj@example.org"),
        ("robert", 2, "Jones", "Rob", None, "rj@example.org"),
        ("robert", 3, "Jones", None, None, "rj@example.org"),
        ("yi", 1, "Wang", "Yi", None, "yi@example.org"),
        ("other wang", 1, "Wang", "Y.", None, None),
        ("yi", 2, "Wang", "Y.", None, None),
        ("john a", 1, "Smith", "John", "A", "john@example.org"),
        ("john b", 2, "Smith", "John", "B.", None),
        ("john a", 3, "Smith", "John", "Adam", None),
        ("john b", 4, "Smith", "J.", "B", None),
        ("mia", 1, "Diaz", "Mia", "C", None),
        ("mia", 2, "Diaz", "Mia", None, None),
    ]
    columns = ("record_id", "last_name", "first_name", "middle_name", "email")
    source = tables_of(
        publication_record=[record(1, 1), record(2, 1), record(3, 3), record(4, 4)],
        record_person=[
            {"person_index": index, **dict(zip(columns, entry[1:], strict=True))}
            for index, entry in enumerate(entries)
        ],
    )
    rows = author_identity_resolution(spark, source).orderBy("person_index").collect()
    pairs = {
        (label, row.identity_id) for (label, *_), row in zip(entries, rows, strict=True)
    }
    assert len(pairs) == len(dict(pairs)) == len({row.identity_id for row in rows})
    assert [row.resolved_first_name for row in rows[:6]] == [
        *["Robert"] * 3,
        "Yi",
        "Y.",
        "Yi",
    ]
    assert [rows[n].resolved_email for n in (4, 7, 8)] == [
        None,
        None,
        "john@example.org",
    ]


def test_every_named_person_is_returned_once(spark, data_dir):
    named_people_sql = """
        SELECT record_id, person_index, last_name, first_name, email FROM record_person
        WHERE regexp_matches(last_name, '[\\p{L}\\p{Nd}]')
            AND concat(first_name, ' ', last_name) NOT ILIKE '%collaboration%'"""
    expected = query(open_database(data_dir), named_people_sql)
    resolved_df = author_identity_resolution(spark, data_dir)
    assert_same_rows(resolved_df.select(expected.column_names), expected)
    assert resolved_df.where(
        "contains(email, '@') AND NOT resolved_email <=> lower(trim(email))"
    ).isEmpty()


def test_recovers_masked_emails_from_first_initial(spark, sample_dir):
    tables = open_tables(spark, sample_dir)
    is_masked = F.expr(
        "record_id % 10 = 1 AND contains(email, '@') AND length(first_name) > 2"
    )
    masked_df = tables.record_person.withColumns(
        {
            "first_name": F.when(is_masked, F.substring("first_name", 1, 1)).otherwise(
                F.col("first_name")
            ),
            "email": F.when(is_masked, None).otherwise(F.col("email")),
        }
    )
    join_keys = ["record_id", "person_index", "last_name"]
    expected_df = tables.record_person.where(is_masked).selectExpr(
        *join_keys, "lower(trim(email)) AS truth"
    )
    resolved_df = author_identity_resolution(
        spark, tables.replace(record_person=masked_df)
    )
    counts_df = resolved_df.join(expected_df, join_keys).selectExpr(
        "count(*)", "count(resolved_email)", "count_if(resolved_email = truth)"
    )
    masked_count, resolved_count, correct_count = counts_df.first()
    assert (
        masked_count > 500
        and resolved_count >= 0.9 * masked_count
        and correct_count >= 0.99 * resolved_count
    )


@pytest.fixture
def namesakes(tables_of):
    """Build 2,000 synthetic entries, a quarter sharing one surname; some records have no work."""
    first_names = ("Ada", "A.", "Alan", "Bo", "B", None, "A")
    return tables_of(
        publication_record=[
            record(record_id, record_id // 2) for record_id in range(90)
        ],
        record_person=[
            {
                "record_id": n // 20,
                "person_index": n % 20,
                "last_name": (
                    f"Roe {n % 97}" if n % 4 else ("Lane", "LANE ")[n % 3 == 0]
                ),
                "first_name": first_names[n % 7],
                "middle_name": {0: "C", 1: "D."}.get(n % 13),
                "email": f"person{n % 3}@example.org" if n % 11 < 2 else None,
            }
            for n in range(2000)
        ],
    )


def test_entries_are_shuffled_only_by_work_and_surname(spark, namesakes, large_tables):
    with Measured(spark) as metrics:
        entry_count = author_identity_resolution(spark, namesakes).toArrow().num_rows
    assert entry_count == 2000
    assert metrics.rows_shuffled < 2.2 * entry_count
    assert metrics.shuffles_of("identity") == 0


@pytest.mark.parametrize(("limit", "crowded"), [(499, 1), (16, 46), (15, 98)])
def test_surname_skew_handling_does_not_change_identities(
    spark, namesakes, monkeypatch, limit, crowded
):
    expected = author_identity_resolution(spark, namesakes).toArrow()
    monkeypatch.setattr(identities, "ENTRIES_PER_TASK", limit)
    _, skewed_surnames = identities._profile_surname_skew(
        open_tables(spark, namesakes).record_person
    )
    assert len(skewed_surnames) == crowded and "lane" in skewed_surnames
    assert_same_table(author_identity_resolution(spark, namesakes).toArrow(), expected)
