import hashlib
from collections import Counter

from pyspark.sql import functions as F

from pubsync.llm.revisions import compute_revision_similarity, with_next_text
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    collect_sorted_rows,
    add_conflicting_columns,
)
from tests.llm.test_syncmers import is_closed_syncmer


def count_anchors(text):
    data = text.encode()
    kmers = (data[offset : offset + 24] for offset in range(len(data) - 23))
    return Counter(kmer for kmer in kmers if is_closed_syncmer(kmer, 6)) or Counter(
        [(data,)]
    )


def likeness(text, other_text):
    counts = count_anchors(text)
    other_counts = count_anchors(other_text)
    return (counts & other_counts).total() / (counts | other_counts).total()


def test_similarity_matches_reference_weighted_jaccard(spark):
    rows = [
        (None, "a"),
        (None, "b"),
        *enumerate(EDGE_CASE_TEXTS),
        (50, prose(1)),
        (50, prose(1)),
    ]
    rows += [(2**62 + n, prose(n) + prose(n + 1)) for n in range(4)]
    docs = add_conflicting_columns(
        documents(spark, rows), "place", "home", "next"
    ).repartition(3)
    edited_text_col = F.expr("concat(left(next_text, 100), substr(text, 40))")
    actual_df = compute_revision_similarity(
        with_next_text(docs).withColumn("edited_text", edited_text_col)
    )

    def build_expected_row(row, next_row):
        text, next_text = row[1] or "", next_row[1] or ""
        edited_text = next_text[:100] + text[39:]
        digest = hashlib.sha256(edited_text.encode()).hexdigest()
        return (
            row[0],
            len(text),
            digest,
            likeness(text, edited_text),
            likeness(text, next_text),
        )

    columns = ("doc_id", "n_chars", "edited_sha256", "near_edited", "near_next")
    expected_rows = map(build_expected_row, rows, [*rows[1:], rows[0]])
    assert collect_sorted_rows(actual_df.select(*columns)) == collect_sorted_rows(
        expected_rows
    )


def test_handles_empty_input(spark):
    empty_df = with_next_text(documents(spark, [])).withColumn(
        "edited_text", F.col("text")
    )
    assert compute_revision_similarity(empty_df).collect() == []
