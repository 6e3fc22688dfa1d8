"""Measure how well fingerprints separate edited from unrelated texts, for threshold tuning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pubsync.llm.frames import create_literal_table
from pubsync.llm.syncmers import with_matches
from pubsync.operators.sequences import with_range_spans


def with_next_text(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``next_text`` by ascending id, wrapping from last to first.

    Ids are range-partitioned into spans, and each span's first document is copied to the previous
    span, so texts are shuffled once and each window partition covers a single span. The broadcast
    table has one row per span, at most 16,386. Null texts are treated as empty, null ids sort
    first, and rows with the same id are ordered by text.
    """
    df = docs.select(
        "doc_id",
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.col("doc_id").cast("double"), F.lit(-(2.0**64))).alias("place"),
    )
    df = with_range_spans(df, "place")
    span_starts = sorted(df.groupBy("_span").agg(F.min("place")).collect())
    boundaries = [
        (span, start, span_starts[i - 1][0])
        for i, (span, start) in enumerate(span_starts)
    ]
    boundaries = create_literal_table(
        docs.sparkSession, boundaries, "_span int, first double, borrower int"
    )
    copy_flags_expr = "IF(place = first, array(false, true), array(false))"
    window = Window.partitionBy("home").orderBy("lent", "doc_id", "text")
    return (
        df.join(F.broadcast(boundaries), "_span")
        .withColumn("lent", F.explode(F.expr(copy_flags_expr)))
        .selectExpr("doc_id", "text", "lent", "IF(lent, borrower, _span) AS home")
        .withColumn("next_text", F.lead("text").over(window))
        .where("NOT lent")
        .select("doc_id", "text", "next_text")
    )


def compute_revision_similarity(df: DataFrame) -> DataFrame:
    """Compare each ``text`` with its ``edited_text`` and, as a control, with ``next_text``.

    ``near_edited`` and ``near_next`` are the two similarity scores. ``kept_start`` to ``kept_stop``
    is the byte range best preserved by the edit. Null texts are treated as empty. Rows are compared
    independently and without truncation. Empty input produces empty output.
    """
    text, edited_text = (
        F.coalesce(name, F.lit("")) for name in ("text", "edited_text")
    )
    return with_matches(df, {"edited": "edited_text", "next": "next_text"}).select(
        "doc_id",
        F.length(text).cast("bigint").alias("n_chars"),
        F.sha2(edited_text, 256).alias("edited_sha256"),
        "fingerprint",
        F.col("edited.fingerprint").alias("edited_fingerprint"),
        F.col("edited.likeness").alias("near_edited"),
        F.col("next.likeness").alias("near_next"),
        "n_anchors",
        F.col("edited.start").alias("kept_start"),
        F.col("edited.stop").alias("kept_stop"),
    )
