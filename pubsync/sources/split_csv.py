"""Parallel record boundary detection for large CSV files that may contain multiline fields.

A newline ends a record if and only if an even number of quotes precedes it in the file. Tasks read
input splits as plain lines and count their quotes. A prefix sum over one summary row per split then
determines whether each split starts inside a quoted field and how many records precede it. Only
multiline records are shuffled for reassembly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pubsync.functions import coalesce_zero
from pubsync.sources.storage import materialize

_SPLIT_COLUMNS = ["file", "split"]
_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",\r]*+)'
# An RFC 4180 record: quotes may only enclose an entire field, and embedded quotes are doubled.
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?\z"


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with their input split. One task reads a split, so ``place`` orders its lines."""
    return spark.read.text(path, lineSep="\n").select(
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
        F.expr("""octet_length(value) - octet_length(replace(value, '"')) AS quotes"""),
    )


def _add_record_numbers(lines_df: DataFrame) -> DataFrame:
    """Add the per-file ``record_no`` and the ``continues`` and ``leaves_open`` flags.

    The flags indicate whether a line starts or ends inside a quoted field, respectively.
    """
    running_window = (
        Window.partitionBy(*_SPLIT_COLUMNS)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_even = (F.sum("quotes").over(running_window) - F.col("quotes")) % 2 == 0
    running_counts = {
        "lines": F.count("*").over(running_window),
        "evens": F.count_if("is_even").over(running_window),
    }
    line_stats_df = materialize(
        lines_df.withColumn("is_even", is_even).withColumns(running_counts)
    )

    file_window = Window.partitionBy("file").orderBy("split")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    records_started = F.expr("IF(begins_inside, lines - evens, evens)")
    has_crlf = F.expr("bool_or(split = 0 AND lines = 1 AND endswith(line, '\\r'))")
    split_aggs = (F.sum("quotes"), F.max("lines"), F.max("evens"), has_crlf)
    split_stats_df = (
        line_stats_df.groupBy(*_SPLIT_COLUMNS)
        .agg(*split_aggs)
        .toDF(*_SPLIT_COLUMNS, "quotes", "lines", "evens", "has_returns")
        .withColumn("has_returns", F.first("has_returns").over(file_window))
        .withColumn(
            "begins_inside",
            coalesce_zero(F.sum("quotes").over(preceding_window)) % 2 == 1,
        )
        .withColumn(
            "records_before",
            coalesce_zero(F.sum(records_started).over(preceding_window)),
        )
        .withColumn(
            "is_unclosed", F.sum("quotes").over(Window.partitionBy("file")) % 2 == 1
        )
        .drop("quotes", "lines", "evens")
    )
    return line_stats_df.join(split_stats_df, _SPLIT_COLUMNS).select(
        "*",
        (F.col("records_before") + records_started).alias("record_no"),
        F.expr("is_even = begins_inside AS continues"),
        F.expr("continues = (quotes % 2 = 0) AS leaves_open"),
    )


def _has_valid_quoting(numbered_df: DataFrame) -> bool:
    """Check that quote counting is reliable; a stray quote would shift every later boundary."""
    balanced_line = F.expr(
        """concat(IF(continues, '"', ''), line, IF(leaves_open, '"', ''))"""
    )
    is_blank_header = F.expr("record_no = 1 AND NOT continues") & F.col("line").rlike(
        r"\A\s*\z"
    )
    has_mixed_endings = F.expr(
        "NOT has_returns AND NOT leaves_open AND endswith(line, '\\r')"
    )
    is_malformed = (
        F.col("is_unclosed")
        | is_blank_header
        | has_mixed_endings
        | ~balanced_line.rlike(_RECORD_PATTERN)
    )
    return numbered_df.where(is_malformed).isEmpty()


def read_csv_records(spark: SparkSession, path: str) -> DataFrame | None:
    """Return the raw text of each CSV ``record``, skipping headers and blank lines.

    Returns None if no file spans multiple splits, or if any file has irregular quoting or line
    endings. Such files must be read sequentially.
    """
    lines_df = _read_lines(spark, path)
    if lines_df.select("split").where("split > 0").isEmpty():
        return None
    if not _has_valid_quoting(numbered_df := _add_record_numbers(lines_df)):
        return None
    data_df = numbered_df.where("record_no > 1")
    is_multiline = F.expr("continues OR leaves_open")
    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "place", "line")))[
        "line"
    ]
    reassembled_df = (
        data_df.where(is_multiline)
        .groupBy("file", "record_no", "has_returns")
        .agg(F.array_join(sorted_lines, "\n").alias("line"))
    )
    # Match Spark's CSV reader: in CRLF files, normalize line breaks inside fields to LF.
    multiline_df = reassembled_df.selectExpr(
        "IF(has_returns, replace(line, '\\r\\n', '\\n'), line) AS line"
    )
    records_df = data_df.where(~is_multiline).select("line").union(multiline_df)
    return records_df.selectExpr("trim(TRAILING '\\r' FROM line) AS record").where(
        "record != ''"
    )
