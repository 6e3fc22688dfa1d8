"""Small test corpora. All texts are synthetic, including the junk and malformed ones."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "a",
    "Two WORDS",
    "  padded,  with\tall\nkinds\r\nof\vspace\f ",
    "ÄÖÜ straße ΑΣ İstanbul e\u0301 \u0301x ﬁ Ａ",
    "no\u00a0break\u2003em\u0085next\x1cfile\x00null",
    "数据没有空格也可以分词🙂🙂 \U0010ffff",
    "it's we'll 'tis 12345 3.14 a\u2581b <s> </s> <0x41>",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext|",
    "a" * 3_000,
    "again " * 500,
]

_SYLLABLES = "an be co di er fa go hu in jo ka le mi no or pa re st th un".split()


def prose(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    )
    return " ".join(
        rng.choice(["the", "of", word, word, word + "."]) for word in random_words
    )


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) pairs.

    Every fifth row has null lang, source and n_chars.
    """
    full_rows = [
        (
            doc_id,
            text,
            *(("en", f"s{n % 2}", len(text or "")) if n % 5 else (None,) * 3),
        )
        for n, (doc_id, text) in enumerate(rows)
    ]
    return table(spark, full_rows, DOCUMENTS_SCHEMA)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge-case texts, a very long text, duplicate rows, an ID collision and null IDs."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (100, prose(100, words=30_000)),
        *[(101, prose(101))] * 3,
        (102, prose(102)),
        (102, prose(103)),
        (None, prose(104)),
        (None, None),
    ]


def add_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns that collide with operators' internal column names, and one that needs quoting."""
    column_names = (
        "row",
        "_route",
        "_place",
        "count",
        "rank",
        "input_0",
        "odd.name",
        *extra_names,
    )
    return df.withColumns(
        {name: F.create_map(F.lit(1), F.lit(name)) for name in column_names}
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def collect_sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
