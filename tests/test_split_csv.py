"""Tests for reading one CSV file in parallel splits, using synthetic edge-case and malformed data."""

import csv
import random

import pytest

from pubsync.sources.split_csv import read_csv_records
from pubsync.sources.text_files import read_csv_as_text
from tests.compare import assert_same_table

CSV_FRAGMENTS = [
    "plain",
    " ",
    ",",
    '"',
    '""',
    "\n",
    "\r\n",
    "\n\n",
    '",\n"',
    "\\",
    "Ünï",
    "#",
    "\0",
]


def make_edge_case_rows(count):
    rng = random.Random(count)
    fields = (
        "".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(5)))
        for _ in range(2 * count)
    )
    return [(next(fields), str(n), next(fields)) for n in range(count)]


def write(path, rows, line_end):
    header = ("a. note", "id", f"two{line_end}lines")
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_end).writerows([header, *rows])


@pytest.fixture
def read_both_ways(spark, settings):
    def read_and_compare(path):
        unsplit_table = read_csv_as_text(spark, path).toArrow()
        settings({"spark.sql.files.maxPartitionBytes": "700"})
        assert_same_table(read_csv_as_text(spark, path), unsplit_table)
        return unsplit_table

    return read_and_compare


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_split_read_matches_unsplit_read(spark, read_both_ways, tmp_path, line_end):
    multi_split_row = ("", "long", 'a "line",\n' * 400)
    write(
        tmp_path / "large.csv",
        [*make_edge_case_rows(300), multi_split_row, *make_edge_case_rows(90)],
        line_end,
    )
    write(
        tmp_path / "small.csv",
        [("short",), (), ("too", "many", "fields", "here")],
        line_end,
    )
    assert read_both_ways(tmp_path).num_rows == 393
    records_df = read_csv_records(spark, str(tmp_path))
    assert records_df.selectExpr("spark_partition_id()").distinct().count() > 1


@pytest.mark.parametrize(
    "line",
    ['a 5" disk,7,and a 3" one\n', '1,2,"never closed\n', "1,2,3\r4\n", "1,2,3\r\n"],
)
def test_malformed_file_falls_back_to_unsplit_read(
    spark, read_both_ways, tmp_path, line
):
    path = tmp_path / "list.csv"
    path.write_text("a,b,c\n" + "1,2,3\n" * 200 + line + "4,5,6\n" * 200, newline="")
    read_both_ways(path)
    assert read_csv_records(spark, str(path)) is None
