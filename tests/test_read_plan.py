"""Tests for read partition predicates, evaluated on the sample tables with in-process DuckDB."""

import duckdb
import pytest
from hypothesis import strategies as st

from pubsync.plans.staging import source_read_plan
from pubsync.sources.schemas import LEDGER_TABLE, SOURCE_TABLES
from tests.compare import open_database

ID_STRATEGY = st.none() | st.integers(-3, 3) | st.integers(-(2**63) + 1, 2**63 - 1)
ROWS_STRATEGY = st.lists(st.tuples(ID_STRATEGY, ID_STRATEGY), max_size=30)


def sizes(database, table, predicates):
    """Assert that every row matches exactly one predicate and return row counts per partition."""
    flags = [f"coalesce({predicate}, false)::INT" for predicate in predicates]
    assert database.sql(f"FROM {table} WHERE {' + '.join(flags)} != 1").fetchall() == []
    sums = ", ".join(f"coalesce(sum({flag}), 0)" for flag in flags)
    return list(database.sql(f"SELECT {sums} FROM {table}").fetchall()[0])


def test_sample_tables_are_partitioned_evenly(spark, sample_dir):
    partitions = source_read_plan(spark, sample_dir, 12).collect()
    database = open_database(sample_dir)
    for table in (*SOURCE_TABLES, LEDGER_TABLE):
        row_counts = {
            row.predicate: row.row_count
            for row in partitions
            if row.table_name == table
        }
        assert sizes(database, table, row_counts) == list(row_counts.values())
        assert max(row_counts.values()) <= 1.15 * sum(row_counts.values()) / 12
