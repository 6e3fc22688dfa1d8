"""Compare the results of each approximate job with the exact values."""

import bisect

from pubsync.plans import estimates
from pubsync.statements import expand_dependencies
from tests.compare import open_database, to_rows

DISTINCT_AUTHORS_SQL = """
    SELECT funder, coalesce(year, 0), count(DISTINCT author) FROM (
        SELECT lower(trim(funder_name, ' ')) AS funder,
            year(reporting_date) + (month(reporting_date) >= 10)::INT AS year,
            [lower(trim(last_name, ' ')), lower(trim(coalesce(first_name, ''), ' '))] AS author
        FROM publications JOIN grant_publication USING (pub_id) JOIN funding_grant USING (grant_id)
        JOIN publication_record USING (pub_id) JOIN record_person USING (record_id)
        WHERE lower(trim(property, ' ')) IN ('authors', 'associated-authors')
            AND last_name IS NOT NULL AND funder_name IS NOT NULL AND reporting_date IS NOT NULL)
    GROUP BY funder, ROLLUP (year)"""

EXACT_SENT_SQL = """-- uses: keyed_records, keyed_ledger
    SELECT record_id,
        CASE
            WHEN doi_key IN (SELECT doi_key FROM keyed_ledger)
                OR repo_key IN (SELECT repo_key FROM keyed_ledger) THEN 'sent'
            WHEN doi_key IS NULL AND repo_key IS NULL THEN 'keyless'
            ELSE 'unsent'
        END
    FROM keyed_records"""


def test_approx_author_counts_are_within_tolerance(spark, data_dir):
    exact_counts = {
        (funder, year): n
        for funder, year, n in open_database(data_dir)
        .sql(DISTINCT_AUTHORS_SQL)
        .fetchall()
    }
    rows = estimates.approx_authors_per_funder(spark, data_dir).collect()
    assert sorted((row.funder, row.fiscal_year) for row in rows) == sorted(exact_counts)
    for funder, year, approx_count in rows:
        assert (
            abs(approx_count - exact_counts[funder, year])
            <= 2 + 0.05 * exact_counts[funder, year]
        )


def test_file_size_quantiles_are_within_rank_error_bound(spark, data_dir):
    groups = open_database(data_dir).sql(
        """SELECT if(file_id ILIKE '%/supp/%', 'supplement', 'main'),
            coalesce(lower(file_extension), 'unknown'), list(file_size ORDER BY file_size)
        FROM record_file WHERE file_id IS NOT NULL AND file_size IS NOT NULL GROUP BY ALL"""
    )
    sizes_by_group = {
        (role, extension): sizes for role, extension, sizes in groups.fetchall()
    }
    rows = estimates.approx_file_size_quantiles(spark, data_dir).collect()
    assert len(rows) == len(sizes_by_group)
    for role, extension, file_count, total_bytes, *quantiles in rows:
        sizes = sizes_by_group[role, extension]
        assert (file_count, total_bytes) == (len(sizes), sum(sizes))
        for probability, size in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = range(sizes.index(size) + 1, bisect.bisect_right(sizes, size) + 1)
            assert (
                min(abs(rank - probability * file_count) for rank in ranks)
                <= 1 + file_count / 200
            )


def test_heavy_keys_have_at_least_one_percent_frequency(spark, data_dir):
    database, expected = open_database(data_dir), []
    for table, column in estimates.JOIN_KEYS:
        expected += database.sql(
            f"""SELECT '{table}.{column}', lower(rtrim({column}::VARCHAR, ' ')), count(*) FROM {table}
            WHERE {column} IS NOT NULL GROUP BY ALL
            HAVING 100 * count(*) >= (SELECT count({column}) FROM {table})"""
        ).fetchall()
    actual = estimates.approx_heavy_keys(spark, data_dir).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_sent_screen_has_no_false_negatives_and_bounded_size(spark, data_dir, tmp_path):
    database = open_database(data_dir)
    screened_rows = to_rows(
        estimates.approx_sent_screen(spark, data_dir, output=tmp_path / "summary")
    )
    exact_statuses = dict(database.sql(expand_dependencies(EXACT_SENT_SQL)).fetchall())
    flags = {status: [] for status in ("sent", "keyless", "unsent")}
    for row in screened_rows:
        flags[exact_statuses.pop(row["record_id"])].append(row["maybe_sent"])
    assert not exact_statuses and all(flags["sent"]) and not any(flags["keyless"])
    assert sum(flags["unsent"]) <= 2 + 0.01 * len(flags["unsent"])

    [(ledger_row_count,)] = database.sql(
        "SELECT count(*) FROM submission_ledger"
    ).fetchall()
    stored_bytes = sum(path.stat().st_size for path in (tmp_path / "summary").iterdir())
    assert stored_bytes <= 8 * ledger_row_count + 4096
