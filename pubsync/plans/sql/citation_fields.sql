-- uses: current_record_rows
SELECT pub_id,
    coalesce(canonical_journal_title, journal) AS journal_name,
    coalesce(p.volume, r.volume) AS volume,
    coalesce(p.issue, r.issue) AS issue,
    CASE WHEN regexp_matches(upper(pub_number), 'LBN?L') THEN pub_number END AS report_number,
    CASE WHEN lower(rtrim(pub_type, ' ')) IN ('report', 'poster', 'conference papers')
        THEN coalesce(p.conference_name, (
            SELECT other.conference_name FROM publication_record other
            WHERE other.pub_id = p.pub_id AND other.conference_name IS NOT NULL
            ORDER BY other.record_id DESC LIMIT 1))
    END AS conference_name,
    strftime(reporting_date, '%m/%d/%Y') AS reporting_date,
    strftime(publication_date, '%m/%d/%Y') AS publication_date,
    strftime(online_publication_date, '%m/%d/%Y') AS online_publication_date
FROM publications p JOIN current_record_rows r USING (pub_id)
