-- uses: comment_entries
WITH dated AS (
    SELECT *, epoch_us(try_cast(date_added AS TIMESTAMPTZ)) AS micros FROM comment_entries
    WHERE regexp_full_match(date_added, '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)')
)
SELECT registry_id, count(*) AS open_comments, make_timestamp(min(micros)) AS open_since,
    (DATE '2025-09-15' - open_since::DATE)::INT AS days_open
FROM dated raised
WHERE state = 'O' AND micros IS NOT NULL AND NOT EXISTS (
    FROM dated closed
    WHERE closed.registry_id = raised.registry_id AND closed.state = 'C' AND (
        closed.micros > raised.micros
        OR closed.micros = raised.micros AND closed.line_no > raised.line_no))
GROUP BY registry_id
