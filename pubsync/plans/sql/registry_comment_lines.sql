-- uses: comment_entries
SELECT registry_id, line_no,
    CASE state WHEN 'I' THEN 'INFO' WHEN 'O' THEN 'OPEN ISSUE' WHEN 'C' THEN 'CLOSED ISSUE'
        ELSE '???' END AS state_label,
    format('[{}] [{}] :: {}',
        coalesce(replace(string_split(string_split(date_added, '+')[1], '.')[1], 'T', ' '), 'None'),
        state_label, coalesce(text, '')) AS line
FROM comment_entries
