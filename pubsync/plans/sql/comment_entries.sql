-- uses: last_replies
SELECT registry_id, line_no::INT AS line_no,
    CASE json_type(entry, '$.state') WHEN 'VARCHAR' THEN entry ->> '$.state' END AS state,
    CASE json_type(entry, '$.date_added') WHEN 'VARCHAR' THEN entry ->> '$.date_added'
    END AS date_added,
    CASE json_type(entry, '$.comments[0].text') WHEN 'VARCHAR' THEN entry ->> '$.comments[0].text'
    END AS text
FROM (
    SELECT registry_id, unnest(entries) AS entry, unnest(range(len(entries))) AS line_no
    FROM (SELECT *, json_extract(document, '$[*]') AS entries FROM last_replies)
    WHERE stage = 'comment_lookup')
