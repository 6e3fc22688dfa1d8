WITH urls AS (
    SELECT * FROM (SELECT registry_id, unnest(identifiers).value AS url FROM registry_record)
    WHERE contains(url, 'https://repo.example.org/item/')
    UNION
    SELECT registry_id, site_url FROM registry_record
    UNION
    SELECT registry_id, nullif(file.url, '') FROM (
        SELECT registry_id, unnest(element.files) AS file
        FROM (SELECT registry_id, unnest(media) AS element FROM registry_record))
)
SELECT registry_id, coalesce(list(url ORDER BY url) FILTER (url IS NOT NULL), []) AS urls
FROM urls GROUP BY registry_id
