WITH links AS (
    SELECT record_id, file_extension,
        concat('https://repo.example.org/content/', repo_id, '/supp/', filename) AS url
    FROM publication_record JOIN record_file USING (record_id)
    WHERE file_id ILIKE '%/supp/%'
)
SELECT record_id, coalesce(supplements, []) AS supplements
FROM publication_record LEFT JOIN (
    SELECT record_id,
        list(struct_pack(url, file_extension) ORDER BY url, file_extension NULLS FIRST) supplements
    FROM links GROUP BY record_id
) USING (record_id)
