-- uses: deposited_files
SELECT file_url, split_part(file_url, '/', -1) AS upload_name, http_status,
    octet_length(file_bytes) AS byte_count, md5(file_bytes) AS md5,
    CASE
        WHEN d.file_url IS NULL THEN 'missing'
        WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
        WHEN file_bytes IS NULL OR NOT starts_with(hex(file_bytes), hex('%PDF-')) THEN 'not_pdf'
        WHEN NOT regexp_matches(right(hex(file_bytes), 2048), '^(..)*' || hex('%%EOF'))
            THEN 'truncated'
        ELSE 'ok'
    END AS verdict
FROM (SELECT DISTINCT file_url FROM deposited_files) LEFT JOIN file_download d USING (file_url)
