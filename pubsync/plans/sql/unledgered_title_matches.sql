WITH records AS (
    SELECT registry_id, list_distinct(regexp_extract_all(lower(title), '[\p{L}\p{Nd}]+')) AS words
    FROM registry_record ANTI JOIN submission_ledger USING (registry_id)
), works AS (
    SELECT pub_id, list_distinct(regexp_extract_all(lower(title), '[\p{L}\p{Nd}]+')) AS words
    FROM publications
)
SELECT registry_id, pub_id, count(*) / (r.size + w.size - count(*)) AS similarity
FROM (SELECT registry_id, len(words) AS size, unnest(words) AS word FROM records) r
JOIN (SELECT pub_id, len(words) AS size, unnest(words) AS word FROM works) w USING (word)
GROUP BY registry_id, pub_id, r.size, w.size
HAVING 5 * count(*) >= 4 * (r.size + w.size - count(*))
