-- uses: current_records
WITH surnames AS (
    SELECT DISTINCT pub_id, record_id, lower(trim(last_name, ' ')) AS surname
    FROM record_person JOIN publication_record USING (record_id) WHERE surname != ''
), elsewhere AS (
    SELECT pub_id, surname FROM surnames
    EXCEPT
    SELECT pub_id, surname FROM surnames SEMI JOIN current_records USING (record_id)
)
SELECT * FROM (
    SELECT pub_id, record_id,
        count(*) FILTER (person_index < 500) AS kept, count(p.record_id) - kept AS cut,
        (SELECT count(*) FROM elsewhere e WHERE e.pub_id = c.pub_id) AS only_elsewhere
    FROM current_records c LEFT JOIN record_person p USING (record_id)
    GROUP BY pub_id, record_id)
WHERE cut > 0 OR only_elsewhere > 0
