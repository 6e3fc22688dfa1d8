-- uses: new_publications, citation_fields, record_people, work_sponsors, record_supplements
SELECT n.pub_id, 'https://source.example.org/work/' || n.pub_id AS pub_url, n.title, n.pub_type,
    publication_status, n.doi, parent_title, c.reporting_date, c.publication_date,
    c.online_publication_date, record_id, abstract, n.repo_id, n.modified_when, public_url,
    concat('ark:/13030/', n.repo_id) AS ark, filename, file_extension, file_size, file_url,
    journal_name, c.volume, c.issue, report_number, c.conference_name, persons, sponsors,
    supplements
FROM new_publications n
JOIN publications USING (pub_id)
JOIN citation_fields c USING (pub_id)
JOIN work_sponsors USING (pub_id)
JOIN publication_record USING (record_id)
JOIN record_people USING (record_id)
JOIN record_supplements USING (record_id)
