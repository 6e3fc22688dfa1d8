-- uses: metadata_updates, citation_fields, record_people, work_sponsors, record_supplements
SELECT registry_id, sent_repo_id, u.pub_id,
    'https://source.example.org/work/' || u.pub_id AS pub_url, u.title, u.pub_type,
    publication_status, u.doi, parent_title, c.reporting_date, c.publication_date,
    c.online_publication_date, record_id, abstract, u.repo_id, u.modified_when, public_url,
    concat('ark:/13030/', u.repo_id) AS ark, filename, file_extension, file_size, file_url,
    journal_name, c.volume, c.issue, report_number, p.conference_name, persons, sponsors,
    supplements
FROM metadata_updates u
JOIN publications p USING (pub_id)
JOIN citation_fields c USING (pub_id)
JOIN work_sponsors USING (pub_id)
JOIN publication_record USING (record_id)
JOIN record_people USING (record_id)
JOIN record_supplements USING (record_id)
