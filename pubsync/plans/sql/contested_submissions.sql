-- uses: deposited_files, ledger_matches, chosen_media_updates
SELECT registry_id, if(count(DISTINCT m.pub_id) = 1, 'several_files', 'several_works') AS cause,
    min(m.pub_id) AS lowest_pub_id, max(m.pub_id) AS highest_pub_id
FROM deposited_files d
JOIN ledger_matches m USING (pub_id)
JOIN chosen_media_updates sent USING (registry_id)
GROUP BY registry_id
HAVING bool_or(
    d.file_size != sent.file_size
    OR sent.filename NOT IN ('', 'None', 'Null')
        AND lower(rtrim(d.filename, ' ')) != lower(rtrim(sent.filename, ' ')))
