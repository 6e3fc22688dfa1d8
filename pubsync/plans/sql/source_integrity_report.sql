WITH links (child_table, child_column) AS (VALUES
    ('publication_record', 'pub_id'), ('grant_publication', 'pub_id'),
    ('publication_user', 'pub_id'), ('record_file', 'record_id'), ('record_person', 'record_id'),
    ('grant_publication', 'grant_id'), ('publication_user', 'user_id')
), children (child_table, child_column, id, whole_row) AS (
    SELECT 'publication_record', 'pub_id', pub_id, to_json(t) FROM publication_record t
    UNION ALL SELECT 'grant_publication', 'pub_id', pub_id, to_json(t) FROM grant_publication t
    UNION ALL SELECT 'publication_user', 'pub_id', pub_id, to_json(t) FROM publication_user t
    UNION ALL SELECT 'record_file', 'record_id', record_id, to_json(t) FROM record_file t
    UNION ALL SELECT 'record_person', 'record_id', record_id, to_json(t) FROM record_person t
    UNION ALL SELECT 'grant_publication', 'grant_id', grant_id, to_json(t) FROM grant_publication t
    UNION ALL SELECT 'publication_user', 'user_id', user_id, to_json(t) FROM publication_user t
), parents (child_column, id) AS (
    SELECT 'pub_id', pub_id FROM publications
    UNION ALL SELECT 'record_id', record_id FROM publication_record
    UNION ALL SELECT 'grant_id', grant_id FROM funding_grant
    UNION ALL SELECT 'user_id', user_id FROM staff_user
), families AS (
    SELECT child_table, child_column, id, count(*) AS members, count(DISTINCT whole_row) AS kinds,
        count(parents.id) > 0 AS has_parent
    FROM children LEFT JOIN parents USING (child_column, id) GROUP BY ALL
)
SELECT child_table, child_column,
    coalesce(sum(members), 0)::BIGINT AS child_rows,
    coalesce(sum(members - kinds), 0)::BIGINT AS repeated_rows,
    coalesce(sum(members) FILTER (NOT has_parent), 0)::BIGINT AS dangling_rows,
    (SELECT count(*) FROM parents WHERE parents.child_column = links.child_column)
        - count(*) FILTER (has_parent) AS childless_parents,
    coalesce(max(members), 0) AS max_children
FROM links LEFT JOIN families USING (child_table, child_column)
GROUP BY child_table, child_column
