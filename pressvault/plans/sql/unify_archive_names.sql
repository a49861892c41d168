-- The archive with each organization and person under its commonest spelling.
WITH spelled AS (
    SELECT kind, value, {name_key} AS name_key, count(DISTINCT gkg_record_id) AS n
    FROM (SELECT gkg_record_id, 'o' AS kind, unnest(organization_names) AS value FROM stored_articles
          UNION ALL
          SELECT gkg_record_id, 'p', unnest(person_names) FROM stored_articles)
    GROUP BY ALL),
forms AS (SELECT kind, value, min_by(value, (-n, value)) OVER (PARTITION BY kind, name_key) AS canonical FROM spelled),
lists AS (
    SELECT gkg_record_id, kind, list_sort(list_distinct(list(canonical))) AS names
    FROM (SELECT gkg_record_id, 'o' AS kind, unnest(organization_names) AS value FROM stored_articles
          UNION ALL
          SELECT gkg_record_id, 'p', unnest(person_names) FROM stored_articles)
    JOIN forms USING (kind, value) GROUP BY ALL)
SELECT a.* REPLACE (coalesce(o.names, []) AS organization_names, coalesce(p.names, []) AS person_names)
FROM stored_articles a
LEFT JOIN lists o ON o.gkg_record_id = a.gkg_record_id AND o.kind = 'o'
LEFT JOIN lists p ON p.gkg_record_id = a.gkg_record_id AND p.kind = 'p'
