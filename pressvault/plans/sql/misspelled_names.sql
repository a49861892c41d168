-- Pairs of name keys of one kind that are one edit apart, with the articles holding each.
WITH counts AS (
    SELECT kind, {name_key} AS name, count(DISTINCT gkg_record_id) AS n
    FROM (SELECT gkg_record_id, 'organization' AS kind, unnest(organization_names) AS value FROM stored_articles
          UNION ALL
          SELECT gkg_record_id, 'person', unnest(person_names) FROM stored_articles)
    WHERE {name_key} <> '' GROUP BY ALL),
pairs AS (
    SELECT a.kind, a.name AS rare_name, b.name AS common_name, a.n AS n_rare, b.n AS n_common
    FROM counts a JOIN counts b ON a.kind = b.kind AND (a.n < b.n OR (a.n = b.n AND a.name > b.name))
    WHERE abs(length(a.name) - length(b.name)) <= 1)
SELECT * FROM pairs
WHERE list_bool_or(list_transform(range(length(common_name) + 1), lambda i:
    (length(rare_name) = length(common_name)
     AND substr(rare_name, 1, i::INT) || substr(rare_name, i::INT + 2) = substr(common_name, 1, i::INT) || substr(common_name, i::INT + 2))
    OR (length(rare_name) + 1 = length(common_name)
        AND rare_name = substr(common_name, 1, i::INT) || substr(common_name, i::INT + 2))
    OR (length(rare_name) = length(common_name) + 1
        AND common_name = substr(rare_name, 1, i::INT) || substr(rare_name, i::INT + 2))))
