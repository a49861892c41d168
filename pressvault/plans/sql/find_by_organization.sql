-- Articles naming the most frequent organization (ties: smallest name).
WITH top AS (
    SELECT v FROM (SELECT DISTINCT gkg_record_id, unnest(organization_names) AS v FROM stored_articles)
    GROUP BY v ORDER BY count(*) DESC, v LIMIT 1)
SELECT * FROM stored_articles WHERE list_contains(organization_names, (SELECT v FROM top))
