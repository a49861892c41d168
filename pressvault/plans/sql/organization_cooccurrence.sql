-- Organization pairs named together by at least 5 articles.
WITH o AS (SELECT DISTINCT gkg_record_id, unnest(organization_names) AS v FROM stored_articles)
SELECT a.v AS org_a, b.v AS org_b, count(*) AS n_both
FROM o a JOIN o b ON a.gkg_record_id = b.gkg_record_id AND a.v < b.v
GROUP BY 1, 2 HAVING count(*) >= 5
