-- Person and organization held together by at least 5 articles.
WITH p AS (SELECT DISTINCT gkg_record_id, published_at, unnest(person_names) AS v FROM stored_articles),
o AS (SELECT DISTINCT gkg_record_id, unnest(organization_names) AS v FROM stored_articles)
SELECT p.v AS person_name, o.v AS organization_name, count(*) AS n_both, min(p.published_at) AS first_seen
FROM p JOIN o USING (gkg_record_id)
GROUP BY 1, 2 HAVING count(*) >= 5
