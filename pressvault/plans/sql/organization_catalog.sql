-- Organization names with article counts, first and last appearance.
SELECT v AS organization_name, count(*) AS n_articles, min(published_at) AS first_seen,
       max(published_at) AS last_seen
FROM (SELECT DISTINCT gkg_record_id, published_at, unnest(organization_names) AS v FROM stored_articles)
GROUP BY v
