-- Distinct places (NULL equal to NULL) with mention and article counts.
SELECT m.location_type, m.name, m.country_code, m.adm1_code, m.adm2_code, m.feature_id,
       count(*) AS n_mentions, count(DISTINCT gkg_record_id) AS n_articles
FROM (SELECT gkg_record_id, unnest(location_mentions) AS m FROM stored_articles)
GROUP BY ALL
