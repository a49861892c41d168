-- Location mentions per country code and month.
SELECT m.country_code AS country_code, month, count(*) AS n_mentions,
       count(DISTINCT gkg_record_id) AS n_articles
FROM (SELECT gkg_record_id, date_trunc('month', published_at)::DATE AS month,
             unnest(location_mentions) AS m
      FROM stored_articles WHERE published_at IS NOT NULL)
GROUP BY 1, 2
