-- Mentions of CI locations in one-degree cells.
SELECT floor(m.lat)::INTEGER AS lat_cell, floor(m.long)::INTEGER AS lon_cell,
       count(*) AS n_mentions, count(DISTINCT gkg_record_id) AS n_articles
FROM (SELECT gkg_record_id, unnest(location_mentions) AS m FROM stored_articles)
WHERE m.lat IS NOT NULL AND m.long IS NOT NULL AND m.lat BETWEEN -90 AND 90
  AND m.long BETWEEN -180 AND 180 AND m.country_code = 'CI'
GROUP BY 1, 2
