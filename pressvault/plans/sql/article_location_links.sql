-- One row per location mention with its 1-based position.
SELECT gkg_record_id, i::INTEGER AS position, m.location_type, m.name, m.country_code,
       m.adm1_code, m.adm2_code, m.lat, m.long, m.feature_id, m.char_offset
FROM (SELECT gkg_record_id, unnest(range(1, len(location_mentions) + 1)) AS i,
             unnest(location_mentions) AS m
      FROM stored_articles WHERE location_mentions IS NOT NULL)
