-- One row per article and distinct theme code.
SELECT DISTINCT gkg_record_id, unnest(theme_codes) AS theme_code FROM stored_articles
