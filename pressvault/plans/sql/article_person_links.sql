-- One row per article and distinct person name.
SELECT DISTINCT gkg_record_id, unnest(person_names) AS person_name FROM stored_articles
