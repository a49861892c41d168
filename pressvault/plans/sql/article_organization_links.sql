-- One row per article and distinct organization name.
SELECT DISTINCT gkg_record_id, unnest(organization_names) AS organization_name FROM stored_articles
