tags AS (
    SELECT DISTINCT v.gkg_record_id, r.category
    FROM (SELECT gkg_record_id, 'theme' AS kind, unnest(theme_codes) AS term FROM stored_articles
          UNION ALL
          SELECT gkg_record_id, 'organization', unnest(organization_names) FROM stored_articles) v
    JOIN view_rules r ON r.kind = v.kind AND r.term = v.term)
