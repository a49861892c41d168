-- Article x category with the distinct matching terms.
WITH v AS (
    SELECT gkg_record_id, 'theme' AS kind, unnest(theme_codes) AS term FROM stored_articles
    UNION ALL
    SELECT gkg_record_id, 'organization' AS kind, unnest(organization_names) AS term FROM stored_articles
)
SELECT v.gkg_record_id, r.category, list_sort(list_distinct(list(v.term))) AS matched_terms
FROM v JOIN view_rules r ON r.kind = v.kind AND r.term = v.term
GROUP BY 1, 2
