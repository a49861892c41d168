-- Themes over-represented among each category's tagged articles (min 10).
WITH v AS (
    SELECT gkg_record_id, 'theme' AS kind, unnest(theme_codes) AS term FROM stored_articles
    UNION ALL
    SELECT gkg_record_id, 'organization' AS kind, unnest(organization_names) AS term FROM stored_articles
), tags AS (
    SELECT DISTINCT v.gkg_record_id, r.category
    FROM v JOIN view_rules r ON r.kind = v.kind AND r.term = v.term
), th AS (SELECT DISTINCT gkg_record_id, unnest(theme_codes) AS theme_code FROM stored_articles),
nt AS (SELECT category, count(*) AS n_tagged FROM tags GROUP BY 1),
nth AS (SELECT theme_code, count(*) AS n_theme FROM th GROUP BY 1),
both_ AS (SELECT category, theme_code, count(*) AS n_both FROM tags JOIN th USING (gkg_record_id)
          GROUP BY 1, 2 HAVING count(*) >= 10)
SELECT b.category, b.theme_code, b.n_both, nt.n_tagged, nth.n_theme,
       (b.n_both / nt.n_tagged::DOUBLE) / (nth.n_theme / (SELECT count(*) FROM stored_articles)::DOUBLE) AS lift,
       EXISTS (SELECT 1 FROM view_rules r WHERE r.kind = 'theme' AND r.category = b.category
               AND r.term = b.theme_code) AS in_rules
FROM both_ b JOIN nt USING (category) JOIN nth USING (theme_code)
