-- Articles that each rule matches, that only it matches in its category, and that are in others.
WITH hits AS (
    SELECT DISTINCT v.gkg_record_id, r.category, r.kind, r.term
    FROM (SELECT gkg_record_id, 'theme' AS kind, unnest(theme_codes) AS term FROM stored_articles
          UNION ALL
          SELECT gkg_record_id, 'organization', unnest(organization_names) FROM stored_articles) v
    JOIN view_rules r ON r.kind = v.kind AND r.term = v.term),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY gkg_record_id, category) AS here, count(*) OVER (PARTITION BY gkg_record_id) AS anywhere
    FROM hits)
SELECT r.rule_id, r.category, r.kind, r.term, count(h.gkg_record_id) AS n_articles,
       count(*) FILTER (h.here = 1) AS n_only, count(*) FILTER (h.anywhere > h.here) AS n_shared,
       (SELECT count(DISTINCT gkg_record_id) FROM hits t WHERE t.category = r.category) AS n_tagged
FROM view_rules r LEFT JOIN counted h ON h.category = r.category AND h.kind = r.kind AND h.term = r.term
GROUP BY ALL
