-- Archive rows tagged 'mining'.
SELECT * FROM stored_articles s
WHERE EXISTS (SELECT 1 FROM view_rules r WHERE r.category = 'mining' AND (
    (r.kind = 'theme' AND list_contains(s.theme_codes, r.term)) OR
    (r.kind = 'organization' AND list_contains(s.organization_names, r.term))))
