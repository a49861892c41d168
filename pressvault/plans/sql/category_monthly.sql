-- Per category and month: tagged articles, their mean tone, share of the month.
WITH v AS (
    SELECT gkg_record_id, 'theme' AS kind, unnest(theme_codes) AS term FROM stored_articles
    UNION ALL
    SELECT gkg_record_id, 'organization' AS kind, unnest(organization_names) AS term FROM stored_articles
), tags AS (
    SELECT DISTINCT v.gkg_record_id, r.category
    FROM v JOIN view_rules r ON r.kind = v.kind AND r.term = v.term
), dated AS (
    SELECT gkg_record_id, tone_avg, date_trunc('month', published_at)::DATE AS month
    FROM stored_articles WHERE published_at IS NOT NULL
), tot AS (SELECT month, count(*) AS n FROM dated GROUP BY month)
SELECT t.category, d.month, count(*) AS n_articles, avg(d.tone_avg) AS mean_tone,
       count(*) / any_value(tot.n)::DOUBLE AS share
FROM tags t JOIN dated d USING (gkg_record_id) JOIN tot USING (month)
GROUP BY 1, 2
