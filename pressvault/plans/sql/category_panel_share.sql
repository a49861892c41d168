-- Monthly share of each category among outlets with articles in every year, and among all.
WITH {article_tags},
dated AS (
    SELECT gkg_record_id, media_outlet, date_trunc('month', published_at)::DATE AS month, year(published_at) AS year
    FROM stored_articles WHERE published_at IS NOT NULL),
panel AS (
    SELECT media_outlet FROM dated WHERE media_outlet IS NOT NULL GROUP BY media_outlet
    HAVING count(DISTINCT year) = (SELECT count(DISTINCT year) FROM dated)),
marked AS (SELECT *, media_outlet IS NOT NULL AND media_outlet IN (SELECT media_outlet FROM panel) AS in_panel FROM dated)
SELECT c.category, m.month, count(*) FILTER (in_panel) AS n_panel,
       count(*) FILTER (in_panel AND t.category IS NOT NULL) AS n_tagged,
       count(*) FILTER (in_panel AND t.category IS NOT NULL) / count(*) FILTER (in_panel) AS panel_share,
       count(t.category) / count(*) AS all_share
FROM marked m CROSS JOIN (SELECT DISTINCT category FROM view_rules) c
LEFT JOIN tags t ON t.gkg_record_id = m.gkg_record_id AND t.category = c.category
GROUP BY ALL HAVING count(*) FILTER (in_panel) > 0
