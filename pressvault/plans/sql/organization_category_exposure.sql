-- Per organization, year and category of a theme rule: its articles, those in the category, their tone.
WITH names AS (
    SELECT DISTINCT gkg_record_id, year(published_at)::INTEGER AS year, tone_avg, {name_key} AS name_key
    FROM (SELECT *, unnest(organization_names) AS value FROM stored_articles WHERE published_at IS NOT NULL)
    WHERE {name_key} <> ''),
tagged AS (
    SELECT DISTINCT a.gkg_record_id, r.category
    FROM (SELECT gkg_record_id, unnest(theme_codes) AS term FROM stored_articles) a
    JOIN view_rules r ON r.kind = 'theme' AND r.term = a.term)
SELECT name_key, year, category, any_value(n_articles) AS n_articles, count(*) AS n_tagged,
       count(*) / any_value(n_articles) AS share, avg(tone_avg) AS mean_tone
FROM names JOIN tagged USING (gkg_record_id)
JOIN (SELECT name_key, year, count(*) AS n_articles FROM names GROUP BY ALL) USING (name_key, year)
GROUP BY ALL
