-- The monthly category table after the daily catch-up, for the months that gained articles.
WITH stored AS (SELECT gkg_record_id FROM stored_articles),
mark AS (SELECT max(published_at)::DATE AS d FROM stored_articles),
periods AS (
    SELECT t.d::DATE AS period_start, (t.d + INTERVAL 1 DAY)::DATE AS period_end
    FROM mark, generate_series((mark.d + INTERVAL 1 DAY)::TIMESTAMP, TIMESTAMP '2026-12-31',
                               INTERVAL 1 DAY) t(d)
    WHERE mark.d IS NOT NULL
      AND t.d::DATE NOT IN (SELECT day_start FROM daily_control WHERE status = 'done')),
{period_load},
appended AS ({archive_rows}),
articles AS (
    SELECT gkg_record_id, date_trunc('month', published_at)::DATE AS month, tone_avg, theme_codes, organization_names, added
    FROM (SELECT gkg_record_id, published_at, tone_avg, theme_codes, organization_names, 0 AS added FROM stored_articles
          UNION ALL
          SELECT gkg_record_id, published_at, tone_avg, theme_codes, organization_names, 1 FROM appended)
    WHERE published_at IS NOT NULL),
months AS (SELECT month, count(*) AS n FROM articles GROUP BY month HAVING sum(added) > 0),
tags AS (
    SELECT DISTINCT v.gkg_record_id, r.category
    FROM (SELECT gkg_record_id, 'theme' AS kind, unnest(theme_codes) AS term FROM articles
          UNION ALL
          SELECT gkg_record_id, 'organization', unnest(organization_names) FROM articles) v
    JOIN view_rules r ON r.kind = v.kind AND r.term = v.term)
SELECT category, month, count(*) AS n_articles, avg(tone_avg) AS mean_tone, count(*) / any_value(n) AS share,
       sum(added)::BIGINT AS n_added
FROM tags JOIN articles USING (gkg_record_id) JOIN months USING (month)
GROUP BY category, month
