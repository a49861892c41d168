-- Per month and theme code: curated articles carrying it and their mean tone.
WITH winners AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY gkgrecordid ORDER BY {completeness_order}) AS rn
        FROM feed_records WHERE {relevant})
    WHERE rn = 1 AND gkgrecordid IS NOT NULL),
curated AS ({archive_rows})
SELECT date_trunc('month', published_at)::DATE AS month, theme_code,
       count(*) AS n_articles, avg(tone_avg) AS mean_tone
FROM (SELECT published_at, tone_avg, unnest(theme_codes) AS theme_code FROM curated
      WHERE published_at IS NOT NULL)
GROUP BY 1, 2
