-- Mean tone per theme beside the overall mean.
WITH t AS (SELECT DISTINCT gkg_record_id, tone_avg, unnest(theme_codes) AS theme_code
           FROM stored_articles WHERE tone_avg IS NOT NULL)
SELECT theme_code, count(*) AS n_articles, avg(tone_avg) AS mean_tone,
       avg(tone_avg) - (SELECT avg(tone_avg) FROM stored_articles WHERE tone_avg IS NOT NULL) AS tone_gap
FROM t GROUP BY theme_code
