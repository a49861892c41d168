-- Tone statistics per outlet and month.
SELECT media_outlet AS outlet, date_trunc('month', published_at)::DATE AS month,
       count(*) AS n_articles, avg(tone_avg) AS mean_tone, stddev_samp(tone_avg) AS sd_tone,
       min(tone_avg) AS min_tone, max(tone_avg) AS max_tone
FROM stored_articles
WHERE published_at IS NOT NULL AND media_outlet IS NOT NULL AND tone_avg IS NOT NULL
GROUP BY 1, 2
