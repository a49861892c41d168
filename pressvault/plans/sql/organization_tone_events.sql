-- Dates on which the mean tone of an organization's articles (2 or more) lies at least two standard
-- errors from that of its articles (10 or more) of the 365 days before.
WITH names AS (
    SELECT DISTINCT gkg_record_id, published_at::DATE AS date, tone_avg AS tone, {name_key} AS name_key
    FROM (SELECT *, unnest(organization_names) AS value FROM stored_articles
          WHERE published_at IS NOT NULL AND tone_avg IS NOT NULL)
    WHERE {name_key} <> ''),
days AS (SELECT name_key, date, count(*) AS n_articles, avg(tone) AS mean_tone FROM names GROUP BY ALL HAVING count(*) >= 2),
compared AS (
    SELECT d.name_key, d.date, d.n_articles, d.mean_tone, count(*) AS n_history, avg(h.tone) AS expected_tone,
           stddev_samp(h.tone) AS s
    FROM days d JOIN names h ON h.name_key = d.name_key AND h.date < d.date AND h.date >= d.date - 365
    GROUP BY ALL HAVING count(*) >= 10 AND max(h.tone) > min(h.tone))
SELECT name_key, date, n_articles, mean_tone, n_history, expected_tone,
       (mean_tone - expected_tone) / (s / sqrt(n_articles)) AS deviation
FROM compared WHERE abs((mean_tone - expected_tone) / (s / sqrt(n_articles))) >= 2
