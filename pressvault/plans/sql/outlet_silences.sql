-- Active periods of each outlet: a gap of more than 5 times its median gap ends one.
WITH dates AS (
    SELECT media_outlet AS outlet, published_at::DATE AS date, count(*) AS n FROM stored_articles
    WHERE published_at IS NOT NULL AND media_outlet IS NOT NULL GROUP BY ALL),
gaps AS (SELECT *, date - lag(date) OVER (PARTITION BY outlet ORDER BY date) AS gap FROM dates),
usual AS (SELECT outlet, median(gap)::DOUBLE AS usual_gap FROM gaps GROUP BY outlet),
numbered AS (
    SELECT *, count(*) FILTER (gap > 5 * usual_gap) OVER (PARTITION BY outlet ORDER BY date) AS period
    FROM gaps JOIN usual USING (outlet)),
periods AS (
    SELECT outlet, usual_gap, period, min(date) AS first_date, max(date) AS last_date, sum(n)::BIGINT AS n_articles
    FROM numbered GROUP BY ALL),
followed AS (SELECT *, lead(first_date) OVER (PARTITION BY outlet ORDER BY period) AS after FROM periods)
SELECT outlet, first_date, last_date, n_articles, usual_gap,
       (coalesce(after, (SELECT max(date) FROM dates)) - last_date)::INTEGER AS silent_days, after IS NOT NULL AS resumed
FROM followed
