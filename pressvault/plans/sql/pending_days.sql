-- Days after the newest article's day through 2026-12-31 without a 'done' row.
WITH mark AS (SELECT max(published_at)::DATE AS d FROM stored_articles)
SELECT t.day::DATE AS day_start, (t.day + INTERVAL 1 DAY)::DATE AS day_end
FROM mark, range((SELECT d FROM mark) + INTERVAL 1 DAY, DATE '2027-01-01', INTERVAL 1 DAY) t(day)
WHERE mark.d IS NOT NULL
  AND t.day::DATE NOT IN (SELECT day_start FROM daily_control WHERE status = 'done')
