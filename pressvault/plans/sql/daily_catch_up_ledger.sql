-- The daily ledger after the catch-up, folded as for the monthly ledger.
WITH stored AS (SELECT gkg_record_id FROM stored_articles),
mark AS (SELECT max(published_at)::DATE AS d FROM stored_articles),
periods AS (
    SELECT t.d::DATE AS period_start, (t.d + INTERVAL 1 DAY)::DATE AS period_end
    FROM mark, generate_series((mark.d + INTERVAL 1 DAY)::TIMESTAMP, TIMESTAMP '2026-12-31',
                               INTERVAL 1 DAY) t(d)
    WHERE mark.d IS NOT NULL
      AND t.d::DATE NOT IN (SELECT day_start FROM daily_control WHERE status = 'done')),
{period_load}
SELECT coalesce(l.day_start, o.period_start) AS day_start,
       CASE WHEN o.period_start IS NULL THEN l.status WHEN o.ok THEN 'done' ELSE 'error' END AS status,
       CASE WHEN o.period_start IS NULL THEN l.rows_loaded WHEN o.ok THEN o.n
            ELSE coalesce(l.rows_loaded, 0) END AS rows_loaded,
       coalesce(l.processed_at, TIMESTAMP '2027-01-01 00:00:00') AS processed_at
FROM daily_control l FULL OUTER JOIN outcomes o ON l.day_start = o.period_start
