-- Daily catch-up: each day after the archive's newest day through 2026-12-31 not
-- 'done' loads [day, next day]; an id goes to its earliest successful day.
WITH stored AS (SELECT gkg_record_id FROM stored_articles),
mark AS (SELECT max(published_at)::DATE AS d FROM stored_articles),
periods AS (
    SELECT t.d::DATE AS period_start, (t.d + INTERVAL 1 DAY)::DATE AS period_end
    FROM mark, generate_series((mark.d + INTERVAL 1 DAY)::TIMESTAMP, TIMESTAMP '2026-12-31',
                               INTERVAL 1 DAY) t(d)
    WHERE mark.d IS NOT NULL
      AND t.d::DATE NOT IN (SELECT day_start FROM daily_control WHERE status = 'done')),
{period_load}
{archive_rows}
