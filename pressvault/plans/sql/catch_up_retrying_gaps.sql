-- Daily catch-up that also retries 'error' days before the high-water mark: the
-- days after the archive's newest day through 2026-12-31 not 'done', plus the
-- earlier 'error' days; each loads [day, next day].
WITH stored AS (SELECT gkg_record_id FROM stored_articles),
mark AS (SELECT max(published_at)::DATE AS d FROM stored_articles),
days AS (
    SELECT t.d::DATE AS period_start
    FROM mark, generate_series((mark.d + INTERVAL 1 DAY)::TIMESTAMP, TIMESTAMP '2026-12-31',
                               INTERVAL 1 DAY) t(d)
    WHERE mark.d IS NOT NULL
      AND t.d::DATE NOT IN (SELECT day_start FROM daily_control WHERE status = 'done')
    UNION
    SELECT day_start FROM daily_control, mark
    WHERE mark.d IS NOT NULL AND status = 'error' AND day_start <= mark.d),
periods AS (SELECT period_start, (period_start + INTERVAL 1 DAY)::DATE AS period_end FROM days),
{period_load}
{archive_rows}
