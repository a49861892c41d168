-- The monthly backfill loaded a year of months per job: the same rows as one plan
-- over every month from 2015-02 through 2027-01 that is not 'done'.
WITH stored AS (SELECT gkg_record_id FROM stored_articles),
periods AS (
    SELECT m::DATE AS period_start, (m + INTERVAL 1 MONTH)::DATE AS period_end
    FROM generate_series(TIMESTAMP '2015-02-01', TIMESTAMP '2027-01-01', INTERVAL 1 MONTH) t(m)
    WHERE m::DATE NOT IN (SELECT month_start FROM batch_control WHERE status = 'done')),
{period_load}
{archive_rows}
