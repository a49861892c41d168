-- Monthly backfill from 2015-02 through 2027-01 of the months not 'done': each
-- month loads [first day, next first day]; an id goes to its earliest successful
-- month, unless stored; a month with a NULL-id or bad-date winner loads nothing.
WITH stored AS (SELECT gkg_record_id FROM stored_articles),
periods AS (
    SELECT m::DATE AS period_start, (m + INTERVAL 1 MONTH)::DATE AS period_end
    FROM generate_series(TIMESTAMP '2015-02-01', TIMESTAMP '2027-01-01', INTERVAL 1 MONTH) t(m)
    WHERE m::DATE NOT IN (SELECT month_start FROM batch_control WHERE status = 'done')),
{period_load}
{archive_rows}
