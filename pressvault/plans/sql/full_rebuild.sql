-- Rebuild from the feed alone: the monthly backfill over an empty archive and ledger.
WITH stored AS (SELECT gkg_record_id FROM stored_articles WHERE false),
periods AS (
    SELECT m::DATE AS period_start, (m + INTERVAL 1 MONTH)::DATE AS period_end
    FROM generate_series(TIMESTAMP '2015-02-01', TIMESTAMP '2027-01-01', INTERVAL 1 MONTH) t(m)),
{period_load}
{archive_rows}
