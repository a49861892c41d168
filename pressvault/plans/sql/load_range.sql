-- Load 2016-01-01..2016-02-01 (both included): the batch's winners not stored yet,
-- or nothing when a winner has a NULL id or an invalid date.
WITH ranked AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY gkgrecordid ORDER BY {completeness_order}) AS rn
        FROM feed_records
        WHERE partition_date BETWEEN DATE '2016-01-01' AND DATE '2016-02-01' AND {relevant})
    WHERE rn = 1),
winners AS (
    SELECT * FROM ranked
    WHERE NOT EXISTS (SELECT 1 FROM ranked WHERE {bad_winner})
      AND gkgrecordid NOT IN (SELECT gkg_record_id FROM stored_articles))
{archive_rows}
