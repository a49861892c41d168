-- Curated rows whose id is not stored under any month.
WITH winners AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY gkgrecordid ORDER BY {completeness_order}) AS rn
        FROM feed_records WHERE {relevant})
    WHERE rn = 1 AND gkgrecordid IS NOT NULL
      AND gkgrecordid NOT IN (SELECT gkg_record_id FROM stored_articles))
{archive_rows}
