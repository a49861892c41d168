-- The whole feed as one batch: relevant rows, one winner per non-NULL id, parsed.
WITH winners AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY gkgrecordid ORDER BY {completeness_order}) AS rn
        FROM feed_records WHERE {relevant})
    WHERE rn = 1 AND gkgrecordid IS NOT NULL)
{archive_rows}
