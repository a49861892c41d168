-- The archive with each article stored without themes replaced by the feed's most complete
-- relevant copy, if that has themes and a valid time.
WITH winners AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY gkgrecordid ORDER BY {completeness_order}) AS rn
        FROM feed_records WHERE {relevant})
    WHERE rn = 1 AND gkgrecordid IN (SELECT gkg_record_id FROM stored_articles WHERE len(theme_codes) = 0)),
complete AS (SELECT * FROM ({archive_rows}) WHERE len(theme_codes) > 0 AND published_at IS NOT NULL)
SELECT * FROM complete
UNION ALL
SELECT * FROM stored_articles WHERE gkg_record_id NOT IN (SELECT gkg_record_id FROM complete)
