-- Header fields; published_at only for 14 digits with a valid date and clock.
SELECT gkgrecordid AS gkg_record_id, date,
       CASE WHEN regexp_matches(date, '^[0-9]{8}([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]$')
            THEN try_strptime(date, '%Y%m%d%H%M%S') END AS published_at,
       date IS NOT NULL AND (CASE WHEN regexp_matches(date, '^[0-9]{8}([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]$')
            THEN try_strptime(date, '%Y%m%d%H%M%S') END) IS NULL AS date_invalid,
       sourcecollectionidentifier AS media_type,
       sourcecommonname AS media_outlet,
       documentidentifier AS url
FROM feed_records
