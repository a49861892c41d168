(gkgrecordid IS NULL OR (date IS NOT NULL AND (CASE WHEN regexp_matches(date, '^[0-9]{8}([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]$')
     THEN try_strptime(date, '%Y%m%d%H%M%S') END) IS NULL))
