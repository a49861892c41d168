-- Mean tone: the text before the first comma read as a plain decimal number.
SELECT gkgrecordid, v2tone AS tone_raw,
       CASE WHEN regexp_matches(split_part(v2tone, ',', 1),
                                '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
            THEN TRY_CAST(trim(split_part(v2tone, ',', 1)) AS DOUBLE) END AS tone_avg
FROM feed_records
