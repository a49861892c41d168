-- Numeric fields of every location block, by position; lost names those whose text is no number.
WITH blocks AS (
    SELECT gkgrecordid, unnest(list_zip(b, range(1, len(b) + 1))) AS z
    FROM (SELECT gkgrecordid, list_filter(string_split(v2locations, ';'), lambda x: x <> '') AS b FROM feed_records)),
texts AS (
    SELECT gkgrecordid, z[2]::INTEGER AS block_no, split_part(z[1], '#', 1) AS t, split_part(z[1], '#', 6) AS la,
           split_part(z[1], '#', 7) AS lo, split_part(z[1], '#', 9) AS c
    FROM blocks),
typed AS (
    SELECT *, CASE WHEN regexp_full_match(t, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(t) AS INTEGER) END AS location_type,
           CASE WHEN regexp_full_match(la, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(la) AS DOUBLE) END AS lat,
           CASE WHEN regexp_full_match(lo, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(lo) AS DOUBLE) END AS long,
           CASE WHEN regexp_full_match(c, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(c) AS INTEGER) END AS char_offset
    FROM texts)
SELECT gkgrecordid, block_no, location_type, lat, long, char_offset,
       list_filter([CASE WHEN t <> '' AND location_type IS NULL THEN 'location_type' END,
                    CASE WHEN la <> '' AND lat IS NULL THEN 'lat' END,
                    CASE WHEN lo <> '' AND long IS NULL THEN 'long' END,
                    CASE WHEN c <> '' AND char_offset IS NULL THEN 'char_offset' END], lambda x: x IS NOT NULL) AS lost
FROM typed
