-- Location blocks that do not have nine '#'-fields, with the positional values
-- stored for them.
SELECT gkgrecordid, partition_date, pos::INTEGER AS position, len(string_split(b, '#'))::INTEGER AS n_fields,
       b AS block,
       CASE WHEN regexp_full_match(coalesce(string_split(b, '#')[1], ''), '\s*[+-]?[0-9]+\s*')
            THEN TRY_CAST(trim(string_split(b, '#')[1]) AS INTEGER) END AS location_type,
       coalesce(string_split(b, '#')[2], '') AS name,
       coalesce(string_split(b, '#')[3], '') AS country_code,
       CASE WHEN regexp_full_match(coalesce(string_split(b, '#')[6], ''),
                                   '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
            THEN TRY_CAST(trim(string_split(b, '#')[6]) AS DOUBLE) END AS lat,
       CASE WHEN regexp_full_match(coalesce(string_split(b, '#')[7], ''),
                                   '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
            THEN TRY_CAST(trim(string_split(b, '#')[7]) AS DOUBLE) END AS long,
       coalesce(string_split(b, '#')[8], '') AS feature_id,
       CASE WHEN regexp_full_match(coalesce(string_split(b, '#')[9], ''), '\s*[+-]?[0-9]+\s*')
            THEN TRY_CAST(trim(string_split(b, '#')[9]) AS INTEGER) END AS char_offset
FROM (SELECT gkgrecordid, partition_date, bl[i] AS b, i AS pos
      FROM (SELECT gkgrecordid, partition_date,
                   list_filter(string_split(coalesce(v2locations, ''), ';'), lambda x: x <> '') AS bl
            FROM feed_records),
           range(1, len(bl) + 1) t(i))
WHERE len(string_split(b, '#')) <> 9
