-- One (amount, object, char_offset) record per amounts block; the object runs to
-- the last comma; a block not of the form 'digits-or-dots,text,digits' is all NULL.
SELECT gkgrecordid, amounts,
       CASE WHEN len(bl) > 0 THEN list_transform(bl, lambda b: CASE
           WHEN regexp_full_match(b, '([0-9.]+),(.*),([0-9]+)', 's') THEN {
               'amount': CASE WHEN regexp_full_match(regexp_extract(b, '^([0-9.]+),', 1),
                                                     '([0-9]+\.?[0-9]*|\.[0-9]+)')
                              THEN TRY_CAST(regexp_extract(b, '^([0-9.]+),', 1) AS DOUBLE) END,
               'object': regexp_extract(b, '^[0-9.]+,(.*),[0-9]+$', 1, 's'),
               'char_offset': TRY_CAST(regexp_extract(b, ',([0-9]+)$', 1, 's') AS INTEGER)}
           ELSE {'amount': NULL::DOUBLE, 'object': NULL::VARCHAR, 'char_offset': NULL::INTEGER}
           END) END AS mentioned_amounts
FROM (SELECT *, list_filter(string_split(coalesce(amounts, ''), ';'), lambda b: b <> '') AS bl
      FROM feed_records)
