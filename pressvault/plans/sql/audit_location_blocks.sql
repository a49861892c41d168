-- Location blocks by number of '#'-fields.
WITH b AS (
    SELECT r.rid, len(string_split(blk, '#')) AS n_fields
    FROM (SELECT row_number() OVER () AS rid, v2locations FROM feed_records) r,
         unnest(string_split(coalesce(r.v2locations, ''), ';')) AS t(blk)
    WHERE blk <> ''
)
SELECT n_fields::INTEGER AS n_fields, count(*) AS n_blocks, count(DISTINCT rid) AS n_rows
FROM b GROUP BY n_fields
