-- Per delivery month: rows admitted by location only, outlet only, both, neither.
WITH r AS (
    SELECT date_trunc('month', partition_date)::DATE AS month,
           coalesce(contains(v2locations, '#CI#'), false) AS a,
           coalesce(contains(sourcecommonname, '.cl'), false) AS b
    FROM feed_records
)
SELECT month, count(*) AS n_rows,
       count(*) FILTER (WHERE a AND NOT b) AS n_location_only,
       count(*) FILTER (WHERE b AND NOT a) AS n_outlet_only,
       count(*) FILTER (WHERE a AND b) AS n_both,
       count(*) FILTER (WHERE NOT a AND NOT b) AS n_neither
FROM r GROUP BY month
