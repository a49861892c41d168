-- Per delivery month: rows, late rows, late rows of another month, max delay.
WITH r AS (
    SELECT date_trunc('month', partition_date)::DATE AS month, partition_date AS pd,
           (CASE WHEN regexp_matches(date, '^[0-9]{8}([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]$')
                 THEN try_strptime(date, '%Y%m%d%H%M%S') END)::DATE AS pub
    FROM feed_records
)
SELECT month, count(*) AS n_rows,
       count(*) FILTER (WHERE pd > pub) AS n_late,
       count(*) FILTER (WHERE pd > pub AND date_trunc('month', pub)::DATE <> month) AS n_other_month,
       max(CASE WHEN pd > pub THEN datediff('day', pub, pd) END)::INTEGER AS max_delay_days
FROM r GROUP BY month
