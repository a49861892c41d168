-- Relevant rows delivered from 2021-03-01 through 2021-04-01, as the 13 text columns.
SELECT * EXCLUDE (partition_date)
FROM feed_records
WHERE partition_date BETWEEN DATE '2021-03-01' AND DATE '2021-04-01' AND {relevant}
