-- Months 2015-02 .. 2027-01 without a 'done' ledger row.
SELECT m::DATE AS period_start, (m + INTERVAL 1 MONTH)::DATE AS period_end
FROM range(DATE '2015-02-01', DATE '2027-01-01' + INTERVAL 1 DAY, INTERVAL 1 MONTH) t(m)
WHERE m::DATE NOT IN (SELECT month_start FROM batch_control WHERE status = 'done')
