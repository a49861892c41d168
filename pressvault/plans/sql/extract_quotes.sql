-- Quotations unchanged, '' read as missing.
SELECT gkgrecordid, nullif(quotations, '') AS mentioned_quotes
FROM feed_records
