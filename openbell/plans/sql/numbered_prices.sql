-- requires: price_ingest
SELECT CAST(row_number() OVER (PARTITION BY company ORDER BY date) AS BIGINT) AS row_num, date, open, company
FROM price_ingest
