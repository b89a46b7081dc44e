-- requires: price_ingest
SELECT date, company, open FROM (
  SELECT *, row_number() OVER (PARTITION BY company ORDER BY date DESC) AS rn
  FROM price_ingest WHERE date <= DATE '2024-12-31')
WHERE rn <= 40 ORDER BY company, date
